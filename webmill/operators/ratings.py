"""Review extraction and rating preparation for the recommender.

The chain is: restaurants -> their reviews -> bucketed ratings -> dense ids ->
centred by user mean -> train/validation/test split -> cold starts dropped ->
test set shifted to the training mean.  Every step is a join or an
aggregate; hot users and hot restaurants are handled by map-side partial
aggregation and by adaptive execution splitting skewed join partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmill.operators.ids import dense_ids_by_kind, encode_columns, sorted_index
from webmill.session import cut_lineage

# The user id given to a new user's own ratings: 21 zeros.
NEW_USER_ID = "000000000000000000000"
TRAIN_BUCKETS = range(0, 7)
VALIDATION_BUCKETS = (7, 8)
TEST_BUCKETS = (9,)


def filter_category(businesses: DataFrame, category: str = "Restaurants") -> DataFrame:
    """Distinct ``business_id`` whose categories hold exactly ``category``."""
    return (
        businesses.where(F.array_contains("categories", category))
        .select("business_id")
        .distinct()
    )


def semi_join_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews of the given businesses, one row per review.

    The semi join shuffles reviews by business; copies of a review share
    its business, so de-duplicating on ``(business_id, review_id)`` reuses
    that partitioning instead of shuffling again.
    """
    cols = ["review_id", "user_id", "business_id", "stars", "date"]
    return (
        reviews.select(*cols)
        .join(businesses.select("business_id"), "business_id", "left_semi")
        .dropDuplicates(["business_id", "review_id"])
        .select(*cols)
    )


def last_digit(text: Column) -> Column:
    """The last character of ``text`` as an int 0..9, NULL if it is not a digit."""
    last = F.substring(text, -1, 1)
    return F.when(last.rlike("^[0-9]$"), last.cast("int"))


def date_bucket(reviews: DataFrame) -> DataFrame:
    """``review_id, date, bucket`` for each distinct review with a date."""
    return (
        reviews.select("review_id", "date")
        .where(F.col("date").isNotNull())
        .dropDuplicates(["review_id"])
        .withColumn("bucket", last_digit(F.col("date")))
    )


def project_ratings(reviews: DataFrame) -> DataFrame:
    """``review_id, user_id, item_id, rating`` for distinct reviews with stars."""
    return (
        reviews.select("review_id", "user_id", F.col("business_id").alias("item_id"), F.col("stars").alias("rating"))
        .where(F.col("rating").isNotNull())
        .dropDuplicates(["review_id"])
    )


def restaurant_ratings(
    businesses: DataFrame, reviews: DataFrame, category: str = "Restaurants", keep_date: bool = False
) -> DataFrame:
    """Bucketed ratings of restaurants: ``review_id, bucket, user_id, item_id, stars``.

    Reviews without stars or date, or of unknown businesses, are dropped; a
    second review of the same restaurant by the same user is kept.  With
    ``keep_date`` the date text is kept as a last column.
    """
    kept = reviews.where(F.col("stars").isNotNull() & F.col("date").isNotNull())
    cols = [
        "review_id",
        last_digit(F.col("date")).alias("bucket"),
        "user_id",
        F.col("business_id").alias("item_id"),
        "stars",
    ]
    return semi_join_reviews(kept, filter_category(businesses, category)).select(
        *cols, *(["date"] if keep_date else [])
    )


def split_name(bucket: Column) -> Column:
    """'train' for buckets 0-6, 'validation' for 7 and 8, 'test' for 9."""
    return (
        F.when(bucket.isin(*TRAIN_BUCKETS), "train")
        .when(bucket.isin(*VALIDATION_BUCKETS), "validation")
        .when(bucket.isin(*TEST_BUCKETS), "test")
    )


def split_by_bucket(ratings: DataFrame) -> DataFrame:
    """Add ``split`` from ``bucket``."""
    return ratings.withColumn("split", split_name(F.col("bucket")))


def rating_summary(ratings: DataFrame) -> DataFrame:
    """``scope, n, users, items, mean`` for all ratings and for each split present.

    One grouping-sets aggregation computes the overall row and the per-split
    rows in a single pass over the ratings.
    """
    stats = [
        F.count("*").alias("n"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        F.avg("stars").alias("mean"),
        F.grouping_id().alias("_overall"),
    ]
    grouped = split_by_bucket(ratings).groupingSets([["split"], []], "split").agg(*stats)
    kept = grouped.where((F.col("_overall") == 1) | F.col("split").isNotNull())
    scope = F.when(F.col("_overall") == 1, F.lit("all")).otherwise(F.col("split"))
    return kept.select(scope.alias("scope"), "n", "users", "items", "mean")


def first_n_rows(ratings: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (all when fewer).

    Positions come from a distributed sort, so a large ``n`` never funnels
    through one task; when there are no more than ``n`` rows, one count
    replaces the sort.
    """
    if ratings.count() <= n:
        return ratings
    ranked = sorted_index(ratings, order_by, "_pos")
    return ranked.where(F.col("_pos") < n).drop("_pos")


def append_personal_ratings(ratings: DataFrame, mine: DataFrame, user_id: str = NEW_USER_ID) -> DataFrame:
    """Bag union of ratings with a new user's own ratings, all in bucket 0.

    ``mine`` has ``item_id, stars``.  The personal rows get no review id.
    """
    cols = ["review_id", "bucket", "user_id", "item_id", "stars"]
    personal = mine.select(
        F.lit(None).cast("string").alias("review_id"),
        F.lit(0).alias("bucket"),
        F.lit(user_id).alias("user_id"),
        "item_id",
        "stars",
    )
    return ratings.select(*cols).unionByName(personal)


def user_mean_rating(ratings: DataFrame, min_count: int = 3) -> DataFrame:
    """``user_id, n, mean`` for users with at least ``min_count`` ratings."""
    return (
        ratings.groupBy("user_id")
        .agg(F.count("*").alias("n"), F.avg("stars").alias("mean"))
        .where(F.col("n") >= min_count)
    )


def center_ratings(ratings: DataFrame, means: DataFrame) -> DataFrame:
    """Subtract each user's mean; users without a mean are dropped."""
    return (
        ratings.join(means.select("user_id", "mean"), "user_id", "inner")
        .withColumn("rating", F.col("stars") - F.col("mean"))
        .drop("mean", "stars")
    )


def filter_cold_start(rows: DataFrame) -> DataFrame:
    """Keep training rows, and held-out rows whose user and item occur in training.

    ``rows`` has ``split, user_id, item_id`` (or any key columns named by
    the callers of :func:`filter_cold_start_on`).
    """
    return filter_cold_start_on(rows, "user_id", "item_id")


def filter_cold_start_on(rows: DataFrame, user: str, item: str) -> DataFrame:
    train = rows.where(F.col("split") == "train")
    held = rows.where(F.col("split") != "train")
    users = train.select(user).distinct()
    items = train.select(item).distinct()
    kept = held.join(users, user, "left_semi").join(items, item, "left_semi")
    return train.unionByName(kept)


def split_means(rows: DataFrame) -> tuple[float | None, float | None]:
    """Mean rating of the training rows and of the test rows (one aggregate)."""
    r = rows.agg(
        F.avg(F.when(F.col("split") == "train", F.col("rating"))).alias("train"),
        F.avg(F.when(F.col("split") == "test", F.col("rating"))).alias("test"),
    ).first()
    return r["train"], r["test"]


def shift_to_train_mean(rows: DataFrame) -> DataFrame:
    """Shift test ratings by ``mean(test) - mean(train)``; other rows unchanged."""
    m_train, m_test = split_means(rows)
    if m_test is None:
        return rows
    shift = F.lit(m_test - (m_train or 0.0)) if m_train is not None else F.lit(None).cast("double")
    return rows.withColumn(
        "rating", F.when(F.col("split") == "test", F.col("rating") - shift).otherwise(F.col("rating"))
    )


@dataclass
class PreparedRatings:
    """The prepared splits and the dictionaries that produced their ids."""

    rows: DataFrame  # review_id, split, user, item, rating (+ user_id, item_id)
    users: DataFrame  # label, id
    items: DataFrame  # label, id


def prepare_ratings(ratings: DataFrame, min_count: int = 3) -> PreparedRatings:
    """Encode ids, centre by user mean, split, drop cold starts, shift the test set.

    ``ratings`` has ``review_id, bucket, user_id, item_id, stars``.  The
    user means use every bucket, held-out ones included.  The ratings are
    materialised once (every later step reads them), and so are the
    cold-start-filtered rows, which feed both the split means and the shift.
    """
    ratings = cut_lineage(ratings)
    ids = cut_lineage(dense_ids_by_kind(ratings, {"user": "user_id", "item": "item_id"}))
    users = ids.where(F.col("kind") == "user").select("label", "id")
    items = ids.where(F.col("kind") == "item").select("label", "id")
    encoded = encode_columns(
        ratings.withColumn("user_label", F.col("user_id")).withColumn("item_label", F.col("item_id")),
        users,
        {"user_label": "user"},
    )
    encoded = encode_columns(encoded, items, {"item_label": "item"})
    centred = center_ratings(encoded, user_mean_rating(ratings, min_count))
    split = split_by_bucket(centred).where(F.col("split").isNotNull())
    kept = cut_lineage(filter_cold_start(split))
    shifted = shift_to_train_mean(kept)
    rows = shifted.select("review_id", "split", "user", "item", "rating", "user_id", "item_id")
    return PreparedRatings(rows, users, items)


def user_histories(ratings: DataFrame, min_count: int = 3) -> DataFrame:
    """``user_id, mean, items``: each user's centred ratings sorted by item, then rating."""
    means = user_mean_rating(ratings, min_count)
    centred = ratings.join(means.select("user_id", "mean"), "user_id")
    return centred.groupBy("user_id", "mean").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("item_id"), (F.col("stars") - F.col("mean")).alias("rating")))
        ).alias("items")
    )


def explode_histories(histories: DataFrame) -> DataFrame:
    """Per-user rating lists back to ``user_id, item_id, rating`` rows."""
    return histories.select("user_id", F.inline("items"))


def unrated_candidates(ratings: DataFrame, user_id: str = NEW_USER_ID) -> DataFrame:
    """Every item of ``ratings`` that ``user_id`` has not rated, as ``user_id, item_id``."""
    items = ratings.select("item_id").distinct()
    rated = ratings.where(F.col("user_id") == user_id).select("item_id")
    return items.join(rated, "item_id", "left_anti").select(F.lit(user_id).alias("user_id"), "item_id")


def item_mean_predictions(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Baseline predictor: each pair gets the mean training rating of its item.

    Pairs whose item has no training rating get no row.
    """
    means = train.groupBy("item").agg(F.avg("rating").alias("prediction"))
    return pairs.join(means, "item", "inner")


def prediction_error(scored: DataFrame) -> DataFrame:
    """``n, mse, rmse`` of ``prediction`` against ``rating`` (NULL errors when empty)."""
    err = F.pow(F.col("rating") - F.col("prediction"), 2)
    return scored.agg(F.count("*").alias("n"), F.avg(err).alias("mse")).withColumn("rmse", F.sqrt("mse"))


def rmse(scored: DataFrame) -> float | None:
    """Root mean squared error as a scalar."""
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]


def baseline_rmse_of(train: DataFrame, validation: DataFrame, test: DataFrame) -> float | None:
    """RMSE on ``test`` of always predicting the mean of training and validation ratings."""
    m = train.select("rating").unionByName(validation.select("rating")).agg(F.avg("rating")).first()[0]
    if m is None:
        return None
    return test.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(m), 2)))).first()[0]


def improvement_pct(baseline: float | None, model_rmse: float | None) -> float | None:
    """``100 * (baseline - rmse) / baseline``, NULL when the baseline is 0 or missing."""
    if baseline is None or model_rmse is None or baseline == 0:
        return None
    return 100.0 * (baseline - model_rmse) / baseline


#: Rows, one per user and item that a friend rated, that one task makes.
SHARED_PER_TASK = 500_000


def friend_recommendations(friends: DataFrame, centred: DataFrame, rated: DataFrame, n: int = 10) -> DataFrame:
    """``user_id, position, item_id, score, friends``: the ``n`` best items by the friends' mean rating.

    ``friends`` has distinct ``user_id, friend_id`` rows.  Items that the user
    has rated themselves are left out.  Ratings are summed per friend and item
    before the join, so each friend sends one row per item to each user.

    Two small tables can join to very many rows, so the tasks are counted by
    the rows that they make, about ``SHARED_PER_TASK`` each, and the users of a
    friend who would make more are dealt into slices.
    """
    sums = cut_lineage(centred.groupBy(F.col("user_id").alias("friend_id"), "item_id").agg(F.sum("rating").alias("total"), F.count("*").alias("k")))
    made = friends.groupBy("friend_id").agg(F.count("*").alias("users")).join(sums.groupBy("friend_id").agg(F.count("*").alias("items")), "friend_id")
    made = cut_lineage(made.select("friend_id", (F.col("users") * F.col("items")).alias("made")))
    tasks = 1 + (made.agg(F.sum("made")).first()[0] or 0) // SHARED_PER_TASK
    slices = made.select("friend_id", F.ceil(F.col("made") / SHARED_PER_TASK).alias("slices"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("slice")
    links = friends.join(slices, "friend_id").select("user_id", "friend_id", F.pmod(F.xxhash64("user_id"), "slices").alias("slice"))
    sums = sums.join(slices, "friend_id").select("friend_id", every, "item_id", "total", "k")
    links, sums = (side.repartition(tasks, "friend_id", "slice") for side in (links, sums))
    scored = links.join(sums.hint("merge"), ["friend_id", "slice"]).groupBy("user_id", "item_id").agg(
        (F.sum("total") / F.sum("k")).alias("score"), F.count("*").alias("friends")
    )
    new = scored.join(rated.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.round("score", 9).desc(), "item_id")
    placed = new.withColumn("position", F.row_number().over(order)).where(F.col("position") <= n)
    return placed.select("user_id", "position", "item_id", "score", "friends")


def similar_items(rated: DataFrame, k: int = 10, slice_items: int = 1000) -> DataFrame:
    """The ``k`` items that the same users rate most alike: ``item_id, position, similar_id, value``.

    ``rated`` has ``user_id, item_id, rating``, centred by user; several ratings
    of one item by one user count as their mean.  ``value`` is the cosine of the
    two items' ratings over all users, with a missing rating as 0; only items
    with a positive cosine are listed, equal ones (to 9 decimals) by id.

    Items are paired within each user.  The items of a user are dealt into slices
    of about ``slice_items``, and each slice meets all items of that user in a
    group of its own, so a user with very many ratings is spread over many tasks.
    """
    cells = cut_lineage(rated.groupBy("user_id", "item_id").agg(F.avg("rating").alias("v")))
    norms = cells.groupBy("item_id").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm")).where("round(norm, 9) > 0")
    slices = cells.groupBy("user_id").agg(F.ceil(F.count("*") / slice_items).alias("slices"))
    cells = cells.where("v <> 0").join(slices, "user_id")
    one = cells.select("user_id", F.pmod(F.xxhash64("item_id"), "slices").alias("slice"), "item_id", "v")
    every = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    other = cells.select("user_id", every, F.col("item_id").alias("similar_id"), F.col("v").alias("w"))
    pairs = one.join(other, ["user_id", "slice"]).where("item_id < similar_id")
    dots = pairs.groupBy("item_id", "similar_id").agg(F.sum(F.col("v") * F.col("w")).alias("dot"))
    others = norms.select(F.col("item_id").alias("similar_id"), F.col("norm").alias("other_norm"))
    value = F.least(F.col("dot") / (F.col("norm") * F.col("other_norm")), F.lit(1.0))
    alike = dots.join(norms, "item_id").join(others, "similar_id").select("item_id", "similar_id", value.alias("value"))
    alike = alike.where("round(value, 9) > 0")
    both = F.explode(F.array(F.struct("item_id", "similar_id"), F.struct(F.col("similar_id").alias("item_id"), F.col("item_id").alias("similar_id"))))
    alike = alike.select(both.alias("pair"), "value").select("pair.*", "value")
    order = Window.partitionBy("item_id").orderBy(F.round("value", 9).desc(), "similar_id")
    best = alike.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return best.select("item_id", "position", "similar_id", "value")
