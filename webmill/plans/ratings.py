"""Review extraction, rating preparation and recommendation jobs.

Inputs are the ``businesses``, ``reviews``, ``reviewers`` and ``my_ratings``
tables of a data folder, read with declared schemas.  Prepared splits and
fitted models are written under the session's work folder, replacing
earlier output, so later jobs read fixed inputs.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webmill.operators import ratings as ops
from webmill.operators import recommend as rec
from webmill.operators.ids import add_dense_ids, decode_ids, dense_ids_by_kind, encode_columns
from webmill.session import cut_lineage, job_dir
from webmill.sources import records, sinks
from webmill.sources.files import read_json_records, read_rating_lines
from webmill.sources.tables import read_table
from webmill.sources.text import flag_ratings_csv

# The main program's model settings.
MAIN_RANK, MAIN_ITERATIONS, MAIN_REG = 25, 25, 5.0
# Settings of the model that takes in later ratings without another fit.
LATER_RANK, LATER_ITERATIONS, LATER_REG = 10, 20, 0.1
SEED = 42
# The parameter grid of the model search: ranks, regularisations, iterations.
GRID_RANKS = (10, 15, 20, 25)
GRID_REGS = (0.001, 0.01, 1.0, 10.0)
GRID_ITERATIONS = (10, 15, 20)
# Regularisations of the validation curves, and the two axes swept.
SWEEP_REGS = (0.001, 0.01, 0.1, 1.0, 10.0)
SWEEP_RANKS = tuple(range(2, 21))
SWEEP_ITERATIONS = tuple(range(2, 26))


def _businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.read_records(spark, data_dir, "businesses", records.BUSINESS_SCHEMA)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.read_records(spark, data_dir, "reviews", records.REVIEW_SCHEMA)


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.restaurant_ratings(_businesses(spark, data_dir), _reviews(spark, data_dir))


def _appended(spark: SparkSession, data_dir: str) -> DataFrame:
    mine = records.read_records(spark, data_dir, "my_ratings", records.PERSONAL_RATING_SCHEMA)
    return ops.append_personal_ratings(_ratings(spark, data_dir), mine)


def business_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per business with parsed attributes; bad attribute text is quarantined."""
    raw = _businesses(spark, data_dir)
    sinks.sink_table(records.bad_attribute_records(raw), job_dir(spark, "business_quarantine", data_dir))
    return records.business_records(raw).drop("object_keys")


def filter_category(spark: SparkSession, data_dir: str, category: str = "Restaurants") -> DataFrame:
    """Ids of businesses in ``category`` (exact, case-sensitive)."""
    return ops.filter_category(_businesses(spark, data_dir), category)


def semi_join_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of restaurants, one row per review."""
    return ops.semi_join_reviews(_reviews(spark, data_dir), ops.filter_category(_businesses(spark, data_dir)))


def project_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """User, item and integer rating of every review with stars."""
    return ops.project_ratings(_reviews(spark, data_dir))


def date_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket 0-9 of each review from the last character of its date text."""
    return ops.date_bucket(_reviews(spark, data_dir))


def restaurant_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records to bucketed restaurant ratings, written for the recommender."""
    out = job_dir(spark, "restaurant_ratings", data_dir)
    return sinks.publish(_ratings(spark, data_dir), out)


def json_files_ratings(
    spark: SparkSession, business_files: str, review_files: str, out_dir: str | None = None
) -> DataFrame:
    """:func:`restaurant_ratings` from folders of JSON text files, one record per line.

    Lines that are not a JSON object go to a quarantine beside the ratings.
    """
    out = out_dir or job_dir(spark, "json_files_ratings", business_files, review_files)
    businesses, bad_businesses = read_json_records(spark, business_files, records.BUSINESS_SCHEMA)
    reviews, bad_reviews = read_json_records(spark, review_files, records.REVIEW_SCHEMA)
    sinks.sink_table(bad_businesses.union(bad_reviews), f"{out}/quarantine")
    return sinks.publish(ops.restaurant_ratings(businesses, reviews), f"{out}/ratings")


def csv_files_ratings(
    spark: SparkSession, rating_files: str, personal_files: str, out_dir: str | None = None
) -> DataFrame:
    """Ratings of a folder of bucketed lines and of a new user's own lines, as one table.

    Lines that are no rating go to a quarantine, and their number to a report.
    """
    out = out_dir or job_dir(spark, "csv_files_ratings", rating_files, personal_files)
    ratings, bad = read_rating_lines(spark, rating_files)
    mine, bad_mine = read_rating_lines(spark, personal_files, personal=True)
    sinks.sink_table(bad.union(bad_mine), f"{out}/quarantine")
    skipped = spark.read.parquet(f"{out}/quarantine").groupBy("file_name").agg(F.count("*").alias("skipped"))
    sinks.sink_table(skipped, f"{out}/skipped_lines")
    return sinks.publish(ratings.union(mine), f"{out}/ratings")


def split_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation or test split of each restaurant rating."""
    return ops.split_by_bucket(_ratings(spark, data_dir)).select("review_id", "bucket", "split")


def append_personal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurant ratings plus the new user's own ratings in bucket 0."""
    return _appended(spark, data_dir).select("bucket", "user_id", "item_id", "stars")


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and mean rating, overall and per split."""
    return ops.rating_summary(_ratings(spark, data_dir))


def first_n_rows(spark: SparkSession, data_dir: str, n: int = 1_600_000) -> DataFrame:
    """The first n restaurant ratings by date text, then review id."""
    dated = ops.restaurant_ratings(_businesses(spark, data_dir), _reviews(spark, data_dir), keep_date=True)
    return ops.first_n_rows(dated, n, ["date", "review_id"]).drop("date")


def project_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's distinct friends as ``user_id, friend_id`` rows."""
    users = records.read_records(spark, data_dir, "reviewers", records.REVIEWER_SCHEMA)
    return (
        users.select("user_id", F.explode("friends").alias("friend_id"))
        .where(F.col("friend_id").isNotNull())
        .distinct()
    )


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids of the users and of the items of the restaurant ratings."""
    return dense_ids_by_kind(_ratings(spark, data_dir), {"user": "user_id", "item": "item_id"})


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with string user and item ids replaced by their dense ids."""
    ratings = _ratings(spark, data_dir)
    ids = dense_ids_by_kind(ratings, {"user": "user_id", "item": "item_id"})
    users = ids.where(F.col("kind") == "user").select("label", "id")
    items = ids.where(F.col("kind") == "item").select("label", "id")
    out = encode_columns(encode_columns(ratings, users, {"user_id": "user"}), items, {"item_id": "item"})
    return out.select("review_id", "bucket", "user", "item", "stars")


def user_mean_rating(spark: SparkSession, data_dir: str, min_count: int = 3) -> DataFrame:
    """Mean rating of every user with at least ``min_count`` ratings."""
    return ops.user_mean_rating(_ratings(spark, data_dir), min_count)


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings minus their user's mean; users without a mean are dropped."""
    ratings = _ratings(spark, data_dir)
    return ops.center_ratings(ratings, ops.user_mean_rating(ratings)).select(
        "review_id", "bucket", "user_id", "item_id", "rating"
    )


def _cold_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = _ratings(spark, data_dir)
    centred = ops.center_ratings(ratings, ops.user_mean_rating(ratings))
    return ops.filter_cold_start(ops.split_by_bucket(centred).where(F.col("split").isNotNull()))


def filter_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred ratings with held-out rows of unseen users or items removed."""
    return _cold_filtered(spark, data_dir).select("review_id", "split", "user_id", "item_id", "rating")


def shift_to_train_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ratings shifted so that their mean equals the training mean."""
    shifted = ops.shift_to_train_mean(_cold_filtered(spark, data_dir))
    return shifted.where(F.col("split") == "test").select("review_id", "user_id", "item_id", "rating")


def _prepare(spark: SparkSession, data_dir: str, personal: bool = False) -> ops.PreparedRatings:
    """Prepare ratings once and write the splits and dictionaries."""
    out = job_dir(spark, "prepared_ratings", data_dir, personal)
    source = _appended(spark, data_dir) if personal else _ratings(spark, data_dir)
    prepared = ops.prepare_ratings(source)
    return ops.PreparedRatings(
        sinks.publish(prepared.rows, f"{out}/splits", partition_by=["split"]),
        sinks.publish(prepared.users, f"{out}/users"),
        sinks.publish(prepared.items, f"{out}/items"),
    )


def _split(prepared: ops.PreparedRatings, name: str) -> DataFrame:
    return prepared.rows.where(F.col("split") == name)


def prepare_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole rating preparation, with the three splits written."""
    return _prepare(spark, data_dir).rows.select("review_id", "split", "user", "item", "rating")


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's centred item ratings collected into one row."""
    return ops.user_histories(_ratings(spark, data_dir))


def explode_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user rating lists turned back into rows."""
    return ops.explode_histories(ops.user_histories(_ratings(spark, data_dir)))


def friend_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n restaurants that each reviewer's friends rate best, also for reviewers without ratings."""
    ratings = cut_lineage(_ratings(spark, data_dir))
    centred = ops.center_ratings(ratings, ops.user_mean_rating(ratings))
    return ops.friend_recommendations(project_friends(spark, data_dir), centred, ratings, n)


def similar_restaurants(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k restaurants that the same users rate most like each restaurant."""
    return ops.similar_items(center_ratings(spark, data_dir), k)


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restaurants the new user has not rated."""
    return ops.unrated_candidates(_appended(spark, data_dir))


def prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of item-mean predictions on the validation ratings, one pair per rating.

    Cold starts were removed, so every validation item has a training mean
    and every validation rating is scored once.
    """
    prepared = _prepare(spark, data_dir)
    scored = ops.item_mean_predictions(_split(prepared, "train"), _split(prepared, "validation"))
    return ops.prediction_error(scored)


def _one_row(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)


def baseline_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the item-mean predictor against the global-mean baseline."""
    prepared = _prepare(spark, data_dir)
    train, validation, test = (_split(prepared, s) for s in ("train", "validation", "test"))
    base = ops.baseline_rmse_of(train, validation, test)
    model_rmse = ops.rmse(ops.item_mean_predictions(train, test))
    return _one_row(
        spark, "baseline_rmse double, rmse double, pct double", (base, model_rmse, ops.improvement_pct(base, model_rmse))
    )


def _main_model(spark: SparkSession, data_dir: str, prepared: ops.PreparedRatings) -> ALSModel:
    model = rec.als_fit(_split(prepared, "train"), MAIN_RANK, MAIN_ITERATIONS, MAIN_REG, SEED)
    return rec.save_model(model, job_dir(spark, "main_model", data_dir))


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the main model, save it, and score the training rows."""
    prepared = _prepare(spark, data_dir)
    model = _main_model(spark, data_dir, prepared)
    return rec.als_predict(model, _split(prepared, "train")).select(
        "review_id", "user", "item", "rating", F.col("prediction").cast("double")
    )


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation rows with the main model."""
    prepared = _prepare(spark, data_dir)
    model = _main_model(spark, data_dir, prepared)
    return rec.als_predict(model, _split(prepared, "validation")).select(
        "review_id", "user", "item", "rating", F.col("prediction").cast("double")
    )


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload, and score validation rows with both models."""
    prepared = _prepare(spark, data_dir)
    model = rec.als_fit(_split(prepared, "train"), MAIN_RANK, MAIN_ITERATIONS, MAIN_REG, SEED)
    reloaded = rec.save_model(model, job_dir(spark, "saved_model", data_dir))
    validation = _split(prepared, "validation").select("review_id", "user", "item")
    a = rec.als_predict(model, validation).select("review_id", F.col("prediction").cast("double").alias("prediction"))
    b = rec.als_predict(reloaded, validation).select(
        "review_id", F.col("prediction").cast("double").alias("reloaded_prediction")
    )
    return a.join(b, "review_id")


def als_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with the main settings, score the test set, compare with the mean baseline."""
    prepared = _prepare(spark, data_dir)
    train, validation, test = (_split(prepared, s) for s in ("train", "validation", "test"))
    model = _main_model(spark, data_dir, prepared)
    test_rmse = ops.rmse(rec.als_predict(model, test))
    base = ops.baseline_rmse_of(train, validation, test)
    sizes = {r["split"]: r["n"] for r in prepared.rows.groupBy("split").agg(F.count("*").alias("n")).collect()}
    return _one_row(
        spark,
        "n_train bigint, n_validation bigint, n_test bigint, test_rmse double, baseline_rmse double, pct double",
        (
            sizes.get("train", 0), sizes.get("validation", 0), sizes.get("test", 0),
            test_rmse, base, ops.improvement_pct(base, test_rmse),
        ),
    )


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE over the grid; the best fit is also scored on test."""
    prepared = _prepare(spark, data_dir)
    train, validation, test = (_split(prepared, s) for s in ("train", "validation", "test"))
    grid = [(r, g, i) for r in GRID_RANKS for g in GRID_REGS for i in GRID_ITERATIONS]
    scores = rec.fit_grid(train, validation, grid, SEED)
    best = rec.best_index(scores)
    test_rmse = None if best is None else rec.fit_and_score(train, test, grid[best], SEED)
    rows = [
        (r, float(g), i, s, k == best, test_rmse if k == best else None)
        for k, ((r, g, i), s) in enumerate(zip(grid, scores))
    ]
    return spark.createDataFrame(
        rows, "rank int, lambda double, iterations int, rmse double, is_best boolean, test_rmse double"
    )


def als_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE curves over rank and over iterations, per regularisation."""
    prepared = _prepare(spark, data_dir)
    train, validation = _split(prepared, "train"), _split(prepared, "validation")
    axes = [("rank", v, (v, g, 20)) for g in SWEEP_REGS for v in SWEEP_RANKS]
    axes += [("iterations", v, (20, g, v)) for g in SWEEP_REGS for v in SWEEP_ITERATIONS]
    scores = rec.fit_grid(train, validation, [p for _, _, p in axes], SEED)
    rows = [(axis, v, float(p[1]), s) for (axis, v, p), s in zip(axes, scores)]
    return spark.createDataFrame(rows, "axis string, value int, lambda double, rmse double")


def recommend_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n best unrated restaurants for every training user."""
    prepared = _prepare(spark, data_dir)
    model = _main_model(spark, data_dir, prepared)
    rated = encode_columns(
        _ratings(spark, data_dir).select("user_id", "item_id"), prepared.users, {"user_id": "user"}
    )
    rated = encode_columns(rated, prepared.items, {"item_id": "item"}).distinct()
    top = rec.recommend_top_n(model, rated, n)
    top = top.join(prepared.users.select(F.col("id").alias("user"), F.col("label").alias("user_id")), "user")
    top = top.join(prepared.items.select(F.col("id").alias("item"), F.col("label").alias("item_id")), "item")
    return top.select("user_id", "position", "item_id", F.col("score").cast("double"))


def recommend_for_new_user(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Add the new user's ratings, prepare, fit, and list their n best unrated restaurants.

    Candidates are the items the user has not rated that the model can
    score; one user times the candidate items, never all pairs.
    """
    prepared = _prepare(spark, data_dir, personal=True)
    model = rec.als_fit(_split(prepared, "train"), MAIN_RANK, MAIN_ITERATIONS, MAIN_REG, SEED)
    model = rec.save_model(model, job_dir(spark, "new_user_model", data_dir))
    found = prepared.users.where(F.col("label") == ops.NEW_USER_ID).select("id").first()
    if found is None:
        return spark.createDataFrame([], "position int, item_id string, score double")
    candidates = ops.unrated_candidates(_appended(spark, data_dir)).select("item_id")
    pairs = encode_columns(
        candidates.withColumn("item_label", F.col("item_id")), prepared.items, {"item_label": "item"}
    ).withColumn("user", F.lit(found["id"]))
    scored = rec.als_predict(model, pairs).withColumnRenamed("prediction", "score")
    return top_positions(scored, n, ["item_id"]).select("position", "item_id", F.col("score").cast("double"))


def recommend_without_refit(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n best unrated restaurants for every user with later ratings, new users included, without another fit.

    The model is fitted to the training ratings and saved once.  All ratings
    known now, the new user's too, then give every user a factor of their own.
    """
    prepared = _prepare(spark, data_dir)
    model = rec.als_fit(_split(prepared, "train"), LATER_RANK, LATER_ITERATIONS, LATER_REG, SEED)
    items = rec.save_model(model, job_dir(spark, "standing_model", data_dir)).itemFactors
    later = cut_lineage(_appended(spark, data_dir))
    users = cut_lineage(dense_ids_by_kind(later, {"user": "user_id"}).select("label", "id"))

    def encoded(rows: DataFrame) -> DataFrame:
        return encode_columns(encode_columns(rows, users, {"user_id": "user"}), prepared.items, {"item_id": "item"})

    known = encoded(ops.center_ratings(later, ops.user_mean_rating(later)).select("user_id", "item_id", "rating"))
    factors = rec.Factors(cut_lineage(rec.user_factors(known, items, LATER_RANK, LATER_REG)), items)
    top = rec.recommend_top_n(factors, encoded(later.select("user_id", "item_id")).distinct(), n)
    top = decode_ids(decode_ids(top, users, "user", "user_id"), prepared.items, "item", "item_id")
    return top.select("user_id", "position", "item_id", F.col("score").cast("double"))


def top_positions(scored: DataFrame, n: int, tie_cols: list[str]) -> DataFrame:
    """The ``n`` highest ``score`` rows, ties by ``tie_cols``, numbered 1..n."""
    key = [F.col("score").desc(), *[F.col(c).asc() for c in tie_cols]]
    top = scored.orderBy(*key).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*key)).cast("int"))


def scan_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric ratings from CSV lines; the kept and skipped line counts are written."""
    lines = read_table(spark, data_dir, "rating_lines", "line_no", "line")
    return sinks.publish_scan(flag_ratings_csv(lines), job_dir(spark, "numeric_ratings", data_dir))


def als_numeric_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit numeric ratings (rank 10, 10 iterations, lambda 0.01), save, reload, report training error."""
    numbered = add_dense_ids(scan_ratings_csv(spark, data_dir), ["user", "item"])
    ratings = cut_lineage(numbered.select(F.col("user_id").alias("user"), F.col("item_id").alias("item"), "rating"))
    model = rec.als_fit(ratings, 10, 10, 0.01, SEED)
    reloaded = rec.save_model(model, job_dir(spark, "numeric_model", data_dir))
    scored = rec.als_predict(reloaded, ratings)
    return scored.agg(
        F.count("*").alias("n"), F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

RESTAURANTS_SQL = """
SELECT DISTINCT business_id FROM businesses WHERE list_contains(categories, 'Restaurants')
"""

RESTAURANT_RATINGS_SQL = f"""
SELECT review_id,
       CASE WHEN regexp_full_match(right(date, 1), '[0-9]') THEN CAST(right(date, 1) AS INTEGER) END AS bucket,
       user_id, business_id AS item_id, stars
FROM (SELECT DISTINCT review_id, user_id, business_id, stars, date FROM reviews
      WHERE stars IS NOT NULL AND date IS NOT NULL
        AND business_id IN ({RESTAURANTS_SQL})) r
"""

SEMI_JOIN_REVIEWS_SQL = f"""
SELECT DISTINCT review_id, user_id, business_id, stars, date FROM reviews
WHERE business_id IN ({RESTAURANTS_SQL})
"""

PROJECT_RATINGS_SQL = """
SELECT DISTINCT review_id, user_id, business_id AS item_id, stars AS rating FROM reviews WHERE stars IS NOT NULL
"""

DATE_BUCKET_SQL = """
SELECT DISTINCT review_id, date,
       CASE WHEN regexp_full_match(right(date, 1), '[0-9]') THEN CAST(right(date, 1) AS INTEGER) END AS bucket
FROM reviews WHERE date IS NOT NULL
"""

_SPLIT_CASE = (
    "CASE WHEN bucket BETWEEN 0 AND 6 THEN 'train' WHEN bucket IN (7, 8) THEN 'validation' "
    "WHEN bucket = 9 THEN 'test' END"
)

SPLIT_BY_BUCKET_SQL = f"""
SELECT review_id, bucket, {_SPLIT_CASE} AS split FROM ({RESTAURANT_RATINGS_SQL}) rr
"""

APPEND_PERSONAL_RATINGS_SQL = f"""
SELECT bucket, user_id, item_id, stars FROM ({RESTAURANT_RATINGS_SQL}) rr
UNION ALL
SELECT 0, '000000000000000000000', item_id, stars FROM my_ratings
"""

RATING_SUMMARY_SQL = f"""
WITH s AS (SELECT *, {_SPLIT_CASE} AS split FROM ({RESTAURANT_RATINGS_SQL}) rr)
SELECT 'all' AS scope, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT item_id) AS BIGINT) AS items, avg(stars) AS mean FROM s
UNION ALL
SELECT split, count(*), count(DISTINCT user_id), count(DISTINCT item_id), avg(stars)
FROM s WHERE split IS NOT NULL GROUP BY split
"""

FIRST_N_ROWS_SQL = f"""
WITH d AS (SELECT DISTINCT review_id, date FROM reviews)
SELECT review_id, bucket, user_id, item_id, stars FROM (
  SELECT rr.*, row_number() OVER (ORDER BY d.date, rr.review_id) AS pos
  FROM ({RESTAURANT_RATINGS_SQL}) rr JOIN d USING (review_id)) x
WHERE pos <= 1600000
"""

PROJECT_FRIENDS_SQL = """
SELECT DISTINCT user_id, friend_id FROM (SELECT user_id, unnest(friends) AS friend_id FROM reviewers) f
WHERE friend_id IS NOT NULL
"""

_IDS_CTE = f"""
rr AS ({RESTAURANT_RATINGS_SQL}),
users AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS id
          FROM (SELECT DISTINCT user_id AS label FROM rr) u),
items AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS id
          FROM (SELECT DISTINCT item_id AS label FROM rr) i)
"""

DENSE_IDS_SQL = f"""
WITH {_IDS_CTE}
SELECT 'user' AS kind, label, id FROM users UNION ALL SELECT 'item', label, id FROM items
"""

ENCODE_RATINGS_SQL = f"""
WITH {_IDS_CTE}
SELECT rr.review_id, rr.bucket, u.id AS "user", i.id AS item, rr.stars
FROM rr JOIN users u ON rr.user_id = u.label JOIN items i ON rr.item_id = i.label
"""

USER_MEAN_RATING_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS n, avg(stars) AS mean
FROM ({RESTAURANT_RATINGS_SQL}) rr GROUP BY user_id HAVING count(*) >= 3
"""

_PREPARE_CTE = f"""
{_IDS_CTE},
means AS (SELECT user_id, avg(stars) AS mean FROM rr GROUP BY user_id HAVING count(*) >= 3),
c AS (SELECT rr.review_id, rr.bucket, rr.user_id, rr.item_id, rr.stars - means.mean AS rating
      FROM rr JOIN means USING (user_id)),
s AS (SELECT *, {_SPLIT_CASE} AS split FROM c),
k AS (SELECT * FROM s WHERE split = 'train'
      UNION ALL
      SELECT * FROM s WHERE split IN ('validation', 'test')
        AND user_id IN (SELECT user_id FROM s WHERE split = 'train')
        AND item_id IN (SELECT item_id FROM s WHERE split = 'train')),
m AS (SELECT avg(rating) FILTER (WHERE split = 'train') AS m_train,
             avg(rating) FILTER (WHERE split = 'test') AS m_test FROM k),
p AS (SELECT k.review_id, k.split, k.user_id, k.item_id,
             CASE WHEN k.split = 'test' THEN k.rating - (m.m_test - m.m_train) ELSE k.rating END AS rating
      FROM k, m)
"""

CENTER_RATINGS_SQL = f"""
WITH {_PREPARE_CTE}
SELECT review_id, bucket, user_id, item_id, rating FROM c
"""

FILTER_COLD_START_SQL = f"""
WITH {_PREPARE_CTE}
SELECT review_id, split, user_id, item_id, rating FROM k
"""

SHIFT_TO_TRAIN_MEAN_SQL = f"""
WITH {_PREPARE_CTE}
SELECT review_id, user_id, item_id, rating FROM p WHERE split = 'test'
"""

PREPARE_RATINGS_SQL = f"""
WITH {_PREPARE_CTE}
SELECT p.review_id, p.split, u.id AS "user", i.id AS item, p.rating
FROM p JOIN users u ON p.user_id = u.label JOIN items i ON p.item_id = i.label
"""

USER_HISTORIES_SQL = f"""
WITH {_PREPARE_CTE}
SELECT c.user_id, means.mean, list_sort(list({{'item_id': c.item_id, 'rating': c.rating}})) AS items
FROM c JOIN means USING (user_id) GROUP BY c.user_id, means.mean
"""

EXPLODE_HISTORIES_SQL = f"""
WITH {_PREPARE_CTE}
SELECT user_id, item_id, rating FROM c
"""

UNRATED_CANDIDATES_SQL = f"""
WITH a AS ({APPEND_PERSONAL_RATINGS_SQL})
SELECT DISTINCT '000000000000000000000' AS user_id, item_id FROM a
WHERE item_id NOT IN (SELECT item_id FROM a WHERE user_id = '000000000000000000000')
"""

PREDICTION_ERROR_SQL = f"""
WITH {_PREPARE_CTE},
im AS (SELECT item_id, avg(rating) AS prediction FROM p WHERE split = 'train' GROUP BY item_id),
v AS (SELECT p.rating, im.prediction FROM p JOIN im USING (item_id) WHERE p.split = 'validation')
SELECT CAST(count(*) AS BIGINT) AS n, avg(power(rating - prediction, 2)) AS mse,
       sqrt(avg(power(rating - prediction, 2))) AS rmse FROM v
"""

BASELINE_IMPROVEMENT_SQL = f"""
WITH {_PREPARE_CTE},
im AS (SELECT item_id, avg(rating) AS prediction FROM p WHERE split = 'train' GROUP BY item_id),
g AS (SELECT avg(rating) AS mu FROM p WHERE split IN ('train', 'validation')),
b AS (SELECT sqrt(avg(power(p.rating - g.mu, 2))) AS baseline_rmse FROM p, g WHERE p.split = 'test'),
r AS (SELECT sqrt(avg(power(p.rating - im.prediction, 2))) AS rmse
      FROM p JOIN im USING (item_id) WHERE p.split = 'test')
SELECT b.baseline_rmse, r.rmse,
       CASE WHEN b.baseline_rmse = 0 THEN NULL ELSE 100 * (b.baseline_rmse - r.rmse) / b.baseline_rmse END AS pct
FROM b, r
"""

SCAN_RATINGS_CSV_SQL = """
WITH f AS (SELECT line_no, string_split(line, ',') AS parts FROM rating_lines)
SELECT line_no, CAST(trim(parts[1]) AS BIGINT) AS "user", CAST(trim(parts[2]) AS BIGINT) AS item,
       CAST(trim(parts[3]) AS DOUBLE) AS rating
FROM f
WHERE len(parts) = 3
  AND regexp_full_match(trim(parts[1]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[1]) AS BIGINT) IS NOT NULL
  AND regexp_full_match(trim(parts[2]), '[+-]?[0-9]+') AND TRY_CAST(trim(parts[2]) AS BIGINT) IS NOT NULL
  AND regexp_full_match(trim(parts[3]), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(trim(parts[3]) AS DOUBLE))
"""

FRIEND_RECOMMENDATIONS_SQL = f"""
WITH f AS ({PROJECT_FRIENDS_SQL}), c AS ({CENTER_RATINGS_SQL}), r AS ({RESTAURANT_RATINGS_SQL}),
s AS (SELECT f.user_id, c.item_id, avg(c.rating) AS score, count(DISTINCT f.friend_id) AS friends
      FROM f JOIN c ON c.user_id = f.friend_id
      WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.user_id = f.user_id AND r.item_id = c.item_id)
      GROUP BY f.user_id, c.item_id),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id) AS position FROM s)
SELECT user_id, CAST(position AS INTEGER) AS position, item_id, score, friends FROM p WHERE position <= 10
"""

SIMILAR_RESTAURANTS_SQL = f"""
WITH c AS (SELECT user_id, item_id, avg(rating) AS v FROM ({CENTER_RATINGS_SQL}) r GROUP BY ALL),
n AS (SELECT item_id, sqrt(sum(v * v)) AS norm FROM c GROUP BY item_id HAVING round(norm, 9) > 0),
s AS (SELECT a.item_id, b.item_id AS similar_id, sum(a.v * b.v) / any_value(n.norm * m.norm) AS value
      FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id <> b.item_id
      JOIN n ON n.item_id = a.item_id JOIN n m ON m.item_id = b.item_id GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY round(value, 9) DESC, similar_id) AS INTEGER) AS position,
       similar_id, value
FROM s WHERE round(value, 9) > 0 QUALIFY position <= 10
"""
