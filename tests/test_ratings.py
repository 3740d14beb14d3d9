import os
import re

import pytest

from tests.oracle import assert_same, duck
from webmill.operators import ratings as ops
from webmill.plans import ratings as jobs

SQL_CASES = [
    ("filter_category", jobs.RESTAURANTS_SQL),
    ("semi_join_reviews", jobs.SEMI_JOIN_REVIEWS_SQL),
    ("project_ratings", jobs.PROJECT_RATINGS_SQL),
    ("date_bucket", jobs.DATE_BUCKET_SQL),
    ("restaurant_ratings", jobs.RESTAURANT_RATINGS_SQL),
    ("split_by_bucket", jobs.SPLIT_BY_BUCKET_SQL),
    ("append_personal_ratings", jobs.APPEND_PERSONAL_RATINGS_SQL),
    ("rating_summary", jobs.RATING_SUMMARY_SQL),
    ("first_n_rows", jobs.FIRST_N_ROWS_SQL),
    ("project_friends", jobs.PROJECT_FRIENDS_SQL),
    ("dense_ids", jobs.DENSE_IDS_SQL),
    ("encode_ratings", jobs.ENCODE_RATINGS_SQL),
    ("user_mean_rating", jobs.USER_MEAN_RATING_SQL),
    ("center_ratings", jobs.CENTER_RATINGS_SQL),
    ("filter_cold_start", jobs.FILTER_COLD_START_SQL),
    ("shift_to_train_mean", jobs.SHIFT_TO_TRAIN_MEAN_SQL),
    ("prepare_ratings", jobs.PREPARE_RATINGS_SQL),
    ("user_histories", jobs.USER_HISTORIES_SQL),
    ("explode_histories", jobs.EXPLODE_HISTORIES_SQL),
    ("friend_recommendations", jobs.FRIEND_RECOMMENDATIONS_SQL),
    ("similar_restaurants", jobs.SIMILAR_RESTAURANTS_SQL),
    ("unrated_candidates", jobs.UNRATED_CANDIDATES_SQL),
    ("prediction_error", jobs.PREDICTION_ERROR_SQL),
    ("baseline_improvement", jobs.BASELINE_IMPROVEMENT_SQL),
    ("scan_ratings_csv", jobs.SCAN_RATINGS_CSV_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, sql", SQL_CASES)
def test_matches_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_buckets_and_splits(spark):
    rows = spark.createDataFrame(
        [("r1", "2030-01-06"), ("r2", "2030-01-17"), ("r3", "2030-01-28 10:11:19"), ("r4", "2030-01-2x")],
        "review_id string, date string",
    )
    got = {r.review_id: r.bucket for r in ops.date_bucket(rows).collect()}
    assert got == {"r1": 6, "r2": 7, "r3": 9, "r4": None}


def test_means_count_every_rating(spark):
    # Made-up ratings: u2 has exactly two ratings, u3 exactly three, one a repeat of a restaurant.
    ratings = spark.createDataFrame(
        [("u2", "a", 4), ("u2", "b", 2), ("u3", "a", 5), ("u3", "a", 3), ("u3", "c", 1)],
        "user_id string, item_id string, stars int",
    )
    got = {r.user_id: (r.n, r.mean) for r in ops.user_mean_rating(ratings).collect()}
    assert got == {"u3": (3, 3.0)}


def test_pair_rated_twice_scores_twice(spark):
    train = spark.createDataFrame([(0, 0, 1.0), (1, 0, 3.0)], "user int, item int, rating double")
    pairs = spark.createDataFrame([("a", 0, 0, 2.0), ("b", 0, 0, 4.0)], "review_id string, user int, item int, rating double")
    scored = ops.item_mean_predictions(train, pairs)
    got = ops.prediction_error(scored).first()
    assert got.n == 2 and got.mse == pytest.approx(2.0)


def test_attribute_text_must_be_one_json_object(spark):
    from webmill.sources.records import parse_attributes

    texts = ['{"a": 1}', '{"a": 1} junk', "{'a': 1}", '{"a": 1}, {"b": 2}', "[1]", "", None, "{}"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.m for r in rows.select("i", parse_attributes(rows["t"]).alias("m")).collect()}
    assert [i for i in got if got[i] is not None] == [0, 7]


def test_friend_with_many_users_is_dealt_over_tasks(spark, monkeypatch):
    """40 users follow one friend with 30 ratings: 1,200 rows, made in tasks of about 50."""
    monkeypatch.setattr(ops, "SHARED_PER_TASK", 50)
    friends = spark.createDataFrame([(f"u{i}", "f") for i in range(40)] + [("u0", "g")], "user_id string, friend_id string")
    rated = spark.createDataFrame([("f", f"i{i:02}", float(i)) for i in range(30)] + [("g", "i29", 1.0)], "user_id string, item_id string, rating double")
    found = ops.friend_recommendations(friends, rated, rated, n=2)
    assert re.search(r"hashpartitioning\(friend_id#\d+, slice#\d+L?, 25\)", found._jdf.queryExecution().executedPlan().toString())
    want = {(f"u{i}", p, f"i{30 - p}", 30.0 - p, 1) for i in range(1, 40) for p in (1, 2)}
    want |= {("u0", 1, "i28", 28.0, 1), ("u0", 2, "i27", 27.0, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_similar_items_of_a_user_with_many_ratings(spark):
    """Made-up ratings; slices of two items find the same pairs as one slice."""
    rows = [("heavy", f"i{i:02}", float(i % 5 - 2)) for i in range(40)] + [(f"u{i % 7}", f"i{i:02}", float(i % 3 - 1)) for i in range(40)]
    rated = spark.createDataFrame(rows + rows[:5], "user_id string, item_id string, rating double")
    whole = sorted(map(tuple, ops.similar_items(rated, k=50).collect()))
    sliced = sorted(map(tuple, ops.similar_items(rated, k=50, slice_items=2).collect()))
    assert [r[:3] for r in whole] == [r[:3] for r in sliced] and len(whole) > 300
    assert [r[3] for r in whole] == pytest.approx([r[3] for r in sliced])
