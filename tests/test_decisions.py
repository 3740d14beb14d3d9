import pytest

from webmill.operators import ratings as ops
from webmill.operators.ids import dense_ids, encode_columns, sorted_index
from webmill.sources.text import scan_key_counts


def test_unknown_ids_are_dropped_not_zero(spark):
    dictionary = spark.createDataFrame([("a", 0), ("b", 1)], "label string, id int")
    rows = spark.createDataFrame([("r1", "a"), ("r2", "zz"), ("r3", None)], "review_id string, user_id string")
    got = [(r.review_id, r.user) for r in encode_columns(rows, dictionary, {"user_id": "user"}).collect()]
    assert got == [("r1", 0)]


def test_dense_ids_are_sorted_and_gapless(spark):
    labels = [f"u{i:03d}" for i in range(50)] * 2 + ["Z", "a", "é"]
    df = spark.createDataFrame([(x,) for x in labels], "user_id string").repartition(7)
    got = {r.label: r.id for r in dense_ids(df, "user_id").collect()}
    assert sorted(got.values()) == list(range(len(set(labels))))
    assert [k for k, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(set(labels))


def test_sorted_index_is_a_total_numbering(spark):
    df = spark.range(0, 1000, 1, 13).selectExpr("id * 7 % 1000 as k")
    got = sorted((r.k, r.idx) for r in sorted_index(df, ["k"]).collect())
    assert got == [(k, k) for k in range(1000)]


def test_key_count_lines(spark):
    # Made-up count file lines: good ones, a header, a log line and blanks.
    lines = spark.createDataFrame(
        [("/a\t3",), ("  /b   12  ",), ("key n",), ("/c\t-",), ("",), ("/d\t1\textra",)], "line string"
    )
    got = sorted(tuple(r) for r in scan_key_counts(lines).collect())
    assert got == [("/a", 3), ("/b", 12)]


def test_first_n_rows_exact_cut(spark):
    rows = spark.createDataFrame(
        [(f"r{i:02d}", f"2030-01-{(i % 28) + 1:02d}") for i in range(40)], "review_id string, date string"
    ).repartition(5)
    got = [r.review_id for r in ops.first_n_rows(rows, 7, ["date", "review_id"]).collect()]
    want = sorted(((f"2030-01-{(i % 28) + 1:02d}", f"r{i:02d}") for i in range(40)))[:7]
    assert sorted(got) == sorted(r for _, r in want)


def test_shift_keeps_other_rows(spark):
    rows = spark.createDataFrame(
        [("t1", "train", 1.0), ("t2", "train", 3.0), ("s1", "test", 5.0), ("s2", "test", 7.0), ("v", "validation", 9.0)],
        "review_id string, split string, rating double",
    )
    got = {r.review_id: r.rating for r in ops.shift_to_train_mean(rows).collect()}
    assert got == pytest.approx({"t1": 1.0, "t2": 3.0, "s1": 1.0, "s2": 3.0, "v": 9.0})
