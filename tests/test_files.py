import os
import tempfile

from pyspark.sql import functions as F

from webmill.sources import files
from webmill.sources.records import REVIEW_SCHEMA
from webmill.sources.weblog import scan_access_log


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_log_files_with_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up log lines for the test.
    _write(folder, "a.log", '1.2.3.4 - - [01/Jan/2024:00:00:01] "GET /x HTTP/1.1" 200 1 "-" "ua"\r\nbad line\n')
    _write(folder, "b.log", '5.6.7.8 - - [02/Jan/2024:00:00:01] "POST /y HTTP/1.1" 200 1 "-" "ua"\n')
    lines = files.read_log_files(spark, folder)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in lines.collect())
    assert [g[:2] for g in got] == [("a.log", 1), ("a.log", 2), ("b.log", 1)]
    assert got[1][2] == "bad line"
    parsed = {(os.path.basename(r.file_name), r.url) for r in scan_access_log(lines).collect()}
    assert parsed == {("a.log", "/x"), ("b.log", "/y")}
    assert files.read_text_files(spark, folder).count() == 3


def test_line_numbers_of_a_file_read_in_blocks(spark):
    """A file cut into many blocks gets the numbers of a plain read; no task holds it whole."""
    folder = tempfile.mkdtemp(prefix="run-")
    texts = {"big.log": [f"line {i} " + "x" * (i % 97) for i in range(3000)], "small.log": ["", "one", "", "two"]}
    for name, lines in texts.items():
        _write(folder, name, "\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        found = files.read_log_files(spark, folder)
        parts = found.where("file_name = 'big.log'").select(F.spark_partition_id()).distinct()
        assert parts.count() > 10
        got = sorted(map(tuple, found.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))


def test_json_records_and_quarantine(spark):
    """Made-up records for the test; only lines that are one JSON object are records."""
    good = '{"review_id": "r1", "user_id": "u", "business_id": "b", "stars": 4, "date": "2030-01-01"}'
    bad = ["junk", "[1]", '"text"', good + " x", '[{"stars": 1}]', "{", "12"]
    path = _write(tempfile.mkdtemp(prefix="run-"), "r.json", "\n".join([good, "", "  ", *bad, "{}"]) + "\n")
    records, rejected = files.read_json_records(spark, path, REVIEW_SCHEMA)
    assert sorted((r.review_id or "", r.stars or 0, r.text) for r in records.collect()) == [("", 0, None), ("r1", 4, None)]
    assert sorted(r.value for r in rejected.collect()) == sorted(bad)


def test_rating_lines_and_quarantine(spark):
    """Made-up rating lines for the test."""
    folder = tempfile.mkdtemp(prefix="run-")
    bad = ["junk", "10,u,i,3", "1,u,i,3.5", "1,u,i", "1,u,i,3,4", "x,u,i,1", ",,,"]
    path = _write(folder, "all.csv", "\n".join([" 3,u,\"i\",5 ", "3,u,\"i\",5", "", *bad]))
    kept, rejected = files.read_rating_lines(spark, path)
    assert [tuple(r) for r in kept.collect()] == [(3, "u", '"i"', 5)] * 2
    assert sorted(r.value for r in rejected.collect()) == sorted(bad)
    kept, rejected = files.read_rating_lines(spark, _write(folder, "mine.csv", "itemA,5\nitemB,3\n1,2,3,4\n"), personal=True)
    assert sorted((r.bucket, r.user_id, r.item_id, r.stars) for r in kept.collect()) == [(0, "0" * 21, "itemA", 5), (0, "0" * 21, "itemB", 3)]
    assert [r.value for r in rejected.collect()] == ["1,2,3,4"]
