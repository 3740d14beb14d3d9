import os
import tempfile

from pyspark.sql import functions as F

from webmill.plans import weblog as jobs
from webmill.streaming import deliveries
from webmill.streaming import weblog as stream


def _write_batches(spark, sf, folder):
    """Split the log table into four files, the last one repeating some earlier lines."""
    lines = spark.read.parquet(os.path.join(sf, "weblog_lines.parquet"))
    parts = lines.randomSplit([1.0, 1.0, 1.0], seed=11)
    for k, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{k}")
    redelivered = parts[0].sample(fraction=0.3, seed=5)
    redelivered.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part3")


def _run_daily(spark, source, out, files):
    lines = stream.read_line_stream(spark, source, max_files_per_trigger=files)
    for q in (stream.start_daily_traffic(lines, out), stream.start_quarantine(lines, out)):
        q.awaitTermination()
    return {r.day: (r.views, r.users) for r in stream.daily_traffic_result(spark, out).collect()}


def test_stream_equals_batch_with_redelivery_and_restart(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    scratch = tempfile.mkdtemp(prefix="run-")
    source = f"{scratch}/source"
    _write_batches(spark, sf, source)
    out = f"{scratch}/daily"
    views = {r.day: r.views for r in jobs.daily_page_views(spark, sf).collect()}
    users = {r.day: r.users for r in jobs.daily_unique_users(spark, sf).collect()}
    want = {d: (views[d], users[d]) for d in views}

    # First run reads only the first two files; the restart reads the rest.
    files = sorted(f"{source}/part{k}" for k in range(4))
    staged = f"{scratch}/staged"
    for f in files[:2]:
        spark.read.parquet(f).write.mode("append").parquet(staged)
    _run_daily(spark, staged, out, 1)
    for f in files[2:]:
        spark.read.parquet(f).write.mode("append").parquet(staged)
    got = _run_daily(spark, staged, out, 1)
    assert got == want
    assert _run_daily(spark, staged, out, 1) == want

    rejected = spark.read.parquet(f"{out}/quarantine").select("file_name", "line_no").distinct().count()
    assert rejected == jobs.rejected_log_lines(spark, sf).count()


def test_url_stream_equals_batch(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    scratch = tempfile.mkdtemp(prefix="run-")
    _write_batches(spark, sf, f"{scratch}/source")
    lines = stream.read_line_stream(spark, f"{scratch}/source/*", max_files_per_trigger=1)
    stream.start_url_counts(lines, f"{scratch}/urls").awaitTermination()
    got = {r.url: r.n for r in stream.url_counts_result(spark, f"{scratch}/urls").collect()}
    want = {r.url: r.n for r in jobs.url_frequency(spark, sf).collect()}
    assert got == want
    assert sum(got.values()) == jobs.scan_access_log(spark, sf).where(F.lit(True)).count()


def test_watermark_mode_drops_only_too_late_lines(spark):
    scratch = tempfile.mkdtemp(prefix="run-")
    # Made-up log lines for the test: two days of traffic, then one line 30 days older.
    day1 = '10.0.0.%d - - [10/Feb/2024:00:00:01] "GET /a HTTP/1.1" 200 1 "-" "ua"'
    day2 = '10.0.0.%d - - [11/Feb/2024:00:00:01] "GET /b HTTP/1.1" 200 1 "-" "ua"'
    old = '10.9.9.9 - - [10/Jan/2024:00:00:01] "GET /old HTTP/1.1" 200 1 "-" "ua"'
    first = [("f1", i, day1 % i) for i in range(1, 4)] + [("f2", i, day2 % i) for i in range(1, 3)]
    schema = "file_name string, line_no bigint, line string"
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{scratch}/src/part0")
    results = {}
    for mode, late in (("exact", None), ("bounded", 2)):
        out = f"{scratch}/{mode}"
        lines = stream.read_line_stream(spark, f"{scratch}/src/*", max_files_per_trigger=1)
        stream.start_daily_traffic(lines, out, late_days=late).awaitTermination()
        results[mode] = out
    spark.createDataFrame([("f0", 1, old)], schema).coalesce(1).write.parquet(f"{scratch}/src/part1")
    got = {}
    for mode, late in (("exact", None), ("bounded", 2)):
        lines = stream.read_line_stream(spark, f"{scratch}/src/*", max_files_per_trigger=1)
        stream.start_daily_traffic(lines, results[mode], late_days=late).awaitTermination()
        got[mode] = {str(r.day): (r.views, r.users) for r in stream.daily_traffic_result(spark, results[mode]).collect()}
    assert got["bounded"] == {"2024-02-10": (3, 3), "2024-02-11": (2, 2)}
    assert got["exact"] == {**got["bounded"], "2024-01-10": (1, 1)}


def _log_line(ip, day):
    return f'{ip} - - [{day:02d}/Mar/2031:10:00:00] "GET /x HTTP/1.1" 200 1 "-" "ua"'


def test_late_lines_are_counted_and_closed_days_forget_their_clients(spark):
    """Made-up deliveries, one micro-batch each, with a restart after every one."""
    sent = [
        ("a.log", [("1.1.1.1", 3), ("1.1.1.1", 3), ("2.2.2.2", 2), ("9.9.9.9", 1)]),  # day 1 is late in its own delivery
        ("a.log.2", [("3.3.3.3", 2), ("2.2.2.2", 2), ("1.1.1.1", 4)]),  # day 2 is late from here on
        ("b.log.2", [("3.3.3.3", 3), ("4.4.4.4", 4)]),
        ("a.log.10", [("5.5.5.5", 3), ("5.5.5.5", 2), ("1.1.1.1", 3), ("6.6.6.6", 5), ("6.6.6.6", 4)]),
    ]
    rows = [[(name, i, _log_line(*line)) for i, line in enumerate(lines, 1)] for name, lines in sent]
    rows[0] += [rows[0][0], ("a.log", 9, "not a log line")]
    batches = [rows[0], rows[1] + rows[2], rows[3]]
    days = [{1: (0, 0, 1), 2: (1, 1, 0), 3: (2, 1, 0)}]
    days.append({1: (0, 0, 1), 2: (1, 1, 2), 3: (3, 2, 0), 4: (2, 2, 0)})
    days.append({1: (0, 0, 1), 2: (1, 1, 3), 3: (3, 2, 2), 4: (3, 3, 0), 5: (1, 1, 0)})
    scratch = tempfile.mkdtemp(prefix="run-")

    def run():
        lines = stream.read_line_stream(spark, f"{scratch}/in")
        deliveries.start_delivery_traffic(lines, f"{scratch}/out").awaitTermination()
        return {r.day.day: (r.views, r.users, r.late) for r in deliveries.delivery_traffic(spark, f"{scratch}/out").collect()}

    assert deliveries.delivery_traffic(spark, f"{scratch}/out").collect() == []
    for number, batch in enumerate(batches):
        spark.createDataFrame(batch, stream.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        assert run() == run() == days[number]
        clients = spark.read.parquet(f"{scratch}/out/clients/{number % 2}")
        assert {r.day.day for r in clients.collect()} == {max(days[number]) - 1, max(days[number])}
    late = spark.read.parquet(f"{scratch}/out/late_lines")
    assert sum(r.lines for r in late.collect()) == 6
    # All deliveries in one micro-batch give the same; so does repeating a micro-batch after a failure.
    every = spark.createDataFrame(sum(batches, []), stream.LINE_SCHEMA)
    deliveries.add_deliveries(every, 0, f"{scratch}/once")
    deliveries.add_deliveries(every, 0, f"{scratch}/once")
    once = deliveries.delivery_traffic(spark, f"{scratch}/once").collect()
    assert {r.day.day: (r.views, r.users, r.late) for r in once} == days[-1]
