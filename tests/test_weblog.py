import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from webmill.operators import weblog as ops
from webmill.plans import weblog as jobs
from webmill.sources import weblog as src


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


LINES = [
    # Made-up log lines for the test, one per parsing rule.
    ("f1", 1, '10.0.0.1 - - [01/Jan/2024:00:00:07] "GET /a?x=1 HTTP/1.1" 200 5 "-" "ua"'),
    ("f1", 2, '10.0.0.2 - - [01/Jan/2024:00:00:08] "POST /b HTTP/1.1" 404 5 "-" "ua"'),
    ("f1", 3, '10.0.0.3 - - [01/Jan/2024:00:00:09] "GET /c" 200 5 "-" "ua"'),
    ("f1", 4, 'x10.0.0.4 - - [01/Jan/2024:00:00:10] "GET /a HTTP/1.1" 200 5 "-" "ua"'),
    ("f1", 5, '10.0.0.5 - - [01/Jan/2024:00:00:11] "HEAD /a HTTP/1.1" 200 5 "-" "ua"'),
    ("f1", 6, '10.0.0.6 - - [01/Jan/2024:00:00:12 +0000] "GET /a HTTP/1.1" 200 5 "-" "ua"'),
    ("f1", 7, ""),
    ("f1", 8, ' 10.0.0.1 - - [01/Jan/2024:00:00:07] "GET /a HTTP/1.1" 200 5 "-" "ua"'),
    ("f1", 9, '10.0.0.1 - - [31/Feb/2024:00:00:07] "GET /bad-day HTTP/1.1" 200 5 "-" "ua"'),
    ("f1", 1, '10.0.0.1 - - [01/Jan/2024:00:00:07] "GET /a?x=1 HTTP/1.1" 200 5 "-" "ua"'),
    ("f2", 1, '10.0.0.1 - - [02/Jan/2024:00:00:07] "get /a HTTP/1.1" 200 5 "-" "ua"'),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_parse_rules(lines):
    got = {(r.file_name, r.line_no): (r.ip, str(r.day), r.url) for r in src.scan_access_log(lines).collect()}
    assert got == {
        ("f1", 1): ("10.0.0.1", "2024-01-01", "/a?x=1"),
        ("f1", 2): ("10.0.0.2", "2024-01-01", "/b"),
        ("f1", 3): ("10.0.0.3", "2024-01-01", '/c"'),
        ("f1", 9): ("10.0.0.1", "None", "/bad-day"),
    }


def test_zone_option(lines):
    got = {r.line_no for r in src.scan_access_log(lines, allow_zone=True).collect()}
    assert got == {1, 2, 3, 6, 9}


def test_rejected_and_counted_partition_the_lines(lines):
    counted = src.scan_access_log(lines).select("file_name", "line_no")
    rejected = src.rejected_log_lines(lines).select("file_name", "line_no")
    both = counted.unionByName(rejected)
    assert both.count() == both.distinct().count() == lines.select("file_name", "line_no").distinct().count()


def test_counts_ignore_repeats_and_null_days(lines):
    log = src.scan_access_log(lines)
    assert {(str(r.day), r.views) for r in ops.daily_page_views(log).collect()} == {("2024-01-01", 3)}
    assert sum(r.n for r in ops.url_frequency(log).collect()) == 4


def test_top_k_ties_by_key(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 5), ("d", 1)], "url string, n bigint")
    got = [tuple(r) for r in ops.top_k_counts(counts, "url", 3).collect()]
    assert got == [(1, "c", 5), (2, "a", 2), (3, "b", 2)]


@pytest.mark.parametrize(
    "name, sql",
    [
        ("daily_page_views", jobs.DAILY_PAGE_VIEWS_SQL),
        ("daily_unique_users", jobs.DAILY_UNIQUE_USERS_SQL),
        ("url_frequency", jobs.URL_FREQUENCY_SQL),
        ("user_frequency", jobs.USER_FREQUENCY_SQL),
        ("top_urls", jobs.TOP_URLS_SQL),
        ("top_clients", jobs.TOP_CLIENTS_SQL),
        ("traffic_report", jobs.TRAFFIC_REPORT_SQL),
        ("scan_access_log", jobs.COUNTED_LINES_SQL),
        ("rejected_log_lines", jobs.REJECTED_LOG_LINES_SQL),
        ("scan_text_lines", jobs.SCAN_TEXT_LINES_SQL),
        ("client_visits", jobs.CLIENT_VISITS_SQL),
        ("streaming_daily_traffic_watermarked", jobs.DELIVERY_TRAFFIC_SQL),
        ("top_urls_per_day", jobs.TOP_URLS_PER_DAY_SQL),
    ],
)
def test_matches_sql(spark, sf, con, name, sql):
    assert_same(getattr(jobs, name)(spark, sf), con, sql)


def test_approx_users_within_five_percent(spark, sf):
    exact = {r.day: r.users for r in jobs.daily_unique_users(spark, sf).collect()}
    approx = {r.day: r.users_estimate for r in jobs.approx_daily_unique_users(spark, sf).collect()}
    assert exact.keys() == approx.keys()
    for day, users in exact.items():
        assert abs(approx[day] - users) <= 0.05 * users


def test_key_count_folders_read_back(spark, sf):
    got = jobs.sink_key_counts(spark, sf)
    views = {r.text.split("\t")[0]: int(r.text.split("\t")[1]) for r in got.where("folder = 'daily_views'").collect()}
    expect = {str(r.day): r.views for r in jobs.daily_page_views(spark, sf).collect()}
    assert views == expect
    pos = [r.position for r in got.where("folder = 'url_frequency'").orderBy("position").collect()]
    assert pos == list(range(1, len(pos) + 1))


def test_ingest_is_idempotent(spark, sf):
    first = jobs.ingest_access_log(spark, sf).count()
    again = jobs.ingest_access_log(spark, sf)
    assert again.count() == first == jobs.scan_access_log(spark, sf).count()
    assert again.where(F.col("day").isNull()).count() >= 0


def test_top_k_per_group_matches_one_window(spark):
    rows = [(g, f"k{i:03d}", (i * 37 + g) % 11) for g in range(3) for i in range(200)]
    counts = spark.createDataFrame(rows, "g int, key string, n bigint")
    got = sorted(tuple(r) for r in ops.top_k_per_group(counts, "g", "key", 4, buckets=8).collect())
    want = []
    for g in range(3):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:4]
        want += [(g, i + 1, r[1], r[2]) for i, r in enumerate(ranked)]
    assert got == sorted(want)


def test_rejection_reasons(spark, lines, sf):
    got = {r.reason: r.n for r in src.rejected_line_reasons(src.rejected_log_lines(lines)).collect()}
    assert got == {"empty": 1, "leading_space": 1, "host_name": 1, "zone_offset": 1, "other_method": 2}
    reasons = jobs.rejected_line_reasons(spark, sf).collect()
    assert sum(r.n for r in reasons) == jobs.rejected_log_lines(spark, sf).count()


def test_visits_of_a_busy_client(spark):
    """Made-up requests around midnight, around a full hour and exactly half an hour apart."""
    times = ["02 23:50:00", "03 00:19:59", "03 00:49:59", "03 01:20:00", "03 01:20:00", "03 03:00:00"]
    rows = [("9.9.9.9", f"2031-03-{t}", f"f{i % 2}", i, f"/{i}") for i, t in enumerate(times)]
    requests = spark.createDataFrame(rows, "ip string, at string, file_name string, line_no bigint, url string")
    found = ops.client_visits(requests.withColumn("at", F.col("at").cast("timestamp_ntz"))).orderBy("started").collect()
    assert [(str(r.started)[8:], str(r.ended)[8:], r.requests, r.entry_url, r.exit_url) for r in found] == [
        ("02 23:50:00", "03 00:49:59", 3, "/0", "/2"),
        ("03 01:20:00", "03 01:20:00", 2, "/4", "/3"),
        ("03 03:00:00", "03 03:00:00", 1, "/5", "/5"),
    ]


def test_visitors_of_day_ranges(spark, data_root):
    """Every range within 5 % of the exact count, from one saved sketch per day."""
    folder = os.path.join(data_root, "sf0.01")
    clients = {}
    for r in jobs.scan_access_log(spark, folder).where("day IS NOT NULL").select("day", "ip").distinct().collect():
        clients.setdefault(r.day, set()).add(r.ip)
    found = {(r.first_day, r.last_day): r.users_estimate for r in jobs.visitors_by_day_range(spark, folder).collect()}
    want = {(a, b): len(set().union(*(v for d, v in clients.items() if a <= d <= b))) for a in clients for b in clients if a <= b}
    assert found.keys() == want.keys()
    assert all(abs(found[r] / n - 1) < 0.05 for r, n in want.items())


def test_report_update_reads_only_new_and_changed_files(spark):
    """Made-up log files; one stays, one changes, one goes and one comes."""
    folder, state = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")

    def write(name, ips):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.writelines(f'{ip} - - [01/Mar/2031:00:00:01] "GET /{name} HTTP/1.1" 200 1 "-" "ua"\n' for ip in ips)

    def run():
        found = sorted(map(tuple, jobs.log_report_update(spark, folder, state).collect()))
        assert found == sorted(map(tuple, jobs.log_files_report(spark, folder).collect()))
        files = spark.read.parquet(f"{state}/files")
        last = files.agg(F.max("run")).first()[0]
        read = files.where((F.col("run") == last) & (F.col("counted_in") == last))
        return {os.path.basename(r.path) for r in read.collect()}

    write("stays +%.log", ["1.1.1.1", "2.2.2.2"])
    write("changes.log", ["1.1.1.1"])
    write("goes.log", ["3.3.3.3"])
    assert run() == {"stays +%.log", "changes.log", "goes.log"}
    write("changes.log", ["1.1.1.1", "4.4.4.4"])
    write("comes.log", ["1.1.1.1"])
    os.remove(os.path.join(folder, "goes.log"))
    assert run() == {"changes.log", "comes.log"}
    assert run() == set()
