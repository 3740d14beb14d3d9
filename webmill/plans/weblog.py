"""Log jobs over the ``weblog_lines`` table of a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs
that must leave files behind write them under the session's work folder
(see :mod:`webmill.session`), replacing earlier output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmill.operators import weblog as ops
from webmill.operators.ids import sorted_index
from webmill.session import cut_lineage, job_dir, spread
from webmill.sources import sinks
from webmill.sources import weblog as src
from webmill.sources.files import read_log_files, read_text_files
from webmill.sources.tables import read_table, table_path
from webmill.streaming import deliveries
from webmill.streaming import weblog as stream


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    # Parsing is CPU-bound: a small log file still gets one partition per core.
    return spread(read_table(spark, data_dir, "weblog_lines", "file_name", "line_no", "line"))


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.scan_access_log(_lines(spark, data_dir))


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct log line with its file and line number, text unchanged."""
    return src.scan_text_lines(_lines(spark, data_dir))


def scan_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted GET/POST lines parsed to client IP, day and URL."""
    return _counted(spark, data_dir)


def scan_access_log_zoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`scan_access_log`, also accepting a zone offset after the time."""
    return src.scan_access_log(_lines(spark, data_dir), allow_zone=True)


def rejected_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine: distinct lines the pattern rejects, written as a table."""
    out = out_dir or job_dir(spark, "quarantine", data_dir)
    return sinks.publish(src.rejected_log_lines(_lines(spark, data_dir)), out)


def rejected_line_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines counted by the first rule they break (empty, host name, zone offset, ...)."""
    return src.rejected_line_reasons(src.rejected_log_lines(_lines(spark, data_dir)))


def daily_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day over all counted lines."""
    return ops.daily_page_views(_counted(spark, data_dir))


def daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct client IPs per day; repeated lines need no de-duplication here."""
    return ops.daily_unique_users(src.counted_lines(_lines(spark, data_dir)))


def approx_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client IPs per day, by HyperLogLog++ sketches."""
    return ops.approx_daily_unique_users(src.counted_lines(_lines(spark, data_dir)))


def visitors_by_day_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clients of every range of days of the log.

    One sketch per day is written, in a folder of its own; every range is
    answered from the sketches, without reading the log again.
    """
    sketches = ops.daily_sketches(src.counted_lines(_lines(spark, data_dir)))
    saved = sinks.publish(sketches, job_dir(spark, "daily_clients", data_dir), partition_by=["day"])
    days = saved.agg(F.sort_array(F.collect_list("day")).alias("days"))  # one short array
    ranges = days.select("days", F.explode("days").alias("first_day"))
    ranges = ranges.select("first_day", F.explode(F.filter("days", lambda day: day >= F.col("first_day"))).alias("last_day"))
    return ops.visitors_in_ranges(saved, ranges)


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's requests split into visits, with length, entry page and exit page."""
    return ops.client_visits(src.request_times(_lines(spark, data_dir)))


def url_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per raw URL."""
    return ops.url_frequency(_counted(spark, data_dir))


def user_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client IP."""
    return ops.user_frequency(_counted(spark, data_dir))


def top_urls(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most requested URLs."""
    return ops.top_k_counts(ops.url_frequency(_counted(spark, data_dir)), "url", k)


def top_clients(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k clients with the most requests."""
    return ops.top_k_counts(ops.user_frequency(_counted(spark, data_dir)), "ip", k)


def top_urls_per_day(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most requested URLs of every day."""
    return ops.top_urls_per_day(_counted(spark, data_dir), k)


KEY_COUNT_FOLDERS = ("daily_users", "daily_views", "url_frequency", "user_frequency")
_FOLDER_COLUMNS = {
    "daily_users": ("day", "users"),
    "daily_views": ("day", "views"),
    "url_frequency": ("url", "n"),
    "user_frequency": ("ip", "n"),
}


def _sections(counted: DataFrame) -> dict[str, DataFrame]:
    """Parse the log once, count it once, and write the small count table.

    All four keyed results are derived from the written counts, so the log
    itself is read, parsed, de-duplicated and aggregated exactly once.
    """
    return ops.sections_from_counts(cut_lineage(ops.traffic_counts(counted)))


def _write_key_counts(sections: dict[str, DataFrame], out: str) -> None:
    for folder in KEY_COUNT_FOLDERS:
        key, n = _FOLDER_COLUMNS[folder]
        sinks.sink_key_counts(sections[folder], key, n, f"{out}/{folder}")


def traffic_report(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """The whole log report from one read and parse of the log.

    Writes the four key-sorted count folders and returns daily users, daily
    views, the top URLs and the top clients as ``section, key, n``.
    """
    out = out_dir or job_dir(spark, "traffic_report", data_dir, k)
    return _report(_counted(spark, data_dir), k, out)


def log_files_report(spark: SparkSession, log_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """:func:`traffic_report` over a folder of plain log files; every line of every file counts once."""
    files = read_text_files(spark, log_dir)
    lines = spread(files.select("file_name", F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line")))
    return _report(src.counted_lines(lines), k, out_dir or job_dir(spark, "log_files_report", log_dir, k))


def _log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """``file_name, path, changed, length`` of every file of a folder and its subfolders; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(log_dir)
    name = F.col("_metadata.file_path").alias("file_name")  # as read_text_files names it
    return files.select(name, "path", F.col("modificationTime").alias("changed"), "length")


def log_report_update(spark: SparkSession, log_dir: str, state_dir: str | None = None, k: int = 5) -> DataFrame:
    """:func:`log_files_report` kept current: reads only files that are new or changed since the last run.

    Each run saves the counts of the files it reads, and then which run's counts
    stand for each file of the folder (``files/run=<n>``).  Counts of removed
    files and of earlier versions are no longer used.  A run that fails before
    its end leaves the last complete one in force.
    """
    state = state_dir or job_dir(spark, "log_report_update", log_dir)
    try:
        known = spark.read.parquet(f"{state}/files")
        last = known.agg(F.max("run")).first()[0]
        known = known.where(F.col("run") == last).select("file_name", "changed", "length", "counted_in")
    except AnalysisException:
        last, known = 0, spark.createDataFrame([], "file_name string, changed timestamp, length bigint, counted_in int")
    files = cut_lineage(_log_files(spark, log_dir).join(known, ["file_name", "changed", "length"], "left"))
    run = last + 1
    new = [row.path for row in files.where("counted_in IS NULL").select("path").collect()]  # paths to open
    schema = "file_name string, set bigint, day date, ip string, url string, n bigint"
    counts = spark.createDataFrame([], schema)
    if new:
        lines = read_text_files(spark, new).select("file_name", F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
        counts = ops.traffic_counts(src.counted_lines(spread(lines)), "file_name")
    sinks.sink_table(counts.select("file_name", "set", "day", "ip", "url", "n"), f"{state}/counts/run={run}")
    files = files.withColumn("counted_in", F.coalesce("counted_in", F.lit(run)))
    sinks.sink_table(files, f"{state}/files/run={run}")

    saved = spark.read.schema(schema + ", run int").parquet(f"{state}/counts")
    valid = files.select("file_name", F.col("counted_in").alias("run"))
    totals = saved.join(valid, ["file_name", "run"]).groupBy("set", "day", "ip", "url").agg(F.sum("n").alias("n"))
    return ops.report_from_sections(ops.sections_from_counts(cut_lineage(totals)), k)


def _report(counted: DataFrame, k: int, out: str) -> DataFrame:
    sections = _sections(counted)
    _write_key_counts(sections, out)
    return ops.report_from_sections(sections, k)


def sink_key_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four key-count folders and read them back as numbered lines."""
    out = out_dir or job_dir(spark, "key_counts", data_dir)
    _write_key_counts(_sections(_counted(spark, data_dir)), out)
    parts = []
    for folder in KEY_COUNT_FOLDERS:
        lines = cut_lineage(sinks.read_key_count_folder(spark, f"{out}/{folder}"))
        numbered = sorted_index(lines, ["key"], "position")
        parts.append(
            numbered.select(
                F.lit(folder).alias("folder"), (F.col("position") + 1).alias("position"), "text"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def ingest_access_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw lines into a day-partitioned parsed table and a quarantine.

    Both tables are overwritten, so a rerun leaves the same two tables.
    Returns the parsed table.
    """
    out = out_dir or job_dir(spark, "ingest", data_dir)
    lines = _lines(spark, data_dir)
    parsed = sinks.publish(src.scan_access_log(lines), f"{out}/parsed", partition_by=["day"])
    sinks.sink_table(src.rejected_log_lines(lines), f"{out}/quarantine")
    return parsed.select("file_name", "line_no", "ip", "day", "url")


def ingest_log_files(spark: SparkSession, log_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load a folder of plain log files into a day-partitioned parsed table and a quarantine.

    Every line is numbered in its file, also in files too large for one task;
    the quarantine keeps file, number and text of the lines that do not count.
    Both tables are overwritten.  Returns the parsed table.
    """
    out = out_dir or job_dir(spark, "ingest_files", log_dir)
    lines = src.parse_access_log(read_log_files(spark, log_dir))
    parsed = lines.where("counted").select("file_name", "line_no", "ip", "day", "url")
    parsed = sinks.publish(parsed, f"{out}/parsed", partition_by=["day"])
    sinks.sink_table(lines.where("NOT counted").select("file_name", "line_no", "line"), f"{out}/quarantine")
    return parsed


def _line_stream_path(data_dir: str) -> str:
    # A glob, so that a single Parquet file and a folder of files both stream.
    return table_path(data_dir, "weblog_lines") + "*"


def streaming_daily_traffic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily views and unique users kept by a streaming query over the log lines.

    Runs the counting and quarantine queries until every available line is
    read, then returns the current result.  Rerunning resumes from the saved
    progress, so lines already counted are not counted again.
    """
    out = out_dir or job_dir(spark, "streaming_daily_traffic", data_dir)
    lines = stream.read_line_stream(spark, _line_stream_path(data_dir))
    for query in (stream.start_daily_traffic(lines, out), stream.start_quarantine(lines, out)):
        query.awaitTermination()
    return stream.daily_traffic_result(spark, out)


def streaming_url_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running request counts per URL kept by a streaming query over the log lines."""
    out = out_dir or job_dir(spark, "streaming_url_counts", data_dir)
    lines = stream.read_line_stream(spark, _line_stream_path(data_dir))
    stream.start_url_counts(lines, out).awaitTermination()
    return stream.url_counts_result(spark, out)


def streaming_daily_traffic_watermarked(
    spark: SparkSession, data_dir: str, late_days: int = 1, out_dir: str | None = None
) -> DataFrame:
    """Daily views and users over a stream of deliveries; lines beyond ``late_days`` are only counted as late.

    The state holds clients of the newest days alone.  Rerunning resumes from
    the saved progress.
    """
    out = out_dir or job_dir(spark, "delivery_traffic", data_dir, late_days)
    lines = stream.read_line_stream(spark, _line_stream_path(data_dir))
    deliveries.start_delivery_traffic(lines, out, late_days).awaitTermination()
    return deliveries.delivery_traffic(spark, out)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, as independent statements of
# what the queries above return.

_PATTERN = src.ACCESS_LOG_PATTERN.replace("'", "''")

COUNTED_LINES_SQL = f"""
WITH lines AS (
  SELECT DISTINCT file_name, line_no, line FROM weblog_lines
)
SELECT file_name, line_no,
       regexp_extract(line, '{_PATTERN}', 1) AS ip,
       CAST(try_strptime(regexp_extract(line, '{_PATTERN}', 2), '%d/%b/%Y') AS DATE) AS day,
       regexp_extract(line, '{_PATTERN}', 3) AS url
FROM lines
WHERE regexp_matches(line, '{_PATTERN}')
"""

DAILY_PAGE_VIEWS_SQL = f"""
SELECT day, CAST(count(*) AS BIGINT) AS views
FROM ({COUNTED_LINES_SQL}) c WHERE day IS NOT NULL GROUP BY day
"""

DAILY_UNIQUE_USERS_SQL = f"""
SELECT day, CAST(count(DISTINCT ip) AS BIGINT) AS users
FROM ({COUNTED_LINES_SQL}) c WHERE day IS NOT NULL GROUP BY day
"""

URL_FREQUENCY_SQL = f"""
SELECT url, CAST(count(*) AS BIGINT) AS n FROM ({COUNTED_LINES_SQL}) c GROUP BY url
"""

USER_FREQUENCY_SQL = f"""
SELECT ip, CAST(count(*) AS BIGINT) AS n FROM ({COUNTED_LINES_SQL}) c GROUP BY ip
"""

TOP_URLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, url) AS INTEGER) AS position, url, n
FROM ({URL_FREQUENCY_SQL}) f ORDER BY n DESC, url LIMIT 5
"""

TOP_CLIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, ip) AS INTEGER) AS position, ip, n
FROM ({USER_FREQUENCY_SQL}) f ORDER BY n DESC, ip LIMIT 5
"""

REJECTED_LOG_LINES_SQL = f"""
SELECT DISTINCT file_name, line_no, line FROM weblog_lines
WHERE NOT regexp_matches(line, '{_PATTERN}')
"""

SCAN_TEXT_LINES_SQL = """
SELECT DISTINCT file_name, line_no, line AS value FROM weblog_lines
"""

TOP_URLS_PER_DAY_SQL = f"""
SELECT day, CAST(position AS INTEGER) AS position, url, n FROM (
  SELECT day, url, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, url) AS position
  FROM (SELECT day, url, CAST(count(*) AS BIGINT) AS n FROM ({COUNTED_LINES_SQL}) c
        WHERE day IS NOT NULL GROUP BY day, url) g) r
WHERE position <= 5
"""

STREAMING_DAILY_TRAFFIC_SQL = f"""
SELECT v.day, v.views, u.users FROM ({DAILY_PAGE_VIEWS_SQL}) v JOIN ({DAILY_UNIQUE_USERS_SQL}) u USING (day)
"""

TRAFFIC_REPORT_SQL = f"""
SELECT 'daily_users' AS section, strftime(day, '%Y-%m-%d') AS key, users AS n FROM ({DAILY_UNIQUE_USERS_SQL}) a
UNION ALL
SELECT 'daily_views', strftime(day, '%Y-%m-%d'), views FROM ({DAILY_PAGE_VIEWS_SQL}) b
UNION ALL
SELECT 'top_urls', url, n FROM ({TOP_URLS_SQL}) c
UNION ALL
SELECT 'top_clients', ip, n FROM ({TOP_CLIENTS_SQL}) d
"""

DELIVERY_TRAFFIC_SQL = f"""
WITH c AS (SELECT ip, day, coalesce(TRY_CAST(nullif(regexp_extract(file_name, '\\.([0-9]+)$', 1), '') AS BIGINT), 0) AS delivery
           FROM ({COUNTED_LINES_SQL}) l WHERE day IS NOT NULL),
n AS (SELECT delivery, max(max(day)) OVER (ORDER BY delivery) AS newest FROM c GROUP BY delivery),
m AS (SELECT c.*, day < newest - 1 AS is_late FROM c JOIN n USING (delivery))
SELECT day, count(*) FILTER (NOT is_late) AS views, count(DISTINCT ip) FILTER (NOT is_late) AS users,
       count(*) FILTER (is_late) AS late
FROM m GROUP BY day
"""

CLIENT_VISITS_SQL = f"""
WITH l AS (SELECT DISTINCT c.ip, c.url, c.file_name, c.line_no,
             TRY_STRPTIME(regexp_extract(w.line, '\\[([^\\]]+)\\]', 1), '%d/%b/%Y:%H:%M:%S') AS moment
           FROM ({COUNTED_LINES_SQL}) c JOIN weblog_lines w USING (file_name, line_no)),
g AS (SELECT *, CASE WHEN moment <= lag(moment) OVER o + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM l WHERE moment IS NOT NULL WINDOW o AS (PARTITION BY ip ORDER BY moment, file_name, line_no)),
v AS (SELECT *, sum(begins) OVER (PARTITION BY ip ORDER BY moment, file_name, line_no ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT ip, min(moment) AS started, max(moment) AS ended, count(*) AS requests,
       first(url ORDER BY moment, file_name, line_no) AS entry_url, last(url ORDER BY moment, file_name, line_no) AS exit_url
FROM v GROUP BY ip, visit
"""
