"""Log reports kept up to date while lines arrive as a stream.

Lines are read with Structured Streaming, parsed with the batch pattern,
and de-duplicated by ``(file_name, line_no)``.  By default nothing is
dropped, whatever the arrival order: the de-duplication state keeps every
line key (use the RocksDB state store for large logs), and the counts keep
one state row per output row.  With ``late_days`` set, a watermark on the
line's day bounds the de-duplication state instead, and a line whose day is
more than ``late_days`` before the newest day seen is dropped as too late.

Each micro-batch's updated counts are written to a changelog folder under
``batch=<id>``, overwriting that folder, so a batch replayed after a failure
replaces its own output instead of adding to it.  Progress (offsets and
state) lives in the query's checkpoint folder; a restarted query resumes
where it stopped.  The current result is the latest row of every key in
the changelog.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webmill.sources.weblog import LINE_KEY, parse_access_log

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw lines (``file_name, line_no, line``) from Parquet files at ``path``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _dedupe(parsed: DataFrame, late_days: int | None) -> DataFrame:
    if late_days is None:
        return parsed.dropDuplicates(LINE_KEY)
    dated = parsed.where(F.col("day").isNotNull()).withColumn("event_day", F.col("day").cast("timestamp"))
    # Half a day more than asked for: a line exactly at the watermark would be dropped.
    kept = dated.withWatermark("event_day", f"{late_days * 24 + 12} hours").dropDuplicatesWithinWatermark(LINE_KEY)
    return kept.drop("event_day")


def counted_lines(lines: DataFrame, late_days: int | None = None) -> DataFrame:
    """Counted lines with a valid day, each ``(file_name, line_no)`` once."""
    parsed = parse_access_log(lines).where("counted").where(F.col("day").isNotNull())
    return _dedupe(parsed.select("file_name", "line_no", "ip", "day", "url"), late_days)


def url_lines(lines: DataFrame, late_days: int | None = None) -> DataFrame:
    """Counted lines for URL counts, each once; lines with no valid day count too.

    With ``late_days`` set, the few lines whose day text is not a date have
    no event time, so they are de-duplicated without expiry.
    """
    parsed = parse_access_log(lines).where("counted").select("file_name", "line_no", "day", "url")
    if late_days is None:
        return _dedupe(parsed, None).select("file_name", "line_no", "url")
    undated = parsed.where(F.col("day").isNull()).dropDuplicates(LINE_KEY)
    return _dedupe(parsed, late_days).unionByName(undated).select("file_name", "line_no", "url")


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The folder name carries the batch id, read back as a partition column.
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def start_daily_traffic(
    lines: DataFrame, out_dir: str, late_days: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the per-(day, client) counting query; its updates go to ``out_dir/changes``."""
    per_client = counted_lines(lines, late_days).groupBy("day", "ip").agg(F.count("*").alias("views"))
    writer = per_client.writeStream.outputMode("update").foreachBatch(_changelog_writer(f"{out_dir}/changes"))
    writer = writer.option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_quarantine(lines: DataFrame, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that appends rejected lines to ``out_dir/quarantine`` (exactly once)."""
    rejected = parse_access_log(lines).where(~F.col("counted")).select("file_name", "line_no", "line")
    writer = (
        rejected.writeStream.format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/quarantine_checkpoint")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _changes(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(f"{out_dir}/changes")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def daily_traffic_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """``day, views, users`` from the latest count of every (day, client)."""
    changes = _changes(spark, out_dir, "day date, ip string, views bigint, batch int")
    latest = changes.groupBy("day", "ip").agg(F.max_by("views", "batch").alias("views"))
    return latest.groupBy("day").agg(F.sum("views").alias("views"), F.count("*").alias("users"))


def start_url_counts(
    lines: DataFrame, out_dir: str, late_days: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the running per-URL count query; its updates go to ``out_dir/changes``."""
    counts = url_lines(lines, late_days).groupBy("url").agg(F.count("*").alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_changelog_writer(f"{out_dir}/changes"))
    writer = writer.option("checkpointLocation", f"{out_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def url_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """``url, n`` from the latest count of every URL."""
    changes = _changes(spark, out_dir, "url string, n bigint, batch int")
    return changes.groupBy("url").agg(F.max_by("n", "batch").alias("n"))
