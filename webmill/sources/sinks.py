"""Writing results: key-count text folders, tables and JSON documents.

Every writer replaces earlier output at its path (``mode('overwrite')``),
so rerunning a job leaves the same files, never doubled ones.  A job that
returns what it wrote uses :func:`publish`, so that a later run does not
take the files away from under an earlier result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from webmill.session import cut_lineage
from webmill.sources.text import keep_ok


def key_count_lines(df: DataFrame, key: str, n: str) -> DataFrame:
    """``key<TAB>n`` text lines, with the key kept for ordering."""
    key_text = (
        F.date_format(F.col(key), "yyyy-MM-dd")
        if dict(df.dtypes)[key] == "date"
        else F.col(key).cast("string")
    )
    return df.select(
        key_text.alias("key"),
        F.concat_ws("\t", key_text, F.col(n).cast("string")).alias("value"),
    )


def sink_key_counts(df: DataFrame, key: str, n: str, path: str) -> None:
    """Write ``key<TAB>n`` lines sorted by key as a text folder.

    The global sort range-partitions the lines, so part files read in name
    order are in key order, and no task holds more than its range.
    """
    key_count_lines(df, key, n).orderBy("key").select("value").write.mode("overwrite").text(path)


def read_key_count_folder(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a key-count folder as ``key, text``."""
    lines = spark.read.text(path)
    return lines.select(F.substring_index("value", "\t", 1).alias("key"), F.col("value").alias("text"))


def sink_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Save a table, replacing earlier output."""
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Save a table, replacing earlier output, and return its rows from a folder of this run.

    Rows are computed once.  A partitioned table is rebalanced by its partition
    columns first, so each value gets few files and a large one is split.
    """
    rows = cut_lineage(df)
    dealt = rows.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else rows
    sink_table(dealt, path, partition_by=partition_by)
    return rows


def publish_scan(flagged: DataFrame, path: str) -> DataFrame:
    """Publish the rows of a line scan, with the numbers of lines read and skipped beside them.

    ``flagged`` has an ``ok`` column that tells which lines are kept.
    """
    counts = Observation()
    rows = publish(keep_ok(flagged, counts), f"{path}/rows")
    report = [(counts.get["lines"], counts.get["skipped"])]
    sink_table(df=rows.sparkSession.createDataFrame(report, "lines bigint, skipped bigint"), path=f"{path}/scan_report")
    return rows


def sink_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, replacing earlier output.

    Spark's JSON writer escapes quotes, backslashes and control characters
    and writes UTF-8, so any text survives a read back.
    """
    df.write.mode("overwrite").json(path)
