"""Readers for raw files: text and log files, JSON-lines records, rating CSV.

These feed the same operators as the Parquet tables.  Schemas are always
declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webmill.functions.text import INT_PATTERN, strip_ws
from webmill.operators.ratings import NEW_USER_ID


def read_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line of one or many text files as ``file_name, value``.

    Files are split across tasks like any text input, so any file size
    works; lines carry their file but no line number.
    """
    return spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_name"), "value")


def read_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Log files as ``file_name, line_no, line`` with 1-based line numbers.

    Files are read in blocks, whatever their size.  The lines of a block are
    numbered where they are read; a first pass counts the lines of every block
    (one row per block), and the running sums over a file's blocks give the number
    at which each begins.  Files in different folders must have different names.
    """
    block = [F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("start")]
    lines = spark.read.text(paths).select(*block, F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    blocks = lines.groupBy("file_name", "start").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1
    blocks = F.broadcast(blocks.select("file_name", "start", shift.alias("shift")))
    return lines.join(blocks, ["file_name", "start"]).select("file_name", (F.col("id") + F.col("shift")).alias("line_no"), "line")


def read_json_records(spark: SparkSession, path: str | list[str], schema: str) -> tuple[DataFrame, DataFrame]:
    """JSON records, one object per line, with a declared schema; and the lines that are no JSON object.

    Blank lines are skipped.  The second result has ``file_name, value``, the text unchanged.
    """
    lines = read_text_files(spark, path).where(F.length(strip_ws(F.col("value"))) > 0)
    # Inside brackets, text after the object makes the whole value malformed, or an array of several.
    parsed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))), "$", "array<variant>")
    lines = lines.withColumn("ok", F.ltrim("value").startswith("{") & (F.coalesce(F.size(parsed), F.lit(0)) == 1))
    records = lines.where("ok").select(F.from_json("value", schema).alias("record")).select("record.*")
    return records, lines.where("NOT ok").drop("ok")


def read_rating_lines(spark: SparkSession, path: str | list[str], personal: bool = False) -> tuple[DataFrame, DataFrame]:
    """Ratings as ``bucket, user_id, item_id, stars`` from headerless lines; and the lines that are no rating.

    A line has these four parts, separated by commas; quotes are ordinary text.
    With ``personal`` it has item and stars alone, and the rating gets bucket 0
    and the id that stands for a new user.  Blank lines are skipped.  The second
    result has ``file_name, value``, the text unchanged.
    """
    lines = read_text_files(spark, path).withColumn("parts", F.split(strip_ws(F.col("value")), ","))
    lines = lines.where(F.length(strip_ws(F.col("value"))) > 0)
    part = [F.get("parts", F.lit(i)) for i in range(4)]
    bucket, user, item, stars = (F.lit("0"), F.lit(NEW_USER_ID), *part[:2]) if personal else part
    stars = F.when(stars.rlike(INT_PATTERN), stars.try_cast("int"))
    ok = (F.size("parts") == (2 if personal else 4)) & bucket.rlike("^[0-9]$") & stars.isNotNull()
    lines = lines.select("file_name", "value", ok.alias("ok"), bucket.alias("bucket"), user.alias("user_id"), item.alias("item_id"), stars.alias("stars"))
    kept = lines.where("ok").select(F.col("bucket").cast("int"), "user_id", "item_id", "stars")
    return kept, lines.where("ok IS NOT TRUE").select("file_name", "value")
