"""Daily traffic over log lines that arrive in deliveries, with bounded state.

Lines of one delivery arrive together, and deliveries come in ascending order of
their numbers.  A line is late when its day is more than ``late_days`` before the
newest day seen up to its own delivery.  Late lines are counted and reported, but
change neither the views nor the users of their day.

Users are counted exactly, which takes the clients of a day.  They are kept only
while the day can still get lines that are not late; after that the day keeps its
totals alone.  Repeats of a line have its file name, so they are in its delivery
and no line has to be remembered after it.

The state after each micro-batch is written to one of two places in turn, from
that of the micro-batch before.  A micro-batch that is repeated after a failure
therefore starts from the same state and replaces its own.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webmill.sources.weblog import scan_access_log

DAYS_SCHEMA = "day date, views bigint, users bigint, late bigint, batch_id bigint"
CLIENTS_SCHEMA = "day date, ip string"


def delivery_lines(lines: DataFrame) -> DataFrame:
    """``delivery, day, ip`` of every counted line; the number stands after the last dot of the file name."""
    number = F.regexp_extract("file_name", r"\.([0-9]+)$", 1).try_cast("bigint")
    dated = scan_access_log(lines).where("day IS NOT NULL")
    return dated.select(F.coalesce(number, F.lit(0)).alias("delivery"), "day", "ip")


def _saved(spark: SparkSession, out_dir: str, name: str, batch_id: int, schema: str) -> DataFrame:
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/{name}/{batch_id % 2}")


def add_deliveries(lines: DataFrame, batch_id: int, out_dir: str, late_days: int = 1) -> None:
    """Take the deliveries of one micro-batch into the saved state."""
    spark = lines.sparkSession
    days = _saved(spark, out_dir, "days", batch_id - 1, DAYS_SCHEMA)
    clients = _saved(spark, out_dir, "clients", batch_id - 1, CLIENTS_SCHEMA)
    requests = delivery_lines(lines).groupBy("delivery", "day", "ip").agg(F.count("*").alias("views")).persist()
    try:
        known = days.agg(F.max("day")).first()[0]
        so_far = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, 0)
        newest = requests.groupBy("delivery").agg(F.max("day").alias("newest"))
        newest = newest.select("delivery", F.greatest(F.max("newest").over(so_far), F.lit(known)).alias("newest"))
        marked = requests.join(F.broadcast(newest), "delivery")  # one row per delivery
        marked = marked.withColumn("late", F.col("day") < F.date_sub("newest", late_days))

        visitors = clients.union(marked.where("NOT late").select("day", "ip")).distinct()
        users = visitors.groupBy("day").agg(F.count("*").alias("users"))
        views = [F.sum(F.when(condition, F.col("views")).otherwise(0)).alias(name) for name, condition in (("views", ~F.col("late")), ("late", F.col("late")))]
        added = marked.groupBy("day").agg(*views).withColumn("users", F.lit(0))
        totals = days.select("day", "views", "users", "late").unionByName(added)
        totals = totals.groupBy("day").agg(F.sum("views").alias("views"), F.max("users").alias("known"), F.sum("late").alias("late"))
        totals = totals.join(users, "day", "left").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        totals = totals.select("day", "views", F.coalesce("users", "known").cast("bigint").alias("users"), "late", "batch_id")

        last = requests.agg(F.max("day")).first()[0]
        last = max(day for day in (known, last) if day) if known or last else None
        still_open = visitors.where(F.col("day") >= F.date_sub(F.lit(last), late_days))
        still_open.write.mode("overwrite").parquet(f"{out_dir}/clients/{batch_id % 2}")
        report = marked.where("late").groupBy("delivery", "day").agg(F.sum("views").alias("lines"))
        report.write.mode("overwrite").parquet(f"{out_dir}/late_lines/batch={batch_id}")
        totals.write.mode("overwrite").parquet(f"{out_dir}/days/{batch_id % 2}")
    finally:
        requests.unpersist()


def start_delivery_traffic(lines: DataFrame, out_dir: str, late_days: int = 1) -> StreamingQuery:
    """Count all deliveries that are there; a restart goes on after the last finished micro-batch."""
    writer = lines.writeStream.foreachBatch(lambda batch, batch_id: add_deliveries(batch, batch_id, out_dir, late_days))
    return writer.option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start()


def delivery_traffic(spark: SparkSession, out_dir: str) -> DataFrame:
    """``day, views, users, late`` after the last finished micro-batch; no row before the first."""
    try:
        days = spark.read.schema(DAYS_SCHEMA).parquet(f"{out_dir}/days/*")
    except AnalysisException:
        return spark.createDataFrame([], DAYS_SCHEMA).drop("batch_id")
    last = days.agg(F.max("batch_id")).first()[0]
    return days.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
