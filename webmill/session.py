"""Where jobs keep their state and outputs.

Jobs write intermediate steps (ranking iterations, model folders, quarantine
tables, streaming progress) to a shared folder that every executor can read.
The folder is taken from the session: ``spark.webmill.work.dir`` when set,
otherwise the session's checkpoint folder (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``).  Only a local-mode session, whose tasks
all run in one process, falls back to a folder of this machine; on a cluster
a missing setting is an error, since a machine-local folder would break.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WORK_DIR_CONF = "spark.webmill.work.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """Spark's own checkpoint folder, which is another one in every session; None when unset."""
    cp = spark.sparkContext.getCheckpointDir()
    if cp:
        return cp
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def work_dir(spark: SparkSession) -> str:
    """Root folder for job outputs and saved state."""
    conf = spark.conf.get(WORK_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    cp = checkpoint_dir(spark)
    if shared or cp:
        # The configured folder is the same in every session, so a later one finds saved steps.
        return (shared or cp).rstrip("/") + "/webmill"
    if spark.sparkContext.master.startswith("local"):
        # A local-mode session runs every task in this process, so a folder
        # of this machine is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/") + "/webmill"
    raise RuntimeError(
        "No shared folder for job state: set spark.checkpoint.dir "
        f"(or {WORK_DIR_CONF}) to a folder every executor can reach."
    )


def job_dir(spark: SparkSession, name: str, *key_parts: object) -> str:
    """A folder for one job, keyed by its inputs and parameters.

    Re-running a job with the same inputs reuses (and replaces) the same
    folder, which is what makes reruns idempotent and resumable.
    """
    if key_parts:
        digest = hashlib.sha1(repr(key_parts).encode()).hexdigest()[:12]
        return f"{work_dir(spark)}/{name}/{digest}"
    return f"{work_dir(spark)}/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job."""
    return f"{work_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in the shared work folder and read it back.

    Used where a plan would otherwise grow with every iteration, where a
    result is read several times, or where later steps must all see one
    fixed result of a non-deterministic step.  Unlike an eager reliable
    checkpoint, the data is computed once: by the write itself.
    """
    path = fresh_dir(df.sparkSession, "materialised")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# The most partitions a small input is spread over.
MAX_SPREAD = 64


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy work on a small input one partition per core (up to ``MAX_SPREAD``).

    A small input file is read as a single partition, which would put a
    CPU-bound step (model fitting, parsing whole files) on one core.  Large
    inputs already have more partitions than that and pass through as is.
    """
    cores = min(MAX_SPREAD, df.sparkSession.sparkContext.defaultParallelism)
    if df.rdd.getNumPartitions() < cores:
        # Spark pushes filters below a repartition, which would run them in
        # the single input task; a row-count observation after the
        # repartition keeps later filters on the spread rows.
        return df.repartition(cores).observe(Observation(), F.count(F.lit(1)).alias("rows"))
    return df
