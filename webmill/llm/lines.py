"""Repeated lines, dropped batch by batch against sorted runs of line hashes.

The hashes of all lines seen so far are kept as runs: tables sorted by hash.
A new batch is merge-joined with the runs to find the lines that occurred
before, and then adds its own new hashes as a run of level 0.  When a level
holds ``FANOUT`` runs they are merged into one run of the next level, so the
number of runs to read grows with the logarithm of the number of batches.

The runs live in the session's shared folder; ``Runs.paths`` is all that a
caller has to remember to go on with the next batch later.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmill.llm.text import lower_ascii, strip_spaces, whole
from webmill.session import cut_lineage, fresh_dir

#: Runs of one level that are merged into a run of the next level.
FANOUT = 2
#: Shorter lines are never dropped.
MIN_CHARS = 10

HASH = ["hash_a", "hash_b"]


@dataclass
class Runs:
    """Paths of the sorted runs, by level."""

    spark: SparkSession
    paths: list[list[str]] = field(default_factory=list)

    def read(self) -> DataFrame | None:
        """Every hash in the runs; None while there is no run."""
        paths = [path for level in self.paths for path in level]
        return self.spark.read.parquet(*paths) if paths else None

    def add(self, hashes: DataFrame, level: int = 0) -> None:
        """Write ``hashes`` as a sorted run and merge the level once it is full."""
        path = fresh_dir(self.spark, "line_runs")
        hashes.repartitionByRange(*HASH).sortWithinPartitions(*HASH).write.parquet(path)
        if len(self.paths) == level:
            self.paths.append([])
        self.paths[level].append(path)
        if len(self.paths[level]) == FANOUT:
            full, self.paths[level] = self.paths[level], []
            self.add(self.spark.read.parquet(*full), level + 1)


def line_hashes(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, hash_a, hash_b`` of every line that may be dropped.

    Lines are compared without white space at their ends and with A-Z in lower
    case; two 64-bit hashes with different seeds identify a line.
    """
    lines = docs.select("doc_id", F.posexplode(F.split(whole("text"), "\n", -1)).alias("line_no", "line"))
    key = lower_ascii(strip_spaces(F.col("line")))
    return (
        lines.select("doc_id", "line_no", key.alias("key"))
        .where(F.length("key") >= MIN_CHARS)
        .select("doc_id", "line_no", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b"))
    )


def repeated_lines(lines: DataFrame, runs: Runs) -> DataFrame:
    """Lines of a batch that an earlier document holds; the batch joins ``runs``.

    A line stays in the document with the smallest id that holds it, as often
    as it occurs there.  Every id of the batch must be larger than those of
    the batches before it.  Returns ``doc_id, line_no``.
    """
    first = lines.groupBy(*HASH).agg(F.min("doc_id").alias("doc_id"))
    seen = runs.read()
    if seen is not None:
        first = first.join(seen.hint("merge"), HASH, "left_anti")
    first = cut_lineage(first)
    runs.add(first.select(*HASH))
    # The document id is part of the key, which spreads a line that very many documents share.
    return lines.join(first, [*HASH, "doc_id"], "left_anti").select("doc_id", "line_no")


def drop_repeated_lines(docs: DataFrame, batches: int = 4) -> DataFrame:
    """Every text without the lines that a document with a smaller id holds.

    Returns ``doc_id, n_lines, n_dropped, kept_text``, one row per document.  A
    null or empty text is one empty line.  ``batches`` ranges of ids are taken
    one after the other, as they would arrive.  Rows that repeat an id are one
    document to the rules above, and each comes back without its repeated
    lines; lines of documents without an id stay.
    """
    lines = cut_lineage(line_hashes(docs.where("doc_id IS NOT NULL")))
    inner = [i / batches for i in range(1, batches)]
    bounds = sorted(set(lines.select(F.percentile_approx("doc_id", inner)).first()[0] or []))
    runs, dropped = Runs(docs.sparkSession), None
    for low, high in zip([None, *bounds], [*bounds, None]):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            batch = batch.where(F.col("doc_id") <= high)
        found = repeated_lines(batch, runs)
        dropped = found if dropped is None else dropped.union(found)
    by_doc = dropped.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line_no").alias("_dropped"))

    split = F.split(whole("text"), "\n", -1)
    texts = docs.select("doc_id", split.alias("lines")).join(by_doc, F.col("doc_id") == F.col("_id"), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("_dropped"))
    kept_text = F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n")
    n_dropped = F.coalesce(F.size("_dropped"), F.lit(0))
    return texts.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("_dropped").isNull(), 0).otherwise(n_dropped).cast("long").alias("n_dropped"),
        F.when(F.col("_dropped").isNull(), F.array_join("lines", "\n")).otherwise(kept_text).alias("kept_text"),
    )
