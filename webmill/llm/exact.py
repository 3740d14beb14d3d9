"""Exact duplicates, found without putting a large group of copies in one task.

Texts are equal when they are identical after every run of white space has
become one space.  Copies are combined in three steps, and each step compares
the whole text, not only its digest:

1. every input task first merges its own copies (the map side of the
   aggregation), so that a text leaves a task once however often it occurs;
2. digests that hold more than a thousandth of all rows are spread over
   ``salts`` groups by document id, and each group picks its winner;
3. the few winners of those salted groups are combined into one.

A thousandth bounds the table of frequent digests to 1,000 rows, which is why
it may be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmill.llm.text import SPACES, whole
from webmill.session import cut_lineage

#: A digest is frequent when it holds more than one in this many rows.
FREQUENT = 1000


def sha256(content: Column) -> Column:
    return F.sha2(content.cast("binary"), 256)


def normalised(text: Column) -> Column:
    """``text`` with one space for every run of white space; null counts as empty."""
    return F.regexp_replace(whole(text), SPACES, " ")


def duplicate_groups(
    docs: DataFrame, salts: int = 64, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest id of the
    group), ``group_size``, ``kept`` and ``digest`` (of the normalised text).

    A null text counts as empty.  A null id counts as larger than every other.
    If several rows of a group repeat the smallest id, one of them is kept.
    An empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("content")).withColumn("digest", digest(F.col("content")))
    ids = cut_lineage(texts.select("doc_id", "digest"))
    rows = ids.count()
    frequent = F.broadcast(
        ids.groupBy("digest").count().where((F.col("count") > 1) & (F.col("count") * FREQUENT > rows)).select("digest")
    )

    winner = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    rare = texts.join(frequent, "digest", "left_anti").groupBy("digest", "content").agg(*winner)
    salted = (
        texts.join(frequent, "digest", "left_semi")
        .groupBy("digest", "content", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
        .agg(*winner)
    )
    combined = salted.groupBy("digest", "content").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    columns = ["digest", "keep_id", "group_size"]
    groups = cut_lineage(rare.select(*columns).union(combined.select(*columns)))

    # Rows that repeat an id and its text are numbered, for only one of them to stay.
    repeat = F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy("digest")).alias("repeat")
    found = ids.select("doc_id", "digest", repeat).join(groups, "digest")
    clashing = groups.groupBy("digest").count().where("count > 1").select("digest")
    if clashing.take(1):
        # Different texts share a digest: assign their documents by the text itself.
        unclear = texts.join(clashing, "digest", "left_semi")
        owners = unclear.join(groups, "digest").where(F.col("doc_id").eqNullSafe(F.col("keep_id")))
        owners = owners.select("digest", "content", "keep_id", "group_size").distinct()
        same = Window.partitionBy("doc_id", "digest", "content").orderBy("digest")
        by_text = unclear.withColumn("repeat", F.row_number().over(same)).join(owners, ["digest", "content"])
        found = found.join(clashing, "digest", "left_anti").unionByName(by_text.select(*found.columns))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns.

    Of equal texts the row with the smallest id stays; rows that repeat an id
    and its text count as copies of one document.
    """
    kept = duplicate_groups(docs).where("kept").select("doc_id", "digest")
    rows = docs.select(F.struct("*").alias("doc")).withColumn("digest", sha256(normalised(F.col("doc.text"))))
    same = F.col("doc.doc_id").eqNullSafe(kept["doc_id"]) & (rows["digest"] == kept["digest"])
    repeat = F.row_number().over(Window.partitionBy("doc.doc_id", "digest").orderBy("doc.text"))
    return rows.join(kept, same, "left_semi").withColumn("repeat", repeat).where("repeat = 1").select("doc.*")
