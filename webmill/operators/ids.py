"""Dense integer ids for string keys, and the joins that apply them.

A global ``row_number()`` over an unpartitioned window would pull every key
into one task.  Instead keys are range-partitioned by a distributed sort,
numbered inside each partition, and shifted by the sizes of the partitions
before them.  Only one count per partition reaches the driver, and the
offsets table joined back has one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmill.session import cut_lineage

_INT_MAX = 2**31 - 1
# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def sorted_index(df: DataFrame, order_by: Sequence[str | Column], name: str = "idx") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ascending ``order_by``.

    The order must be total (no ties) for the numbering to be unique.
    The sorted, numbered rows are written once to the shared work folder,
    so the sampled range boundaries and the within-partition numbering stay
    fixed for every later use.
    """
    spark = df.sparkSession
    ranked = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id())
    ranked = cut_lineage(ranked)
    pid = F.shiftright(F.col("_mid"), _PARTITION_SHIFT).alias("_pid")
    sizes = sorted(
        (r["_pid"], r["n"]) for r in ranked.groupBy(pid).agg(F.count("*").alias("n")).collect()
    )
    offsets, total = [], 0
    for p, n in sizes:
        offsets.append((p, total))
        total += n
    if not offsets:
        return ranked.drop("_mid").withColumn(name, F.lit(None).cast("bigint"))
    table = spark.createDataFrame(offsets, "_pid bigint, _offset bigint")
    within = F.col("_mid") - F.shiftleft(F.col("_pid"), _PARTITION_SHIFT)
    return (
        ranked.withColumn("_pid", F.shiftright(F.col("_mid"), _PARTITION_SHIFT))
        .join(F.broadcast(table), "_pid")
        .withColumn(name, within + F.col("_offset"))
        .drop("_mid", "_pid", "_offset")
    )


def dense_ids(df: DataFrame, col: str) -> DataFrame:
    """Number the distinct non-null values of ``col`` 0..n-1 in code-point order.

    Returns ``label string, id int``.  Ids must fit in 32 bits, as the
    factorisation models require.
    """
    labels = df.select(F.col(col).alias("label")).where(F.col("label").isNotNull()).distinct()
    out = sorted_index(labels, ["label"], "id")
    return out.select("label", _checked_int(F.col("id")).alias("id"))


def dense_ids_by_kind(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Dense ids for several label columns in one sort: ``kind, label, id``.

    ``columns`` maps a kind name to a column of ``df``; each kind's distinct
    labels are numbered 0..n-1 in code-point order.  All kinds share one
    distributed sort by ``(kind, label)``; each kind's first position (one
    row per kind) is subtracted afterwards.
    """
    labels = None
    for kind, col in columns.items():
        part = df.select(F.lit(kind).alias("kind"), F.col(col).alias("label")).where(F.col("label").isNotNull())
        labels = part if labels is None else labels.unionByName(part)
    numbered = sorted_index(labels.distinct(), ["kind", "label"], "_idx")
    starts = numbered.groupBy("kind").agg(F.min("_idx").alias("_start"))
    return numbered.join(F.broadcast(starts), "kind").select(
        "kind", "label", _checked_int(F.col("_idx") - F.col("_start")).alias("id")
    )


def add_dense_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_id``, a dense 32-bit id, for each of the ``columns``.

    The factorisation models take 32-bit ids only; this lets them use keys of
    any kind, such as 64-bit numbers.  Rows with a null key are dropped.
    """
    ids = dense_ids_by_kind(df, {c: c for c in columns})
    for c in columns:
        d = ids.where(F.col("kind") == c).select(F.col("label").alias(c), F.col("id").alias(f"{c}_id"))
        df = df.join(d, c)
    return df


def _checked_int(c: Column) -> Column:
    return F.when(c <= _INT_MAX, c.cast("int")).otherwise(
        F.raise_error(F.lit("more than 2^31 distinct ids"))
    )


def first_seen_ids(edges: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Number labels from 0 by first appearance: by ``order_col``, source before target.

    ``edges`` has ``order_col, src, dst``.  Returns ``label string, id bigint``.
    The first position of each label is a ``min`` aggregate (combined
    map-side, so hot labels do not skew the shuffle).
    """
    pos = edges.select(
        F.col(order_col).alias("_o"),
        F.posexplode(F.array("src", "dst")).alias("_side", "label"),
    )
    first = pos.groupBy("label").agg(F.min(F.struct("_o", "_side")).alias("_first"))
    out = sorted_index(first, [F.col("_first._o"), F.col("_first._side")], "id")
    return out.select("label", "id")


def encode_columns(df: DataFrame, dictionary: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Replace label columns by their ids; rows whose label is unknown are dropped.

    ``dictionary`` has ``label, id``; ``mapping`` maps each label column of
    ``df`` to the name of its id column.  Each column is one equi-join.
    """
    out = df
    for label_col, id_col in mapping.items():
        d = dictionary.select(F.col("label").alias(label_col), F.col("id").alias(id_col))
        out = out.join(d, label_col, "inner").drop(label_col)
    return out


def decode_ids(df: DataFrame, dictionary: DataFrame, id_col: str, label_col: str = "label") -> DataFrame:
    """Add ``label_col`` with the label of ``id_col`` (inner join to the dictionary)."""
    d = dictionary.select(F.col("id").alias(id_col), F.col("label").alias(label_col))
    return df.join(d, id_col, "inner")
