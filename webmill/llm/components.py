"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmill.session import cut_lineage


def _star(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.

    ``links`` has ``a > b``.  With ``smaller_only`` a node passes on its smaller
    neighbours and itself, otherwise its larger ones.
    """
    if smaller_only:
        seen = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        least = seen.groupBy("node").agg(F.min("other").alias("least"))
        moved = seen.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("node", "least"))
    else:
        seen = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        seen = seen.union(links.select("b", "a"))
        least = seen.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        moved = seen.where("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` (its smallest node) for every node of ``links`` but the smallest ones.

    ``links`` has two columns of node ids, in any order; null ids and links of a
    node to itself do not count.  Each turn points every node at ever smaller
    nodes, until a component is one star; the number of turns grows with the
    logarithm of its length.  Each turn is written to the shared folder.
    """
    a, b = (F.col(c) for c in links.columns)
    found = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    state = None
    while True:
        totals = found.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == totals or not totals[0]:
            return found.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = totals
        found = cut_lineage(_star(_star(found, smaller_only=False), smaller_only=True))
