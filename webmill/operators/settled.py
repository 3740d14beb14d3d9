"""Settled link weights that follow changes of the links.

The settled weights are those that a step of the ranking (see ``graph``) leaves
unchanged.  There the weight that nodes without links spread is one number for
the whole graph, so with a common factor ``g`` each node has a score of its own:

    0.95 score(v) = 1 + 0.85 * (sum of score(u) / d(u) over distinct links u -> v)

and its weight is ``g * score(v)``, with ``g`` such that all weights sum to the
number of nodes.  A score depends only on the nodes that lead to it.  ``rest`` is
what the right side exceeds the left side by.  A changed link changes the rest of
a few nodes; each passes its rest on to its targets until it is below the
tolerance everywhere.  Rests are saved with the scores, so errors do not add up
over many updates: a score is off by twice the tolerance at most, as a share.

States have one row per node: ``id, d, score, rest``, with ``d`` distinct links.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from webmill.operators.graph import FOLLOW, LINKS_PER_SLICE, STAY, distinct_edges, graph_nodes
from webmill.session import cut_lineage

#: Weights are off by four times this share at most: twice by the score, twice by the common factor.
TOLERANCE = 2e-4
_OWN = 1 - STAY
#: Steps after which the rest that all nodes have in common is taken off; later steps only pass rests on.
MAX_EVENED = 12


def link_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct links ``src, dst, change``: 1 for those only in ``new``, -1 for those only in ``old``."""
    both = old.select("src", "dst", F.lit(0).alias("n"), F.lit(1).alias("o"))
    both = both.union(new.select("src", "dst", F.lit(1), F.lit(0)))
    change = (F.max("n") - F.max("o")).alias("change")
    return both.groupBy("src", "dst").agg(change).where("change <> 0")


def first_state(edges: DataFrame) -> DataFrame:
    """The state in which every node has the same score, the mean of what it should be."""
    links = distinct_edges(edges)
    degree = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("d"))
    nodes = cut_lineage(graph_nodes(links).join(degree, "id", "left").na.fill(0, ["d"]))
    n, linking = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("d") > 0)).first()
    score = n / (_OWN * n - FOLLOW * linking) if n else 1.0
    inflow = links.join(nodes.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(F.sum(1 / F.col("d")).alias("s"))
    rest = 1 - _OWN * score + FOLLOW * score * F.coalesce("s", F.lit(0.0))
    return nodes.join(inflow, "id", "left").select("id", "d", F.lit(score).alias("score"), rest.alias("rest"))


def changed_state(state: DataFrame, edges: DataFrame, changes: DataFrame) -> DataFrame:
    """``state`` with the nodes, link counts and rests that ``edges`` give it after ``changes``.

    ``edges`` are all links as they are now.  Only the links of nodes whose own
    links changed are looked at; nodes that lost their last link are left out.
    """
    sources = changes.select("src").distinct()
    links = distinct_edges(edges.join(sources, "src", "left_semi")).select("src", "dst", F.lit(1).alias("now"), F.lit(1).alias("before"))
    links = cut_lineage(links.union(changes.select("src", "dst", F.lit(0), -F.col("change"))))
    degrees = links.groupBy("src").agg(F.sum("now").alias("d_now"), F.sum("before").alias("d_before"))
    scores = state.select(F.col("id").alias("src"), "score")
    # A node without incoming links has a score of 1 / 0.95, and new ones start with it.
    degrees = cut_lineage(degrees.join(scores, "src", "left").na.fill(1 / _OWN, ["score"]))

    def share(part: str) -> Column:
        return F.when(F.col(f"d_{part}") > 0, F.col(part) / F.col(f"d_{part}")).otherwise(0.0)

    moved = links.join(degrees, "src").select(F.col("dst").alias("id"), (FOLLOW * F.col("score") * (share("now") - share("before"))).alias("moved"))
    moved = moved.groupBy("id").agg(F.sum("moved").alias("moved"))
    touched = graph_nodes(changes)
    present = edges.select(F.explode(F.array("src", "dst")).alias("id")).join(touched, "id", "left_semi").distinct()
    gone = touched.join(present, "id", "left_anti")
    nodes = state.join(gone, "id", "left_anti").join(present.withColumn("is_present", F.lit(True)), "id", "full")
    nodes = nodes.join(degrees.select(F.col("src").alias("id"), "d_now"), "id", "left").join(moved, "id", "left")
    return nodes.select(
        "id",
        F.coalesce("d_now", "d", F.lit(0)).cast("bigint").alias("d"),
        F.coalesce("score", F.lit(1 / _OWN)).alias("score"),
        (F.coalesce("rest", F.lit(0.0)) + F.coalesce("moved", F.lit(0.0))).alias("rest"),
    )


def _dealt_links(state: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links with the ``rate`` that each takes of its source's rest, and the ``slices`` of sources with very many.

    Dealt out once and cached, the links stay in place in every step.
    """
    rates = state.where("d > 0").select(F.col("id").alias("src"), (FOLLOW / F.col("own") / F.col("d")).alias("rate"))
    links = distinct_edges(edges).where("src <> dst").join(rates, "src")
    slices = F.ceil(F.count(F.lit(1)) / LINKS_PER_SLICE).alias("slices")
    hubs = cut_lineage(distinct_edges(edges).groupBy("src").agg(slices).where("slices > 1"))
    number = F.pmod(F.xxhash64("dst"), F.coalesce("slices", F.lit(1))).alias("slice")
    links = links.join(F.broadcast(hubs), "src", "left").select("src", number, "dst", "rate")
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return links.repartition(parts, "src", "slice").persist(StorageLevel.MEMORY_AND_DISK), hubs


def settle(state: DataFrame, edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The state after every rest above ``tolerance`` was passed on.

    A step reads the links of the nodes with such a rest, and writes only the
    nodes that have been reached so far.  What a node would send to itself over
    and over is added up at once.

    A rest that all nodes have in common fades slowly, by a tenth a step.  Once
    most nodes have a rest to pass on, it is taken off instead: a factor common to all
    scores does not change the weights, and with another one the rests cancel.
    """
    loops = edges.where("src = dst").select(F.col("src").alias("id"), F.lit(True).alias("loop")).distinct()
    own = (_OWN - F.when(F.col("loop"), FOLLOW / F.col("d")).otherwise(0.0)).alias("own")
    state = cut_lineage(state.join(loops, "id", "left").select("id", "d", "score", "rest", own))
    links, hubs = _dealt_links(state, edges)
    large = F.abs("rest") > tolerance
    n, left = state.agg(F.count(F.lit(1)), F.count_if(large)).first()
    reached = state.where(large).select("id", "rest", F.lit(0.0).alias("taken"))
    state = state.withColumn("rest", F.when(large, 0.0).otherwise(F.col("rest")))
    # With all scores divided by `scale`, the rests are those of the equation above.
    scale, evened, all_reached = 1.0, 0, False
    try:
        while left:
            if not all_reached and 2 * left > n:
                more = reached.withColumnRenamed("rest", "more")
                reached = state.join(more, "id", "left").na.fill(0.0, ["more", "taken"]).select("id", (F.col("rest") + F.col("more")).alias("rest"), "taken")
                state, all_reached = state.withColumn("rest", F.lit(0.0)), True
                reached = cut_lineage(reached)
                total = reached.agg(F.sum("rest")).first()[0]
            if all_reached and evened < MAX_EVENED:
                common = total / n
                reached = reached.withColumn("rest", F.col("rest") - common)
                scale, evened = scale - common, evened + 1
            large = F.abs("rest") > tolerance * scale
            senders = reached.where(large).select(F.col("id").alias("src"), "rest").join(F.broadcast(hubs), "src", "left")
            every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce("slices", F.lit(1)) - 1)).alias("slice")
            sent = links.join(senders.select("src", "rest", every), ["src", "slice"])
            sent = sent.select(F.col("dst").alias("id"), (F.col("rate") * F.col("rest")).alias("rest"), F.lit(0.0).alias("taken"))
            kept = reached.select(
                "id",
                F.when(large, 0.0).otherwise(F.col("rest")).alias("rest"),
                (F.col("taken") + F.when(large, F.col("rest")).otherwise(0.0)).alias("taken"),
            )
            seen = Observation()
            passed = kept.union(sent).groupBy("id").agg(F.sum("rest").alias("rest"), F.sum("taken").alias("taken"))
            counts = F.count_if(large).alias("left"), F.sum("rest").alias("total")
            reached = cut_lineage(passed.observe(seen, *counts))
            left, total = seen.get["left"], seen.get["total"]
    finally:
        links.unpersist()
    change = reached.select("id", F.col("rest").alias("more"), "taken")
    return state.join(change, "id", "left").select(
        "id",
        "d",
        ((F.col("score") + F.coalesce("taken", F.lit(0.0)) / F.col("own")) / scale).alias("score"),
        ((F.col("rest") + F.coalesce("more", F.lit(0.0))) / scale).alias("rest"),
    )


def settled_weights(state: DataFrame) -> DataFrame:
    """``id, weight`` of a settled state; the weights sum to the number of nodes."""
    n = state.count()
    # A node without links spreads its weight over the others only, not over itself.
    own_part = _OWN / (_OWN + FOLLOW / (n - 1)) if n > 1 else 1.0
    score = F.col("score") * F.when(F.col("d") == 0, own_part).otherwise(1.0)
    total = state.agg(F.sum(score)).first()[0] or 1.0
    return state.select("id", (score * (n / total)).alias("weight"))
