"""Link-graph operators: nodes, adjacency and the damped link ranking.

The ranking keeps 5% of a node's weight in place, spreads 85% along its
distinct out-links, and adds a constant 0.10.  A node with no out-links
(dangling) spreads its 85% share evenly over every *other* node.  With
``N`` nodes, ``d(u)`` distinct targets of ``u`` and ``D`` the total weight of
dangling nodes, one step is

    w'(v) = 0.05 w(v) + 0.85 (S(v) + (D - [d(v) = 0] w(v)) / (N - 1)) + 0.10

where ``S(v)`` sums ``w(u) / d(u)`` over distinct edges ``u -> v``.  Weights
start at 1 and always sum to ``N``.

Edges stay rows (never adjacency arrays, which are unbounded for hubs).  Each
step is one join of the edges with the senders' shares and one aggregation
by node, combined map-side so a hub target does not skew the shuffle.
Every finished step is written to a state folder and read back, which cuts
the lineage and lets a stopped run resume from its last finished step.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

STAY, FOLLOW, CONSTANT = 0.05, 0.85, 0.10
#: Out-links of one node that are kept together; a node with more is split into slices.
LINKS_PER_SLICE = 100_000


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every id occurring as a source or a target (``id``)."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Edges ``src, dst`` with repeats merged; self-loops kept."""
    return edges.select("src", "dst").distinct()


def dealt_edges(edges: DataFrame) -> DataFrame:
    """Distinct edges with a ``slice`` of their source, partitioned by both.

    Cached like this they stay in place in every ranking step, and a hub's
    links lie in several partitions.
    """
    e = distinct_edges(edges)
    degree = e.groupBy("src").agg(F.count("*").alias("d"))
    sliced = e.join(degree, "src").select("src", F.pmod(F.xxhash64("dst"), _slices(F.col("d"))).alias("slice"), "dst")
    return sliced.repartition(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), "src", "slice")


def _slices(degree: Column) -> Column:
    return F.ceil(degree / LINKS_PER_SLICE).cast("bigint")


def graph_adjacency(edges: DataFrame) -> DataFrame:
    """``id, targets, out_degree, weight`` for every node, sinks included.

    The target arrays are the requested output here; the ranking itself
    never builds them.
    """
    e = distinct_edges(edges)
    targets = e.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("targets"))
    return (
        graph_nodes(edges)
        .join(targets, "id", "left")
        .select(
            "id",
            F.coalesce("targets", F.array().cast("array<bigint>")).alias("targets"),
            F.coalesce(F.size("targets"), F.lit(0)).cast("bigint").alias("out_degree"),
            F.lit(1.0).alias("weight"),
        )
    )


def initial_nodes(edges: DataFrame) -> DataFrame:
    """``id, d, w, p``: out-degree, weight 1 and previous weight 1 for every node.

    ``edges`` must already be distinct (see :func:`distinct_edges`).
    """
    degree = edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("d"))
    return graph_nodes(edges).join(degree, "id", "left").select(
        "id",
        F.coalesce("d", F.lit(0)).cast("bigint").alias("d"),
        F.lit(1.0).alias("w"),
        F.lit(1.0).alias("p"),
    )


def rank_step(nodes: DataFrame, edges: DataFrame, n_nodes: int, dangling: float, back_edges: bool = False) -> DataFrame:
    """One ranking step over ``nodes`` (``id, d, w, p``) and distinct ``edges``.

    ``n_nodes`` is N and ``dangling`` is D, both scalars of the current
    weights.  With ``back_edges`` the constant share is ``0.10 * p`` where
    ``p`` is the weight one step earlier.

    The senders' shares are joined to the edges (broadcast when the node
    table is small, a shuffle join otherwise); the shares arriving at each
    target and the target's own row are then combined in one aggregation,
    partially aggregated before its single shuffle.  Edges from
    :func:`dealt_edges` are not shuffled again.
    """
    shares = nodes.where(F.col("d") > 0).select(F.col("id").alias("src"), (F.col("w") / F.col("d")).alias("s"), "d")
    keys = ["src"]
    if "slice" in edges.columns:
        keys = ["src", "slice"]
        shares = shares.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), _slices(F.col("d")) - 1)))
    none = F.lit(None)
    inflow = edges.join(shares.drop("d"), keys).select(
        F.col("dst").alias("id"), "s", none.cast("bigint").alias("d"), none.cast("double").alias("w"),
        none.cast("double").alias("p"),
    )
    own = nodes.select("id", F.lit(0.0).alias("s"), "d", "w", "p")
    merged = own.unionByName(inflow).groupBy("id").agg(
        F.sum("s").alias("S"), F.max("d").alias("d"), F.max("w").alias("w"), F.max("p").alias("p")
    )
    own_dangling = F.when(F.col("d") == 0, F.col("w")).otherwise(F.lit(0.0))
    spread: Column = (
        (F.lit(dangling) - own_dangling) / F.lit(n_nodes - 1) if n_nodes > 1 else F.lit(0.0)
    )
    constant = F.lit(CONSTANT) * F.col("p") if back_edges else F.lit(CONSTANT)
    new_w = F.lit(STAY) * F.col("w") + F.lit(FOLLOW) * (F.col("S") + spread) + constant
    return merged.select("id", "d", new_w.alias("w"), (F.col("w") if back_edges else F.lit(1.0)).alias("p"))


def dangling_weight(nodes: DataFrame) -> float:
    """D: the total weight of nodes without out-links (one scalar aggregate)."""
    v = nodes.where(F.col("d") == 0).agg(F.sum("w")).first()[0]
    return float(v or 0.0)


def _committed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished: its committer leaves ``_SUCCESS`` last."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _fingerprint(edges: DataFrame) -> str:
    """The number of distinct edges and an order-free hash of them."""
    hashes = F.xxhash64("src", "dst"), F.xxhash64("dst", F.lit(1), "src")
    count, first, second = edges.agg(F.count(F.lit(1)), *[F.bit_xor(h) for h in hashes]).first()
    return f"edges-{count}-{(first or 0) & (2**64 - 1):016x}{(second or 0) & (2**64 - 1):016x}"


def _last_finished_step(spark: SparkSession, state_dir: str, iterations: int) -> int:
    for k in range(iterations, -1, -1):
        if _committed(spark, f"{state_dir}/step-{k}"):
            return k
    return -1


def pagerank(
    edges: DataFrame,
    iterations: int,
    state_dir: str,
    back_edges: bool = False,
) -> DataFrame:
    """Weights ``id, weight`` after ``iterations`` steps, without convergence test.

    ``state_dir`` is a shared folder for these parameters.  Inside it, every
    set of edges has a folder of its own, named by their number and a hash of
    them all: step ``k`` is written there as ``step-k``, and a rerun over the
    same edges resumes from the last committed step.  Each step is one Spark job:
    the next step's dangling weight is observed while the step is written.
    """
    spark = edges.sparkSession
    e = dealt_edges(edges).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        state_dir = f"{state_dir}/{_fingerprint(e)}"
        start = _last_finished_step(spark, state_dir, iterations)
        if start < 0:
            seen = Observation()
            counted = initial_nodes(e).observe(
                seen, F.count("*").alias("N"), F.sum(F.when(F.col("d") == 0, F.col("w")).otherwise(0.0)).alias("D")
            )
            counted.write.mode("overwrite").parquet(f"{state_dir}/step-0")
            n_nodes, dangling, start = int(seen.get["N"]), float(seen.get["D"] or 0.0), 0
            nodes = spark.read.schema(counted.schema).parquet(f"{state_dir}/step-0")
        else:
            nodes = spark.read.parquet(f"{state_dir}/step-{start}")
            n_nodes, dangling = nodes.count(), dangling_weight(nodes)
        for k in range(start + 1, iterations + 1):
            seen = Observation()
            nxt = rank_step(nodes, e, n_nodes, dangling, back_edges).observe(
                seen, F.sum(F.when(F.col("d") == 0, F.col("w")).otherwise(F.lit(0.0))).alias("D")
            )
            nxt.write.mode("overwrite").parquet(f"{state_dir}/step-{k}")
            dangling = float(seen.get["D"] or 0.0)
            nodes = spark.read.schema(nxt.schema).parquet(f"{state_dir}/step-{k}")
    finally:
        e.unpersist()
    return nodes.select("id", F.col("w").alias("weight"))


def top_ranked_nodes(ranks: DataFrame, k: int = 100, label_col: str | None = None) -> DataFrame:
    """The ``k`` heaviest nodes, by weight rounded to 9 decimals, then id or label.

    A per-task top-k merged into one list of k rows; ``position`` is 1..k.
    """
    tie = F.col(label_col) if label_col else F.col("id")
    key = [F.round("weight", 9).desc(), tie.asc()]
    top = ranks.orderBy(*key).limit(k)
    cols = ["id", "weight"] if not label_col else [label_col, "id", "weight"]
    return top.select(F.row_number().over(Window.orderBy(*key)).cast("int").alias("position"), *cols)
