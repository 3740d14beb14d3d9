"""Mixing sources to target weights, with documents that may belong to several.

Documents are first summed by *membership pattern*: the set of sources they
belong to.  The tokens of each pattern are then routed to the quotas of its
sources as a minimum-cost flow, where the first use of a document is free and
every further use costs more than the one before it (a convex cost), so that
nothing is repeated while unused text remains.  The flow only sees one row per
pattern and source.  Finally each pattern takes its documents in a seeded
random order until its share of the flow is used up.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Buckets of the seeded order; running sums are taken over buckets first, then inside each.
BUCKETS = 4096


def water_filled_targets(
    sizes: Mapping[str | None, int],
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_repeats: float = 2.0,
) -> dict[str | None, float]:
    """Target tokens of every source.

    Sources take ``weights`` in turn, ordered by name with null last, and share
    ``total_share`` of all tokens.  No target exceeds ``max_repeats`` times the
    size of its source; what is cut off goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left = min(total_share, max_repeats) * sum(sizes.values())
    open_names = names
    while open_names:
        unit = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if unit * weight[s] >= max_repeats * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_names}
        for s in full:
            targets[s] = max_repeats * sizes[s]
            left -= targets[s]
        open_names = [s for s in open_names if s not in targets]
    return targets


def route_tokens(
    capacity: Mapping[tuple, int], quotas: Mapping[str | None, float], max_repeats: int = 2
) -> dict[tuple, int]:
    """Tokens that each membership pattern gives, by minimum-cost flow.

    ``capacity`` maps a pattern (a tuple of sources) to its tokens.  Repetition
    ``r`` of a token costs ``r`` squared.  The flow grows along cheapest
    augmenting paths, so it fills the quotas as far as the patterns allow.
    """
    patterns, sources = list(capacity), list(quotas)
    at = {("p", p): i + 1 for i, p in enumerate(patterns)}
    at |= {("s", s): len(patterns) + 1 + i for i, s in enumerate(sources)}
    start, end = 0, len(at) + 1
    edges: list[list] = []  # head, free capacity, cost; the next entry is the edge back
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def connect(a: int, b: int, free: int, cost: int) -> int:
        for tail, head, room, price in ((a, b, free, cost), (b, a, 0, -cost)):
            out[tail].append(len(edges))
            edges.append([head, room, price])
        return len(edges) - 2

    uses = {
        p: [connect(start, at["p", p], capacity[p], r * r) for r in range(max_repeats)] for p in patterns
    }
    for p in patterns:
        for s in p:
            connect(at["p", p], at["s", s], max_repeats * capacity[p], 0)
    for s in sources:
        connect(at["s", s], end, round(quotas[s]), 0)

    height = [0] * (end + 1)
    while True:
        cost, came = [float("inf")] * (end + 1), [-1] * (end + 1)
        cost[start], queue = 0, [(0, start)]
        while queue:
            c, node = heapq.heappop(queue)
            if c > cost[node]:
                continue
            for e in out[node]:
                head, free, price = edges[e]
                reduced = c + price + height[node] - height[head]
                if free > 0 and reduced < cost[head]:
                    cost[head], came[head] = reduced, e
                    heapq.heappush(queue, (reduced, head))
        if came[end] < 0:
            break
        height = [h + c if c < float("inf") else h for h, c in zip(height, cost)]
        path, node = [], end
        while node != start:
            path.append(came[node])
            node = edges[came[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
    return {p: sum(edges[e ^ 1][1] for e in uses[p]) for p in patterns}


def mix(docs: DataFrame, quotas: Mapping[str | None, float], seed: int = 0, max_repeats: int = 2) -> DataFrame:
    """How much of every document the mix takes.

    ``docs`` has ``doc_id``, ``size`` and ``sources`` (an array, which may hold
    null for "no source").  Returns these columns and ``taken``: the size times
    the number of uses.  The document at the cut of a pattern may give only a
    part, so that every source meets its quota.  A document without words gives
    nothing.  The same rows and seed always give the same result; rows that
    repeat an id stand next to each other in the seeded order.
    """
    order = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    keyed = docs.select(
        "doc_id",
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.array_sort(F.array_distinct("sources")).alias("sources"),
        order.alias("order"),
        F.pmod(order, F.lit(BUCKETS)).alias("bucket"),
    )
    sums = keyed.groupBy("sources").agg(F.sum("size").alias("size")).collect()
    capacity = {tuple(r["sources"]): r["size"] for r in sums}
    flow = route_tokens(capacity, quotas, max_repeats)
    shares = [(list(p), *divmod(flow[p], max(size, 1))) for p, size in capacity.items()]
    schema = "sources array<string>, uses long, rest long"
    plan = F.broadcast(docs.sparkSession.createDataFrame(shares, schema))  # one row per pattern

    # Position of each document in the seeded order of its pattern: the size of
    # the buckets before its own, and of the documents before it in the bucket.
    buckets = keyed.groupBy("sources", "bucket").agg(F.sum("size").alias("filled"))
    earlier = Window.partitionBy("sources").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("sources", "bucket", F.coalesce(F.sum("filled").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("sources", "bucket").orderBy("order", "doc_id", "size")
    inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = keyed.withColumn("inside", F.sum("size").over(inside)).join(buckets, ["sources", "bucket"])
    free = F.col("rest") - (F.col("before") + F.col("inside") - F.col("size"))
    part = F.greatest(F.lit(0), F.least("size", free))
    return placed.join(plan, "sources").select(
        "doc_id", "size", "sources", (F.col("uses") * F.col("size") + part).cast("long").alias("taken")
    )
