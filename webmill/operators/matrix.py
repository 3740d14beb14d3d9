"""Dense-row matrix operators: melting, clamping, column similarity, factorisation.

Rows are ``features array<double>`` of a fixed width.  Column cosines need
the Gram matrix ``X^T X``; each task multiplies its own rows with NumPy and
emits one partial upper triangle, and Spark sums the partials by ``(i, j)``.
The shuffle carries ``partitions x width^2 / 2`` numbers whatever the row
count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmill.functions.vectors import dot, squared_norm, uniform_hash
from webmill.operators.recommend import als_fit


def melt_vectors(vectors: DataFrame, id_col: str = "line_no") -> DataFrame:
    """Dense rows to coordinate triples ``i, j, value``."""
    return vectors.select(F.col(id_col).alias("i"), F.posexplode("features").alias("j", "value")).select(
        "i", F.col("j").cast("int"), "value"
    )


def clamp_negatives(vectors: DataFrame) -> DataFrame:
    """Negative elements become 0.0; NULLs and other values are kept."""
    return vectors.withColumn(
        "features", F.transform("features", lambda x: F.when(x < 0, F.lit(0.0)).otherwise(x))
    )


def _partial_gram(width: int):
    upper = np.triu_indices(width)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((width, width))
        for pdf in batches:
            if len(pdf):
                x = np.vstack(pdf["features"].to_numpy()).astype(float)
                acc += x.T @ x
        yield pd.DataFrame({"i": upper[0].astype("int32"), "j": upper[1].astype("int32"), "value": acc[upper]})

    return run


def gram_matrix(vectors: DataFrame, width: int) -> DataFrame:
    """``i, j, value`` for ``i <= j``: sums over rows of ``x_i * x_j``.

    Rows must have exactly ``width`` non-NULL elements.
    """
    partial = vectors.select("features").mapInPandas(_partial_gram(width), "i int, j int, value double")
    return partial.groupBy("i", "j").agg(F.sum("value").alias("value"))


def column_similarities(vectors: DataFrame, width: int) -> DataFrame:
    """Exact cosine between every pair of columns ``i < j``; NULL when a column is all zero."""
    gram = gram_matrix(vectors, width)
    norms = gram.where(F.col("i") == F.col("j")).select(F.col("i").alias("k"), F.sqrt("value").alias("norm"))
    pairs = gram.where(F.col("i") < F.col("j"))
    ni = norms.select(F.col("k").alias("i"), F.col("norm").alias("ni"))
    nj = norms.select(F.col("k").alias("j"), F.col("norm").alias("nj"))
    denom = F.col("ni") * F.col("nj")
    return pairs.join(ni, "i").join(nj, "j").select(
        "i", "j", F.when(denom > 0, F.col("value") / denom).alias("value")
    )


def column_stats(vectors: DataFrame, width: int) -> tuple[list[float], list[float]]:
    """Euclidean norm and largest absolute value of each column (one pass, two numbers per column)."""
    f = F.col("features")
    aggs = []
    for k in range(width):
        aggs.append(F.sum(F.get(f, k) * F.get(f, k)).alias(f"s{k}"))
        aggs.append(F.max(F.abs(F.get(f, k))).alias(f"m{k}"))
    row = vectors.agg(*aggs).first()
    norms = [float(row[f"s{k}"] or 0.0) ** 0.5 for k in range(width)]
    maxes = [float(row[f"m{k}"] or 0.0) for k in range(width)]
    return norms, maxes


def approx_column_similarities(
    vectors: DataFrame, width: int, threshold: float = 0.1, seed: int = 42, id_col: str = "line_no"
) -> DataFrame:
    """Sampled (DIMSUM) estimates of column cosines, accurate for pairs above ``threshold``.

    Columns are first scaled by their largest absolute value, which leaves
    cosines unchanged and puts every entry in [-1, 1] as the sampling bound
    assumes.  Each non-zero entry of column ``c`` is then kept with
    probability ``p_c = min(1, sqrt(g) / |c|)`` where ``g = 10 ln(width) / threshold``,
    and kept pairs contribute ``x_i x_j / (min(sqrt g, |c_i|) min(sqrt g, |c_j|))``;
    the sum is an unbiased estimate of the cosine.  Long, heavy columns are
    sampled down, so the pairs shuffled stop growing with the row count.
    Draws are hashes of the row id, so a recomputed task samples the same
    entries.  Returns ``i, j, value`` for ``i < j`` pairs that were sampled.
    """
    norms, maxes = column_stats(vectors, width)
    scale = [m if m > 0 else 1.0 for m in maxes]
    mag = [(n / s) if n > 0 else 1.0 for n, s in zip(norms, scale)]
    gamma = 10.0 * math.log(max(width, 2)) / threshold
    sg = math.sqrt(gamma)
    inv = F.array(*[F.lit(1.0 / s) for s in scale])
    p = F.array(*[F.lit(min(1.0, sg / m)) for m in mag])
    q = F.array(*[F.lit(min(sg, m)) for m in mag])
    entries = F.filter(
        F.transform("features", lambda x, k: F.struct(k.alias("k"), (x * F.get(inv, k)).alias("x"))),
        lambda e: (e["x"] != 0) & (uniform_hash(F.col(id_col), e["k"], F.lit(seed)) < F.get(p, e["k"])),
    )
    kept = F.col("_entries")
    pairs = F.flatten(
        F.transform(
            kept,
            lambda a, ia: F.transform(
                F.slice(kept, ia + 2, F.lit(width)),
                lambda b: F.struct(
                    a["k"].alias("i"),
                    b["k"].alias("j"),
                    (a["x"] * b["x"] / (F.get(q, a["k"]) * F.get(q, b["k"]))).alias("v"),
                ),
            ),
        )
    )
    # The sampled entries are their own column, referenced twice below, so
    # the optimizer keeps them computed once per row.
    return (
        vectors.select(entries.alias("_entries"))
        .select(F.inline(pairs))
        .groupBy("i", "j")
        .agg(F.sum("v").alias("value"))
        .select(F.col("i").cast("int"), F.col("j").cast("int"), "value")
    )


def positive_cells(ratings: DataFrame) -> DataFrame:
    """Observed cells of a partly observed matrix: zeros mean missing."""
    return ratings.where(F.col("rating") > 0)


def factorize_matrix(cells: DataFrame, rank: int, beta: float = 0.02, iterations: int = 20, seed: int = 42) -> ALSModel:
    """Regularised rank-``rank`` fit of ``user, item, rating`` cells, no sign constraint.

    Solved by alternating least squares with ``regParam = beta / 2``: Spark
    scales each factor's penalty by its number of cells, as the sum over cells
    in :func:`factorization_loss` does.
    """
    return als_fit(cells, rank, iterations, beta / 2, seed)


def factorization_loss(cells: DataFrame, p: DataFrame, q: DataFrame, beta: float) -> DataFrame:
    """``n, loss``: sum over cells of ``(r - p.q)^2 + (beta/2)(|p|^2 + |q|^2)``.

    ``p`` and ``q`` have ``id, features``; a cell whose factor is missing is
    left out.
    """
    pu = p.select(F.col("id").alias("user"), F.col("features").alias("pu"))
    qi = q.select(F.col("id").alias("item"), F.col("features").alias("qi"))
    term = F.pow(F.col("rating") - dot(F.col("pu"), F.col("qi")), 2) + F.lit(beta / 2) * (
        squared_norm(F.col("pu")) + squared_norm(F.col("qi"))
    )
    return cells.join(pu, "user").join(qi, "item").agg(F.count("*").alias("n"), F.sum(term).alias("loss"))


def reconstruct_matrix(p: DataFrame, q: DataFrame, pairs: DataFrame) -> DataFrame:
    """``i, j, value = p_i . q_j`` at the given ``user, item`` positions (each once)."""
    pu = p.select(F.col("id").alias("user"), F.col("features").alias("pu"))
    qi = q.select(F.col("id").alias("item"), F.col("features").alias("qi"))
    return (
        pairs.select("user", "item").distinct()
        .join(pu, "user")
        .join(qi, "item")
        .select(F.col("user").alias("i"), F.col("item").alias("j"), dot(F.col("pu"), F.col("qi")).alias("value"))
    )
