"""Clustering: k-means of feature vectors and power iteration clustering.

Both use ``pyspark.ml``.  The cost of a set of centres is computed in one
pass: ``k`` is a small parameter, so the centres travel with the function
and every point finds its nearest centre without a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel, PowerIterationClustering
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kmeans_fit(
    points: DataFrame, k: int, iterations: int = 10, seed: int = 42, weight: str | None = None
) -> KMeansModel:
    """K-means from random starting centres on ``features array<double>``; ``weight`` may name a column of weights."""
    data = points.select(array_to_vector("features").alias("features"), *([weight] if weight else []))
    estimator = KMeans(k=k, maxIter=iterations, initMode="random", seed=seed, featuresCol="features")
    return (estimator.setWeightCol(weight) if weight else estimator).fit(data)


def kmeans_assign(model: KMeansModel, points: DataFrame, id_col: str = "line_no") -> DataFrame:
    """``id_col, cluster``: each point's nearest fitted centre."""
    data = points.select(id_col, array_to_vector("features").alias("features"))
    return model.transform(data).select(id_col, F.col("prediction").cast("int").alias("cluster"))


#: Numbers that a task holds at a time while it compares points with all centres.
BLOCK_VALUES = 131_072
#: Centres that all move less than this have settled, as in Spark's k-means.
SETTLED = 1e-4


def _nearest(centres: np.ndarray) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]:
    """A function that gives the points of a batch, and the index of the centre nearest to each.

    The nearest centre has the largest ``x.c - |c|^2 / 2``, so one matrix product
    compares a block of points with all centres.  Measured from the middle of the
    centres, the products stay small and exact.
    """
    middle = np.median(centres, axis=0)
    c = centres - middle
    table = np.vstack([c.T, -(c**2).sum(axis=1) / 2])
    step = max(1, BLOCK_VALUES // len(c))

    def find(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
        rows = np.hstack([x - middle, np.ones((len(x), 1))])
        return x, np.concatenate([(rows[at : at + step] @ table).argmax(axis=1) for at in range(0, len(x), step)])

    return find


def _nearest_sums(centres: np.ndarray):
    find, names = _nearest(centres), ["centre", "n", *(f"s{j}" for j in range(centres.shape[1]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((centres.shape[1] + 1, len(centres)))
        for batch in batches:
            if batch.num_rows:
                x, nearest = find(batch)
                for total, column in zip(sums, [np.ones(len(x)), *x.T]):
                    total += np.bincount(nearest, column, len(centres))
        found = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(found), *(pa.array(total[found]) for total in sums)], names)

    return run, ", ".join(["centre long", *(f"{name} double" for name in names[1:])])


def kmeans_refine(points: DataFrame, centres: Sequence[Sequence[float]], iterations: int = 10) -> np.ndarray:
    """The centres that k-means reaches from ``centres``: those of :func:`kmeans_fit`, also quickly for thousands.

    Each iteration moves every centre to the mean of the points nearest to it; one
    without points stays.  It ends early when no centre moves any more.  Tasks add
    up their own points, so one row per centre reaches the driver.
    """
    centres = np.array(centres, dtype=float)
    for _ in range(iterations):
        run, schema = _nearest_sums(centres)
        sums = points.select("features").mapInArrow(run, schema).groupBy("centre")
        found = sums.sum(*[field.split()[0] for field in schema.split(", ")[1:]]).toPandas().to_numpy()
        moved = centres.copy()
        moved[found[:, 0].astype(int)] = found[:, 2:] / found[:, 1:2]
        settled = ((moved - centres) ** 2).sum(axis=1).max() <= SETTLED**2
        centres = moved
        if settled:
            break
    return centres


def _nearest_cost(centres: np.ndarray):
    find = _nearest(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, total_sq = 0.0, 0.0
        for batch in batches:
            if batch.num_rows:
                x, nearest = find(batch)
                d2 = ((x - centres[nearest]) ** 2).sum(axis=1)
                total += float(np.sqrt(d2).sum())
                total_sq += float(d2.sum())
        yield pa.RecordBatch.from_pydict({"sum_distance": [total], "sum_squared": [total_sq]})

    return run


def kmeans_cost(points: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """``sum_distance, sum_squared``: each point to its nearest centre.

    Both sums are reported, since cost reports differ on which one they
    mean; the squared sum is the usual k-means cost.  Each task compares its
    points with the ``k`` centres in NumPy and emits one partial sum pair;
    ``k`` is a small parameter, so the centres travel with the function.
    """
    table = np.asarray(centres, dtype=float)
    partial = points.select("features").mapInArrow(_nearest_cost(table), "sum_distance double, sum_squared double")
    return partial.agg(F.sum("sum_distance").alias("sum_distance"), F.sum("sum_squared").alias("sum_squared"))


def pic_cluster(affinities: DataFrame, k: int = 2, iterations: int = 10) -> DataFrame:
    """Power iteration clustering of ``src, dst, weight`` affinities into ``id, cluster``.

    Each undirected pair is given once.  The starting vector is random
    (Spark seeds it per partition); degree-based starts fail to separate
    equal-degree groups such as two cliques joined by one weak edge.
    """
    pic = PowerIterationClustering(
        k=k, maxIter=iterations, initMode="random", srcCol="src", dstCol="dst", weightCol="weight"
    )
    return pic.assignClusters(affinities).select(F.col("id"), F.col("cluster").cast("int"))
