"""Low-rank rating models: fitting, scoring, parameter search and top-n lists.

Models are ``pyspark.ml`` ALS (explicit feedback, alternating least
squares), always with an explicit regularisation, a seed and
``coldStartStrategy='drop'`` so unseen ids give no row rather than NaN.
Parameter searches fit many models over one cached training set; fits run
on a small thread pool because each one is a chain of short Spark jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmill.operators.ratings import rmse
from webmill.session import fresh_dir


# Ratings per ALS block: enough work per block that small inputs are not
# split into many tiny tasks, and a bounded amount of memory per block.
RATINGS_PER_BLOCK = 100_000
# Users, and items, that one task scores against each other.
FACTORS_PER_BLOCK = 2048
# Concurrent fits of a parameter search.
MAX_CONCURRENT_FITS = 16


def als_blocks(ratings: DataFrame) -> int:
    """User and item block count for ALS: one per ``RATINGS_PER_BLOCK`` ratings.

    The count depends on the data alone, since Spark draws the starting factors
    per block: the same seed gives the same model on any cluster.
    """
    return max(1, -(-ratings.count() // RATINGS_PER_BLOCK))


def als(rank: int, iterations: int, reg: float, seed: int = 42, user: str = "user", item: str = "item",
        rating: str = "rating", blocks: int = 10) -> ALS:
    """An explicit-feedback ALS estimator with every default made explicit."""
    return ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        seed=seed,
        userCol=user,
        itemCol=item,
        ratingCol=rating,
        implicitPrefs=False,
        nonnegative=False,
        coldStartStrategy="drop",
        checkpointInterval=10,
    )


def als_fit(train: DataFrame, rank: int, iterations: int, reg: float, seed: int = 42,
            blocks: int | None = None) -> ALSModel:
    """Fit ALS to ``user, item, rating`` rows (blocks sized from the data unless given)."""
    return als(rank, iterations, reg, seed, blocks=blocks or als_blocks(train)).fit(train)


def als_predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction``; pairs with an id the model has not seen are dropped.

    One output row per input row: a pair rated twice is scored twice, never
    joined into the product of its repeats.
    """
    return model.transform(pairs)


def shuffled_predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """:func:`als_predict` for searches with many models: no factor passes through the driver.

    Spark broadcasts factor tables of a few MB, which is quick for one model but
    adds up over hundreds; merge joins leave them on the executors.
    """
    p, q = (
        factors.select(F.col("id").alias(name), F.col("features").alias(f"{name}_factor")).hint("merge")
        for name, factors in (("user", model.userFactors), ("item", model.itemFactors))
    )
    dot = F.lit(0.0).cast("float")
    for i in range(model.rank):
        dot = dot + F.col("user_factor")[i] * F.col("item_factor")[i]
    scored = pairs.join(p, "user").join(q, "item").withColumn("prediction", dot)
    return scored.select(*pairs.columns, "prediction").dropna(subset=["prediction"])


def save_model(model: ALSModel, path: str) -> ALSModel:
    """Save (replacing earlier output) and load the model back.

    A loaded model reads its factors when they are used, so the returned one has
    a folder of its own that later saves leave alone.
    """
    own = fresh_dir(model.userFactors.sparkSession, "models")
    model.write().save(own)
    loaded = ALSModel.load(own)
    loaded.write().overwrite().save(path)
    return loaded


def fit_and_score(
    train: DataFrame, held: DataFrame, params: tuple[int, float, int], seed: int = 42, blocks: int | None = None
) -> float | None:
    """RMSE on ``held`` of a fit with ``(rank, reg, iterations)``."""
    rank, reg, iterations = params
    model = als_fit(train, rank, iterations, reg, seed, blocks)
    return rmse(shuffled_predict(model, held))


def fit_grid(
    train: DataFrame,
    validation: DataFrame,
    grid: Sequence[tuple[int, float, int]],
    seed: int = 42,
    parallelism: int | None = None,
) -> list[float | None]:
    """Validation RMSE of one fit per ``(rank, reg, iterations)``, in grid order.

    Fits run concurrently (one per core, at most ``MAX_CONCURRENT_FITS``);
    each is a chain of short jobs, so concurrent fits keep the cluster busy.
    """
    train = train.select("user", "item", "rating").persist(StorageLevel.MEMORY_AND_DISK)
    validation = validation.select("user", "item", "rating").persist(StorageLevel.MEMORY_AND_DISK)
    workers = parallelism or min(MAX_CONCURRENT_FITS, train.sparkSession.sparkContext.defaultParallelism)
    try:
        blocks = als_blocks(train)
        with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
            return list(pool.map(lambda p: fit_and_score(train, validation, p, seed, blocks), grid))
    finally:
        train.unpersist()
        validation.unpersist()


def best_index(scores: Iterable[float | None]) -> int | None:
    """Index of the lowest score, the earliest one on ties."""
    best = None
    for i, s in enumerate(scores):
        if s is not None and (best is None or s < best[1]):
            best = (i, s)
    return None if best is None else best[0]


def recommend_top_n(
    model: ALSModel | Factors,
    rated: DataFrame,
    n: int = 10,
    user: str = "user",
    item: str = "item",
) -> DataFrame:
    """Each model user's ``n`` best unrated items: ``user, position, item, score``.

    ``rated`` holds the ``user, item`` pairs to skip; items with equal scores are
    ordered by id.  Users and items are dealt into blocks of about
    ``FACTORS_PER_BLOCK``.  A task scores one block of users against one of
    items, leaves out the rated pairs and keeps ``n`` items per user, so neither
    a heavy rater nor a tie can push an item out of the list.
    """
    users, items = model.userFactors, model.itemFactors
    user_blocks, item_blocks = (max(1, -(-f.count() // FACTORS_PER_BLOCK)) for f in (users, items))

    def block(column: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(F.col(column).cast("int")), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = users.select(block("id", user_blocks).alias("ub"), every(item_blocks).alias("ib"), F.lit(True).alias("is_user"), "id", "features")
    right = items.select(every(user_blocks).alias("ub"), block("id", item_blocks).alias("ib"), F.lit(False).alias("is_user"), "id", "features")
    skipped = rated.select(
        block(user, user_blocks).alias("ub"), block(item, item_blocks).alias("ib"),
        F.col(user).cast("int").alias("user"), F.col(item).cast("int").alias("item"),
    )

    def best(factors: pd.DataFrame, skip: pd.DataFrame) -> pd.DataFrame:
        factors = factors.sort_values("id")
        own, others = factors[factors["is_user"]], factors[~factors["is_user"]]
        if own.empty or others.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []})
        a, b = (np.array(f["features"].tolist(), np.float64) for f in (own, others))
        scores = (a @ b.T).astype(np.float32) + np.float32(0)  # no negative zeros
        at = pd.Index(own["id"]).get_indexer(skip["user"]), pd.Index(others["id"]).get_indexer(skip["item"])
        known = (at[0] >= 0) & (at[1] >= 0)
        scores[at[0][known], at[1][known]] = -np.inf
        order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
        found = pd.DataFrame({
            "user": np.repeat(own["id"].to_numpy(), order.shape[1]),
            "item": others["id"].to_numpy()[order.ravel()],
            "score": np.take_along_axis(scores, order, 1).ravel(),
        })
        return found[found["score"] > -np.inf]

    blocks = left.union(right).groupBy("ub", "ib").cogroup(skipped.groupBy("ub", "ib"))
    found = blocks.applyInPandas(best, "user int, item int, score float")
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item").asc())
    found = found.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)
    return found.select(F.col("user").alias(user), "position", F.col("item").alias(item), "score")


@dataclass
class Factors:
    """Factors of users and items (``id, features``), as a fitted model has them."""

    userFactors: DataFrame
    itemFactors: DataFrame


def user_factors(known: DataFrame, item_factors: DataFrame, rank: int, reg: float) -> DataFrame:
    """The factor that a fit would give each user for their ratings, the items staying as they are.

    ``known`` has ``user, item, rating``; items without a factor are ignored, and
    users without any other get no row.  Returns ``id, features``.

    Each user needs one small system of equations.  Its coefficients are sums
    over the ratings, so a user with very many is added up in many tasks.
    """
    items = item_factors.select(F.col("id").alias("item"), F.transform("features", lambda x: x.cast("double")).alias("q"))
    rows, q = known.join(items, "item"), [F.col("q")[i] for i in range(rank)]
    products = F.array(*[F.sum(q[i] * q[j]) for i in range(rank) for j in range(i + 1)])
    weighted = F.array(*[F.sum(F.col("rating") * x) for x in q])
    sums = rows.groupBy("user").agg(products.alias("products"), weighted.alias("weighted"), F.count("*").alias("n"))

    def solve(products: pd.Series, weighted: pd.Series, n: pd.Series) -> pd.Series:
        system = np.zeros((len(n), rank, rank))
        low = np.tril_indices(rank)
        system[:, low[0], low[1]] = system[:, low[1], low[0]] = np.stack(products.to_numpy())
        system += reg * n.to_numpy()[:, None, None] * np.eye(rank)
        return pd.Series(list(np.linalg.solve(system, np.stack(weighted.to_numpy())[:, :, None])[:, :, 0]))

    solve.__annotations__ = {"products": pd.Series, "weighted": pd.Series, "n": pd.Series, "return": pd.Series}
    features = F.pandas_udf(solve, "array<float>")
    return sums.select(F.col("user").alias("id"), features("products", "weighted", "n").alias("features"))
