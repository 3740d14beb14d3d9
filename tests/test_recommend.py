import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from webmill.operators import ratings as rops
from webmill.operators import recommend as rec
from webmill.plans import ratings as jobs
from webmill.plans import vectors


@pytest.fixture(scope="module")
def planted(spark):
    """A seeded rank-2 rating matrix, split into train and held-out cells."""
    rng = np.random.default_rng(7)
    users, items = 40, 30
    p = rng.normal(size=(users, 2))
    q = rng.normal(size=(items, 2))
    rows = []
    for u in range(users):
        for i in range(items):
            if rng.random() < 0.6:
                rows.append((u, i, float(p[u] @ q[i] + rng.normal(scale=0.05)), bool(rng.random() < 0.8)))
    df = spark.createDataFrame(rows, "user int, item int, rating double, is_train boolean")
    return df.where("is_train").drop("is_train"), df.where("not is_train").drop("is_train")


def test_model_beats_predicting_zero_and_reloads(spark, planted):
    train, held = planted
    model = rec.als_fit(train, 4, 15, 0.01, seed=3)
    scored = rec.als_predict(model, held)
    err = rops.rmse(scored)
    zero = held.selectExpr("sqrt(avg(rating * rating))").first()[0]
    assert err < 0.5 * zero
    reloaded = rec.save_model(model, tempfile.mkdtemp(prefix="run-") + "/model")
    a = {(r.user, r.item): r.prediction for r in scored.collect()}
    b = {(r.user, r.item): r.prediction for r in rec.als_predict(reloaded, held).collect()}
    assert a == b


def test_grid_winner_is_lowest(spark, planted):
    train, held = planted
    grid = [(2, 0.01, 5), (4, 0.01, 5), (4, 10.0, 5)]
    scores = rec.fit_grid(train, held, grid, seed=3, parallelism=2)
    best = rec.best_index(scores)
    assert scores[best] == min(scores)
    assert rec.best_index([1.0, 0.5, 0.5]) == 1


def test_search_scores_as_the_model_does_without_broadcasts(spark, planted):
    train, held = planted
    model = rec.als_fit(train, 3, 5, 0.05, seed=5)
    unseen = held.union(spark.createDataFrame([(999, 1, 0.0)], held.schema))
    scored = rec.shuffled_predict(model, unseen)
    assert "Broadcast" not in scored._jdf.queryExecution().executedPlan().toString()
    want = {(r.user, r.item): r.prediction for r in rec.als_predict(model, unseen).collect()}
    assert {(r.user, r.item): r.prediction for r in scored.collect()} == pytest.approx(want, abs=1e-5)


def test_grid_search_never_broadcasts_factors(spark, data_root, monkeypatch):
    """The best model's test error is scored like all others, by merge joins."""
    monkeypatch.setattr(jobs, "GRID_RANKS", (2, 3))
    monkeypatch.setattr(jobs, "GRID_REGS", (0.1, 10.0))
    monkeypatch.setattr(jobs, "GRID_ITERATIONS", (2,))
    monkeypatch.delattr(rec, "als_predict")
    rows = jobs.als_grid_search(spark, os.path.join(data_root, "sf0.01")).collect()
    best = [r for r in rows if r.is_best]
    assert len(rows) == 4 and len(best) == 1
    assert best[0].rmse == min(r.rmse for r in rows) and best[0].test_rmse >= 0
    assert all(r.test_rmse is None for r in rows if not r.is_best)


def test_top_n_matches_brute_force(spark, planted):
    train, _ = planted
    model = rec.als_fit(train, 3, 10, 0.05, seed=5)
    top = rec.recommend_top_n(model, train, n=4)
    uf = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    itf = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    rated = {(r.user, r.item) for r in train.collect()}
    got = {}
    for r in top.collect():
        got.setdefault(r.user, []).append((r.position, r.item))
    for u, vec in uf.items():
        cands = sorted(((-float(np.float32(vec @ f)), i) for i, f in itf.items() if (u, i) not in rated))[:4]
        want = [i for _, i in cands]
        assert [i for _, i in sorted(got.get(u, []))] == pytest.approx(want) or len(cands) == 0


class Factors:
    """Fixed factors in place of a fitted model."""

    def __init__(self, users, items):
        self.userFactors, self.itemFactors = users, items


def test_top_n_orders_ties_by_item(spark):
    """9,000 items with the same score; one user has rated more than a block of them."""
    zeros = F.array(F.lit(0.0), F.lit(0.0)).cast("array<float>").alias("features")
    users, items = (spark.range(k).select(F.col("id").cast("int"), zeros) for k in (5, 9000))
    rated = spark.range(3000).select(F.lit(2).alias("user"), F.col("id").cast("int").alias("item"))
    top = rec.recommend_top_n(Factors(users, items), rated, n=3).collect()
    want = [(u, i + 1, i + (3000 if u == 2 else 0)) for u in range(5) for i in range(3)]
    assert sorted((r.user, r.position, r.item) for r in top) == want


def test_numeric_jobs_take_64_bit_ids(spark, tmp_path):
    big = 2**40
    lines = [(u * 10 + i, f"{big + u},{big - i},{1 + (u * i) % 5}") for u in range(10) for i in range(10)]
    spark.createDataFrame(lines, "line_no long, line string").write.parquet(f"{tmp_path}/rating_lines.parquet")
    assert jobs.als_numeric_ratings(spark, str(tmp_path)).first().n == 100
    cells = vectors.factorize_matrix(spark, str(tmp_path)).collect()
    assert len(cells) == 100 and {r.user for r in cells} == {big + u for u in range(10)}


def test_model_jobs_on_tables(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    fit = jobs.als_fit(spark, sf).collect()
    assert fit and all(np.isfinite(r.prediction) for r in fit)
    zero = np.sqrt(np.mean([r.rating**2 for r in fit]))
    err = np.sqrt(np.mean([(r.rating - r.prediction) ** 2 for r in fit]))
    assert err <= zero + 1e-12
    saved = jobs.model_save_load(spark, sf).collect()
    assert saved and all(r.prediction == r.reloaded_prediction for r in saved)
    validation = jobs.prepare_ratings(spark, sf).where("split = 'validation'").count()
    assert jobs.als_predict(spark, sf).count() == validation
    new = jobs.recommend_for_new_user(spark, sf).collect()
    assert [r.position for r in new] == list(range(1, len(new) + 1)) and len(new) <= 10
    mine = {r.item_id for r in spark.read.parquet(os.path.join(sf, "my_ratings.parquet")).collect()}
    assert not mine & {r.item_id for r in new}
    numeric = jobs.als_numeric_ratings(spark, sf).first()
    var = jobs.scan_ratings_csv(spark, sf).selectExpr("var_pop(rating)").first()[0]
    assert numeric.mse <= 0.5 * var


def test_user_factors_are_those_of_the_fit(spark, planted):
    """A user already in the model gets the fitted factor again; a new one only needs ratings."""
    train, _ = planted
    model = rec.als_fit(train, 4, 15, 0.1, seed=3)
    stranger = spark.createDataFrame([(900, 1, 1.0), (900, 2, -1.0), (901, 999, 1.0)], "user int, item int, rating double")
    found = {r.id: r.features for r in rec.user_factors(train.union(stranger), model.itemFactors, 4, 0.1).collect()}
    fitted = {r.id: r.features for r in model.userFactors.collect()}
    assert found.keys() == fitted.keys() | {900}
    for user, features in fitted.items():
        assert found[user] == pytest.approx(features, abs=1e-3)
