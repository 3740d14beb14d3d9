import os

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from webmill.operators import cluster, matrix
from webmill.plans import vectors as jobs
from webmill.sources.text import flag_rating_tuples, scan_matrix_entries, scan_vectors


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name, sql",
    [
        ("scan_vectors", jobs.SCAN_VECTORS_SQL),
        ("melt_vectors", jobs.MELT_VECTORS_SQL),
        ("clamp_negatives", jobs.CLAMP_NEGATIVES_SQL),
        ("column_similarities", jobs.COLUMN_SIMILARITIES_SQL),
    ],
)
def test_matches_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_vector_scan_rules(spark):
    texts = ["[1,2,3]", " [ 1.5 , -2e1 ] ", "[]", "[1,,2]", "[nan,1]", "1,2", "", "[inf]", "[.5]"]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_no long, line string")
    got = {r.line_no: r.features for r in scan_vectors(lines).collect()}
    assert got == {0: [1.0, 2.0, 3.0], 1: [1.5, -20.0], 8: [0.5]}


def test_matrix_entry_scan(spark):
    texts = ["MatrixEntry(0, 1, 0.5)", "MatrixEntry(2,3,-1e-3)", "junk", "", "MatrixEntry(1, 2)"]
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    got = sorted(tuple(r) for r in scan_matrix_entries(lines).collect())
    assert got == [(0, 1, 0.5), (2, 3, -0.001)]


def test_approx_close_to_exact_above_threshold(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    exact = {(r.i, r.j): r.value for r in jobs.column_similarities(spark, sf).collect()}
    approx = {(r.i, r.j): r.value for r in jobs.approx_column_similarities(spark, sf).collect()}
    for key, value in exact.items():
        if value is not None and value >= 0.1:
            assert abs(approx.get(key, 0.0) - value) < 0.15


def test_cost_curve(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    data = np.array([r.features for r in jobs.points(spark, sf).collect()])
    rows = jobs.kmeans_cost_curve(spark, sf, ks=(3, 40, 4096)).collect()
    assert [(r.k, r.n) for r in rows] == [(k, len(data)) for k in (3, 40, 4096)]
    assert rows[0].sum_squared > rows[1].sum_squared > rows[2].sum_squared >= 0
    assert all(r.sum_distance**2 <= r.n * r.sum_squared * (1 + 1e-9) for r in rows)


def test_refined_centres_are_those_of_the_fit(spark):
    """Thousands of centres are fitted by matrix products, to the same centres, far from zero as well."""
    x = np.random.default_rng(4).normal(size=(400, 3)) * 5 + 1000
    points = spark.createDataFrame([(row.tolist(),) for row in x], "features array<double>").repartition(3).localCheckpoint()
    for iterations in (1, 4, 100):
        start = cluster.kmeans_fit(points, 30, 0, seed=5).clusterCenters()
        got = cluster.kmeans_refine(points, start, iterations)
        want = np.array(cluster.kmeans_fit(points, 30, iterations, seed=5).clusterCenters())
        assert got == pytest.approx(want, abs=1e-6)


def test_refined_centre_without_points_stays(spark):
    points = spark.createDataFrame([([0.0, 0.0],), ([2.0, 0.0],)], "features array<double>")
    got = cluster.kmeans_refine(points, [[1.0, 1.0], [90.0, 90.0]], 5)
    assert got.tolist() == [[1.0, 0.0], [90.0, 90.0]]


def test_cost_curve_compares_centres_in_few_tasks(spark, data_root, monkeypatch):
    """Spark's own iterations start a task per centre from some hundred centres on: only the start is drawn there."""
    fit, asked = cluster.kmeans_fit, []
    monkeypatch.setattr(cluster, "kmeans_fit", lambda points, k, iterations, seed: asked.append(iterations) or fit(points, k, iterations, seed))
    rows = jobs.kmeans_cost_curve(spark, os.path.join(data_root, "sf0.01"), ks=(400,)).collect()
    assert asked == [0] and rows[0].sum_squared > 0


def test_cost_in_blocks(spark, monkeypatch):
    x = np.random.default_rng(1).normal(size=(50, 3))
    centres = x[:7] + 0.1
    points = spark.createDataFrame([(row.tolist(),) for row in x], "features array<double>")
    monkeypatch.setattr(cluster, "BLOCK_VALUES", 60)
    got = cluster.kmeans_cost(points, centres).first()
    nearest = np.sqrt(((x[:, None] - centres) ** 2).sum(2)).min(1)
    assert got.sum_distance == pytest.approx(nearest.sum()) and got.sum_squared == pytest.approx((nearest**2).sum())


def test_rating_tuple_scan(spark):
    texts = ["(u,i,1.5)", " ((u,i,-1e-3)) ", "u,,2", "(u,i,nan)", "(u,i)", "", "junk", "(a b,i,3,4)"]
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    got = [tuple(r)[:3] for r in flag_rating_tuples(lines).where("ok").collect()]
    assert got == [("u", "i", 1.5), ("u", "i", -0.001), ("u", "", 2.0)]


def test_kmeans_laws(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    pts = jobs.points(spark, sf)
    assigned = {r.line_no: r.cluster for r in jobs.kmeans_cluster(spark, sf).collect()}
    x = {r.line_no: np.array(r.features) for r in pts.collect()}
    assert assigned.keys() == x.keys()
    assert set(assigned.values()) <= set(range(100))
    report = jobs.kmeans_cost_report(spark, sf).first()
    data = np.array(list(x.values()))
    assert report.n == len(data) and report.k == 100
    assert report.sum_squared <= ((data - data.mean(axis=0)) ** 2).sum()


def test_kmeans_recovers_planted_groups(spark):
    rng = np.random.default_rng(1)
    centres = np.array([[0.0, 0.0], [50.0, 50.0], [-50.0, 50.0]])
    rows = [(i, [float(v) for v in centres[i % 3] + rng.normal(size=2)]) for i in range(300)]
    df = spark.createDataFrame(rows, "line_no long, features array<double>")
    model = cluster.kmeans_fit(df, 3, 20, seed=3)
    got = {r.line_no: r.cluster for r in cluster.kmeans_assign(model, df).collect()}
    groups = {}
    for line_no, c in got.items():
        groups.setdefault(line_no % 3, set()).add(c)
    assert all(len(v) == 1 for v in groups.values()) and len({min(v) for v in groups.values()}) == 3


def test_pic_recovers_two_cliques(spark):
    edges = [(a, b, 1.0) for a in range(4) for b in range(a + 1, 4)]
    edges += [(a, b, 1.0) for a in range(4, 8) for b in range(a + 1, 8)]
    edges += [(3, 4, 0.01)]
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    got = {r.id: r.cluster for r in cluster.pic_cluster(df, 2, 20).collect()}
    assert len({got[i] for i in range(4)}) == 1 and len({got[i] for i in range(4, 8)}) == 1
    assert got[0] != got[7]


def test_factorization_law(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    rows = jobs.factorize_matrix(spark, sf).collect()
    r = np.array([x.rating for x in rows])
    e = np.array([x.estimate for x in rows])
    assert np.isfinite(e).all()
    assert np.sqrt(((r - e) ** 2).mean()) <= np.sqrt(((r - r.mean()) ** 2).mean())


def test_loss_and_reconstruction_by_hand(spark):
    cells = spark.createDataFrame([(1, 10, 2.0), (1, 10, 4.0), (2, 11, 1.0)], "user long, item long, rating double")
    p = spark.createDataFrame([(1, [1.0]), (2, [1.0])], "id long, features array<double>")
    q = spark.createDataFrame([(10, [3.0]), (11, [1.0])], "id long, features array<double>")
    got = matrix.factorization_loss(cells, p, q, 0.02).first()
    assert got.n == 3 and got.loss == pytest.approx(1 + 1 + 0 + 0.01 * ((1 + 9) * 2 + (1 + 1)))
    rec = sorted(tuple(r) for r in matrix.reconstruct_matrix(p, q, cells).collect())
    assert rec == [(1, 10, 3.0), (2, 11, 1.0)]
