import os
import tempfile

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from webmill.operators import graph as ops
from webmill.operators.ids import first_seen_ids
from webmill.plans import graph as jobs
from webmill.sources.text import scan_edge_list

GOLDEN = {
    # Expected weights of nodes 0..3 after 1 and 20 steps.
    ("simple1", 1): [1.28333333333, 0.716666666667, 1.56666666667, 0.433333333333],
    ("simple1", 20): [1.44648183277, 0.696729364258, 1.32011887743, 0.536669925543],
    ("simple2", 1): [0.716666666667, 0.858333333333, 1.14166666667, 1.28333333333],
    ("simple2", 20): [0.750467040291, 0.836669335451, 1.08620229516, 1.3266613291],
    ("simple3", 1): [0.716666666667, 1.70833333333, 1.14166666667, 0.433333333333],
    ("simple3", 20): [0.742288898844, 1.39361746204, 1.34318864628, 0.520904992836],
}
GRAPHS = {
    "simple1": ["0 1", "0 2", "0 3", "1 2", "2 0"],
    "simple2": ["# a comment line", "0 1", "0 2", "2 3"],
    "simple3": ["0 0", "0 1", "0 2", "1 0 ", "1 2", "1 3", "2 1", "2 2", "3 1"],
}


def _lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_no bigint, line string")


def brute_force(edges, iterations, back_edges=False):
    """Dense-matrix version of the ranking step, for comparison."""
    nodes = sorted({x for e in edges for x in e})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    targets = {}
    for s, d in set(edges):
        targets.setdefault(index[s], set()).add(index[d])
    w = np.ones(n)
    p = np.ones(n)
    for _ in range(iterations):
        deg = np.array([len(targets.get(i, ())) for i in range(n)])
        s = np.zeros(n)
        for u, ts in targets.items():
            for v in ts:
                s[v] += w[u] / len(ts)
        dang = w[deg == 0].sum()
        spread = (dang - np.where(deg == 0, w, 0.0)) / (n - 1) if n > 1 else 0.0
        new = 0.05 * w + 0.85 * (s + spread) + (0.10 * p if back_edges else 0.10)
        p = w if back_edges else p
        w = new
    return dict(zip(nodes, w))


@pytest.mark.parametrize("graph, iterations", sorted(GOLDEN))
def test_golden_weights(spark, graph, iterations):
    edges = scan_edge_list(_lines(spark, GRAPHS[graph]))
    state = tempfile.mkdtemp(prefix="run-")
    got = {r.id: r.weight for r in ops.pagerank(edges, iterations, state).collect()}
    assert [round(got[i], 9) for i in range(4)] == pytest.approx(GOLDEN[(graph, iterations)], abs=1e-9)
    assert sum(got.values()) == pytest.approx(4.0)


def test_resume_from_saved_steps(spark):
    edges = scan_edge_list(_lines(spark, GRAPHS["simple1"]))
    state = tempfile.mkdtemp(prefix="run-")
    ops.pagerank(edges, 5, state).collect()
    resumed = {r.id: r.weight for r in ops.pagerank(edges, 20, state).collect()}
    fresh = {r.id: r.weight for r in ops.pagerank(edges, 20, tempfile.mkdtemp(prefix="run-")).collect()}
    assert resumed == pytest.approx(fresh, abs=1e-12)


def test_back_edges_variant(spark):
    texts = GRAPHS["simple1"] + ["3 3", "5 0"]
    edges = scan_edge_list(_lines(spark, texts))
    raw = [tuple(int(x) for x in t.split()) for t in texts]
    got = {r.id: r.weight for r in ops.pagerank(edges, 7, tempfile.mkdtemp(prefix="run-"), back_edges=True).collect()}
    want = brute_force(raw, 7, back_edges=True)
    assert got == pytest.approx(want, abs=1e-9)
    assert sum(got.values()) == pytest.approx(len(want))
    one = {r.id: r.weight for r in ops.pagerank(edges, 1, tempfile.mkdtemp(prefix="run-"), back_edges=True).collect()}
    assert one == pytest.approx(brute_force(raw, 1), abs=1e-12)


def test_links_of_a_hub_are_split(spark, monkeypatch):
    monkeypatch.setattr(ops, "LINKS_PER_SLICE", 4)
    raw = [(1, i) for i in range(2, 30)] + [(i, 1) for i in range(2, 20)] + [(5, 6), (5, 6), (30, 5)]
    edges = spark.createDataFrame(raw, "src bigint, dst bigint")
    assert ops.dealt_edges(edges).where("src = 1").select("slice").distinct().count() > 3
    got = {r.id: r.weight for r in ops.pagerank(edges, 4, tempfile.mkdtemp(prefix="run-")).collect()}
    assert got == pytest.approx(brute_force(raw, 4), abs=1e-9)


def test_single_node_graph(spark):
    edges = scan_edge_list(_lines(spark, ["7 7"]))
    got = ops.pagerank(edges, 3, tempfile.mkdtemp(prefix="run-")).collect()
    assert [(r.id, round(r.weight, 12)) for r in got] == [(7, 1.0)]


def test_edge_scan_rules(spark):
    texts = ["1 2", "", "#3 4", " 5\t6  ", "7 8 9", "x 1", "99999999999999999999 1", "3 3"]
    got = [(r.line_no, r.src, r.dst) for r in scan_edge_list(_lines(spark, texts)).orderBy("line_no").collect()]
    assert got == [(0, 1, 2), (3, 5, 6), (7, 3, 3)]


def test_first_seen_ids_example(spark):
    edges = scan_edge_list(_lines(spark, ["b a", "a c", "# c d", "c b"]), numeric=False)
    got = {r.label: r.id for r in first_seen_ids(edges).collect()}
    assert got == {"b": 0, "a": 1, "c": 2}


def test_table_ranking_matches_brute_force(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    edges = [(r.src, r.dst) for r in jobs.scan_edge_list(spark, sf).collect()]
    want = brute_force(edges, 20)
    got = {r.id: r.weight for r in jobs.pagerank(spark, sf).collect()}
    assert got.keys() == want.keys()
    assert got == pytest.approx(want, rel=1e-9, abs=1e-9)
    top = jobs.pagerank_top_pages(spark, sf).collect()
    assert [r.position for r in top] == list(range(1, min(100, len(want)) + 1))
    expect = sorted(want.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[:100]
    assert [r.id for r in top] == [k for k, _ in expect]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_adjacency_and_nodes_match_sql(spark, data_root, folder):
    sf = os.path.join(data_root, folder)
    con = duck(sf)
    assert_same(jobs.graph_nodes(spark, sf), con, jobs.GRAPH_NODES_SQL)
    assert_same(jobs.graph_adjacency(spark, sf), con, jobs.GRAPH_ADJACENCY_SQL)
    assert_same(jobs.pagerank_step(spark, sf), con, jobs.PAGERANK_STEP_SQL, places=9)
    assert_same(jobs.first_seen_ids(spark, sf), con, jobs.FIRST_SEEN_IDS_SQL)
    assert_same(jobs.encode_edges(spark, sf), con, jobs.ENCODE_EDGES_SQL)


def test_labelled_ranking(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    rows = jobs.labelled_pagerank(spark, sf).collect()
    ids = {r.label: r.id for r in jobs.first_seen_ids(spark, sf).collect()}
    assert rows and all(ids[r.label] == r.id for r in rows)
    weights = [round(r.weight, 9) for r in rows]
    assert weights == sorted(weights, reverse=True)


def test_saved_steps_follow_the_edges(spark):
    """New edges in the same state folder are ranked afresh, as if nothing had been saved."""
    state = tempfile.mkdtemp(prefix="run-")
    old = spark.createDataFrame([(1, 2), (2, 1)], "src bigint, dst bigint")
    new = old.union(spark.createDataFrame([(3, 1), (4, 1)], "src bigint, dst bigint"))
    ops.pagerank(old, 3, state).collect()
    got = {r.id: r.weight for r in ops.pagerank(new, 3, state).collect()}
    want = {r.id: r.weight for r in ops.pagerank(new, 3, tempfile.mkdtemp(prefix="run-")).collect()}
    assert set(got) == {1, 2, 3, 4} and got == pytest.approx(want)
