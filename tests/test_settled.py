"""Settled link weights and their updates, against many steps of a dense ranking."""

import os
import tempfile

import pytest

from tests.test_graph import brute_force
from webmill.operators import settled
from webmill.plans import graph as jobs


def frame(spark, links):
    return spark.createDataFrame(links, "src bigint, dst bigint")


def weights(found):
    return {r.id: r.weight for r in found.collect()}


def test_updates_follow_added_and_removed_links(spark):
    """Nodes come and go, one starts to link and one stops; links repeat, and one update changes nothing."""
    links = [(1, 2), (1, 3), (2, 3), (3, 1), (3, 1), (4, 3), (4, 4), (6, 5)]
    state = tempfile.mkdtemp(prefix="run-")
    assert weights(jobs.save_settled_ranking(frame(spark, links), state)) == pytest.approx(brute_force(links, 200), rel=1e-3)
    for came, went in (([(5, 1), (7, 8)], [(1, 3)]), ([], [(7, 8), (4, 3), (4, 4)]), ([], []), ([(1, 9), (9, 1)], [(6, 5)])):
        links = [x for x in links if x not in went] + came
        found = weights(jobs.update_settled_ranking(frame(spark, links), state))
        assert found == pytest.approx(brute_force(links, 200), rel=1e-3)
        assert sum(found.values()) == pytest.approx(len(found))


@pytest.mark.parametrize("links", [[(7, 7)], [(1, 2)], []])
def test_smallest_graphs(spark, links):
    found = weights(jobs.save_settled_ranking(frame(spark, links), tempfile.mkdtemp(prefix="run-")))
    assert found == (pytest.approx(brute_force(links, 200), rel=1e-3) if links else {})


def test_a_small_change_leaves_far_nodes_alone(spark, data_root):
    links = jobs.scan_edge_list(spark, os.path.join(data_root, "sf0.01")).select("src", "dst").distinct().cache()
    state = settled.settle(settled.first_state(links), links).cache()
    last = links.selectExpr("max(src)").first()[0]
    new = links.union(frame(spark, [(last, last)]))
    changed = settled.settle(settled.changed_state(state, new, settled.link_changes(links, new)), new).cache()
    want = brute_force([(r.src, r.dst) for r in new.collect()], 150)
    assert weights(settled.settled_weights(changed)) == pytest.approx(want, rel=1e-3)
    moved = changed.join(state.withColumnRenamed("score", "before"), "id").where("score <> before").count()
    assert 0 < moved < len(want)


def test_settling_takes_few_steps(spark, data_root, monkeypatch):
    """The rest that all nodes share is taken off at once, not passed on for some 80 steps."""
    links = jobs.scan_edge_list(spark, os.path.join(data_root, "sf0.01")).select("src", "dst").distinct().cache()
    written, cut = [], settled.cut_lineage
    monkeypatch.setattr(settled, "cut_lineage", lambda rows: written.append(1) or cut(rows))
    state = settled.settle(settled.first_state(links), links)
    assert len(written) < 35
    want = brute_force([(r.src, r.dst) for r in links.collect()], 150)
    assert weights(settled.settled_weights(state)) == pytest.approx(want, rel=1e-3)
