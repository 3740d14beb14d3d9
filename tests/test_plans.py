import contextlib
import io
import os

import pytest

from webmill.operators import attributes, graph, ratings, weblog
from webmill.plans import attributes as attribute_jobs
from webmill.plans import graph as graph_jobs
from webmill.plans import ratings as rating_jobs
from webmill.plans import search as search_jobs
from webmill.plans import vectors as vector_jobs
from webmill.plans import weblog as log_jobs


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def _frames(spark, sf):
    log = log_jobs.scan_access_log(spark, sf)
    edges = graph_jobs.scan_edge_list(spark, sf)
    nodes = graph.initial_nodes(graph.distinct_edges(edges))
    return {
        "traffic_counts": weblog.traffic_counts(log),
        "top_urls": log_jobs.top_urls(spark, sf),
        "top_urls_per_day": log_jobs.top_urls_per_day(spark, sf),
        "rank_step": graph.rank_step(nodes, graph.distinct_edges(edges), 10, 1.0),
        "restaurant_ratings": rating_jobs.restaurant_ratings(spark, sf),
        "center": ratings.center_ratings(
            rating_jobs._ratings(spark, sf), ratings.user_mean_rating(rating_jobs._ratings(spark, sf))
        ),
        "flatten": attribute_jobs.flatten_attributes(spark, sf),
        "codes": attributes.encode_ordinal(attribute_jobs.align_attributes(spark, sf)),
        "cosines": vector_jobs.column_similarities(spark, sf),
        "search": search_jobs.search_match(spark, sf),
    }


def test_no_row_at_a_time_python(spark, sf):
    for name, df in _frames(spark, sf).items():
        text = plan_text(df)
        assert "BatchEvalPython" not in text, name


def test_top_k_reports_merge_per_task_tops(spark, sf):
    assert "TakeOrderedAndProject" in plan_text(log_jobs.top_urls(spark, sf))


def test_scans_read_only_needed_columns(spark, sf):
    text = plan_text(rating_jobs.restaurant_ratings(spark, sf).select("review_id"))
    assert "text:string" not in text
