"""Link-ranking jobs over the ``link_lines`` and ``titled_links`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmill.operators import graph as ops
from webmill.operators import settled
from webmill.operators.ids import decode_ids, encode_columns, first_seen_ids as number_first_seen
from webmill.session import cut_lineage, job_dir
from webmill.sources import sinks
from webmill.sources.files import read_text_files
from webmill.sources.tables import read_table
from webmill.sources.text import scan_edge_list as scan_edges

# Bump when the ranking's saved steps change meaning, so old state is not resumed.
_STATE_VERSION = 1


def scan_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric edges ``line_no, src, dst``; comments and malformed lines skipped."""
    return scan_edges(read_table(spark, data_dir, "link_lines", "line_no", "line"))


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node id of the link graph."""
    return ops.graph_nodes(scan_edge_list(spark, data_dir))


def graph_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's distinct targets, out-degree and starting weight."""
    return ops.graph_adjacency(scan_edge_list(spark, data_dir))


def _rank(spark: SparkSession, data_dir: str, iterations: int, back_edges: bool) -> DataFrame:
    state = job_dir(spark, "pagerank", data_dir, iterations, back_edges, _STATE_VERSION)
    return ops.pagerank(scan_edge_list(spark, data_dir), iterations, state, back_edges)


def pagerank(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Node weights after a fixed number of ranking steps (resumable)."""
    return _rank(spark, data_dir, iterations, back_edges=False)


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranking step from all weights equal to one."""
    return _rank(spark, data_dir, 1, back_edges=False)


def pagerank_backedges(spark: SparkSession, data_dir: str, iterations: int = 20) -> DataFrame:
    """Back-button variant: the constant share returns 10% of the previous weight."""
    return _rank(spark, data_dir, iterations, back_edges=True)


def pagerank_top_pages(spark: SparkSession, data_dir: str, iterations: int = 20, k: int = 100) -> DataFrame:
    """The whole ranking job: scan, rank, and list the k heaviest nodes."""
    return ops.top_ranked_nodes(pagerank(spark, data_dir, iterations), k)


def link_files_ranking(spark: SparkSession, link_dir: str, iterations: int = 20, k: int = 100) -> DataFrame:
    """:func:`pagerank_top_pages` over a folder of plain edge-list files."""
    lines = read_text_files(spark, link_dir).select(F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line"))
    state = job_dir(spark, "link_files_ranking", link_dir, iterations, _STATE_VERSION)
    return ops.top_ranked_nodes(ops.pagerank(scan_edges(lines), iterations, state), k)


def save_settled_ranking(links: DataFrame, state_dir: str) -> DataFrame:
    """Settle the weights of a graph, save links and state for later updates, and return ``id, weight``."""
    links = sinks.publish(ops.distinct_edges(links), f"{state_dir}/links")
    state = sinks.publish(settled.settle(settled.first_state(links), links), f"{state_dir}/scores")
    return settled.settled_weights(state)


def update_settled_ranking(links: DataFrame, state_dir: str) -> DataFrame:
    """Bring a saved ranking up to date with the present ``links``, save it again, and return ``id, weight``.

    Only nodes that the changed links reach noticeably are ranked anew.  Each
    weight is within 0.1 % of the settled one, after any number of updates.
    """
    spark = links.sparkSession
    saved, state = (cut_lineage(spark.read.parquet(f"{state_dir}/{part}")) for part in ("links", "scores"))
    links = cut_lineage(ops.distinct_edges(links))
    changes = cut_lineage(settled.link_changes(saved, links))
    state = sinks.publish(settled.settle(settled.changed_state(state, links, changes), links), f"{state_dir}/scores")
    sinks.publish(links, f"{state_dir}/links")
    return settled.settled_weights(state)


def _titled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_edges(read_table(spark, data_dir, "titled_links", "line_no", "line"), numeric=False)


def first_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles numbered from 0 in order of first appearance."""
    return number_first_seen(_titled_edges(spark, data_dir))


def encode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled edges with both titles replaced by their dictionary ids."""
    edges = _titled_edges(spark, data_dir)
    return encode_columns(edges, number_first_seen(edges), {"src": "src_id", "dst": "dst_id"}).select(
        "line_no", F.col("src_id").alias("src"), F.col("dst_id").alias("dst")
    )


def labelled_pagerank(spark: SparkSession, data_dir: str, iterations: int = 20, k: int = 100) -> DataFrame:
    """Number titles, rank the labelled graph, and report the top pages by title.

    The title dictionary is written next to the ranking state and read back,
    so encoding and decoding use one fixed numbering.
    """
    out = job_dir(spark, "labelled_pagerank", data_dir, iterations, _STATE_VERSION)
    edges = _titled_edges(spark, data_dir)
    dictionary = sinks.publish(number_first_seen(edges), f"{out}/dictionary")
    numeric = encode_columns(edges, dictionary, {"src": "src_id", "dst": "dst_id"}).select(
        "line_no", F.col("src_id").alias("src"), F.col("dst_id").alias("dst")
    )
    ranks = ops.pagerank(numeric, iterations, f"{out}/steps")
    labelled = decode_ids(ranks, dictionary, "id", "label")
    return ops.top_ranked_nodes(labelled, k, label_col="label")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.


def _edge_scan_sql(table: str, numeric: bool) -> str:
    int_check = (
        " AND regexp_full_match(toks[1], '[+-]?[0-9]+') AND regexp_full_match(toks[2], '[+-]?[0-9]+')"
        " AND TRY_CAST(toks[1] AS BIGINT) IS NOT NULL AND TRY_CAST(toks[2] AS BIGINT) IS NOT NULL"
    )
    cols = (
        "TRY_CAST(toks[1] AS BIGINT) AS src, TRY_CAST(toks[2] AS BIGINT) AS dst"
        if numeric
        else "toks[1] AS src, toks[2] AS dst"
    )
    return f"""
SELECT line_no, {cols}
FROM (SELECT line_no, line,
             string_split_regex(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS toks
      FROM {table}) t
WHERE line <> '' AND NOT starts_with(line, '#') AND len(toks) = 2{int_check if numeric else ''}
"""


SCAN_EDGE_LIST_SQL = _edge_scan_sql("link_lines", numeric=True)

GRAPH_NODES_SQL = f"""
WITH e AS ({SCAN_EDGE_LIST_SQL})
SELECT DISTINCT id FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) x
"""

GRAPH_ADJACENCY_SQL = f"""
WITH e AS ({SCAN_EDGE_LIST_SQL}),
nodes AS (SELECT DISTINCT id FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) x),
adj AS (SELECT src AS id, list_sort(list(DISTINCT dst)) AS targets FROM e GROUP BY src)
SELECT nodes.id, coalesce(adj.targets, []::BIGINT[]) AS targets,
       CAST(coalesce(len(adj.targets), 0) AS BIGINT) AS out_degree, 1.0::DOUBLE AS weight
FROM nodes LEFT JOIN adj USING (id)
"""

PAGERANK_STEP_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({SCAN_EDGE_LIST_SQL}) s),
nodes AS (SELECT DISTINCT id FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) x),
deg AS (SELECT src AS id, count(*) AS d FROM e GROUP BY src),
n AS (SELECT nodes.id, coalesce(deg.d, 0) AS d, 1.0::DOUBLE AS w FROM nodes LEFT JOIN deg USING (id)),
cnt AS (SELECT count(*) AS big_n FROM n),
dang AS (SELECT coalesce(sum(w), 0) AS big_d FROM n WHERE d = 0),
inflow AS (SELECT e.dst AS id, sum(n.w / n.d) AS s FROM e JOIN n ON e.src = n.id GROUP BY e.dst)
SELECT n.id,
       0.05 * n.w + 0.85 * (coalesce(inflow.s, 0)
         + CASE WHEN cnt.big_n > 1
                THEN (dang.big_d - CASE WHEN n.d = 0 THEN n.w ELSE 0 END) / (cnt.big_n - 1)
                ELSE 0 END) + 0.10 AS weight
FROM n LEFT JOIN inflow USING (id), cnt, dang
"""

SCAN_TITLED_EDGES_SQL = _edge_scan_sql("titled_links", numeric=False)

FIRST_SEEN_IDS_SQL = f"""
WITH e AS ({SCAN_TITLED_EDGES_SQL}),
pos AS (SELECT line_no, 0 AS side, src AS label FROM e UNION ALL SELECT line_no, 1, dst FROM e),
firsts AS (SELECT label, min(line_no * 2 + side) AS k FROM pos GROUP BY label)
SELECT label, CAST(row_number() OVER (ORDER BY k) - 1 AS BIGINT) AS id FROM firsts
"""

ENCODE_EDGES_SQL = f"""
WITH e AS ({SCAN_TITLED_EDGES_SQL}), d AS ({FIRST_SEEN_IDS_SQL})
SELECT e.line_no, s.id AS src, t.id AS dst
FROM e JOIN d s ON e.src = s.label JOIN d t ON e.dst = t.label
"""
