"""Vector and matrix jobs over the ``point_lines`` and ``rating_lines`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmill.operators import cluster, matrix
from webmill.operators.ids import add_dense_ids
from webmill.session import cut_lineage, job_dir, spread
from webmill.sources import sinks
from webmill.sources.tables import read_table
from webmill.sources.text import flag_vectors
from webmill.sources.text import scan_ratings_csv as scan_ratings_lines
from webmill.sources.text import scan_vectors as scan_vector_lines

# Point width of the feature vectors, and k-means settings.
POINT_WIDTH = 8
KMEANS_K, KMEANS_ITERATIONS, SEED = 100, 10, 42
# Numbers of clusters whose costs are compared.
CURVE_KS = (100, 1024, 2048, 4096)
# Factorisation settings: rank and regularisation.
FACTOR_RANK, FACTOR_BETA = 2, 0.02


def scan_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed vectors, written with a report of the line and skipped-line counts."""
    lines = read_table(spark, data_dir, "point_lines", "line_no", "line")
    return sinks.publish_scan(flag_vectors(lines), job_dir(spark, "vectors", data_dir))


def parsed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed vectors ``line_no, features`` without writing anything."""
    return scan_vector_lines(read_table(spark, data_dir, "point_lines", "line_no", "line"))


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of exactly the point width; each line counts, repeats included."""
    return parsed_vectors(spark, data_dir).where(F.size("features") == POINT_WIDTH)


def melt_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors as ``i, j, value`` triples."""
    return matrix.melt_vectors(parsed_vectors(spark, data_dir))


def clamp_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors with negative elements replaced by zero."""
    return matrix.clamp_negatives(parsed_vectors(spark, data_dir))


def column_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cosine between every pair of point columns."""
    return matrix.column_similarities(points(spark, data_dir), POINT_WIDTH)


def approx_column_similarities(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Sampled cosine estimates between point columns, accurate above ``threshold``."""
    return matrix.approx_column_similarities(points(spark, data_dir), POINT_WIDTH, threshold, SEED)


def _kmeans(spark: SparkSession, data_dir: str):
    # Fitting reads the points many times: parse them once.
    pts = cut_lineage(spread(points(spark, data_dir)))
    model = cluster.kmeans_fit(pts, KMEANS_K, KMEANS_ITERATIONS, SEED)
    model.write().overwrite().save(job_dir(spark, "kmeans_model", data_dir))
    return pts, model


def kmeans_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every point under k-means (k = 100); the centres are saved."""
    pts, model = _kmeans(spark, data_dir)
    return cluster.kmeans_assign(model, pts)


def kmeans_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means and report both cost sums of the fitted centres."""
    pts, model = _kmeans(spark, data_dir)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    cost = cluster.kmeans_cost(pts, centres)
    n = pts.count()
    return cost.select(
        F.lit(len(centres)).cast("int").alias("k"), F.lit(n).cast("bigint").alias("n"), "sum_distance", "sum_squared"
    )


def kmeans_cost_curve(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = CURVE_KS) -> DataFrame:
    """Both cost sums of k-means for each number of clusters, to choose one; zero without points."""
    pts = cut_lineage(spread(points(spark, data_dir)))
    # An iteration lasts as long as its largest task: deal the points out evenly.
    even = cut_lineage(pts.repartition(spark.sparkContext.defaultParallelism))
    n = pts.count()
    rows = []
    for k in ks:
        costs = (0.0, 0.0)
        if n:
            start = cluster.kmeans_fit(pts, k, 0, SEED).clusterCenters()
            centres = cluster.kmeans_refine(even, start, KMEANS_ITERATIONS)
            costs = tuple(cluster.kmeans_cost(even, centres).first())
        rows.append((k, n, *costs))
    return spark.createDataFrame(rows, "k int, n bigint, sum_distance double, sum_squared double")


def numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed cells ``line_no, user, item, rating`` of the numeric ratings (rating > 0)."""
    return matrix.positive_cells(scan_ratings_lines(read_table(spark, data_dir, "rating_lines", "line_no", "line")))


def factorize_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-2 regularised fit of the observed cells; both factor tables are saved."""
    out = job_dir(spark, "factorization", data_dir)
    cells = cut_lineage(add_dense_ids(numeric_cells(spark, data_dir), ["user", "item"]))
    numbered = cells.select(
        "line_no", F.col("user").alias("user_key"), F.col("item").alias("item_key"),
        F.col("user_id").alias("user"), F.col("item_id").alias("item"), "rating",
    )
    model = matrix.factorize_matrix(numbered.select("user", "item", "rating"), FACTOR_RANK, FACTOR_BETA, seed=SEED)
    for kind, factors in (("user", model.userFactors), ("item", model.itemFactors)):
        keys = numbered.select(F.col(kind).alias("id"), F.col(f"{kind}_key").alias("key")).distinct()
        sinks.sink_table(factors.join(keys, "id").select(F.col("key").alias("id"), "features"), f"{out}/{kind}_factors")
    scored = model.transform(numbered)
    return scored.select(
        "line_no", F.col("user_key").alias("user"), F.col("item_key").alias("item"), "rating",
        F.col("prediction").cast("double").alias("estimate"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

SCAN_VECTORS_SQL = """
WITH t AS (SELECT line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s FROM point_lines),
p AS (SELECT line_no,
             list_transform(string_split(substr(s, 2, length(s) - 2), ','),
                            lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS parts
      FROM t WHERE starts_with(s, '[') AND ends_with(s, ']') AND length(s) >= 2)
SELECT line_no, list_transform(parts, lambda x: CAST(x AS DOUBLE)) AS features FROM p
WHERE list_bool_and(list_transform(parts, lambda x:
        regexp_full_match(x, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))
"""

MELT_VECTORS_SQL = f"""
SELECT line_no AS i, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS j, unnest(features) AS value
FROM ({SCAN_VECTORS_SQL}) v
"""

CLAMP_NEGATIVES_SQL = f"""
SELECT line_no, list_transform(features, lambda x: CASE WHEN x < 0 THEN 0.0 ELSE x END) AS features
FROM ({SCAN_VECTORS_SQL}) v
"""

COLUMN_SIMILARITIES_SQL = f"""
WITH pts AS (SELECT features AS f FROM ({SCAN_VECTORS_SQL}) v WHERE len(features) = {POINT_WIDTH}),
pairs AS (SELECT a.range AS i, b.range AS j FROM range({POINT_WIDTH}) a, range({POINT_WIDTH}) b WHERE a.range < b.range),
sums AS (SELECT i, j, sum(f[i + 1] * f[j + 1]) AS dot, sum(f[i + 1] * f[i + 1]) AS ni, sum(f[j + 1] * f[j + 1]) AS nj
         FROM pts, pairs GROUP BY i, j)
SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
       CASE WHEN ni > 0 AND nj > 0 THEN dot / (sqrt(ni) * sqrt(nj)) END AS value FROM sums
"""
