"""Restaurant attribute jobs over the ``businesses`` table.

The chain is: parse records -> restaurants -> flatten -> vocabulary ->
align -> code -> impute -> assemble -> clamp -> column cosines -> clusters.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmill.operators import attributes as ops
from webmill.operators.cluster import kmeans_assign, kmeans_fit, pic_cluster
from webmill.operators.matrix import clamp_negatives, column_similarities
from webmill.session import cut_lineage, job_dir
from webmill.sources import records, sinks


def _restaurant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = records.read_records(spark, data_dir, "businesses", records.BUSINESS_SCHEMA)
    return ops.restaurants(records.business_records(raw))


def flatten_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's attributes with nested objects lifted one level."""
    return ops.flatten_attributes(_restaurant_records(spark, data_dir))


def attribute_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted, numbered attribute names without the excluded one."""
    return ops.attribute_vocabulary(flatten_attributes(spark, data_dir))


def _aligned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Aligned cells and the vocabulary, computed once per run."""
    rest = _restaurant_records(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        flat = ops.flatten_attributes(rest)
        vocab = cut_lineage(ops.attribute_vocabulary(flat))
        cells = cut_lineage(ops.align_attributes(rest.select("business_id"), flat, vocab))
    finally:
        rest.unpersist()
    return cells, vocab


def align_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cell per restaurant and vocabulary name."""
    return _aligned(spark, data_dir)[0]


def attribute_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of each attribute, missing as 'NA'."""
    return ops.attribute_domains(_aligned(spark, data_dir)[0])


def non_binary_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes whose values are not exactly yes, no and missing."""
    return ops.non_binary_attributes(ops.attribute_domains(_aligned(spark, data_dir)[0]))


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned cells coded by the codebook."""
    return ops.encode_ordinal(_aligned(spark, data_dir)[0])


def split_observed_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known cells versus cells to predict."""
    return ops.split_observed_missing(encode_ordinal(spark, data_dir))


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coded vector per restaurant over the vocabulary."""
    cells, vocab = _aligned(spark, data_dir)
    return ops.assemble_vectors(ops.encode_ordinal(cells), vocab.count())


def filter_complete_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded vectors without a missing element."""
    return ops.filter_complete_vectors(assemble_vectors(spark, data_dir))


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the coded attribute matrix."""
    return ops.matrix_shape(assemble_vectors(spark, data_dir))


def impute_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells filled by a rank-10 model of the known cells."""
    return ops.impute_attributes(encode_ordinal(spark, data_dir))


def _complete_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, int]:
    """Imputed, clamped vectors without a missing element; the vocabulary; and its size."""
    cells, vocab = _aligned(spark, data_dir)
    width = vocab.count()
    imputed = cut_lineage(ops.impute_attributes(ops.encode_ordinal(cells)))
    vectors = clamp_negatives(ops.assemble_vectors(imputed, width, "value"))
    return ops.filter_complete_vectors(vectors), vocab, width


def restaurant_clusters(spark: SparkSession, data_dir: str, k: int = 100, iterations: int = 10) -> DataFrame:
    """Groups of restaurants with similar attributes, by k-means; each with the distance to its centre.

    The vectors are also written as text, and the fitted centres as a model.
    """
    out = job_dir(spark, "restaurant_clusters", data_dir, k, iterations)
    vectors = cut_lineage(_complete_vectors(spark, data_dir)[0].select("business_id", "features"))
    text = vectors.select(F.concat(F.lit("["), F.array_join(F.col("features").cast("array<string>"), ","), F.lit("]")))
    text.write.mode("overwrite").text(f"{out}/vectors")
    if vectors.isEmpty():
        return vectors.select("business_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"), "features")
    # Equal vectors join into one with a weight, so that the starting centres differ.
    points = cut_lineage(vectors.groupBy("features").agg(F.count("*").cast("double").alias("weight")))
    model = kmeans_fit(points, min(k, points.count()), iterations, weight="weight")
    model.write().overwrite().save(f"{out}/centres")
    centres = F.array(*[F.lit(list(map(float, centre))) for centre in model.clusterCenters()])
    near = kmeans_assign(model, vectors, "business_id").join(vectors, "business_id")
    apart = F.zip_with("features", centres[F.col("cluster")], lambda x, c: (x - c) * (x - c))
    distance = F.sqrt(F.aggregate(apart, F.lit(0.0), lambda total, x: total + x))
    return near.select("business_id", "cluster", distance.alias("distance"), "features")


def _similarity_entries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, str]:
    """Column cosines ``i, j, value`` of the imputed, clamped, complete vectors."""
    out = job_dir(spark, "attribute_similarities", data_dir)
    vectors, vocab, width = _complete_vectors(spark, data_dir)
    entries = sinks.publish(column_similarities(vectors, width), f"{out}/entries")
    text = entries.where(F.col("value").isNotNull()).select(
        F.format_string("MatrixEntry(%d, %d, %s)", "i", "j", F.col("value").cast("string")).alias("value")
    )
    text.write.mode("overwrite").text(f"{out}/matrix_entries")
    return entries, vocab, out


def attribute_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between every pair of coded, imputed, clamped attribute columns."""
    entries, vocab, _ = _similarity_entries(spark, data_dir)
    ni = vocab.select(F.col("j").alias("i"), F.col("name").alias("name_i"))
    nj = vocab.select(F.col("j").alias("j"), F.col("name").alias("name_j"))
    return entries.join(ni, "i").join(nj, "j").select("name_i", "name_j", "value")


def pic_attribute_clusters(spark: SparkSession, data_dir: str, k: int = 2, iterations: int = 10) -> DataFrame:
    """Two clusters of attributes by power iteration over their cosines; assignments saved."""
    entries, vocab, out = _similarity_entries(spark, data_dir)
    affinities = entries.where(F.col("value").isNotNull()).select(
        F.col("i").cast("bigint").alias("src"), F.col("j").cast("bigint").alias("dst"), F.col("value").alias("weight")
    )
    clusters = pic_cluster(affinities, k, iterations)
    named = clusters.join(vocab.select(F.col("j").cast("bigint").alias("id"), "name"), "id").select("name", "cluster")
    return sinks.publish(named, f"{out}/clusters")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

FLATTEN_ATTRIBUTES_SQL = """
WITH b AS (SELECT DISTINCT business_id, TRY_CAST(attributes AS JSON) AS a FROM businesses
           WHERE list_contains(categories, 'Restaurants')),
top AS (SELECT business_id, k, json_extract(a, '$."' || k || '"') AS v
        FROM (SELECT business_id, a, unnest(json_keys(a)) AS k FROM b WHERE json_type(a) = 'OBJECT') x),
cand AS (
  SELECT business_id, k AS name, 0 AS lvl, '' AS parent, json_extract_string(v, '$') AS value
  FROM top WHERE json_type(v) <> 'OBJECT'
  UNION ALL
  SELECT business_id, k2, 1, k, json_extract_string(json_extract(v, '$."' || k2 || '"'), '$')
  FROM (SELECT business_id, k, v, unnest(json_keys(v)) AS k2 FROM top WHERE json_type(v) = 'OBJECT') y)
SELECT business_id, name, value FROM cand
QUALIFY row_number() OVER (PARTITION BY business_id, name ORDER BY lvl, parent) = 1
"""

ATTRIBUTE_VOCABULARY_SQL = f"""
SELECT name, CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS j
FROM (SELECT DISTINCT name FROM ({FLATTEN_ATTRIBUTES_SQL}) f WHERE name <> 'Accepts Insurance') n
"""

ALIGN_ATTRIBUTES_SQL = f"""
WITH f AS ({FLATTEN_ATTRIBUTES_SQL}), v AS ({ATTRIBUTE_VOCABULARY_SQL}),
r AS (SELECT DISTINCT business_id FROM businesses WHERE list_contains(categories, 'Restaurants'))
SELECT r.business_id, v.j, v.name,
       CASE WHEN f.value = 'true' THEN '1' WHEN f.value = 'false' THEN '0' ELSE f.value END AS value
FROM r CROSS JOIN v LEFT JOIN f ON f.business_id = r.business_id AND f.name = v.name
"""

ATTRIBUTE_DOMAINS_SQL = f"""
SELECT name, list_sort(list(DISTINCT coalesce(value, 'NA'))) AS "values"
FROM ({ALIGN_ATTRIBUTES_SQL}) c GROUP BY name
"""

NON_BINARY_ATTRIBUTES_SQL = f"""
SELECT * FROM ({ATTRIBUTE_DOMAINS_SQL}) d WHERE "values" <> ['0', '1', 'NA']
"""


def _code_case() -> str:
    whens = []
    for name, levels in ops.ORDINAL_CODES.items():
        for value, code in levels.items():
            whens.append(f"WHEN name = '{name}' AND value = '{value}' THEN {float(code)}")
    ordinal = ", ".join(f"'{n}'" for n in ops.ORDINAL_CODES)
    return (
        "CASE " + " ".join(whens)
        + f" WHEN name NOT IN ({ordinal}) AND value = '0' THEN 0.0"
        + f" WHEN name NOT IN ({ordinal}) AND value = '1' THEN 1.0 END"
    )


ENCODE_ORDINAL_SQL = f"""
SELECT business_id, j, CAST({_code_case()} AS DOUBLE) AS code FROM ({ALIGN_ATTRIBUTES_SQL}) c
"""

SPLIT_OBSERVED_MISSING_SQL = f"""
SELECT business_id, j, code IS NOT NULL AS observed FROM ({ENCODE_ORDINAL_SQL}) e
"""

ASSEMBLE_VECTORS_SQL = f"""
SELECT business_id, list(code ORDER BY j) AS features FROM ({ENCODE_ORDINAL_SQL}) e GROUP BY business_id
"""

FILTER_COMPLETE_VECTORS_SQL = f"""
SELECT * FROM ({ASSEMBLE_VECTORS_SQL}) a WHERE list_count(features) = len(features)
"""

MATRIX_SHAPE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(max(len(features)), 0) AS BIGINT) AS n_cols
FROM ({ASSEMBLE_VECTORS_SQL}) a
"""
