"""Award record and search jobs over the ``award_texts`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from webmill.operators import search as ops
from webmill.session import cut_lineage, job_dir, spread
from webmill.sources import awards, sinks
from webmill.sources.records import AWARD_TEXT_SCHEMA, read_records

# The saved query: awards of the DMS organisation that are not continuing
# grants; the should clauses apply only to queries without a must clause.
AWARD_QUERY = ops.Query(
    must=(ops.Clause("NSF Org", "term", "dms"),),
    should=(ops.Clause("Title", "prefix", "ca"), ops.Clause("Abstract", "term", "c")),
    must_not=(ops.Clause("Award Instr.", "phrase", "continuing grant"),),
)


def scan_award_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document of named fields per award file."""
    return awards.scan_award_records(spread(read_records(spark, data_dir, "award_texts", AWARD_TEXT_SCHEMA)))


def award_records_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON document per award (replacing earlier output) and read them back."""
    out = job_dir(spark, "award_json", data_dir)
    awards.award_json_lines(scan_award_records(spark, data_dir)).write.mode("overwrite").text(out)
    return awards.read_award_json(cut_lineage(spark.read.text(out)))


def search_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the award documents matching the saved query."""
    return ops.search_match(scan_award_records(spark, data_dir), AWARD_QUERY).select("doc_id")


def search_rescore(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k best matches under the custom score."""
    return ops.search_rescore(ops.search_match(scan_award_records(spark, data_dir), AWARD_QUERY), k)


def award_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word index of the award documents, written in order of words so that a search reads few files."""
    index = ops.word_index(scan_award_records(spark, data_dir))
    ordered = index.repartitionByRange("token", "doc_id").sortWithinPartitions("token", "field", "doc_id")
    return sinks.publish(ordered, job_dir(spark, "award_index", data_dir))


def search_award_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the award documents matching the saved query, answered from the word index."""
    return ops.search_index(award_index(spark, data_dir), AWARD_QUERY)
