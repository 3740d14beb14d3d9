"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept, and is written to
the shared folder before the next one starts, so a stage never repeats the work
of another.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webmill.llm import exact, near, packing, toxicity
from webmill.llm.queries import mix_sources
from webmill.session import cut_lineage
from webmill.sources.tables import read_table

#: Documents with at least this probability of being toxic are dropped.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model trained on ``labels`` finds clean."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels", "doc_id", "toxic"))
    return docs.where(toxicity.toxicity("text", model) < TOXIC)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return near.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources uses them, some not at all.

    The one document per source that the mix cuts is used whole if at least
    half of it is wanted.
    """
    taken = mix_sources(docs)[0].where("size > 0")
    uses = F.max(F.round(F.col("taken") / F.col("size"))).cast("int")
    uses = taken.groupBy("doc_id").agg(uses.alias("uses")).where("uses > 0")
    rows = docs.select(F.struct("*").alias("doc")).join(uses, F.col("doc.doc_id").eqNullSafe(uses["doc_id"]))
    return rows.select("doc", F.explode(F.sequence(F.lit(1), F.col("uses")))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2,048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
