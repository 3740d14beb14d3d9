"""The text jobs over the tables of a data folder.

Each function takes the session and the folder, reads ``documents`` (and
``labels`` where it needs them) and returns one row per document unless it says
otherwise.  Long results, such as texts and token ids, are given as digests; the
operators themselves return the texts, spans and tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webmill.llm import alignment, credentials, exact, fertility, language, lines, mixing, near, packing, personal, toxicity
from webmill.llm.spans import joined
from webmill.llm.text import crc_fold, whole, words
from webmill.session import cut_lineage
from webmill.sources.tables import read_table


def _sha256(text: Column | str) -> Column:
    return F.sha2((F.col(text) if isinstance(text, str) else text).cast("binary"), 256)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines of each document an earlier document already holds."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text")
    kept = lines.drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("kept_text").alias("kept_sha256"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text", "lang")
    held_out = crc_fold("doc_id", 3) == 1
    models = language.fit(docs.where(~held_out))
    found = language.identify(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    groups = exact.duplicate_groups(read_table(spark, sf_dir, "documents", "doc_id", "text"))
    return groups.withColumnRenamed("digest", "text_sha256")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal.find_personal_data(read_table(spark, sf_dir, "documents", "doc_id", "text"))
    kinds = [*personal.STRICT, *personal.GENEROUS]
    order = F.array_position(F.lit(kinds), F.col("kind"))
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in personal.STRICT]
    base, every = joined(F.col("strict"), order.alias("kind"), "start"), joined(F.col("kind").isNotNull(), order.alias("kind"), "start")
    return found.groupBy("row", "doc_id").agg(*counts, _sha256(base).alias("base_sha256"), every.alias("spans")).drop("row")


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = credentials.find_secrets(read_table(spark, sf_dir, "documents", "doc_id", "text"))
    kinds = [*credentials.KNOWN, *credentials.TOKEN]
    order = F.array_position(F.lit(kinds), F.col("kind"))
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in credentials.KNOWN]
    base = joined(F.col("kind").isin(*credentials.KNOWN), "start", order.alias("kind"))
    every = joined(F.col("kind").isNotNull(), "start", order.alias("kind"))
    return found.groupBy("row", "doc_id").agg(*counts, _sha256(base).alias("base_sha256"), every.alias("spans")).drop("row")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mixed, sizes, targets = mix_sources(read_table(spark, sf_dir, "documents", "doc_id", "text", "source"))
    rows = [(source, sizes[source], float(targets[source])) for source in sizes]
    table = F.broadcast(spark.createDataFrame(rows, "source string, source_size long, target double"))  # one row per source
    same = F.col("sources")[0].eqNullSafe(F.col("source"))
    return mixed.join(table, same).select("doc_id", "size", "source_size", "target", "taken")


def mix_sources(docs: DataFrame) -> tuple[DataFrame, dict, dict]:
    """The mix of ``doc_id, text, source`` rows, and the size and target of each source."""
    size = F.size(words(whole("text"))).cast("long")
    sized = cut_lineage(docs.select("doc_id", F.array("source").alias("sources"), size.alias("size")))
    sizes = {r["sources"][0]: r["n"] for r in sized.groupBy("sources").agg(F.sum("size").alias("n")).collect()}
    targets = mixing.water_filled_targets(sizes)
    return mixing.mix(sized, targets), sizes, targets


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near.near_groups(read_table(spark, sf_dir, "documents", "doc_id", "text"), 3, 0.85)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens; one row per piece."""
    pieces = packing.pack(read_table(spark, sf_dir, "documents", "doc_id", "text"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text")
    labels = read_table(spark, sf_dir, "labels", "doc_id", "toxic")
    held_out = crc_fold("doc_id", 4) == 2
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual their correspondence is."""
    aligned = alignment.align(read_table(spark, sf_dir, "documents", "doc_id", "text"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(_sha256("groups"))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def readable_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the word rules and are cut by tokenizers like their peers."""
    judged = fertility.judge(read_table(spark, sf_dir, "documents", "doc_id", "text", "lang"))
    return judged.select("doc_id", *fertility.COUNTS, "base_failed", "kept", "outliers")
