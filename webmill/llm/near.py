"""Near-duplicate documents by b-bit MinHash.

A document is the set of its runs of consecutive words (shingles).

1. Each set gets 360 minima under different hash functions.  Only the low 4
   bits of each are kept, packed into bit planes; 30 bands of 4 whole minima
   give the keys of the buckets that a document falls into.
2. Documents with equal sets form one class, and one of them stands for it.
3. In every bucket each document is compared with the most central one only: the
   one with the largest buckets, which is usually the text that the others were
   copied from.  Links are confirmed on the full sets, after counting the differing bits has ruled
   out the pairs that are far from the threshold.
4. Where a bucket still holds several components, the documents outside its
   largest one are compared with the others there, by what each adds to the
   central document and lacks of it.  After that no two documents of one bucket
   are left unconnected without a comparison.

Two sets with a similarity of 0.8 miss each other in all 30 bands, or fail the
bit count, with a probability below one in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmill.llm.components import components
from webmill.llm.text import lower_ascii, whole, words
from webmill.session import cut_lineage

BANDS, ROWS, BITS = 30, 4, 4
#: Minima whose low bits are kept; the first ones also make up the bands.
MINIMA = 360
PER_PLANE = 60
PLANES = [f"plane_{i}" for i in range(BITS * MINIMA // PER_PLANE)]

_MIX = np.uint64(0x9E3779B97F4A7C15)
_KEYS = np.random.default_rng(7).integers(1, 1 << 63, (2, MINIMA), np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(text: Column | str) -> Column:
    """A 64-bit hash for every word of a text, A-Z in lower case."""
    return F.transform(words(lower_ascii(whole(text))), lambda w: F.xxhash64(w))


def _shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words; shorter sequences count as one run."""
    if not len(hashes):
        return hashes
    length = min(length, len(hashes))
    n = len(hashes) - length + 1
    found = np.full(n, length, np.uint64)
    for i in range(length):
        found = (found ^ hashes[i : i + n]) * _MIX
        found ^= found >> np.uint64(29)
    return found


def _digest(found: np.ndarray) -> bytes:
    """Identity of a sorted set of shingles."""
    return blake2b(found.tobytes(), digest_size=16).digest()


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, set_id, bands`` and the bit planes of each document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _MIX ** np.arange(1, ROWS + 1, dtype=np.uint64)
        places = np.uint64(1) << np.arange(PER_PLANE, dtype=np.uint64)
        for batch in batches:
            lists = batch.column("hashes")
            values = lists.values.to_numpy().view(np.uint64)
            ends = lists.offsets.to_numpy()
            sets = [np.unique(_shingles(values[a:b], shingle_words)) for a, b in zip(ends, ends[1:])]
            minima = np.zeros((len(sets), MINIMA), np.uint64)
            for row, found in zip(minima, sets):
                for at in range(0, len(found), 1024):
                    part = ((found[at : at + 1024, None] ^ _KEYS[0]) * _KEYS[1]).min(0)
                    row[:] = part if at == 0 else np.minimum(row, part)
            minima ^= minima >> np.uint64(32)
            bands = (minima[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS) * weights).sum(2, dtype=np.uint64) * _MIX
            bands ^= np.arange(BANDS, dtype=np.uint64) * weights[1]
            planes = [
                (((minima[:, at : at + PER_PLANE] >> np.uint64(bit)) & np.uint64(1)) * places).sum(1, dtype=np.uint64)
                for at in range(0, MINIMA, PER_PLANE)
                for bit in range(BITS)
            ]
            columns = [
                batch.column("doc_id"),
                batch.column("text_hash"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_digest(s) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(
                    np.arange(0, BANDS * len(sets) + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel()
                ),
                *[pa.array(p.view(np.int64)) for p in planes],
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "set_id", "bands", *PLANES])

    schema = "doc_id long, text_hash long, n_shingles long, set_id binary, bands array<long>, "
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), word_hashes("text").alias("hashes"))
    return texts.mapInArrow(sign, schema + ", ".join(f"{p} long" for p in PLANES))


def estimate(a: str, b: str) -> Column:
    """Estimated similarity of two aliases from their bit planes.

    Different minima agree in all kept bits once in 2 ** BITS times; the count
    of differing minima is corrected for that.
    """
    differ = F.lit(0)
    for at in range(0, len(PLANES), BITS):
        planes = [F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}")) for p in PLANES[at : at + BITS]]
        either = planes[0]
        for plane in planes[1:]:
            either = either.bitwiseOR(plane)
        differ = differ + F.bit_count(either)
    return 1 - differ / (MINIMA * (1 - 2.0**-BITS))


def near_groups(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Groups of documents that are connected by links of at least ``threshold``.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per document.
    ``component_id`` is the smallest id of the group, and the document with that
    id is kept.  Documents without words are linked with nothing.  Rows that
    share an id but not their text are documents of their own, each with its own
    links.  A document without an id joins the group of its exact copies, and
    stays if it has none.
    """
    return _groups(docs, shingle_words, threshold).select("doc_id", "n_shingles", "component_id", "kept")


def _groups(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """As :func:`near_groups`, with ``text_hash`` and ``group``, which differs between groups that share their smallest id."""
    percent = round(threshold * 100)
    signed = cut_lineage(signatures(docs, shingle_words))
    named = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = named.groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
    # Sets are numbered in the order of their smallest ids, so the smallest number of a group leads to its smallest id.
    classes = classes.repartitionByRange("class_id", "set_id").sortWithinPartitions("class_id", "set_id")
    classes = cut_lineage(classes.withColumn("node", F.monotonically_increasing_id()))
    facts = F.struct("n_shingles", "bands", *PLANES)
    one = named.join(classes, "set_id").where("doc_id = class_id").groupBy("node").agg(F.first(facts).alias("f"))
    one = cut_lineage(one.select("node", "f.*"))
    bits = one.drop("bands")

    buckets = one.select("node", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = cut_lineage(buckets.join(sizes, "bucket"))
    central = shared.join(shared.groupBy("node").agg(F.sum("n").alias("weight")), "node")
    pivots = central.groupBy("bucket").agg(F.max(F.struct("weight", -F.col("node"))).alias("best"))
    pivots = pivots.select("bucket", (-F.col("best.col2")).alias("pivot"))
    shared = cut_lineage(shared.join(pivots, "bucket"))
    sets = _full_sets(docs, classes.join(shared.select("node").distinct(), "node", "left_semi"), shingle_words)

    def alike(a: str, b: str) -> Column:
        """Whether a pair can reach the threshold, by set sizes and 4.5 deviations of the estimate."""
        spread = (threshold * (1 - threshold) / MINIMA) ** 0.5 / (1 - 2.0**-BITS)
        smaller, larger = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
        return (smaller * 100 >= larger * percent) & (estimate(a, b) >= threshold - 4.5 * spread)

    def enough(common: Column, size_a: Column, size_b: Column) -> Column:
        """Whether sets of two sizes that share ``common`` shingles reach the threshold."""
        return common * (100 + percent) >= (size_a + size_b) * percent

    def compared(pairs: DataFrame) -> DataFrame:
        """Pairs with their full sets and the number of shingles that both hold."""
        left, right = sets.select(F.col("node").alias("a"), "set"), sets.select(F.col("node").alias("b"), "set")
        both = pairs.join(left.withColumnRenamed("set", "set_a"), "a").join(right.withColumnRenamed("set", "set_b"), "b")
        return both.withColumn("common", F.size(F.array_intersect("set_a", "set_b")))

    first = shared.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    first = first.join(bits.alias("x"), F.col("a") == F.col("x.node")).join(bits.alias("y"), F.col("b") == F.col("y.node"))
    added, missing = F.array_except("set_a", "set_b").alias("added"), F.array_except("set_b", "set_a").alias("missing")
    near_pivot = cut_lineage(compared(first.where(alike("x", "y")).select("a", "b")).select("a", "b", "common", added, missing))
    sizes = F.col("common") + F.size("added"), F.col("common") + F.size("missing")
    links = near_pivot.where(enough(F.col("common"), *sizes)).select("a", "b")
    found = components(links)

    # Buckets whose documents are not all connected yet.
    member = F.coalesce("component", "node").alias("component")
    placed = shared.where("n > 2").join(found, "node", "left")
    placed = placed.select("bucket", "node", "pivot", member)
    sizes = placed.groupBy("bucket", "component").count().groupBy("bucket")
    sizes = sizes.agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("parts"))
    differences = near_pivot.select(F.col("a").alias("node"), F.col("b").alias("pivot"), "added", "missing")
    split = placed.join(sizes.where("parts > 1"), "bucket").join(bits, "node").join(differences, ["node", "pivot"], "left")
    split = cut_lineage(split)
    outside, inside = split.where("component <> largest").alias("x"), split.alias("y")

    def shared_size(column: str) -> Column:
        return F.array_size(F.array_intersect(f"x.{column}", f"y.{column}"))

    # What two documents add to their pivot and lack of it tells how much they share:
    # no more than either shares with the pivot, unless both add the same.  The result
    # is null, and the pair is compared in full, if one of them is far from the pivot.
    both = [F.col("x.n_shingles"), F.col("y.n_shingles")]
    with_pivot = F.least(both[0] - F.array_size("x.added"), both[1] - F.array_size("y.added"))
    in_common = both[0] - F.array_size("x.added") - F.array_size("y.missing") + shared_size("missing") + shared_size("added")
    linked = (enough(with_pivot, *both) | F.arrays_overlap("x.added", "y.added")) & enough(in_common, *both)
    rest = outside.join(
        inside,
        (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.component") != F.col("y.component"))
        & (F.col("x.node") != F.col("x.pivot"))
        & (F.col("y.node") != F.col("x.pivot"))
        & alike("x", "y")
        & F.coalesce(linked, F.lit(True)),
    )
    pair = F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")
    more = compared(rest.select(*pair).distinct())
    more = cut_lineage(more.where(enough(F.col("common"), F.size("set_a"), F.size("set_b"))).select("a", "b"))
    if more.take(1):
        found = components(links.union(more))

    smallest = classes.select(F.col("node").alias("component"), F.col("class_id").alias("component_id"))
    found = found.join(smallest, "component")
    by_set = classes.join(found, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("group"), F.coalesce("component_id", "class_id").alias("component_id")
    )
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component_id", "doc_id"))
    result = signed.join(by_set, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", "group", component.alias("component_id")
    )
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """``node, set``: the distinct shingles of the wanted sets, from the documents with their ``class_id``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("hashes")
            values, ends = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            sets = [np.unique(_shingles(values[a:b], shingle_words)) for a, b in zip(ends, ends[1:])]
            # Another text with the same id has another set.
            right = [_digest(s) == set_id for s, set_id in zip(sets, batch.column("set_id").to_pylist())]
            nodes = batch.column("node").filter(pa.array(right, pa.bool_()))
            sets = [s.view(np.int64) for s, is_right in zip(sets, right) if is_right]
            yield pa.RecordBatch.from_arrays([nodes, pa.array(sets, pa.list_(pa.int64()))], ["node", "set"])

    texts = docs.select(F.col("doc_id").cast("long").alias("class_id"), "text").join(wanted, "class_id")
    hashed = texts.select("node", "set_id", word_hashes("text").alias("hashes"))
    return cut_lineage(hashed.mapInArrow(build, "node long, set array<long>").dropDuplicates(["node"]))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Of rows that repeat an id and its text, one stays, and so does one of near
    copies that share the smallest id.  Different texts under one id both stay.
    """
    kept = _groups(docs, shingle_words, threshold).where("kept")
    # Documents without words, or without an id and copies, belong to no group.
    alone = F.when(F.col("n_shingles").eqNullSafe(0) | F.isnull("group"), F.col("text_hash")).alias("alone")
    kept = kept.groupBy("doc_id", "group", alone).agg(F.min("text_hash").alias("text_hash"))
    rows = docs.select(F.struct("*").alias("doc"))
    repeat = F.row_number().over(Window.partitionBy("doc.doc_id", F.xxhash64("doc.text")).orderBy("doc.text"))
    same = F.col("doc.doc_id").eqNullSafe(kept["doc_id"]) & (F.xxhash64("doc.text") == kept["text_hash"])
    stay = rows.join(kept, same, "left_semi")
    return stay.withColumn("repeat", repeat).where("repeat = 1").select("doc.*")
