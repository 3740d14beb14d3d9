"""How the tokens of two tokenizers correspond, over a whole corpus.

Two tokens are linked where their bytes overlap.  Links that many documents
share tell which token of one vocabulary stands for which of the other.

1. Tokenize: write the token ids of every document.
2. Gather the distinct pairs of linked ids.  Their number is bounded by the two
   vocabularies, not by the corpus.
3. Number them without gaps by a minimal perfect hash, which needs a few bits
   per pair.  Such a hash gives unknown pairs a number too, so each number keeps
   its pair for verification.
4. Count the documents of every pair: each task fills a dense vector indexed by
   those numbers, and the vectors are added up in a tree.
5. Align the documents again and look their links up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmill.llm.text import whole
from webmill.llm.vocabulary import byte_tokenizer, folder, piece_tokenizer
from webmill.session import cut_lineage

#: Documents aligned at a time.
ROWS = 128
#: Counts per slice of a vector, and vectors that one task adds up.
SLICE, FAN_IN = 1 << 16, 16


class PairNumbers:
    """A minimal perfect hash: numbers ``n`` different 32-bit keys from 0 to ``n - 1``.

    Every level is a bit array with two places per key.  A key that has a place
    to itself is settled there; the others go on to the next level.  The number
    of a key is the count of settled places before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        left, settled = keys, 0
        while len(left):
            size = 2 * len(left) + 7
            place = self._place(left, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little")
            before = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.levels.append((size, bits, settled + np.concatenate([[0], before[:-1]])))
            settled += int(before[-1])
            left = left[~alone[place]]
        self.keys = np.zeros(len(keys), np.uint32)
        self.keys[self._numbers(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level << 32)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            place = self._place(keys[open_], level, size)
            byte, bit = bits[place >> 3], (place & 7).astype(np.uint8)
            here = (byte >> bit) & 1 == 1
            earlier = np.bitwise_count(byte & ((np.uint8(1) << bit) - np.uint8(1)))
            found[open_[here]] = (before[place >> 3] + earlier)[here]
            open_ = open_[~here]
            if not len(open_):
                break
        return found

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of ``keys``; -1 for keys that were never numbered."""
        found = self._numbers(keys)
        if len(self.keys):
            found[self.keys[found] != keys] = -1
        return found


@cache
def _written() -> pa.Array:
    """Every id as text, followed by a comma, then all by a bar, all by a semicolon and all by nothing."""
    return pa.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(1 << 16)])


class _Aligned:
    """Tokens of several documents one after the other, and the bytes at which either tokenizer cuts."""

    def __init__(self, rows: pa.RecordBatch, path: str) -> None:
        found = []
        for name in ("a", "b"):
            ids = rows.column(name).to_pylist()
            found.append((np.frombuffer(b"".join(ids), "<u2"), np.fromiter(map(len, ids), np.int64, len(ids)) // 2))
        (self.a, self.a_counts), (self.b, self.b_counts) = found
        a_ends = np.cumsum(byte_tokenizer(path).sizes[self.a])
        cuts = np.zeros(a_ends[-1] + 1 if len(a_ends) else 0, np.uint8)
        cuts[a_ends] = 1
        cuts[np.cumsum(piece_tokenizer(path).sizes[self.b])] += 2
        cuts = cuts[cuts > 0]
        self.a_cut, self.b_cut = cuts & 1, cuts >> 1
        # Two tokens overlap in one stretch of bytes, which ends where either of them ends.
        self.a_at, self.b_at = (np.cumsum(cut, dtype=np.int64) - cut for cut in (self.a_cut, self.b_cut))

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of overlapping tokens, as ``a << 16 | b``, and its document."""
        pairs = self.a.astype(np.uint32)[self.a_at] << np.uint32(16) | self.b[self.b_at]
        return pairs, np.repeat(np.arange(len(self.a_counts)), self.a_counts)[self.a_at]

    def groups(self) -> tuple[pa.Array, np.ndarray]:
        """Per document, its groups as text and their number; a group ends where both tokenizers cut."""
        shared = self.a_cut & self.b_cut
        a_last, b_last = self.a_at[shared > 0], self.b_at[shared > 0]
        group = np.cumsum(shared, dtype=np.int64) - shared
        # The tokens in order of writing, each with the sign that follows it.
        codes, counts = np.zeros(len(self.a) + len(self.b), np.int32), self.a_counts + self.b_counts
        a_code, b_code = self.a.astype(np.int32), self.b.astype(np.int32)
        a_code[a_last] += 1 << 16
        b_code[b_last] += 2 << 16
        codes[np.arange(len(self.a)) + np.concatenate([[0], b_last + 1])[group[self.a_cut > 0]]] = a_code
        codes[np.arange(len(self.b)) + (a_last + 1)[group[self.b_cut > 0]]] = b_code
        ends = np.concatenate([[0], np.cumsum(counts)])
        codes[ends[1:][counts > 0] - 1] += 1 << 16
        written = _written().take(pa.array(codes))
        _, offsets, letters = written.buffers()
        texts = pa.py_buffer(np.frombuffer(offsets, np.int32)[ends].tobytes()) if len(codes) else pa.py_buffer(bytes(4 * len(ends)))
        until = np.searchsorted(a_last, np.cumsum(self.a_counts))
        return pa.StringArray.from_buffers(len(counts), texts, letters or pa.py_buffer(b"")), np.diff(until, prepend=0)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def tokenize(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, a, b``: the token ids of both tokenizers, two bytes each.

    Both are empty for texts that are null or empty or that a tokenizer does not give back byte by byte.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_tokenizer(path), piece_tokenizer(path)
        for rows in _slices(batches):
            texts = rows.column("text").to_pylist()
            ids: tuple[list[bytes], list[bytes]] = ([], [])
            for text, a, b in zip(texts, first.encode(texts), second.encode(texts)):
                same = text and second.spell(b) == b" " + text.encode()  # merged bytes always give the text back
                ids[0].append(np.array(a if same else [], "<u2").tobytes())
                ids[1].append(np.array(b if same else [], "<u2").tobytes())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, ids)], ["doc_id", "a", "b"])

    rows = docs.select(F.col("doc_id").cast("long"), whole("text").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, a binary, b binary")


def _distinct_pairs(tokens: DataFrame, path: str) -> np.ndarray:
    """All different pairs of linked ids."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, new = np.zeros(0, np.uint32), []
        for rows in _slices(batches):
            new.append(np.unique(_Aligned(rows, path).links()[0]))
            if sum(map(len, new)) > max(len(seen), 1 << 20):
                seen, new = np.unique(np.concatenate([seen, *new])), []
        seen = np.unique(np.concatenate([seen, *new])).view(np.int32)
        for at in range(0, len(seen), SLICE):
            yield pa.RecordBatch.from_arrays([pa.array(seen[at : at + SLICE])], ["pair"])

    pairs = tokens.select("a", "b").mapInArrow(gather, "pair int").distinct()
    return pairs.toArrow().column("pair").to_numpy().view(np.uint32)


def _document_counts(tokens: DataFrame, path: str, numbers: PairNumbers) -> np.ndarray:
    """In how many documents each numbered pair is linked."""
    spark = tokens.sparkSession
    shared, size = spark.sparkContext.broadcast(numbers), len(numbers.keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, task = np.zeros(size, "<i8"), 0
        for rows in _slices(batches):
            task = rows.column("task")[0].as_py()
            pairs, owner = _Aligned(rows, path).links()
            once = np.unique(owner.astype(np.uint64) << np.uint64(32) | pairs).astype(np.uint32)
            counts += np.bincount(shared.value.of(once), minlength=size)
        for at in range(0, size, SLICE):
            part = [pa.array([task], pa.int32()), pa.array([at // SLICE], pa.int32()), pa.array([counts[at : at + SLICE].tobytes()])]
            yield pa.RecordBatch.from_arrays(part, ["task", "slice", "counts"])

    def add(vectors: pd.Series) -> bytes:
        return sum(np.frombuffer(v, "<i8") for v in vectors).tobytes()

    add.__annotations__ = {"vectors": pd.Series, "return": bytes}
    total = F.pandas_udf(add, "binary")
    # One vector per core, however many tasks read the documents.
    tasks = spark.sparkContext.defaultParallelism
    rows = tokens.select("a", "b").coalesce(tasks).withColumn("task", F.spark_partition_id())
    vectors = rows.mapInArrow(count, "task int, slice int, counts binary")
    while tasks > 1:
        tasks = -(-tasks // FAN_IN)
        vectors = vectors.groupBy("slice", F.expr(f"task div {FAN_IN}").cast("int").alias("task")).agg(total("counts").alias("counts"))
    slices = sorted((r["slice"], r["counts"]) for r in vectors.collect())
    return np.frombuffer(b"".join(counts for _, counts in slices), "<i8")


def align(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Both tokenizations of every document and how they correspond.

    Returns per row of ``docs`` (``doc_id, text``): ``doc_id``; ``n_a`` and
    ``n_b`` tokens; ``n_groups``, the stretches between places where both
    tokenizers cut; ``n_links``, the pairs of overlapping tokens; ``n_best``,
    the links whose ids are linked in as many documents as any partner of the
    first id; ``count_sum``, those document counts added up over the links; and
    ``groups``, the ids by group as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer does not give back byte by
    byte, have no tokens: all counts are 0 and ``groups`` is empty.  Rows that
    repeat an id are documents of their own.  An empty table gives no row.
    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names.
    """
    path = folder(tokenizer_dir)
    tokens = cut_lineage(tokenize(docs, path))
    numbers = PairNumbers(_distinct_pairs(tokens, path))
    counts = _document_counts(tokens, path, numbers)
    most = np.zeros(1 << 16, np.int64)
    first_ids = numbers.keys >> np.uint32(16)
    np.maximum.at(most, first_ids, counts)
    # At most one entry per pair of ids that can overlap.
    shared = tokens.sparkSession.sparkContext.broadcast((numbers, counts, counts == most[first_ids]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, counts, best = shared.value
        for rows in _slices(batches):
            aligned = _Aligned(rows, path)
            pairs, owner = aligned.links()
            found = numbers.of(pairs)
            links = np.bincount(owner, minlength=rows.num_rows)
            n_best = np.bincount(owner[best[found]], minlength=rows.num_rows)
            running = np.concatenate([[0], np.cumsum(counts[found])])
            ends = np.cumsum(links)
            groups, n_groups = aligned.groups()
            columns = [aligned.a_counts, aligned.b_counts, n_groups, links, n_best, running[ends] - running[ends - links]]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), groups],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"],
            )

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return tokens.mapInArrow(look_up, schema)
