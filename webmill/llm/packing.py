"""Packing documents into training sequences: concatenate all tokens and cut.

1. Tokenize: every task writes the token ids of its documents and where each
   document starts within the task.
2. Add up the tokens of the tasks; the running sums (one row per task) turn
   those starts into positions in the concatenation of all documents.
3. Cut the concatenation into windows of ``length`` tokens.  A document that
   crosses a window's edge gives one piece to each side.

Only the last sequence can be shorter than the others.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webmill.llm.text import whole
from webmill.llm.words import MAX_WORDS, WordNumbers
from webmill.session import cut_lineage

#: Token that ends every document.
END_ID = 1
TOKENIZER = "word_bpe_49k.json"
#: A full stop or comma that ends a word: a token of its own after these letters and digits.  After some
#: others (a capital I with a dot, for one) it joins an accent that lower-casing splits off.
STOP = re.compile(r"([0-9A-Za-zÀ-ÖØ-öø-įı-ɏА-я])([.,])(?=[ \n])")
#: Marks the end of a word of letters, in the place of the vocabulary's own mark.
END_MARK, WORD_END = "|", "</w>"


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes as: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _plain(word: str) -> str | None:
    """The word as the tokenizer sees it, if that is one run of letters."""
    lower = word.lower()
    simple = word.isalpha() and lower.isalpha() and "Σ" not in word
    return lower if simple and (word.isascii() or unicodedata.is_normalized("NFC", word)) else None


class WordTokenizer:
    """Token ids of texts, by a tokenizer that never joins characters across spaces.

    Such a tokenizer gives a text the ids of its words one after the other, so
    each distinct word is encoded once.  Words of letters need none of its rules
    but the merges, which a faster library applies to many words at a time.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        letters, ranks = _byte_letters(), {}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            body = bytes(letters[c] for c in token.removesuffix(WORD_END) if c in letters)
            self.ends_word[number] = token.endswith(WORD_END)
            if END_MARK not in token or token == END_MARK:
                ranks[body + END_MARK.encode() * token.endswith(WORD_END)] = number
        self.merges = tiktoken.Encoding("words", pat_str=r"[^|]+\|", mergeable_ranks=ranks, special_tokens={})
        self.numbers = WordNumbers()
        self._clear()

    def _clear(self) -> None:
        self.numbers.forget()
        self.ids = np.zeros(0, "<u4")
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, as little-endian 32-bit numbers, and the end token."""
        if len(self.numbers) > MAX_WORDS:
            self._clear()
        words = [STOP.sub(r"\1 \2", text).replace("\n", " ").split(" ") for text in texts]
        numbers = [self.numbers.of(w, len(w)) for w in words]
        self._learn(self.numbers.words[len(self.starts) :])
        return [self._gather(n) for n in numbers]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words to the table."""
        lengths, seen = np.zeros(len(words), np.int64), list(map(_plain, words))
        plain = np.array([i for i, word in enumerate(seen) if word], np.int64)
        other = np.array([i for i, word in enumerate(seen) if not word], np.int64)
        ids = np.array(self.merges.encode_ordinary("".join([seen[i] + END_MARK for i in plain])), "<u4")
        lengths[plain] = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        lists = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)]
        lengths[other] = [len(found) for found in lists]
        order = np.concatenate([plain, other])
        starts = np.zeros(len(words), np.int64)
        starts[order] = len(self.ids) + np.cumsum(lengths[order]) - lengths[order]
        self.ids = np.concatenate([self.ids, ids, np.array([i for found in lists for i in found], "<u4")])
        self.starts, self.lengths = np.concatenate([self.starts, starts]), np.concatenate([self.lengths, lengths])

    def _gather(self, numbers: np.ndarray) -> np.ndarray:
        starts, lengths = self.starts[numbers], self.lengths[numbers]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)
        return np.append(self.ids[at], np.array([END_ID], "<u4"))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python process, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, part, start, n_tokens, ids`` per document; a null text counts as empty.

    ``start`` counts the tokens of the documents before it in the same task
    (``part``); ``ids`` holds 4 bytes per token, in little-endian order.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, start = word_tokenizer(tokenizer_path), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                found = tokenizer.encode(rows.column("text").to_pylist())
                lengths = np.array([len(ids) for ids in found], np.int64)
                starts = start + np.cumsum(lengths) - lengths
                start += int(lengths.sum())
                ids = pa.array([ids.tobytes() for ids in found], pa.binary())
                columns = [rows.column("doc_id"), rows.column("part"), pa.array(starts), pa.array(lengths), ids]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "start", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), whole("text").alias("text"), F.spark_partition_id().alias("part"))
    return rows.mapInArrow(encode, "doc_id long, part int, start long, n_tokens long, ids binary")


def pack(docs: DataFrame, length: int = 2048, tokenizer_path: str | None = None) -> DataFrame:
    """Pieces of documents, placed in sequences of ``length`` tokens.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``:
    the piece begins at token ``start`` of its document and at ``offset`` of its
    sequence; ``ids`` are its tokens, 4 bytes each.  Every row is packed, rows
    that repeat an id too.  An empty or null text is its end token alone; an
    empty table gives no piece.  ``tokenizer_path`` defaults to the word
    tokenizer in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokens = cut_lineage(tokenize(docs, path))
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))

    begin, end = F.col("before") + F.col("start"), F.col("before") + F.col("start") + F.col("n_tokens")
    first, last = F.floor(begin / length), F.floor((end - 1) / length)
    pieces = tokens.join(F.broadcast(offsets), "part").select(  # one row per task
        "doc_id", "n_tokens", "ids", begin.alias("begin"), end.alias("end"),
        F.explode(F.sequence(first, last)).alias("sequence_id"),
    )
    from_ = F.greatest("begin", F.col("sequence_id") * length)
    to = F.least("end", (F.col("sequence_id") + 1) * length)
    start, size = from_ - F.col("begin"), to - from_
    return pieces.select(
        "doc_id",
        start.alias("start"),
        size.alias("length"),
        F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (from_ - F.col("sequence_id") * length).alias("offset"),
    )
