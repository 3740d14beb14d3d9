"""Quality of texts by how public tokenizers cut them.

A vocabulary learned from ordinary text spends a steady number of tokens on
ordinary text of a language.  Text in capitals, tables, stuttering and random
letters cost more or fewer tokens, fall back to single bytes, or use too few
different tokens.  A document is therefore compared with its peers: documents of
the same language (or script, where no language is given) and of similar length.
Its measures have to lie within a band around the middle half of the peers.

Plain rules on the number of words and on repeated words come first.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmill.llm.text import whole
from webmill.llm.vocabulary import byte_tokenizer, folder, piece_tokenizer
from webmill.session import cut_lineage

WORD = re.compile(r"[^ \t-\r]+")
SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Measures of a text, each with the least spread that its peers are taken to have.
MEASURES = {
    "chars_per_piece": 0.05,  # characters per token of the character vocabulary
    "chars_per_merge": 0.05,  # the same for the vocabulary of merged bytes
    "unknown_share": 0.05,  # tokens that are single bytes of characters outside the vocabulary
    "token_entropy": 0.01,  # entropy of the tokens, as a share of the most that as many tokens can have
}
#: How many spreads of the middle half of the peers a measure may lie outside that half.
WIDTH = 2.0
#: Fewer peers than this give no band, and a document without a band is kept.
MIN_PEERS = 30


def word_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words; their characters; symbols; lines equal to an earlier one; words in repeated runs of three."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(found := Counter(runs)) < len(runs):
        twice = np.fromiter((found[run] > 1 for run in runs), bool, len(runs))
        inside = np.zeros(len(words), bool)
        for shift in range(3):
            inside[shift : shift + len(runs)] |= twice
        repeated = int(inside.sum())
    return len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


@cache
def _token_scripts(path: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Names of the scripts, the script of every piece, and which pieces are bytes of unknown characters."""
    tokens = piece_tokenizer(path).tokens
    texts = [token.decode(errors="ignore").strip() for token in tokens]
    names = [unicodedata.name(t[0], "").split(" ")[0] if t[:1].isalpha() else "" for t in texts]
    scripts, number = np.unique(names, return_inverse=True)
    return scripts.tolist(), number, np.array([len(token) == 1 and token[0] > 127 for token in tokens])


def measure(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, lang``, the word counts and the tokenizer measures of every document, and its script."""
    path = folder(tokenizer_dir)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, pieces = byte_tokenizer(path), piece_tokenizer(path)
        scripts, script_of, unknown = _token_scripts(path)
        lettered = np.array([name != "" for name in scripts])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts, rows = part.column("text").to_pylist(), []
                for text, a, b in zip(texts, merges.encode(texts), pieces.encode(texts)):
                    ids, n = np.array(b, np.int64), max(len(b), 1)
                    share = np.unique(ids, return_counts=True)[1] / n
                    entropy = -(share * np.log2(share)).sum() / max(np.log2(n), 1)
                    letters = np.bincount(script_of[ids], minlength=len(scripts)) * lettered
                    rows.append(
                        (*word_counts(text), scripts[letters.argmax()] if letters.any() else "",
                         len(text) / n, len(text) / max(len(a), 1), float(unknown[ids].mean()) if b else 0.0, float(entropy))
                    )
                columns = [pa.array(column) for column in zip(*rows)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), *columns], names)

    names = ["doc_id", "lang", *COUNTS, "script", *MEASURES]
    types = ["long", "string", *["long"] * len(COUNTS), "string", *["double"] * len(MEASURES)]
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), lang.alias("lang"), whole("text").alias("text"))
    return rows.mapInArrow(look, ", ".join(map(" ".join, zip(names, types))))


def _within(name: str) -> Column:
    low, high = F.col(f"bands.{name}")[0], F.col(f"bands.{name}")[1]
    room = F.greatest(high - low, F.lit(MEASURES[name])) * WIDTH
    return F.col(name).between(low - room, high + room)


def judge(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Which documents are good enough to keep, and why.

    ``docs`` has ``doc_id, text`` and may have ``lang``.  Returns for each row
    its word counts, its measures, ``base_failed`` (too few words, or too many
    in repeated runs), ``outliers`` (the measures outside the bands of its
    peers) and ``kept`` (neither).  Null and empty texts have no words and fail.
    Rows that repeat an id are judged on their own.  An empty table gives no row.
    """
    measured = cut_lineage(measure(docs, tokenizer_dir))
    peers = F.struct(F.coalesce("lang", "script").alias("language"), F.floor(F.log2(F.greatest("word_chars", F.lit(1)))).alias("length"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed).withColumn("peers", peers)
    middles = [F.percentile_approx(name, [0.25, 0.75], 1000).alias(name) for name in MEASURES]
    bands = measured.where("NOT base_failed").groupBy("peers").agg(F.struct(*middles).alias("bands"), F.count("*").alias("n_peers"))
    judged = measured.join(bands.where(F.col("n_peers") >= MIN_PEERS), "peers", "left")
    outside = F.array_compact(F.array(*[F.when(~_within(name), name) for name in MEASURES]))
    judged = judged.withColumn("outliers", outside)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0)).drop("peers", "bands", "n_peers")
