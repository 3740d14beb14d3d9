"""Toxicity of texts, by averaged subword embeddings and a linear softmax.

A text is the average of the vectors of its subwords: its distinct words and
their runs of 3 to 5 characters, hashed into a fixed number of buckets.  The
vectors and the softmax on top are trained together, so a misspelt insult
scores like the words it shares its characters with.

The model is linear in the average.  Once trained, each bucket therefore
needs one number (what its vector adds to the log-odds), and a word is scored
once however often it occurs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmill.llm.text import whole
from webmill.llm.words import MAX_WORDS, WordNumbers, char_hashes

ORDERS = (3, 4, 5)
BUCKETS = 1 << 17
#: Subwords without a vector that join every average, so that a few rare words
#: do not decide about a short text.
NEUTRAL = 200
#: Subwords that fewer training texts use stay without a vector.
MIN_TEXTS = 8
#: Words whose subwords are hashed at a time, and words of a text that a training step uses, drawn anew each time.
SLICE, STEP_WORDS = 20_000, 1000


def _subwords(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords, word by word, and how many each word has."""
    runs = [char_hashes(list(words), order, "<", ">") for order in ORDERS]
    spelled = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))
    hashes = np.concatenate([spelled, *[h for h, _ in runs]])
    owner = np.concatenate([np.arange(len(words)), *[o for _, o in runs]])
    by_word = np.argsort(owner, kind="stable")
    return (hashes[by_word] % np.uint64(BUCKETS)).astype(np.int64), np.bincount(owner, minlength=len(words))


def _words(text: str) -> list[str]:
    return text.lower().split()


@dataclass
class ToxicityModel:
    """Log-odds that each bucket adds, and those of a text without words."""

    weights: np.ndarray
    intercept: float

    def scorer(self) -> Callable[[list[str]], np.ndarray]:
        """A function from texts to probabilities that remembers words between calls."""
        numbers, sums, counts = WordNumbers(), np.zeros(0), np.zeros(0, np.int64)

        def score(texts: list[str]) -> np.ndarray:
            nonlocal sums, counts
            if len(numbers) > MAX_WORDS:
                numbers.forget()
                sums, counts = sums[:0], counts[:0]
            found = [np.unique(numbers.of(w, len(w))) for w in map(_words, texts)]
            new = numbers.words[len(sums) :]
            if new:
                buckets, lengths = _subwords(new)
                ends = np.cumsum(lengths)
                running = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
                sums = np.concatenate([sums, running[ends] - running[ends - lengths]])
                counts = np.concatenate([counts, lengths])
            average = np.array([sums[n].sum() / (counts[n].sum() + NEUTRAL) for n in found])
            return 1 / (1 + np.exp(-np.clip(average + self.intercept, -50, 50)))

        return score


def train(
    texts: Sequence[str],
    toxic: np.ndarray,
    share: float,
    size: int = 8,
    epochs: int = 6,
    rate: float = 0.5,
    batch: int = 64,
    dropout: float = 0.5,
    seed: int = 0,
) -> ToxicityModel:
    """Train vectors and softmax together by stochastic gradient steps (AdaGrad).

    ``share`` is the share of toxic texts to expect, whatever their share in
    the sample.  ``dropout`` leaves out that share of a text's subwords in every
    step, anew each time.
    """
    labels = toxic.astype(np.int64)
    if len(np.unique(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), np.log((share + 1e-6) / (1 - share + 1e-6)))
    numbers = WordNumbers()
    found = [np.unique(numbers.of(w, len(w))).astype(np.int32) for w in map(_words, texts)]
    parts = [_subwords(numbers.words[at : at + SLICE]) for at in range(0, len(numbers.words), SLICE)] or [_subwords([])]
    buckets, lengths = (np.concatenate(column).astype(np.int32) for column in zip(*parts))
    starts = np.cumsum(lengths) - lengths

    def subwords(words: np.ndarray) -> np.ndarray:
        n = lengths[words]
        return buckets[np.arange(n.sum()) + np.repeat(starts[words] - np.cumsum(n) + n, n)]

    used_by = np.zeros(BUCKETS, np.int64)
    for words in found:
        used_by[np.unique(subwords(words))] += 1
    common = used_by >= MIN_TEXTS

    # Empty texts join the clean side: what says nothing about a text must not speak against it.
    empty = len(found) // 20 + 1
    found += [np.zeros(0, np.int32)] * empty
    sampled, labels = labels.mean(), np.append(labels, np.zeros(empty, np.int64))
    weights = np.array([1 / (lengths[words].sum() + NEUTRAL) for words in found], np.float32)

    random = np.random.default_rng(seed)
    vectors = (random.random((BUCKETS, size), np.float32) - 0.5) / size
    softmax, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    seen_vectors, seen_softmax = np.full(BUCKETS, 1e-8, np.float32), 1e-8
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(found)), max(len(found) // batch, 1)):
            kept = np.array([min(1.0, STEP_WORDS / max(len(found[i]), 1)) for i in rows], np.float32)
            index = [subwords(found[i][random.random(len(found[i])) < part]) for i, part in zip(rows, kept)]
            owner = np.repeat(np.arange(len(rows)), list(map(len, index)))
            index = np.concatenate(index)
            used = common[index] & (random.random(len(index), np.float32) >= dropout)
            index, owner = index[used], owner[used]
            if not len(index):
                continue
            weight = (weights[rows] / kept)[owner] / (1 - dropout)
            hidden = _sum_by(vectors[index] * weight[:, None], owner, len(rows))
            odds = np.exp((z := hidden @ softmax + bias) - z.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True) - np.eye(2, dtype=np.float32)[labels[rows]]
            step = hidden.T @ error
            by_bucket, place = np.unique(index, return_inverse=True)
            pull = _sum_by((error @ softmax.T)[owner] * weight[:, None], place, len(by_bucket))
            seen_vectors[by_bucket] += (pull**2).mean(1)
            vectors[by_bucket] -= rate * pull / np.sqrt(seen_vectors[by_bucket])[:, None]
            seen_softmax += (step**2).mean()
            softmax -= rate * step / np.sqrt(seen_softmax)
            bias -= rate * error.mean(0)
    difference = softmax[:, 1] - softmax[:, 0]
    shift = np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return ToxicityModel(np.where(common, vectors @ difference, 0), float(bias[1] - bias[0] + shift))


def _sum_by(rows: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    return np.stack([np.bincount(group, column, groups) for column in rows.T], 1).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> ToxicityModel:
    """Train on up to ``per_class`` toxic and as many clean documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are ignored, and
    a document that any row marks is toxic).  The documents are drawn by a hash
    of their id, so every run trains the same model.  Without labels of both
    kinds, every text gets the share of toxic labels as its score.
    """
    marked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = marked.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    share = marked.agg(F.avg("toxic")).first()[0] or 0.0
    drawn = [marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id")).limit(per_class) for kind in (0, 1)]
    sample = F.broadcast(drawn[0].union(drawn[1]))  # at most twice per_class rows
    rows = docs.select("doc_id", whole("text").alias("text")).join(sample, "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "text"]).drop_duplicates("doc_id")
    return train(rows["text"].tolist(), rows["toxic"].to_numpy(), share)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; a null text counts as empty."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series(np.concatenate([scorer(texts[i : i + 256]) for i in range(0, len(texts), 256)] or [[]]))

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(whole(text))
