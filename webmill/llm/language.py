"""Language of texts, by character language models with Kneser-Ney smoothing.

Each language gets an interpolated Kneser-Ney model of the characters of a
word, given up to three characters before them and the start of the word.  The
language whose model needs the fewest bits per character (the lowest
cross-entropy) wins.  The models lie in sorted arrays of hashes with one column
per language, so one binary search serves all of them.

Documents with a known language that were not used for the models set how
far apart two cross-entropies must be to count as certain, and above which
cross-entropy a text looks like none of the languages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webmill.llm.text import whole
from webmill.llm.words import MAX_WORDS, WordNumbers, char_hashes
from webmill.session import cut_lineage

ORDER = 4
#: Characters that a model may see besides those it has learned, for unseen ones.
ALPHABET = 1000
UNKNOWN = "und"


def _grams(words: Sequence[str], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every character and the end of each word: its run, the run before it, and its word."""
    runs, owner = char_hashes(list(words), order, "\x02" * (order - 1), "\x03")
    if order == 1:
        return runs, np.zeros(len(runs), np.uint64), owner
    return runs, char_hashes(list(words), order - 1, "\x02" * (order - 1), "")[0], owner


def _smoothed(words: Sequence[str], counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of every order: runs with their discounted share, and contexts with the share left to shorter ones."""
    model, following = [], _grams(words, 1)
    for order in range(1, ORDER + 1):
        (run, context, owner), following = following, _grams(words, order + 1) if order < ORDER else None
        keys, first, place = np.unique(run, return_index=True, return_inverse=True)
        if order == ORDER:
            weight = np.bincount(place, counts[owner], len(keys))
        else:  # in how many different longer runs it occurs
            longer = np.unique(following[0], return_index=True)[1]
            weight = np.bincount(place[longer], minlength=len(keys)).astype(float)
        once, twice = (weight == 1).sum(), (weight == 2).sum()
        discount = once / max(once + 2 * twice, 1) or 0.5
        before, group = np.unique(context[first], return_inverse=True)
        total = np.bincount(group, weight, len(before))
        taken = np.bincount(group, np.minimum(weight, discount), len(before))
        model.append((keys, np.maximum(weight - discount, 0) / total[group], before, taken / total))
    return model


def _side_by_side(tables: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of all tables, and a column of values for each table."""
    keys = np.unique(np.concatenate([k for k, _ in tables]))
    values = np.full((len(keys), len(tables)), missing, np.float32)
    for i, (own, value) in enumerate(tables):
        values[np.searchsorted(keys, own), i] = value
    return keys, values


def _look_up(table: tuple[np.ndarray, np.ndarray], wanted: np.ndarray, missing: float) -> np.ndarray:
    keys, values = table
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], np.float32(missing))


@dataclass
class LanguageModels:
    """Models of several languages; ``sharpness`` and ``limit`` come from calibration."""

    languages: list[str]
    runs: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    sharpness: float = 10.0
    limit: float = float("inf")

    def word_bits(self, words: Sequence[str]) -> np.ndarray:
        """Bits that each language needs for each word and its end."""
        chance = np.float32(1 / ALPHABET)
        for order, run_table, context_table in zip(range(1, ORDER + 1), self.runs, self.contexts):
            run, context, owner = _grams(words, order)
            chance = _look_up(run_table, run, 0) + _look_up(context_table, context, 1) * chance
        bits = -np.log2(np.maximum(chance, 1e-9))
        return np.stack([np.bincount(owner, column, len(words)) for column in bits.T], 1)

    def scorer(self) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
        """A function from texts to bits per character by language, and whether a text has a letter."""
        numbers = WordNumbers()
        bits, facts = np.zeros((0, len(self.languages))), np.zeros((0, 2))

        def score(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            nonlocal bits, facts
            if len(numbers) > MAX_WORDS:
                numbers.forget()
                bits, facts = bits[:0], facts[:0]
            found = [numbers.of(w, len(w)) for w in (text.lower().split() for text in texts)]
            new = numbers.words[len(bits) :]
            if new:
                bits = np.concatenate([bits, self.word_bits(new)])
                letters = [any(map(str.isalpha, w)) for w in new]
                facts = np.concatenate([facts, np.stack([[len(w) + 1 for w in new], letters], 1)])
            sums = np.array([bits[n].sum(0) for n in found]).reshape(len(texts), -1)
            chars, letters = np.array([facts[n].sum(0) for n in found]).reshape(-1, 2).T
            return sums / np.maximum(chars, 1)[:, None], letters > 0

        return score


def fit(docs: DataFrame, per_language: int = 2000) -> LanguageModels:
    """Learn from about ``per_language`` documents of every language.

    ``docs`` has ``doc_id, text, lang``; rows without a language or text are
    ignored.  Documents are drawn by a hash of their id.  A fifth of them is
    kept for calibration.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModels([], [], [])
    place = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(1_000_000)) / 1e6
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))])[F.col("lang")]
    drawn = known.select("lang", "text", (place / share).alias("place")).where("place < 1")
    words = drawn.where("place >= 0.2").select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
    words = cut_lineage(words.where("word <> ''").groupBy("lang", "word").count())
    smoothed = []
    for lang in languages:  # one at a time, to hold the words of one language only
        own = words.where(F.col("lang") == lang).select("word", "count").toPandas().sort_values("word")
        smoothed.append(_smoothed(own["word"].tolist() or [""], own["count"].to_numpy() if len(own) else np.ones(1)))
    runs = [_side_by_side([m[order][:2] for m in smoothed], 0) for order in range(ORDER)]
    contexts = [_side_by_side([m[order][2:] for m in smoothed], 1) for order in range(ORDER)]
    models = LanguageModels(languages, runs, contexts)
    return _calibrated(models, drawn.where("place < 0.2").select("lang", "text").toPandas())


def _calibrated(models: LanguageModels, rows: pd.DataFrame) -> LanguageModels:
    """Set the sharpness that makes the true languages likeliest, and the limit that 99.5 % of them keep."""
    if rows.empty:
        return models
    score, texts = models.scorer(), rows["text"].tolist()
    bits = np.concatenate([score(texts[at : at + 256])[0] for at in range(0, len(texts), 256)])
    true = np.array([models.languages.index(lang) for lang in rows["lang"]])

    def surprise(sharpness: float) -> float:
        return -np.log(_shares(bits, sharpness)[np.arange(len(true)), true] + 1e-12).mean()

    models.sharpness = min((1.0, 2.0, 4.0, 8.0, 16.0, 32.0), key=surprise)
    models.limit = float(np.quantile(bits[np.arange(len(true)), true], 0.995))
    return models


def _shares(bits: np.ndarray, sharpness: float) -> np.ndarray:
    odds = np.exp(-sharpness * (bits - bits.min(1, keepdims=True)))
    return odds / odds.sum(1, keepdims=True)


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id, lang_pred, score, reliable`` of every document.

    ``score`` is the calibrated probability of ``lang_pred``.  A text that is
    null or has no letter is ``und`` with score 0, and so is every text if
    nothing was learned.  ``reliable`` is false for these and for texts whose
    cross-entropy is above the calibrated limit: they look like no language
    that was learned.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = models.scorer()
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.iloc[at : at + 256]
                bits, known = score(rows["text"].tolist())
                best, shares = bits.argmin(1), _shares(bits, models.sharpness).max(1)
                names = np.where(known, np.array(models.languages, object)[best], UNKNOWN)
                reliable = known & (bits.min(1) <= models.limit)
                yield pd.DataFrame(
                    {"doc_id": rows["doc_id"], "lang_pred": names, "score": np.where(known, shares, 0.0), "reliable": reliable}
                )

    rows = docs.select("doc_id", whole("text").alias("text"))
    if not models.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("reliable"))
    return rows.mapInPandas(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, reliable boolean")
