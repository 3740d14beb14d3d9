"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs.  For every
sample, each word draws r and c from a Gamma(2, 1) distribution and b evenly
from [0, 1); the draws depend on the word and the sample only.  With
t = floor(ln(weight) / r + b), the word with the smallest

    ln(c) - r * (t - b + 1)

is the sample's choice.  Two texts choose alike with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights over the
sum of the larger ones.  The share of samples that agree estimates it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmill.llm.text import SPACES, whole

SAMPLES = 48
#: Samples that are drawn together.
GROUP = 8
#: Steps of the gamma distribution for r and for c, whose smallest values decide.
R_STEPS, C_STEPS = 1 << 9, 1 << 12


def gamma_steps(steps: int) -> list[float]:
    """Quantiles of Gamma(2, 1) at the middle of ``steps`` equal parts."""
    found = []
    for i in range(steps):
        target, low, high = (i + 0.5) / steps, 0.0, 50.0
        for _ in range(60):
            x = (low + high) / 2
            low, high = (x, high) if 1 - math.exp(-x) * (1 + x) < target else (low, x)
        found.append(low)
    return found


def _constants(values: list[float]) -> Column:
    """An array of numbers as a single literal, which keeps the plan small."""
    return F.split(F.lit(" ".join(map(repr, values))), " ").cast("array<double>")


def fingerprints(texts: DataFrame, *keys: str, samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``signature``: an array of ``samples`` (a multiple of 8) 16-bit numbers.

    ``keys`` identify a row; ``text`` is split at white space.  A null text
    counts as empty, and a text without words as one empty word, so that all
    such texts are alike and like no other.  Rows with equal keys are taken as
    one text.  If ``texts`` is already partitioned by some of the keys, nothing
    is shuffled.
    """
    words = texts.select(*keys, F.explode(F.split(whole("text"), SPACES)).alias("word"))
    weights = words.groupBy(*keys, F.xxhash64("word").alias("word")).agg(F.log(F.count(F.lit(1))).alias("weight"))
    rate = _constants(gamma_steps(R_STEPS))
    height = _constants([math.log(g) for g in gamma_steps(C_STEPS)])
    groups = F.sequence(F.lit(0), F.lit(samples // GROUP - 1))

    def choice(i: int) -> Column:
        h = F.xxhash64("word", "group", F.lit(i))
        r = rate[h.bitwiseAND(F.lit(R_STEPS - 1)).cast("int")]
        ln_c = height[F.shiftrightunsigned(h, 12).bitwiseAND(F.lit(C_STEPS - 1)).cast("int")]
        b = F.shiftrightunsigned(h, 28) / float(1 << 36)
        t = F.when(F.col("weight") == 0, 0).otherwise(F.floor(F.col("weight") / r + b))  # most words occur once
        return ln_c - r * (t - b + 1)

    # A few samples at a time keep the generated code small enough to be compiled.
    drawn = weights.select(*keys, "word", "weight", F.explode(groups).alias("group"))
    smallest = drawn.groupBy(*keys, "group").agg(*[F.min(choice(i)).alias(f"s{i}") for i in range(GROUP)])
    cells = F.array(*[F.xxhash64(f"s{i}").bitwiseAND(F.lit(0xFFFF)).cast("int") for i in range(GROUP)])
    parts = F.array_sort(F.collect_list(F.struct("group", cells.alias("cells"))))
    return smallest.groupBy(*keys).agg(F.flatten(parts["cells"]).alias("signature"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of the samples in which two signatures agree, from 0 to 1."""
    same = F.zip_with(a, b, lambda x, y: x == y)
    return F.size(F.filter(same, lambda x: x)) / F.size(a)


def as_text(signature: Column | str) -> Column:
    """A signature as a hexadecimal string, four digits per sample."""
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 4, "0")), "")
