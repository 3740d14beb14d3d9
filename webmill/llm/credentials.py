"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to names like ``password``, access key ids and
long hexadecimal strings.  Every other long token goes through a battery of
tests for randomness.  Its encoding is inferred from its characters, which
gives each character a number in that alphabet.  Three tests look at them: are
all parts of the alphabet used evenly (chi-squared), do values above and below
the middle alternate as often as by chance (runs), and is a value independent
of the one before it (serial correlation)?

Tokens made of words show how random a token of that encoding and length looks
when it is not a secret: those in the texts, and some built from common words
with separators, capitals and digits.  A normal curve through the cube roots of
their results gives each token its p-value, however small, and in each encoding
the Benjamini-Hochberg procedure keeps the expected share of false reports below
``false_share``.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webmill.llm.spans import find_spans, overlaps
from webmill.session import cut_lineage

_NAME = r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
KNOWN = {
    "assign": _NAME + r"""["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++""",
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}+",
}
TOKEN = {"random": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"}

#: Letters from common to rare in European languages: words use the front of this alphabet, random strings all of it.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz"
#: Alphabets by inferred encoding, smallest first.
ALPHABETS = {
    "[0-9a-f]+": "0123456789abcdef",
    "[0-9A-F]+": "0123456789ABCDEF",
    "[A-Z2-7]+": LETTERS.upper() + "234567",
    "[a-z]+": LETTERS,
    "[a-z2-7]+": LETTERS + "234567",
    "[a-z0-9]+": LETTERS + "0123456789",
    "[A-Za-z0-9]+": LETTERS + LETTERS.upper() + "0123456789",
    ".*": LETTERS + LETTERS.upper() + "0123456789+/-_=",
}
#: Equal parts of an alphabet whose use is counted.
PARTS = 8
#: Parts of tokens that are not made of words: one or two letters alone, or a capital within a word.
BROKEN = "(?<![A-Za-z])[A-Za-z]{1,2}(?![A-Za-z])|[a-z][A-Z][a-z]?(?![a-z])"
WORDS = (
    "the of to and in is get set user name file data time value index house water people little number model "
    "der die und nicht haben werden zeit jahr los las para como tiempo nombre les des pour avec dans temps monde "
    "check build report private system service request message question thought between quick jump extra lazy"
).split()
#: Half powers of two that lengths are grouped by; longer tokens of words look less random still.
LAST_BAND = 13
#: Built tokens of each style and band.
BUILT = 100


def _built(spark: SparkSession) -> DataFrame:
    """Ordinary tokens of every style and length, the same in every run."""
    draw = random.Random(0)
    number = lambda: str(draw.randrange(1, 3000))
    styles = [
        lambda w: w,
        lambda w: w + str(draw.randrange(1, 100)) * (draw.random() < 0.3),
        lambda w: w + draw.choice("234567") * (draw.random() < 0.3),
        lambda w: w.capitalize() + number() * (draw.random() < 0.1),
        lambda w: draw.choice([w, w, w.capitalize(), number()]) + draw.choice("-_/"),
        lambda w: w.upper() + draw.choice(["", "", "2", "37"]),
        lambda w: draw.choice(["FACE", "ADDED", "BEAD", "DECADE", "2024", "1000", number()]),
    ]
    rows = []
    for style in styles:
        for band in range(8, LAST_BAND + 1):
            for _ in range(BUILT):
                size, token = draw.randint(max(20, math.ceil(2 ** (band / 2))), math.ceil(2 ** ((band + 1) / 2)) - 1), ""
                while len(token) < size:
                    token += style(draw.choice(WORDS))
                rows.append((token[:size],))
    return spark.createDataFrame(rows, "match string")


def departures(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``departure``: how far ``match`` is from a random string.

    It adds up the squared results of the three tests, each in units of what
    chance alone would give.
    """
    alphabet = F.lit(None).cast("string")
    for pattern, letters in reversed(ALPHABETS.items()):
        alphabet = F.when(F.col("match").rlike(f"^(?:{pattern})$"), F.lit(letters)).otherwise(alphabet)
    place = F.transform(
        F.sequence(F.lit(1), F.length("match")),
        lambda i: (F.instr(F.col("alphabet"), F.substring("match", i, F.lit(1))) - 0.5) / F.length("alphabet"),
    )
    values = tokens.withColumn("alphabet", alphabet).withColumn("values", place)
    pairs = F.arrays_zip(F.col("values").alias("a"), F.slice("values", 2, F.size("values")).alias("b"))
    values = values.withColumn("pairs", F.slice(pairs, 1, F.size("values") - 1))

    n = F.size("values").cast("double")
    part = n / PARTS
    parts = F.transform("values", lambda v: F.floor(v * PARTS))
    used = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.size(F.filter(parts, lambda p: p == i)))
    uneven = F.aggregate(used, F.lit(0.0), lambda s, u: s + F.pow(u - part, F.lit(2)) / part)
    changes = F.size(F.filter("pairs", lambda p: (p["a"] < 0.5) != (p["b"] < 0.5)))
    runs = F.pow(changes - (n - 1) / 2, F.lit(2)) / ((n - 1) / 4)
    product = F.aggregate("pairs", F.lit(0.0), lambda s, p: s + (p["a"] - 0.5) * (p["b"] - 0.5))
    serial = F.pow(product, F.lit(2)) / ((n - 1) / 144)
    return values.withColumn("departure", uneven + runs + serial).drop("values", "pairs")


def _significant(tokens: DataFrame, false_share: float) -> DataFrame:
    """The tokens that look too random for words of their encoding and length."""
    every = tokens.withColumn("built", F.lit(False)).unionByName(
        _built(tokens.sparkSession).withColumn("built", F.lit(True)), allowMissingColumns=True
    )
    band = F.least(F.floor(F.log2(F.length("match")) * 2), F.lit(LAST_BAND))
    # The cube root of a sum of squares is close to normally distributed.
    tested = cut_lineage(departures(every).withColumns({"band": band, "root": F.cbrt("departure")}))
    words = tested.where(F.col("built") | ~F.col("match").rlike(BROKEN))
    low, middle, high = (F.percentile_approx("root", q, 10_000) for q in (0.16, 0.5, 0.84))
    # One row per alphabet and band.
    scale = words.groupBy("alphabet", "band").agg(middle.alias("middle"), F.greatest(high - middle, middle - low).alias("spread"))
    distance = F.round((F.col("root") - F.col("middle")) / F.greatest("spread", F.lit(0.01)), 2)
    rated = tested.where("NOT built").join(F.broadcast(scale), ["alphabet", "band"])
    rated = rated.withColumn("distance", F.greatest(F.least(distance, F.lit(10.0)), F.lit(-30.0)))

    # Benjamini-Hochberg in each alphabet: distances have two digits, so this is at most 4,001 rows for each.
    counts = defaultdict(list)
    for r in rated.groupBy("alphabet", "distance").count().collect():
        counts[r["alphabet"]].append((r["distance"], r["count"]))
    limits = {}
    for alphabet, found in counts.items():
        total, so_far = sum(n for _, n in found), 0
        for far, n in sorted(found):
            so_far += n
            if math.erfc(-far / math.sqrt(2)) / 2 <= false_share * so_far / total:
                limits[alphabet] = far
    if not limits:
        return rated.where("false")
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("alphabet")]
    return rated.where(F.col("distance") <= limit)


def find_secrets(docs: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Spans of secrets: ``row, doc_id, kind, start, end, match``.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``; random tokens that
    overlap a known form are not repeated.  A document without secrets has one
    row whose ``kind`` is null, and ``row`` tells rows with the same id apart.  A
    null text counts as empty.
    """
    found = find_spans(docs, KNOWN | TOKEN)
    value = F.regexp_extract("match", _NAME + r"""["']?\x20*[:=]\x20*["']?(.*)""", 1)
    known = F.col("kind").isin(*KNOWN) & ((F.col("kind") != "assign") | (F.length(value) >= 12))
    spans = found.where(F.col("kind").isNotNull()).withColumn("known", known)
    spans = cut_lineage(spans.withColumn("covered", overlaps("known")))
    columns = ["row", "kind", "start", "end", "match"]
    unusual = _significant(spans.where("kind = 'random' AND NOT covered"), false_share)
    every = spans.where("known").select(*columns).union(unusual.select(*columns))
    return found.select("row", "doc_id").distinct().join(every, "row", "left")
