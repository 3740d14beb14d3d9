"""Personal data in texts: strict patterns, and boosted trees for what they miss.

Four strict patterns with checks (value ranges, digit counts, the Luhn check
digit) find mail addresses, IP addresses, card and phone numbers.  Beside them,
generous generators propose every span that could be a number or an address of
a person, overlapping ones too.  Boosted trees learn to tell the proposals that
the strict patterns confirm from those known to be harmless, such as dates,
versions and prices, without seeing the marks that the strict patterns rely on.
All other proposals are undecided and teach the trees nothing.  They are
reported when the trees rate them as high as nearly all confirmed ones of their
form, however many they are.  A few common ways to write such data are always
learned from, so a text collection without any confirmed span has a scale too.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webmill.llm.spans import find_spans, overlaps
from webmill.session import cut_lineage

# Possessive quantifiers and the conditions on what comes before keep the time
# linear on texts that are one long run of digits or letters.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENEROUS = {
    "address": r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{2,64}+(?:(?: ?\. (?=[a-z])| ?\.| ?\(dot\) ?| ?\[dot\] ?)[A-Za-z0-9-]{2,64}+)*+",
    "number": r"(?<![0-9])[(]?[0-9][ ().0-9/-]{4,30}[0-9](?![0-9])",
}
#: Share of the confirmed proposals of a form that its threshold lets through.
RECOVERED = 0.95
_GROUP = r"(?:0|[1-9][0-9]{0,2})"
_DAY, _MONTH, _YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:1[5-9]|20)[0-9]{2}"
#: Whole numbers that are no personal data: dates with or without a time, spans of years, versions and amounts.
HARMLESS = "|".join([
    rf"{_YEAR}([-/.]){_MONTH}\1{_DAY}(?: [0-9]{{1,2}})?",
    rf"(?:{_DAY}([-/.]){_MONTH}\2|{_MONTH}([-/.]){_DAY}\3){_YEAR}(?: [0-9]{{1,2}})?",
    rf"{_YEAR} ?[-/] ?{_YEAR}",
    rf"{_GROUP}(?:\.{_GROUP}){{2,3}}",
    r"[0-9]+\.[0-9]+",
    r"[1-9][0-9]{0,2}(?: [0-9]{3})+\.[0-9]{2}",
])
#: Common ways to write numbers and addresses of persons, and harmless ones: kind, whether personal, forms.
EXAMPLES = [
    ("number", 1, "(555) 010-9999|555-010-9999|555.010.9999|555 010 9999|5550109999|1-555-010-9999|010-9999|030/1234567"),
    ("number", 1, "0171 1234567|030 12345678|01 23 45 67 89|020 7946 0958|07700 900123|0049 30 1234567|3782 822463 10005"),
    ("number", 0, "2024-01-05|05.01.2024|1/25/2024|2024-01-05 10|1990-2000|10.15.7|2.11.0.3|1249.99|1 249.99|12.5031|1.250.000"),
    ("address", 1, "ann@example.org|ann.b@mail.example.com|a_b7@example.co.uk|ann (at) example (dot) org|ann @ example.org"),
    ("address", 0, "bob @ noon|tool@18.2.0|all@once|me (at) home|2@50"),
]
AROUND = [("", ""), ("Please write to ", " today"), ("it is ", ", or"), ("see ", ".")]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    single = F.transform(
        F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
    )
    values = F.transform(single, lambda d, i: F.when(i % 2 == 1, doubled[d]).otherwise(d))
    return F.aggregate(values, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid() -> Column:
    """Whether a strict match passes the checks of its kind."""
    n = F.length(_digits(F.col("match")))
    parts = F.split("match", r"\.")
    return (
        F.when(F.col("kind") == "email", True)
        .when(F.col("kind") == "ip", F.forall(parts, lambda p: p.cast("double") <= 255))
        .when(F.col("kind") == "card", _luhn(_digits(F.col("match"))))
        .when(F.col("kind") == "phone", n.between(8, 15))
        .otherwise(False)
    )


def _plain() -> Column:
    """A proposal with the usual signs where an address spells them out or sets them apart."""
    at = F.regexp_replace("match", r" ?(?:@|\(at\)|\[at\]) ?", "@")
    return F.when(F.col("kind") == "address", F.regexp_replace(at, r" ?(?:\.|\(dot\)|\[dot\]) ?", ".")).otherwise(F.col("match"))


def _harmless() -> Column:
    """Whether a proposal is known to be no personal data."""
    match, digits = F.col("match"), _digits(F.col("match"))
    priced = F.col("before").rlike(r"[$€£¥] ?$") | F.col("after").rlike(r"^ ?[$€£¥%]")
    within = F.col("before").rlike("[A-Za-z]$") & F.col("after").rlike("^[A-Za-z]")
    # Too long for a phone number, and not the check digit of a card.
    no_card = F.length(digits).between(16, 19) & ~_luhn(digits)
    number = match.rlike(f"^(?:{HARMLESS})$") | priced | within | no_card
    return F.when(F.col("kind") == "number", number).otherwise(~_plain().rlike(r"@.*\.[A-Za-z][A-Za-z0-9-]*[A-Za-z]$"))


def _form() -> Column:
    """Proposals of one form share a threshold."""
    return (
        F.when(F.col("kind") == "address", "address")
        .when(F.col("match").rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"), "ip")
        .when(F.length(_digits(F.col("match"))) > 15, "card")
        .otherwise("phone")
    )


def _examples(spark: SparkSession) -> DataFrame:
    rows = [(kind, m, b, a, label) for kind, label, forms in EXAMPLES for m in forms.split("|") for b, a in AROUND]
    return spark.createDataFrame(rows, "kind string, match string, before string, after string, label int").coalesce(1)


def _features() -> dict[str, Column]:
    """Format and context of a proposal."""
    match, before, after = _plain(), F.col("before"), F.col("after")

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(match, pattern, ""))

    groups = F.filter(F.split(match, "[^0-9]+"), lambda g: g != "")
    sizes = F.transform(groups, lambda g: F.length(g))
    return {
        "is_number": (F.col("kind") == "number").cast("int"),
        "length": F.length(match),
        "digits": count("[^0-9]"),
        "letters": count("[^A-Za-z]"),
        "dots": count(r"[^.]"),
        "dashes": count("[^-]"),
        "brackets": count("[^()]"),
        "spaces": count("[^ ]"),
        "groups": F.size(groups),
        "largest_group": F.coalesce(F.array_max(sizes), F.lit(0)),
        "smallest_group": F.coalesce(F.array_min(sizes), F.lit(0)),
        "joined_before": before.rlike(r"[\w=/#.-]$").cast("int"),
        "joined_after": after.rlike(r"^[\w=/#-]").cast("int"),
        "digits_near": F.length(_digits(F.concat(before, after))),
        "named": before.rlike(r"(?i)(?:mail|phone|tel|call|fax|card|contact|account|address)\W*\w*\W*$").cast("int"),
    }


def find_personal_data(docs: DataFrame, trees: int = 20) -> DataFrame:
    """Spans of personal data: ``row, doc_id, kind, start, end, match, strict``.

    A document without any has one row whose ``kind`` is null, and ``row`` tells
    rows with the same id apart.  A null text counts as empty.  ``strict`` spans
    match one of the four patterns; the others (``address`` and ``number``) are
    undecided proposals, which overlap no strict span, that the trees accept.
    """
    found = find_spans(docs, STRICT | GENEROUS)
    strict = F.col("kind").isin(*STRICT)
    checked = found.where(F.col("kind").isNotNull() & (~strict | _valid())).withColumn("strict", strict)
    checked = cut_lineage(checked.withColumn("confirmed", overlaps("strict")))
    label = F.when(F.col("confirmed"), 1).when(_harmless(), 0)
    proposals = checked.where("NOT strict").withColumn("label", label).withColumn("example", F.lit(False))
    examples = _examples(docs.sparkSession).withColumn("example", F.lit(True))
    features = _features()
    proposals = proposals.unionByName(examples, allowMissingColumns=True)
    proposals = cut_lineage(proposals.withColumn("form", _form()).withColumns(features))

    columns = ["row", "doc_id", "kind", "start", "end", "match", "strict"]
    spans = checked.where("strict").select(*columns)
    if not proposals.where("label IS NULL").isEmpty():
        spans = spans.union(_accepted(proposals, list(features), trees).select(*columns))
    rows = found.select("row", "doc_id").distinct()
    return rows.join(spans.drop("doc_id"), "row", "left")


def _accepted(proposals: DataFrame, features: list[str], trees: int) -> DataFrame:
    """Undecided proposals that the trees rate like confirmed ones."""
    # What an IP address or a card of the usual length looks like is known in full: nothing is left to learn.
    known = F.col("label").isNotNull() & ((F.col("label") == 0) | F.col("form").isin("address", "phone"))
    group = F.concat_ws(" ", "kind", "label", "example")
    place = F.pmod(F.xxhash64("match", "before"), F.lit(2))
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(proposals)
    vectors = vectors.withColumns({"known": known, "group": group, "held": ~F.col("example") & (place == 1)})
    training = vectors.where("known AND NOT held")
    # Each group weighs the same, whatever its size; there are at most eight.
    sizes = {r["group"]: r["count"] for r in training.groupBy("group").count().collect()}
    weights = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, 1000.0 / n)])
    training = training.withColumn("weight", weights[F.col("group")])
    model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=0, weightCol="weight").fit(training)
    rated = model.transform(vectors).withColumn("rating", F.round(vector_to_array("probability")[1], 2))

    # Calibration on the examples and the other half: at most 101 rows a group.
    held = rated.where("known AND label = 1 AND (held OR example)").groupBy("form", "group", "rating").count().collect()
    totals: dict[tuple[str, str], int] = {}
    for r in held:
        totals[r["form"], r["group"]] = totals.get((r["form"], r["group"]), 0) + r["count"]
    thresholds: dict[str, float] = {}
    for (form, name), total in totals.items():
        so_far = 0
        for r in sorted((r for r in held if (r["form"], r["group"]) == (form, name)), key=lambda r: -r["rating"]):
            so_far += r["count"]
            if so_far >= RECOVERED * total:
                thresholds[form] = min(r["rating"], thresholds.get(form, 1.0))
                break
    least = F.create_map(*[F.lit(x) for pair in thresholds.items() for x in pair])
    return rated.where(F.col("label").isNull() & (F.col("rating") >= F.coalesce(least[F.col("form")], least["phone"])))
