"""Structured search over documents of named text fields.

A query is a set of clauses, each naming a field and a term, phrase or
prefix.  A document matches when every ``must`` clause holds and no
``must_not`` clause holds; ``should`` clauses matter only when there is no
``must`` clause, and then at least one must hold.  Field text is tokenised
into lower-cased runs of Unicode letters and digits.  Matching is one
filter over the documents, evaluated per row on the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmill.functions.text import tokens


@dataclass(frozen=True)
class Clause:
    """One condition on a field: ``kind`` is 'term', 'phrase' or 'prefix'."""

    field: str
    kind: str
    text: str


@dataclass(frozen=True)
class Query:
    must: Sequence[Clause] = field(default_factory=tuple)
    should: Sequence[Clause] = field(default_factory=tuple)
    must_not: Sequence[Clause] = field(default_factory=tuple)


def _holds(clause: Clause, fields: Column) -> Column:
    toks = tokens(fields[clause.field])
    if clause.kind == "term":
        test = F.array_contains(toks, clause.text.lower())
    elif clause.kind == "phrase":
        words = [w.lower() for w in clause.text.split()]
        padded = F.concat(F.lit(" "), F.array_join(toks, " "), F.lit(" "))
        test = padded.contains(" " + " ".join(words) + " ") if words else F.lit(False)
    elif clause.kind == "prefix":
        prefix = clause.text.lower()
        test = F.exists(toks, lambda t: t.startswith(prefix))
    else:
        raise ValueError(f"unknown clause kind {clause.kind!r}")
    return F.coalesce(test, F.lit(False))


def match_condition(query: Query, fields: Column) -> Column:
    """The boolean column that selects matching documents."""
    cond = F.lit(True)
    for c in query.must:
        cond = cond & _holds(c, fields)
    for c in query.must_not:
        cond = cond & ~_holds(c, fields)
    if not query.must:
        if not query.should:
            return F.lit(False)
        any_should = F.lit(False)
        for c in query.should:
            any_should = any_should | _holds(c, fields)
        cond = cond & any_should
    return cond


def search_match(docs: DataFrame, query: Query) -> DataFrame:
    """The documents (``doc_id, fields``) that match ``query``."""
    return docs.where(match_condition(query, F.col("fields")))


def search_rescore(matches: DataFrame, k: int = 10, score: Column | None = None) -> DataFrame:
    """Give every match a new ``score`` from its fields and return the best ``k``.

    The default score is 1.0 for every match (the matcher's own relevance
    is not used); ties go to the smaller ``doc_id``.
    """
    s = score if score is not None else F.lit(1.0)
    scored = matches.withColumn("score", s.cast("double"))
    key = [F.col("score").desc(), F.col("doc_id").asc()]
    top = scored.orderBy(*key).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*key)).cast("int").alias("position"), "doc_id", "score")


def word_index(docs: DataFrame) -> DataFrame:
    """Where every word stands: ``doc_id, field, token, positions``, positions ascending from 1.

    ``docs`` has ``doc_id`` and ``fields``, a map from names to texts.  Words are
    the lower-cased runs of letters and digits that :func:`search_match` compares.
    """
    texts = docs.select("doc_id", F.explode("fields").alias("field", "text"))
    words = texts.select("doc_id", "field", F.posexplode(tokens(F.col("text"))).alias("at", "token"))
    return words.groupBy("doc_id", "field", "token").agg(F.sort_array(F.collect_list(F.col("at") + 1)).alias("positions"))


def _clause_words(clause: Clause) -> tuple[Column, Column]:
    """Which rows of a word index a clause needs, and whether those of one document satisfy it."""
    text = clause.text.lower()
    if clause.kind == "prefix":
        return F.col("token").startswith(text), F.lit(True)
    if clause.kind == "term":
        return F.col("token") == text, F.lit(True)
    if clause.kind != "phrase":
        raise ValueError(f"unknown clause kind {clause.kind!r}")

    def begins_by(word: str, place: int) -> Column:
        """Where the phrase would begin, by the positions of one of its words."""
        return F.flatten(F.collect_list(F.when(F.col("token") == word, F.transform("positions", lambda at: at - place))))

    words = text.split()
    begins = [begins_by(word, place) for place, word in enumerate(words)]
    met = begins[0] if words else F.array()
    for other in begins[1:]:
        met = F.array_intersect(met, other)
    return F.col("token").isin(*words), F.size(met) > 0


def search_index(index: DataFrame, query: Query) -> DataFrame:
    """``doc_id`` of the documents that match ``query``, from a word index alone.

    Only index rows with a word of the query are read.
    """
    clauses = [*query.must, *query.must_not, *([] if query.must else query.should)]
    found = []
    for number, clause in enumerate(clauses):
        rows, satisfied = _clause_words(clause)
        rows = index.where((F.col("field") == clause.field) & rows)
        held = rows.groupBy("doc_id").agg(satisfied.alias("holds")).where("holds")
        found.append(held.select("doc_id", F.lit(number).alias("clause")))
    if not query.must and not query.should:
        return index.select("doc_id").limit(0)
    holds = reduce(DataFrame.union, found).groupBy("doc_id").agg(F.collect_set("clause").alias("clauses"))
    must, must_not = len(query.must), len(query.must) + len(query.must_not)

    def count(first: int, last: int) -> Column:
        return F.size(F.filter("clauses", lambda c: (c >= first) & (c < last)))

    wanted = count(0, must) == must if must else count(must_not, len(clauses)) > 0
    return holds.where(wanted & (count(must, must_not) == 0)).select("doc_id")
