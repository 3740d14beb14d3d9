"""Finding the places where patterns match in long texts, with SQL functions only.

Spark returns the matches of a pattern but not where they lie.  Splitting the
text at the same pattern gives the gaps between them, and the running sum of
gap and match lengths gives every position.  Positions count characters (code
points) from 0, and an end is exclusive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webmill.llm.text import whole
from webmill.session import cut_lineage

#: Characters of the text before and after a match that come with it.
CONTEXT = 24


def find_spans(docs: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Every match of every pattern: ``row, doc_id, kind, start, end, match, before, after``.

    Matches of one kind are the leftmost ones that do not overlap.  ``row``
    tells rows with the same id apart.  A document without a match has one row
    whose ``kind`` is null.  The result is written to the shared folder, so it
    can be used several times.
    """
    text = whole("text")

    def pieces(kind: str, pattern: str) -> Column:
        gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        zipped = F.arrays_zip(gaps.alias("gap"), found.alias("match"), F.slice(gaps, 2, F.size(gaps)).alias("next"))
        cut = F.transform(
            zipped,
            lambda z: F.struct(
                F.lit(kind).alias("kind"),
                F.length(z["gap"]).cast("long").alias("gap"),
                z["match"].alias("match"),
                F.right(z["gap"], F.lit(CONTEXT)).alias("before"),
                F.left(z["next"], F.lit(CONTEXT)).alias("after"),
            ),
        )
        return F.when(text.rlike(pattern), F.filter(cut, lambda c: c["match"].isNotNull()))

    empty = F.array().cast("array<struct<kind:string,gap:bigint,match:string,before:string,after:string>>")
    every = F.concat(*[F.coalesce(pieces(kind, pattern), empty) for kind, pattern in patterns.items()])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", every.alias("found"))
    rows = rows.select("row", "doc_id", F.posexplode_outer("found").alias("nth", "piece")).select("row", "doc_id", "nth", "piece.*")
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.length("match").cast("long")
    rows = rows.withColumn("end", F.sum(F.col("gap") + size).over(so_far))
    return cut_lineage(
        rows.select("row", "doc_id", "kind", (F.col("end") - size).alias("start"), "end", "match", "before", "after")
    )


def overlaps(marked: str) -> Column:
    """Whether a span shares a character with one of the ``marked`` spans of its row (or is one)."""
    by_start = Window.partitionBy("row").orderBy("start", "end")
    earlier = by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = by_start.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    reaches = F.max(F.when(F.col(marked), F.col("end"))).over(earlier) > F.col("start")
    begins = F.min(F.when(F.col(marked), F.col("start"))).over(later) < F.col("end")
    return F.coalesce(reaches, F.lit(False)) | F.coalesce(begins, F.lit(False))


def joined(keep: Column, *order: Column | str) -> Column:
    """The spans of a group as ``kind:start:end``, joined by commas in the given order."""
    text = F.concat_ws(":", "kind", "start", "end")
    listed = F.array_sort(F.collect_list(F.when(keep, F.struct(*order, text.alias("text")))))
    return F.array_join(F.transform(listed, lambda s: s["text"]), ",")
