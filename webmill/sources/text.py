"""Scanners for line-oriented text inputs.

Each scanner takes a DataFrame of raw lines (a line-number column and a
``line`` column) and returns typed rows, skipping malformed lines.  Parsing
is done with built-in column expressions only; ``flag_*`` variants keep
every line with an ``ok`` flag so callers can count or quarantine skips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from webmill.functions.text import parse_double, parse_long, split_ws, strip_ws


def keep_ok(flagged: DataFrame, observation: Observation | None = None) -> DataFrame:
    """The rows whose ``ok`` flag is set, with the skipped lines counted.

    The counts (``lines`` and ``skipped``) are collected into
    ``observation`` by the first action on the result, without another pass.
    The metrics step also keeps the optimizer from copying the parsing
    expressions into the filter below it, so each line is parsed once.
    """
    obs = observation or Observation()
    return (
        flagged.observe(obs, F.count("*").alias("lines"), F.count_if(~F.col("ok")).alias("skipped"))
        .where("ok")
        .drop("ok")
    )


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


# A line of exactly two whitespace-separated tokens, and of two integers.
_TWO_TOKENS = r"(?U)^\s*(\S+)\s+(\S+)\s*$"
_TWO_INTEGERS = r"(?U)^\s*([+-]?[0-9]+)\s+([+-]?[0-9]+)\s*$"


def flag_edge_list(lines: DataFrame, numeric: bool = True) -> DataFrame:
    """Split ``line`` into ``src, dst`` tokens and flag lines that make an edge.

    A line is skipped when it is empty or starts with '#', or when it does
    not split (at runs of whitespace) into exactly two tokens.  With
    ``numeric`` both tokens must be 64-bit decimal integers.  One anchored
    pattern does the split and the shape check, so each line is scanned a
    few times at most however the optimizer rearranges the filter.
    """
    pattern = _TWO_INTEGERS if numeric else _TWO_TOKENS
    line = F.col("line")
    src, dst = F.regexp_extract(line, pattern, 1), F.regexp_extract(line, pattern, 2)
    if numeric:
        src, dst = src.try_cast("bigint"), dst.try_cast("bigint")
    shaped = (line != "") & ~line.startswith("#") & line.rlike(pattern)
    ok = shaped & src.isNotNull() & dst.isNotNull()
    return lines.select("line_no", src.alias("src"), dst.alias("dst"), F.coalesce(ok, F.lit(False)).alias("ok"))


def scan_edge_list(lines: DataFrame, numeric: bool = True) -> DataFrame:
    """Edges ``line_no, src, dst`` (bigint ids, or titles when not ``numeric``).

    Repeated edges stay as separate rows; self-loops are kept.
    """
    return keep_ok(flag_edge_list(lines, numeric))


# A finite decimal number, and a bracketed, comma-separated list of them
# (outer whitespace already removed; spaces allowed around the commas).
_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_VECTOR = rf"(?U)^\[\s*{_NUMBER}\s*(?:,\s*{_NUMBER}\s*)*\]$"


def flag_vectors(lines: DataFrame) -> DataFrame:
    """Parse ``[x1,...,xn]`` text into ``features array<double>`` with an ``ok`` flag.

    The trimmed line must start with '[' and end with ']', and every
    comma-separated piece between them, trimmed, must be a finite decimal.
    One anchored pattern checks the whole line; only then is it split and
    cast.  The steps are separate projections whose results are used more
    than once, so the optimizer keeps each one computed once per line.
    """
    trimmed = lines.select("line_no", strip_ws(F.col("line")).alias("_t"))
    t = F.col("_t")
    pieces = trimmed.select(
        "line_no",
        t.rlike(_VECTOR).alias("_shaped"),
        F.split(strip_ws(t.substr(F.lit(2), F.length(t) - 2)), r"(?U)\s*,\s*").alias("_pieces"),
    )
    values = pieces.select(
        "line_no", "_shaped", F.transform("_pieces", lambda p: p.try_cast("double")).alias("_values")
    )
    ok = F.col("_shaped") & F.forall("_values", _finite)
    return values.select("line_no", F.when(ok, F.col("_values")).alias("features"), F.coalesce(ok, F.lit(False)).alias("ok"))


def scan_vectors(lines: DataFrame) -> DataFrame:
    """Vectors ``line_no, features``; malformed lines are skipped, width unchecked."""
    return keep_ok(flag_vectors(lines))


def flag_ratings_csv(lines: DataFrame) -> DataFrame:
    """Parse ``user,item,rating`` into typed columns with an ``ok`` flag.

    Fields are split at commas and trimmed of spaces; the line needs exactly
    three fields, two decimal integers and a finite decimal rating.
    """
    fields = F.split(F.col("line"), ",")
    user = parse_long(F.trim(F.get(fields, 0)))
    item = parse_long(F.trim(F.get(fields, 1)))
    rating = parse_double(F.trim(F.get(fields, 2)))
    ok = (F.size(fields) == 3) & user.isNotNull() & item.isNotNull() & _finite(rating)
    return lines.select(
        "line_no",
        user.alias("user"),
        item.alias("item"),
        rating.alias("rating"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )


def scan_ratings_csv(lines: DataFrame) -> DataFrame:
    """Ratings ``line_no, user, item, rating``; bad lines are skipped."""
    return keep_ok(flag_ratings_csv(lines))


def flag_rating_tuples(lines: DataFrame) -> DataFrame:
    """Parse ``(user,item,rating)`` text into typed columns with an ``ok`` flag.

    Outer white space and then all outer parentheses are removed; the line
    needs exactly three parts, the last a finite decimal number.
    """
    fields = F.split(F.regexp_replace(strip_ws(F.col("line")), r"^[()]+|[()]+$", ""), ",")
    rating = parse_double(F.get(fields, 2))
    return lines.select(
        F.get(fields, 0).alias("user_id"),
        F.get(fields, 1).alias("item_id"),
        rating.alias("rating"),
        F.coalesce((F.size(fields) == 3) & _finite(rating), F.lit(False)).alias("ok"),
    )


# A similarity entry as written by the similarity job.
MATRIX_ENTRY_PATTERN = r"^\s*MatrixEntry\(\s*([+-]?\d+)\s*,\s*([+-]?\d+)\s*,\s*([^,()\s]+)\s*\)\s*$"


def scan_matrix_entries(lines: DataFrame) -> DataFrame:
    """Read ``MatrixEntry(i, j, value)`` lines as ``i bigint, j bigint, value double``."""
    p = MATRIX_ENTRY_PATTERN
    i = parse_long(F.regexp_extract("line", p, 1))
    j = parse_long(F.regexp_extract("line", p, 2))
    v = parse_double(F.regexp_extract("line", p, 3))
    return (
        lines.where(F.col("line").rlike(p))
        .select(i.alias("i"), j.alias("j"), v.alias("value"))
        .where(F.col("i").isNotNull() & F.col("j").isNotNull() & _finite(F.col("value")))
    )


def scan_key_counts(lines: DataFrame) -> DataFrame:
    """Read ``key<whitespace>n`` lines back as ``key string, n bigint``.

    A line counts when it splits into exactly two tokens and the second is a
    decimal integer; every other line is skipped.
    """
    toks = split_ws(F.col("line"))
    n = parse_long(F.get(toks, 1))
    return (
        lines.select(F.get(toks, 0).alias("key"), n.alias("n"), F.size(toks).alias("_k"))
        .where((F.col("_k") == 2) & F.col("n").isNotNull())
        .drop("_k")
    )
