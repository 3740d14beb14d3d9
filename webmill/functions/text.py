"""Column expressions over text, all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer whitespace, Unicode-aware, as str.strip() removes it.
_OUTER_WS = r"(?U)^\s+|\s+$"
# Runs of whitespace, the separators of whitespace-split lines.
_WS_RUN = r"(?U)\s+"
# One token of searchable text: a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# A decimal integer, optionally signed.
INT_PATTERN = r"^[+-]?[0-9]+$"
# A finite decimal number: digits with an optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(c, _OUTER_WS, "")


def split_ws(c: Column) -> Column:
    """Split at runs of whitespace, ignoring outer whitespace.

    An all-blank text gives an empty array.
    """
    s = strip_ws(c)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, _WS_RUN))


def parse_long(c: Column) -> Column:
    """Decimal integer text to bigint; NULL when not an integer or out of range."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def parse_double(c: Column) -> Column:
    """Finite decimal text to double; NULL for words such as nan or inf."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def tokens(c: Column) -> Column:
    """Lower-cased runs of Unicode letters and digits."""
    return F.transform(F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))
