"""Column expressions that several text jobs share.

"White space" here means the six ASCII characters space, tab, line feed,
vertical tab, form feed and carriage return; every other character belongs to
a word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run of white space, as a Java regular expression.
SPACES = r"[\x20\x09-\x0D]+"
_SPACE_CHARS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole(text: Column | str) -> Column:
    """The text itself, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, _UPPER, _LOWER)


def strip_spaces(text: Column) -> Column:
    """``text`` without white space at both ends."""
    return F.btrim(text, F.lit(_SPACE_CHARS))


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array if there are none."""
    stripped = strip_spaces(text)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, SPACES))


def crc_fold(doc_id: Column | str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds
