"""Access-log lines: reading, parsing and quarantining.

A log line has the common web-server shape

    ip - - [dd/MMM/yyyy:HH:mm:ss] "METHOD url HTTP/1.1" status bytes "ref" "agent" ...

Only GET and POST requests whose line matches the pattern from its first
character are counted; every other line goes to the quarantine, so no input
line is lost silently.  A line is identified by ``(file_name, line_no)``;
exact repeats of a line count once.

Parsing is one ``rlike`` test and, on counted lines, three
``regexp_extract`` calls, all on the JVM; no line goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The counted-line pattern: client IP, day text, URL.  A line counts when,
# from its start, it has a run of digits and dots, characters up to '[',
# the day text with its time, '] "', GET or POST, one whitespace character,
# the URL (a run of non-whitespace), non-quote characters, a quote and at
# least one more character.
ACCESS_LOG_PATTERN = r'^([\d.]+)[^\[]+\[([\w/]+)[\d:]+\] "(?:GET|POST)\s([^\s]+)[^"]+".+'

# The same pattern, also accepting a zone offset such as " +0530" after the time.
ACCESS_LOG_ZONED_PATTERN = r'^([\d.]+)[^\[]+\[([\w/]+)[\d:]+(?: [+-]\d{4})?\] "(?:GET|POST)\s([^\s]+)[^"]+".+'

# The day text format, with English month abbreviations.
DAY_FORMAT = "dd/MMM/yyyy"

LINE_KEY = ["file_name", "line_no"]


def scan_text_lines(lines: DataFrame) -> DataFrame:
    """Every distinct ``(file_name, line_no)`` with its text unchanged.

    ``lines`` has columns ``file_name, line_no, line`` (one row per physical
    line of many log files).  Returns ``file_name, line_no, value``.
    """
    return (
        lines.select("file_name", "line_no", F.col("line").alias("value"))
        .dropDuplicates(LINE_KEY)
    )


def _parsed_columns(line: Column, pattern: str) -> list[Column]:
    return [
        F.regexp_extract(line, pattern, 1).alias("ip"),
        F.try_to_date(F.regexp_extract(line, pattern, 2), DAY_FORMAT).alias("day"),
        F.regexp_extract(line, pattern, 3).alias("url"),
    ]


def _pattern(allow_zone: bool) -> str:
    return ACCESS_LOG_ZONED_PATTERN if allow_zone else ACCESS_LOG_PATTERN


def parse_access_log(lines: DataFrame, allow_zone: bool = False) -> DataFrame:
    """Parse lines (``file_name, line_no, line``) without dropping or merging any.

    Adds ``counted`` and ``ip, day, url`` (NULL on lines that do not count).
    Narrow: no shuffle.
    """
    pattern = _pattern(allow_zone)
    counted = F.col("line").rlike(pattern)
    fields = [F.when(counted, c) for c in _parsed_columns(F.col("line"), pattern)]
    return lines.select(
        "file_name", "line_no", "line", *[f.alias(n) for f, n in zip(fields, ("ip", "day", "url"))],
        counted.alias("counted"),
    )


def scan_access_log(lines: DataFrame, allow_zone: bool = False) -> DataFrame:
    """Counted lines as ``file_name, line_no, ip, day, url``, one row per line.

    Rejected lines are filtered before the de-duplicating shuffle, and only
    the parsed fields (not the raw text) are shuffled.  ``day`` is NULL when
    the day text is not a real date.
    """
    return counted_lines(lines, allow_zone).dropDuplicates(LINE_KEY)


def counted_lines(lines: DataFrame, allow_zone: bool = False) -> DataFrame:
    """Counted lines parsed to ``file_name, line_no, ip, day, url``, repeats kept.

    For results that repeats cannot change (distinct counts), this skips
    the de-duplicating shuffle.
    """
    pattern = _pattern(allow_zone)
    return lines.where(F.col("line").rlike(pattern)).select(
        "file_name", "line_no", *_parsed_columns(F.col("line"), pattern)
    )


def rejected_log_lines(lines: DataFrame, allow_zone: bool = False) -> DataFrame:
    """The distinct lines the pattern rejects, text unchanged: the quarantine."""
    return (
        lines.where(~F.col("line").rlike(_pattern(allow_zone)))
        .select("file_name", "line_no", "line")
        .dropDuplicates(LINE_KEY)
    )


# Why a line is rejected, tested in this order; the first that applies is
# the reason.  Each is a pattern on the raw line.
REJECT_REASONS = (
    ("empty", r"^\s*$"),
    ("leading_space", r"^\s"),
    ("host_name", r"^[^\s\[]*[^\d.\s\[]"),
    ("zone_offset", ACCESS_LOG_ZONED_PATTERN),
    ("other_method", r'\] "(?!(?:GET|POST)\s)[^"]*"'),
)


def rejection_reason(line: Column) -> Column:
    """The first rule in ``REJECT_REASONS`` a rejected line breaks, else 'malformed'."""
    out = F.lit("malformed")
    for name, pattern in reversed(REJECT_REASONS):
        out = F.when(line.rlike(pattern), F.lit(name)).otherwise(out)
    return out


def rejected_line_reasons(rejected: DataFrame) -> DataFrame:
    """``reason, n``: rejected lines counted by reason."""
    return rejected.groupBy(rejection_reason(F.col("line")).alias("reason")).agg(F.count("*").alias("n"))


def request_times(lines: DataFrame) -> DataFrame:
    """Counted lines with a valid time, each once: ``file_name, line_no, ip, at, url``.

    ``at`` is the time between the brackets, without a zone.
    """
    stamp = F.regexp_extract("line", r"^[^\[]+\[([\w/]+):(\d\d:\d\d:\d\d)\]", 1)
    clock = F.regexp_extract("line", r"^[^\[]+\[([\w/]+):(\d\d:\d\d:\d\d)\]", 2)
    at = F.concat_ws(" ", F.try_to_date(stamp, DAY_FORMAT).cast("string"), clock).try_cast("timestamp_ntz")
    at = F.when((clock != "") & F.try_to_date(stamp, DAY_FORMAT).isNotNull(), at)
    fields = _parsed_columns(F.col("line"), ACCESS_LOG_PATTERN)
    counted = lines.where(F.col("line").rlike(ACCESS_LOG_PATTERN))
    timed = counted.select("file_name", "line_no", fields[0], at.alias("at"), fields[2]).where("at IS NOT NULL")
    return timed.dropDuplicates(LINE_KEY)
