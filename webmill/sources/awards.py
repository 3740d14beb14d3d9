"""Award record files of ``Key : value`` lines, parsed to documents.

A file becomes ``doc_id, fields map<string,string>``.  Lines are split at
their first colon and trimmed.  The rules:

* the first line opens ``Title``; colon-less lines continue it, space-joined;
* a bare ``Latest`` or ``Expected`` opens a key that runs, space-joined, up
  to the next colon (``Latest Amendment Date``);
* after ``Fld Applictn``, ``Prgm Manager`` and ``Sponsor`` colon-less lines
  are added newline-joined; after any other key they are dropped;
* ``Abstract`` takes the text after its colon and every later line, colons
  included, trimmed, empty lines dropped, newline-joined;
* a repeated key joins its values with a newline in line order.

The rules are a state machine over the lines of one file.  It runs as one
``aggregate`` (a left fold) over the file's line array inside a single row,
so parsing needs no shuffle and no Python.  Each line is split and trimmed
once before the fold, and repeated keys are merged as the fold goes, so the
folded list is never re-evaluated per element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmill.functions.text import strip_ws

# Keys whose colon-less continuation lines are kept, newline-joined.
MULTI_LINE_KEYS = ("Fld Applictn", "Prgm Manager", "Sponsor")
# Bare lines that open a key continued on the following lines.
KEY_OPENERS = ("Latest", "Expected")
ABSTRACT_KEY = "Abstract"
TITLE_KEY = "Title"

_FIELDS_TYPE = "array<struct<k:string,v:string>>"


def _mode_of(key: Column) -> Column:
    return (
        F.when(key == ABSTRACT_KEY, "abstract")
        .when(key.isin(*MULTI_LINE_KEYS), "multi")
        .otherwise("single")
    )


def _join(a: Column, b: Column, sep: str) -> Column:
    return F.when(a == "", b).otherwise(F.concat(a, F.lit(sep), b))


def _push(fields: Column, key: Column, val: Column) -> Column:
    """Add a finished field; a repeated key gets the value newline-joined."""
    present = F.exists(fields, lambda f: f["k"] == key)
    joined = F.transform(
        fields,
        lambda f: F.when(
            f["k"] == key, F.struct(f["k"].alias("k"), F.concat(f["v"], F.lit("\n"), val).alias("v"))
        ).otherwise(f),
    )
    return F.when(present, joined).otherwise(F.concat(fields, F.array(F.struct(key.alias("k"), val.alias("v")))))


def _step(acc: Column, line: Column) -> Column:
    mode, key, val, fields = acc["mode"], acc["key"], acc["val"], acc["fields"]
    t, colon, kpart, vpart = line["t"], line["colon"], line["kpart"], line["vpart"]
    opens_run = ~colon & t.isin(*KEY_OPENERS) & (mode == "single")
    run_key = F.concat(key, F.lit(" "), kpart)

    new_fields = (
        F.when(mode.isin("start", "abstract", "keyrun"), fields)
        .when(colon | opens_run, _push(fields, key, val))
        .otherwise(fields)
    )
    new_key = (
        F.when(mode == "start", F.lit(TITLE_KEY))
        .when(mode == "abstract", key)
        .when(mode == "keyrun", F.when(colon, run_key).when(t != "", F.concat(key, F.lit(" "), t)).otherwise(key))
        .when(colon, kpart)
        .when(opens_run, t)
        .otherwise(key)
    )
    new_val = (
        F.when(mode == "start", F.when(colon, vpart).otherwise(t))
        .when(mode == "abstract", F.when(t == "", val).otherwise(_join(val, t, "\n")))
        .when(mode == "keyrun", F.when(colon, vpart).otherwise(val))
        .when(colon, vpart)
        .when(opens_run, F.lit(""))
        .when((mode == "title") & (t != ""), _join(val, t, " "))
        .when((mode == "multi") & (t != ""), _join(val, t, "\n"))
        .otherwise(val)
    )
    new_mode = (
        F.when(mode == "start", F.lit("title"))
        .when(mode == "abstract", F.lit("abstract"))
        .when(mode == "keyrun", F.when(colon, _mode_of(run_key)).otherwise(F.lit("keyrun")))
        .when(colon, _mode_of(kpart))
        .when(opens_run, F.lit("keyrun"))
        .otherwise(mode)
    )
    return F.struct(
        new_fields.alias("fields"), new_key.alias("key"), new_val.alias("val"), new_mode.alias("mode")
    )


def _finish(acc: Column) -> Column:
    return F.when(acc["key"].isNotNull(), _push(acc["fields"], acc["key"], acc["val"])).otherwise(acc["fields"])


def _line_parts(line: Column) -> Column:
    """Each line's trimmed text, colon flag, and trimmed key and value parts, computed once."""
    halves = F.split(line, ":", 2)
    return F.struct(
        strip_ws(line).alias("t"),
        (F.size(halves) > 1).alias("colon"),
        strip_ws(F.get(halves, 0)).alias("kpart"),
        strip_ws(F.coalesce(F.get(halves, 1), F.lit(""))).alias("vpart"),
    )


def parse_award_body(body: Column) -> Column:
    """Whole file text to ``map<string,string>``; an empty body gives an empty map."""
    lines = F.transform(F.split(F.regexp_replace(body, "\r", ""), "\n"), _line_parts)
    start = F.struct(
        F.array().cast(_FIELDS_TYPE).alias("fields"),
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("string").alias("val"),
        F.lit("start").alias("mode"),
    )
    fields = F.aggregate(lines, start, _step, _finish)
    empty = F.create_map().cast("map<string,string>")
    return F.when(strip_ws(body) == "", empty).otherwise(
        F.map_from_entries(F.transform(fields, lambda f: F.struct(f["k"].alias("key"), f["v"].alias("value"))))
    )


def scan_award_records(files: DataFrame) -> DataFrame:
    """``doc_id, fields`` for every file (``file_name, body``); doc_id drops '.txt'."""
    return files.select(
        F.regexp_replace("file_name", r"\.txt$", "").alias("doc_id"),
        parse_award_body(F.col("body")).alias("fields"),
    )


def award_json_lines(docs: DataFrame) -> DataFrame:
    """One JSON object per document: ``id`` plus one string member per field."""
    members = F.map_concat(
        F.create_map(F.lit("id"), F.col("doc_id")),
        F.map_filter("fields", lambda k, v: k != "id"),
    )
    return docs.select(F.to_json(members).alias("value"))


def read_award_json(lines: DataFrame) -> DataFrame:
    """JSON documents written by :func:`award_json_lines` back to ``doc_id, fields``."""
    m = F.from_json("value", "map<string,string>")
    return lines.select(m.alias("m")).select(
        F.col("m")["id"].alias("doc_id"), F.map_filter("m", lambda k, v: k != "id").alias("fields")
    )
