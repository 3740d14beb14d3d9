import os
import re

import pytest
from pyspark.sql import functions as F

from webmill.operators import search as ops
from webmill.plans import search as jobs
from webmill.sources import awards


def parse_by_hand(body):
    """Straight-line reading of the record rules, for comparison."""
    if body.strip() == "":
        return {}
    fields, key, val, mode = [], None, None, "start"
    for line in body.replace("\r", "").split("\n"):
        t = line.strip()
        colon = ":" in line
        kpart, _, vpart = line.partition(":")
        kpart, vpart = kpart.strip(), vpart.strip()
        if mode == "start":
            key, val, mode = "Title", (vpart if colon else t), "title"
        elif mode == "abstract":
            if t:
                val = t if val == "" else val + "\n" + t
        elif mode == "keyrun":
            if colon:
                key, val = key + " " + kpart, vpart
                mode = "multi" if key in awards.MULTI_LINE_KEYS else "single"
            elif t:
                key = key + " " + t
        elif colon:
            fields.append((key, val))
            key, val = kpart, vpart
            mode = "abstract" if kpart == "Abstract" else "multi" if kpart in awards.MULTI_LINE_KEYS else "single"
        elif t in awards.KEY_OPENERS and mode == "single":
            fields.append((key, val))
            key, val, mode = t, "", "keyrun"
        elif mode == "title" and t:
            val = t if val == "" else val + " " + t
        elif mode == "multi" and t:
            val = t if val == "" else val + "\n" + t
    fields.append((key, val))
    merged = {}
    for k, v in fields:
        merged[k] = v if k not in merged else merged[k] + "\n" + v
    return merged


EXAMPLE = (
    "Title       : Tide models\n"
    "              for shallow bays\n"
    "Type        : Award\n"
    "Latest\n"
    "Amendment\n"
    "Date        : May 1, 1999\n"
    "Sponsor     : Example College\n"
    "              1 Shore Road\n"
    "File        : a0000001\n"
    "Abstract    :\n"
    "              We study tides.\n"
    "              Method: C++ models.\n"
)


def test_worked_example(spark):
    files = spark.createDataFrame([("a0000001.txt", EXAMPLE), ("empty.txt", "")], "file_name string, body string")
    got = {r.doc_id: r.fields for r in awards.scan_award_records(files).collect()}
    assert got["empty"] == {}
    assert got["a0000001"] == {
        "Title": "Tide models for shallow bays",
        "Type": "Award",
        "Latest Amendment Date": "May 1, 1999",
        "Sponsor": "Example College\n1 Shore Road",
        "File": "a0000001",
        "Abstract": "We study tides.\nMethod: C++ models.",
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_records_match_hand_parser(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    raw = spark.read.parquet(os.path.join(data_dir, "award_texts.parquet")).collect()
    want = {re.sub(r"\.txt$", "", r.file_name): parse_by_hand(r.body) for r in raw}
    got = {r.doc_id: r.fields for r in jobs.scan_award_records(spark, data_dir).collect()}
    assert got == want


def test_json_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r.doc_id: r.fields for r in jobs.award_records_to_json(spark, data_dir).collect()}
    want = {r.doc_id: r.fields for r in jobs.scan_award_records(spark, data_dir).collect()}
    assert got == want


def tokens(text):
    return [t.lower() for t in re.findall(r"[^\W_]+", text or "")]


def test_search_matches_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    docs = {r.doc_id: r.fields for r in jobs.scan_award_records(spark, data_dir).collect()}
    want = set()
    for doc_id, f in docs.items():
        org = "dms" in tokens(f.get("NSF Org"))
        instr = " continuing grant " in " " + " ".join(tokens(f.get("Award Instr."))) + " "
        if org and not instr:
            want.add(doc_id)
    got = {r.doc_id for r in jobs.search_match(spark, data_dir).collect()}
    assert got == want
    top = jobs.search_rescore(spark, data_dir).collect()
    assert [r.doc_id for r in top] == sorted(want)[:10]
    assert [r.position for r in top] == list(range(1, len(top) + 1))


def test_should_clauses_without_must(spark):
    docs = spark.createDataFrame(
        [("d1", {"Title": "Cats and dogs"}), ("d2", {"Title": "Birds"}), ("d3", {"Other": "cats"})],
        "doc_id string, fields map<string,string>",
    )
    q = ops.Query(should=(ops.Clause("Title", "prefix", "ca"),), must_not=(ops.Clause("Title", "term", "dogs"),))
    assert [r.doc_id for r in ops.search_match(docs, q).collect()] == []
    q = ops.Query(should=(ops.Clause("Title", "prefix", "CA"), ops.Clause("Title", "phrase", "birds")))
    assert sorted(r.doc_id for r in ops.search_match(docs, q).collect()) == ["d1", "d2"]


def test_index_answers_what_the_documents_answer(spark, data_root):
    """Every kind of clause and of query, from the written index alone."""
    folder = os.path.join(data_root, "sf0.01")
    docs = jobs.scan_award_records(spark, folder).cache()
    index = jobs.award_index(spark, folder).cache()
    texts = [r.fields["Abstract"] for r in docs.where("length(fields['Abstract']) > 200").orderBy("doc_id").limit(5).collect()]
    words = [[w.lower() for w in re.findall(r"[^\W_]+", text)] for text in texts]
    c = ops.Clause
    queries = [jobs.AWARD_QUERY, ops.Query(), ops.Query(must_not=(c("Title", "term", "x"),)), ops.Query(must=(c("Title", "phrase", " "),))]
    for w in words:
        phrase, broken = " ".join(w[3:7]), f"{w[3]} {w[5]}"
        queries.append(ops.Query(must=(c("Abstract", "phrase", phrase),)))
        queries.append(ops.Query(should=(c("Abstract", "phrase", broken), c("Title", "prefix", w[0][:2]))))
        queries.append(ops.Query(must=(c("Abstract", "prefix", w[1][:1].upper()),), must_not=(c("Abstract", "term", w[2]),)))
    sizes = []
    for query in queries:
        want = {r.doc_id for r in ops.search_match(docs, query).collect()}
        assert {r.doc_id for r in ops.search_index(index, query).collect()} == want, query
        sizes.append(len(want))
    assert sizes[1:4] == [0, 0, 0] and min(sizes[4::3]) > 0
    one = index.where("field = 'Abstract'").select("doc_id", F.explode("positions").alias("at")).groupBy("doc_id")
    assert one.agg(F.sort_array(F.collect_list("at")).alias("all"), F.max("at").alias("n")).where("all <> sequence(1, n)").isEmpty()
