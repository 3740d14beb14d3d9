"""Quality of made-up documents by word counts and tokenizer measures."""

import os
import random

from webmill.llm import fertility
from webmill.sources.tables import read_table

COMMON = "the of and to in is that it was for on are with as they be at one have this from or had by hot word but what some we".split()


def prose(seed, n=120):
    return " ".join(random.Random(seed).choices(COMMON, k=n))


def test_word_counts():
    text = "a b c d a b c\n a\n\na\n a\n#x $$ <é>"
    # Runs found twice: "a b c"; the line " a" repeats once, blank lines do not count.
    assert fertility.word_counts(text) == (13, 17, 5, 1, 6)
    assert fertility.word_counts("") == fertility.word_counts(" \t\r\n") == (0, 0, 0, 0, 0)
    assert fertility.word_counts("a a a a")[4] == 4
    assert fertility.word_counts("a b \x85")[0] == 2


def test_documents_unlike_their_peers_go(spark):
    """Noise that is made up for the test: random consonants, and one text in capitals."""
    noise = " ".join("".join(random.Random(i).choices("qxzjkwvh", k=7)) for i in range(60))
    odd = [(900, None), (901, ""), (902, "too short"), (903, prose(1, 30) * 9), (904, noise), (905, prose(3).upper())]
    rows = [(i, prose(i)) for i in range(200)] + odd + [(7, prose(7)), (None, prose(8))]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in rows], "doc_id long, text string, lang string, kept int")
    judged = {r.doc_id: r for r in fertility.judge(docs.repartition(3)).collect()}
    assert len(judged) == len(rows) - 1  # one id stands twice
    assert [judged[i].base_failed for i in range(900, 906)] == [True] * 4 + [False] * 2
    assert "chars_per_piece" in judged[904].outliers and judged[905].outliers
    assert not any(judged[i].kept for i in range(900, 906))
    assert sum(judged[i].kept for i in range(200)) >= 195 and judged[None].kept


def test_few_peers_reject_nothing(spark):
    docs = spark.createDataFrame([(i, prose(i)) for i in range(5)], "doc_id long, text string")
    assert all(r.kept and r.outliers == [] for r in fertility.judge(docs).collect())
    assert fertility.judge(docs.limit(0)).collect() == []


def test_labelled_quality(spark, data_root):
    """Rejected documents are mostly those that readers marked as bad."""
    folder = os.path.join(data_root, "sf0.01")
    judged = fertility.judge(read_table(spark, folder, "documents"))
    shares = judged.where("n_words >= 50").join(read_table(spark, folder, "labels"), "doc_id").selectExpr("quality", "int(kept) AS kept")
    kept = {r.quality: r["avg(kept)"] for r in shares.groupBy("quality").avg("kept").collect()}
    assert kept[1] > 0.97 and kept[0] < 0.2
