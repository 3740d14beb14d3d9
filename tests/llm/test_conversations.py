"""The tree of shared beginnings, against a dictionary of all beginnings. The turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from webmill.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, path int, task int"


def tree(turns, ids=()):
    """Expected rows, from every beginning and its members."""
    by_id = defaultdict(list, {i: [] for i in ids})
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            by_id[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    whole = {i: tuple(t[1:] for t in sorted(ts, key=lambda t: t[0])) for i, ts in by_id.items()}
    members, children = defaultdict(list), defaultdict(list)
    for i, path in sorted(whole.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(i)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = own + sum(saved[c] for c in children[path])
        ends = ",".join(str(i) for i in members[path] if len(whole[i]) == len(path))
        parent = members[path[:-1]][0] if path else None
        counts = (len(members[path]), len(children[path]), leaves[path], saved[path])
        rows.append((members[path][0], len(path), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def chats(seed):
    """Many conversations that share beginnings, one long one, and hundreds of copies of one."""
    rng, turns = random.Random(seed), []
    for conv_id in rng.sample(range(10_000), 150):
        for turn in range(rng.randint(1, 6)):
            turns.append((conv_id, turn, "user", rng.choice(["hi", "hallo", "çava", ""])))
    turns += [(20_000, turn, "user", "hi") for turn in range(300)]
    turns += [(30_000 + i, turn, "user", text) for i in range(300) for turn, text in enumerate(["hi", "hi", "same"])]
    turns += [(40_000, None, None, None), (40_000, 3, "user", None), (None, 1, "user", "nobody's")]
    return turns


@pytest.mark.parametrize("block_turns", [1, 40, 500_000])
def test_tree_equals_all_beginnings(spark, monkeypatch, block_turns):
    """Whatever the number of turns in a block."""
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block_turns)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        turns = chats(block_turns)
        rows = spark.createDataFrame([(*t, 1, 1) for t in turns], SCHEMA).repartition(3)
        silent = spark.createDataFrame([(50_000,), (50_001,)], "conv_id long")
        found = conversations.shared_beginnings(rows, silent)
        assert sorted(map(tuple, found.collect()), key=repr) == tree(turns, [50_000, 50_001])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations(spark):
    assert conversations.shared_beginnings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_parentheses_close_where_a_stack_closes_them():
    rng, opens, depth = random.Random(5), [True], 1
    while depth:
        opens.append(len(opens) < 3000 and rng.random() < 0.52)
        depth += 1 if opens[-1] else -1
    stack, closes = [], {}
    for at, is_open in enumerate(opens):
        if is_open:
            stack.append(at)
        else:
            closes[stack.pop()] = at
    places = np.array(sorted(closes))
    assert conversations.Parentheses(np.array(opens)).close(places).tolist() == [closes[p] for p in places]
