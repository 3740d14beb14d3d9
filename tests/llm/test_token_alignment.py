"""Made-up documents, against a plain Python walk along the bytes of both tokenizations."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from webmill.llm import alignment
from webmill.llm.vocabulary import byte_tokenizer, piece_tokenizer

ROWS = [
    (1, "The quick brown foxes jump over lazy dogs.\nThe end", 0),
    (2, "The quick brown foxes jump", 0),
    (2, "The quick brown foxes jump", 0),
    (3, "", 0),
    (4, None, 0),
    (5, "İstanbul ünïcode 😀 漢字  two  spaces\t", 0),
    (6, "a lower block ▁ reads as a space", 0),
    (7, "<|endoftext|> </s> are plain words", 0),
    (None, "word " * 20_000, 0),
]


def walk(text):
    """Links and groups of a text; None if it has no tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    first, second = byte_tokenizer(folder), piece_tokenizer(folder)
    a, b = first.encode([text or ""])[0], second.encode([text or ""])[0]
    spelled = b" " + (text or "").encode()
    if not text or first.spell(a) != spelled or second.spell(b) != spelled:
        return None
    owners = [[i for i, t in enumerate(ids) for _ in range(len(v.tokens[t]))] for ids, v in ((a, first), (b, second))]
    places = list(dict.fromkeys(zip(*owners)))
    groups, group = [], ([], [])
    for n, (i, j) in enumerate(places):
        group[0].extend([a[i]] if not n or places[n - 1][0] != i else [])
        group[1].extend([b[j]] if not n or places[n - 1][1] != j else [])
        if n + 1 == len(places) or (places[n + 1][0] != i and places[n + 1][1] != j):
            groups.append("|".join(",".join(map(str, ids)) for ids in group))
            group = ([], [])
    return len(a), len(b), [(a[i], b[j]) for i, j in places], groups


def test_alignment_equals_a_walk_along_the_bytes(spark):
    walked = [walk(text) for _, text, _ in ROWS]
    documents = Counter(link for found in walked if found for link in set(found[2]))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    want = []
    for (doc_id, *_), found in zip(ROWS, walked):
        if not found:
            want.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, links, groups = found
        best = sum(documents[link] == most[link[0]] for link in links)
        total = sum(documents[link] for link in links)
        want.append((doc_id, n_a, n_b, len(groups), len(links), best, total, ";".join(groups)))
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, a int").repartition(3)
    assert sorted(map(tuple, alignment.align(docs).collect()), key=repr) == sorted(want, key=repr)
    assert [w[1] for w in want[3:5]] == [0, 0] and want[6][1] == 0


def test_no_documents(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("n", [0, 1, 50_000])
def test_pair_numbers_are_minimal_and_perfect(n):
    keys = np.random.default_rng(1).choice(1 << 20, 2 * n, replace=False).astype(np.uint32) * np.uint32(4001)
    numbers = alignment.PairNumbers(keys[:n])
    assert sorted(numbers.of(keys[:n])) == list(range(n))
    assert set(numbers.of(keys[n:]).tolist()) <= {-1}
