"""Ranked search against a plain Python version that scores every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, top):
    counts = [(i, Counter(terms(t))) for i, t in documents]
    n_docs = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 10 + (90 * c.total() * n_docs) // total
            score = 0
            for t in set(terms(text)) & set(c):
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m))
            if doc is not None and score > 0:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


# Made up: repeated terms side by side, digits, letters outside ASCII, nulls, blanks, repeated rows and ids.
SAID = ["red", "RED", "red-red", "blue2", "Äpfel", "äpfel", "x", "xx", "?", "\x00", "é", "green", "amber", "a_b", "teal\n"]


def made_up(n, seed, longest):
    draw = random.Random(seed)
    rows = [(k // 2 * 2 if k % 11 == 0 else k, " ".join(draw.choices(SAID, range(1, len(SAID) + 1), k=draw.randrange(longest)))) for k in range(n)]
    return rows + [(None, "red blue2"), (n, None), (n + 1, ""), rows[3], rows[3]]


@pytest.mark.parametrize("block_terms", [1, 20, 10_000])
def test_search(spark, block_terms, monkeypatch):
    documents, items = made_up(120, 1, 40), made_up(9, 2, 6) + [(50, "nowhere")]
    documents.append((700, "amber " * 50_000 + "Red"))
    docs = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, item_id int").repartition(4)
    wanted = spark.createDataFrame([(str(i) if i is not None else None, t, 2) for i, t in items], "item_id string, text string, doc_id int")
    got = lexical_search.search(docs, wanted, top=4, block_terms=block_terms)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    expected = plain_search(documents, [(str(i) if i is not None else None, t) for i, t in items], 4)
    assert sorted(map(tuple, got.collect()), key=str) == expected


def test_scores_in_small_steps(monkeypatch):
    """The best of each item are the same if few documents are held at a time."""
    import numpy as np

    rng = np.random.default_rng(3)
    scores = rng.integers(0, 6, (500, 7))
    docs = rng.permutation(500)
    best = lexical_search.BestScores(7, 10)
    for k in range(0, 500, 13):
        best.add(docs[k : k + 13], scores[k : k + 13])
    for item in range(7):
        expected = sorted((-int(s), int(d)) for s, d in zip(scores[:, item], docs) if s > 0)[:10]
        held = best.item == item
        assert sorted(zip((-best.score[held]).tolist(), best.doc[held].tolist())) == expected


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "red")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red"), (2, None)], "item_id long, text string")
    assert [tuple(r)[:3] for r in lexical_search.search(docs, items).collect()] == [(1, 1, 1)]
    assert lexical_search.search(docs.where("false"), items).collect() == []
    assert lexical_search.search(docs, items.where("false")).collect() == []
