"""The prefix tree of conversations against one built from Python tuples."""

import hashlib
import random

import pytest

from tessera.llm import conversation_tree
from tessera.llm.list_ranking import prefix_sums

SCHEMA = "conv_id long, turn long, role string, text string, node int, depth string"


def plain_tree(turns, members):
    told = {c: [] for c in members} | {c: [] for c, *_ in turns if c is not None}
    for c, turn, role, text in turns:
        if c is not None:
            told[c].append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: tuple(t[2:] for t in sorted(said)) for c, said in told.items()}
    nodes = {}
    for c, said in told.items():
        for d in range(len(said) + 1):
            nodes.setdefault(said[:d], []).append(c)
    below = {n: [m for m in nodes if m[: len(n)] == n] for n in nodes}
    children = {n: [m for m in below[n] if len(m) == len(n) + 1] for n in nodes}
    return sorted(
        (
            min(held),
            len(n),
            min(nodes[n[:-1]]) if n else None,
            len(held),
            len(children[n]),
            sum(not children[m] for m in below[n]),
            sum((len(nodes[m]) - 1) * len(m[-1][1]) for m in below[n] if m),
            hashlib.sha256(",".join(str(c) for c in sorted(held) if len(told[c]) == len(n)).encode()).hexdigest(),
        )
        for n, held in nodes.items()
    )


def made_up(seed, n):
    """Invented chats with few different turns, so that openings are shared; some rows repeat or lack values."""
    draw = random.Random(seed)
    turns = []
    for c in range(n):
        length = draw.choice([1, 2, 3, 3, 9])
        turns += [(c, k if k else None, draw.choice(["user", None, "bot"]), draw.choice(["hi", "hi", "ähm", None, ""])) for k in range(length)]
    return turns + [turns[0], turns[1], (None, 1, "user", "lost"), (n + 3, 1, "user", "so long " * 20_000)]


@pytest.mark.parametrize("seed", [1, 2])
def test_tree(spark, seed):
    turns, members = made_up(seed, 80), [5, 500, 501]
    rows = spark.createDataFrame([(*t, 1, "x") for t in turns], SCHEMA).repartition(5)
    found = conversation_tree.shared_openings(rows, spark.createDataFrame([(m,) for m in members], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == plain_tree(turns, members)


def test_places_in_the_tour(spark):
    """A node lies below another exactly if its places lie between the other's."""
    rows = spark.createDataFrame([(c, d, "user", str(min(c, d))) for c in range(5) for d in range(4)], "conv_id long, turn long, role string, text string")
    nodes, _ = conversation_tree.conversation_tree(rows, task_elements=4)
    held = [r.asDict() for r in nodes.collect()]
    assert sorted(p for n in held for p in (n["enter"], n["leave"])) == list(range(1, 2 * len(held) + 1))
    for n in held:
        inside = [m for m in held if n["enter"] <= m["enter"] and m["leave"] <= n["leave"]]
        assert sum(m["n_children"] == 0 for m in inside) == n["n_leaves"]


def test_no_conversations(spark):
    rows = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_tree.shared_openings(rows).collect() == []


@pytest.mark.parametrize("task_elements", [5, 100, 1000])
def test_prefix_sums(spark, task_elements):
    order = random.Random(4).sample(range(10_000), 400)
    rows = [(n, order[k - 1] if k else None, k % 7, 1) for k, n in enumerate(order)]
    sums = prefix_sums(spark.createDataFrame(rows, "node long, before long, a long, b long").checkpoint(), task_elements)
    expected, total = [], 0
    for k, n in enumerate(order):
        total += k % 7
        expected.append((n, total, k + 1))
    assert sorted(map(tuple, sums.collect())) == sorted(expected)
