"""Fingerprints and their groups against plain Python."""

import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tessera.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string, id int"
WORDS = [f"W{k}" for k in range(300)]

# Made up: copies, near copies, nulls, blanks, short texts, a repeated row, a row without an id.
TEXTS = [
    (3, " ".join(WORDS)),
    (2, "\n ".join(WORDS).lower()),
    (4, " ".join(WORDS[:299])),
    (5, " ".join(WORDS[100:])),
    (6, "one"),
    (7, "two\twords "),
    (8, None),
    (9, ""),
    (10, " \r\n "),
    (11, "Äpfel ÄPFEL äpfel\x00 und"),
    (11, "Äpfel ÄPFEL äpfel\x00 und"),
    (None, "only here, and without an id"),
    (None, "one"),
    (12, "x " * 200_000),
]


def plain_fingerprint(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\t-\r]+", folded)
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest member of each print's component, linking at two or fewer differing bits."""
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 2:
            root[top(a)] = top(b)
    return {p: top(p) for p in prints}


def test_fingerprints_and_groups(spark):
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in TEXTS], SCHEMA).repartition(3)
    got = sorted(((r[0], r[1] & (1 << 64) - 1, r[2]) for r in simhash.similar_fingerprints(rows).collect()), key=str)
    prints = [plain_fingerprint(t) for _, t in TEXTS]
    groups = plain_groups(set(prints))
    least = {}
    for (i, _), p in zip(TEXTS, prints):
        if i is not None:
            least[groups[p]] = min(i, least.get(groups[p], i))
    assert got == sorted(((i, p, least.get(groups[p])) for (i, _), p in zip(TEXTS, prints)), key=str)
    assert simhash.similar_fingerprints(rows.where("false")).collect() == []


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_every_link_is_found(spark, crowd):
    """Families of near copies, some larger than an anchor's crowd, chains and strangers."""
    rng = np.random.default_rng(8)
    prints = {0, 1, (1 << 64) - 1}
    for size in (2, 5, 60):
        seed = int(rng.integers(0, 1 << 63))
        for _ in range(size):
            prints.add(seed ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 5)))))
    chain = int(rng.integers(0, 1 << 63))
    for b in range(0, 64, 2):
        prints.add(chain)
        chain ^= 3 << b
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), crowd).collect()
    joined = {(1 << 64) - 1 & a: (1 << 64) - 1 & a for (a,) in signed}

    def top(p):
        while joined[p] != p:
            p = joined[p]
        return p

    for a, b in links:
        a, b = a & (1 << 64) - 1, b & (1 << 64) - 1
        assert 0 < (a ^ b).bit_count() <= 2
        joined[top(a)] = top(b)
    groups = plain_groups(prints)
    assert len({top(p) for p in prints}) == len({(top(p), groups[p]) for p in prints}) == len(set(groups.values()))


def test_codes_cover_everything():
    """Each remainder has exactly one nearest code word, and the words listed for it are right."""
    for generator, length, radius in simhash.CODES:
        home, further, _ = simhash.code_steps(generator, length, radius, 2)
        assert home.shape[1] == 1 and (home >= 0).all()
        values = np.random.default_rng(1).integers(0, 1 << length, 200)
        for table in (home, further):
            steps = table[simhash.remainders(values, generator, length)]
            reached = (values[:, None] ^ steps)[steps >= 0]
            assert (simhash.remainders(reached, generator, length) == 0).all()
