"""Groups of near-duplicate tiles against a comparison of every pair."""

import itertools

import numpy as np

from plain_rows import rows
from tessera.operators import near_tiles, svd
from tessera.operators.common import without_ids

SIZE = 4900


def made_up_tiles():
    """Feature vectors: families of near copies, a chain, near misses, flat tiles and tiles flat but for a corner."""
    rng = np.random.default_rng(17)
    tiles = []

    def changed(x, n):
        y = x.copy()
        places = rng.choice(SIZE, n, replace=False)
        y[places] = (y[places] + 1 + rng.integers(1, 3, n)) % 3 - 1
        return y

    for size in (1, 2, 25):
        seed = rng.integers(-1, 2, SIZE).astype(np.int8)
        tiles += [seed] + [changed(seed, int(rng.integers(1, 16))) for _ in range(size - 1)]
    chain = rng.integers(-1, 2, SIZE).astype(np.int8)
    for _ in range(6):
        tiles.append(chain)
        chain = changed(chain, 15)
    miss = rng.integers(-1, 2, SIZE).astype(np.int8)
    tiles += [miss, changed(miss, 16)]
    flat = np.zeros(SIZE, np.int8)
    tiles += [flat, flat, flat]
    for n in (5, 9, 16, 40, 41, 60):
        corner = flat.copy()
        corner[: n] = 1
        tiles += [corner, changed(corner, 3)]
    order = rng.permutation(len(tiles))
    return {f"t{k:03d}.zip-{k % 4}": tiles[i] for k, i in enumerate(order)}


def plain_groups(tiles):
    root = {t: t for t in tiles}

    def top(t):
        while root[t] != t:
            t = root[t]
        return t

    for a, b in itertools.combinations(sorted(tiles), 2):
        if (tiles[a] != tiles[b]).sum() <= 15:
            a, b = sorted((top(a), top(b)))
            root[b] = a
    groups = {}
    for t in tiles:
        groups.setdefault(top(t), []).append(t)
    return sorted((t, keeper, len(held), int((tiles[t] != tiles[keeper]).sum())) for keeper, held in groups.items() if len(held) > 1 for t in held)


def test_near_duplicate_groups(spark):
    tiles = made_up_tiles()
    df = spark.createDataFrame([(t, x.tolist()) for t, x in tiles.items()], "tile string, features array<tinyint>").repartition(5)
    found = rows(near_tiles.near_duplicate_groups(df))
    expected = plain_groups(tiles)
    assert max(r[3] for r in expected) > 15  # the chain
    assert sorted(found) == expected
    assert rows(near_tiles.near_duplicate_groups(df.where("false"))) == []


def test_embedding_takes_few_passes(spark, monkeypatch):
    """Distances between embedded rows agree with NumPy to more than 3 places, in a few passes over the rows."""
    rng = np.random.default_rng(2)
    x = np.clip(np.rint(rng.normal(size=(400, 12)) @ rng.normal(size=(12, 300)) / 3 + rng.normal(size=(400, 300)) / 2), -1, 1)
    x[:, 7] = 1
    df = spark.createDataFrame([(k, r) for k, r in enumerate(x.astype(int).tolist())], "id long, x array<tinyint>").checkpoint()
    passes = []
    summed = svd.summed
    monkeypatch.setattr(svd, "summed", lambda *a: passes.append(1) or summed(*a))
    u = np.array([r.u for r in svd.svd_embed(df, "id", "x").orderBy("id").collect()])
    std = x.std(axis=0)
    z = np.divide(x - x.mean(axis=0), std, out=np.zeros_like(x), where=std > 0)
    expected = np.linalg.svd(z, full_matrices=False)[0][:, :10]
    assert np.allclose(np.abs(u), np.abs(expected), atol=1e-6)
    assert (u[np.abs(u).argmax(axis=0), range(10)] > 0).all()
    assert len(passes) <= 12


def test_ids_are_left_out_range_by_range(spark):
    many = spark.range(1000).repartition(3)
    gone = spark.range(0, 1000, 3)
    for limit in (1000, 40):
        found = without_ids(many, gone, "id", limit)
        assert sorted(r.id for r in found.collect()) == [k for k in range(1000) if k % 3]
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().toString()


def test_vectors_become_doubles_a_few_at_a_time(spark):
    """3,000 vectors of a task take 15 MB as bytes, but 118 MB as doubles."""
    tiles = spark.range(0, 3000, 1, 1).selectExpr("array_repeat(tinyint(1), 4900) features")
    n, n_large = svd.summed(tiles, "features", lambda x: np.array([len(x), x.nbytes > 32e6], float))
    assert (n, n_large) == (3000, 0)
