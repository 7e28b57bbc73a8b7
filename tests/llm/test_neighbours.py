"""Nearest neighbours against brute force, with vectors that take no part."""

import numpy as np

from tessera.llm.neighbours import Tree, nearest_neighbours, needed_share


def test_neighbours(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1500, 16))
    vectors[100:140] = vectors[100]  # equal vectors tie
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [None] * 16), (2003, [float("nan")] * 16), (2004, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = {}
    for r in nearest_neighbours(table, table.where("id % 50 = 0"), "id", "vector", 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["id"])
        assert abs(r["score"] - vectors[r["query_id"]] @ vectors[r["id"]]) < 1e-9
    hits = 0
    for query in range(0, 1500, 50):
        scores = vectors @ vectors[query]
        best = [k for k in np.lexsort((np.arange(1500), -scores.round(9))) if k != query][:10]
        hits += len(set(best) & set(found[query]))
    assert hits >= 0.9 * 10 * 30
    assert found[100] == list(range(101, 111)) or vectors[100] @ vectors[100] < max(vectors @ vectors[100])
    assert nearest_neighbours(table.limit(0), table.limit(0), "id", "vector").count() == 0


def test_small_tables_give_all_neighbours(spark):
    for n in (5, 21):
        vectors = np.random.default_rng(n).normal(size=(n, 8))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "id long, vector array<double>")
        found = nearest_neighbours(table, table, "id", "vector").groupBy("query_id").count().collect()
        assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys(range(n), n - 1)


def test_clustered_vectors_need_few_leaves():
    """The share to visit follows the vectors: what it leaves out is what the recall allows."""
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(100, 24)) * 6
    needed = {}
    for name, vectors in (("clustered", centres[np.arange(4000) % 100] + draw.normal(size=(4000, 24))), ("scattered", draw.normal(size=(4000, 24)))):
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        forest = [Tree(vectors, 64, draw) for _ in range(4)]
        probes = vectors[:50]
        nearest = np.argsort(-probes @ vectors.T, axis=1)[:, 1:11]
        owners, leaves = np.repeat(np.arange(50), 10), np.stack([tree.leaf_of(vectors[nearest.ravel()]) for tree in forest], axis=1)
        needed[name] = needed_share(forest, probes, owners, leaves, 0.95)
        assert needed_share(forest, probes, owners, leaves, 0.5) <= needed[name] <= needed_share(forest, probes, owners, leaves, 1.0)
    assert needed["clustered"] < needed["scattered"] / 4
