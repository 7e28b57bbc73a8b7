"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree splits space at the median along the line between two random sample
vectors, again and again.  A query goes down all trees from one shared priority
queue: the subtree whose borders lie nearest comes next, whichever tree it is
in, until the leaves visited hold a certain share of the vectors.  Those leaves'
vectors are then ranked exactly.

How large that share must be depends on the vectors: a few leaves do where they
lie in clusters, half of all where they point anywhere.  So it is measured: some
queries are first compared with every vector, and the share is the smallest that
gives them the recall asked for.  Leaves grow in number with the table, not in size.

The trees are fitted on a bounded sample and are small whatever the data; every
vector is indexed.  Leaves and the queries that visit them meet in blocks of
bounded size.  Nearness is the inner product; an added dimension makes all
vectors equally long, so that the nearest are also those of largest product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.textblocks import shared
from tessera.session import shared_checkpoint_dir
from tessera.sources.tables import read_table

TREES = 4
FEWEST_LEAVES = 64
SAMPLE_VECTORS = 8192
#: A leaf is drawn from at least so many vectors of the sample.
LEAF_SAMPLE = 8
#: Queries compared with every vector, to measure how many leaves the others must visit.
PROBES = 200
#: Share of the true neighbours to find.
RECALL = 0.95
BLOCK_VECTORS = 4000
BLOCK_QUERIES = 20_000
NEIGHBOURS = 20


class Tree:
    """Splitting planes in level order: node n has children 2n + 1 and 2n + 2; all leaves lie on one level."""

    def __init__(self, sample: np.ndarray, leaves: int, draw: np.random.Generator) -> None:
        self.planes = np.zeros((leaves - 1, sample.shape[1]))
        self.borders = np.zeros(leaves - 1)
        held = {0: np.arange(len(sample))}
        for node in range(leaves - 1):
            rows = held.pop(node)
            if len(rows) > 1:
                a, b = sample[draw.choice(rows, 2, replace=False)]
                self.planes[node] = (a - b) / max(np.linalg.norm(a - b), 1e-12)
            heights = sample[rows] @ self.planes[node]
            self.borders[node] = np.median(heights) if len(rows) else 0
            right = heights > self.borders[node]
            held[2 * node + 1], held[2 * node + 2] = rows[~right], rows[right]
        self.shares = np.array([len(held[n]) for n in range(leaves - 1, 2 * leaves - 1)]) / max(len(sample), 1)
        places = self.leaf_of(sample)
        self.members = [np.flatnonzero(places == leaf) for leaf in range(leaves)]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        while len(node) and node[0] < len(self.borders):
            right = np.einsum("ij,ij->i", vectors, self.planes[node]) > self.borders[node]
            node = 2 * node + 1 + right
        return node - len(self.borders)


def visited_leaves(forest: list[Tree], query: np.ndarray, share: float, enough: int) -> list[tuple[int, int]]:
    """``tree, leaf`` in the order of the shared queue, until the leaves hold ``share`` of the vectors.

    They also hold ``enough`` different vectors of the sample, or all leaves are visited.
    """
    heights = [tree.planes @ query - tree.borders for tree in forest]
    queue = [(0.0, t, 0) for t in range(len(forest))]
    found, held = [], 0.0
    seen = np.zeros(sum(map(len, forest[0].members)), bool)
    while queue and (held < share or seen.sum() < enough):
        distance, t, node = heapq.heappop(queue)
        inner = len(heights[t])
        while node < inner:
            height = heights[t][node]
            near, far = (2 * node + 2, 2 * node + 1) if height > 0 else (2 * node + 1, 2 * node + 2)
            heapq.heappush(queue, (distance + height * height, t, far))
            node = near
        found.append((t, node - inner))
        held += forest[t].shares[node - inner]
        seen[forest[t].members[node - inner]] = True
    return found


def needed_share(forest: list[Tree], probes: np.ndarray, owners: np.ndarray, leaves: np.ndarray, recall: float) -> float:
    """The least share to visit so that ``recall`` of some true neighbours are found.

    Neighbour i belongs to the probe ``owners[i]`` and lies in ``leaves[i, t]`` of tree t.
    """
    needed = []
    for owner in np.unique(owners):
        order = np.array(visited_leaves(forest, probes[owner], np.inf, 0))
        shares = np.array([forest[t].shares[leaf] for t, leaf in order])
        before = np.zeros((len(forest), len(forest[0].shares)))
        before[order[:, 0], order[:, 1]] = np.append(0, np.cumsum(shares)[:-1])
        needed.append(before[np.arange(len(forest)), leaves[owners == owner]].min(1))
    # a leaf is visited while those before it hold less than the share
    return float(np.nextafter(np.quantile(np.concatenate(needed), recall, method="higher"), np.inf)) if needed else 1.0


def matrix(vectors: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), -1)


def usable(vectors: DataFrame, id_column: str, vector: str, length: int | None = None) -> DataFrame:
    """``id, vector`` of the rows that take part: of ``length`` or the commonest one, finite, without nulls and not zero."""
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False)))
    if length is None:
        commonest = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
        length = commonest["length"] if commonest else 0
    return rows.where(F.size("vector") == length)


def rank_block(vectors: pa.Table, queries: pa.Table, keep: int) -> pa.Table:
    """Each query's ``keep`` best of one block, by inner product and then by smallest id."""
    held, ids = matrix(vectors["vector"].combine_chunks()), vectors["ids"].combine_chunks()
    first = ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()]
    query_ids, asked = queries["query_id"].to_numpy(), matrix(queries["vector"].combine_chunks())
    chosen, owners, scores = [], [], []
    for start in range(0, len(asked), 512):
        for owner, row in zip(query_ids[start : start + 512], asked[start : start + 512] @ held.T):
            best = np.flatnonzero(row >= np.partition(row, -keep)[-keep]) if len(row) > keep else np.arange(len(row))
            best = best[np.lexsort((first[best], -row[best]))][:keep]
            chosen.append(best), scores.append(row[best]), owners.append(np.full(len(best), owner))
    columns = [pa.array(np.concatenate(owners)), pa.array(np.concatenate(scores)), ids.take(pa.array(np.concatenate(chosen)))]
    return pa.table(columns, names=["query_id", "score", "ids"])


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_column: str, vector: str, neighbours: int = NEIGHBOURS, recall: float = RECALL, sample_vectors: int = SAMPLE_VECTORS
) -> DataFrame:
    """``query_id, rank, id_column, score``: the nearest of ``vectors`` found for each of ``queries``.

    Both tables hold ``id_column`` and ``vector``.  ``score`` is the inner
    product in double precision; ties go to the smaller id, and a query is not
    its own neighbour.  ``recall`` is the share of true neighbours to find, as
    measured on :data:`PROBES` of the queries.

    Rows without an id take no part, nor do vectors that are null, zero, of an
    unusual length or hold a null or non-finite number.  A query for which
    nothing is left has no rows.
    """
    spark = vectors.sparkSession
    shared_checkpoint_dir(spark)
    rows = usable(vectors, id_column, vector)
    # Of equal vectors only the smallest ids can be among the nearest: one more than asked for, as a query may be one.
    order = Window.partitionBy("vector").orderBy("id")
    firsts = rows.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours + 1)
    distinct = firsts.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest, n_vectors = distinct.agg(F.max(square), F.count("*")).first()
    longest = longest or 0.0

    def lengthened(found: np.ndarray) -> np.ndarray:
        return np.column_stack([found, np.sqrt(np.maximum(longest - (found**2).sum(1), 0))])

    sample = [r["vector"] for r in distinct.select("vector").orderBy(F.xxhash64("vector")).limit(sample_vectors).collect()]
    asked = usable(queries, id_column, vector, len(sample[0]) if sample else 0).distinct()
    n_queries = asked.count()
    draw = np.random.default_rng(5)
    points = lengthened(np.array(sample, np.float64).reshape(len(sample), -1)) if sample else np.zeros((0, 1))
    leaves = FEWEST_LEAVES
    while leaves * BLOCK_VECTORS < n_vectors and 2 * leaves * LEAF_SAMPLE <= sample_vectors:
        leaves *= 2
    forest = [Tree(points, leaves, draw) for _ in range(TREES)]
    load = shared(spark, forest)
    # a query may be one of the vectors; of a larger table the sample holds a part
    enough = -(-(neighbours + 1) * len(sample) // n_vectors) if n_vectors > len(sample) else neighbours + 1
    vector_blocks = 1 + n_vectors // (leaves * BLOCK_VECTORS)
    query_blocks = 1 + n_queries // BLOCK_QUERIES

    chosen = asked.orderBy(F.xxhash64("id"), "id").limit(PROBES).collect()
    probe_ids, probes = np.array([r["id"] for r in chosen], np.int64), np.array([r["vector"] for r in chosen], np.float64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The probes' nearest vectors of one task, with their leaves in all trees."""
        best, held = np.empty((len(probes), 0)), np.empty((len(probes), 0, TREES), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, ids = matrix(batch.column(0)), batch.column(1)
            bounds = ids.offsets.to_numpy()
            scores = probes @ vectors.T
            scores[(probe_ids[:, None] == ids.values.to_numpy()[bounds[:-1]]) & (np.diff(bounds) == 1)] = -np.inf  # itself
            top = np.argsort(-scores, axis=1)[:, :neighbours]
            rows, place = np.unique(top, return_inverse=True)
            found = np.stack([tree.leaf_of(lengthened(vectors[rows])) for tree in load()], axis=1)[place.reshape(top.shape)]
            best, held = np.append(best, np.take_along_axis(scores, top, 1), 1), np.append(held, found, 1)
            order = np.argsort(-best, axis=1)[:, :neighbours]
            best, held = np.take_along_axis(best, order, 1), np.take_along_axis(held, order[:, :, None], 1)
        probe, place = np.nonzero(best > -np.inf)
        columns = [pa.array(probe), pa.array(best[probe, place]), pa.array(list(held[probe, place]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["probe", "score", "leaves"])

    share = 1.0
    if chosen and n_vectors:
        nearest = Window.partitionBy("probe").orderBy(F.desc("score"))
        true = distinct.select("vector", "ids").mapInArrow(compare, "probe bigint, score double, leaves array<bigint>")
        true = true.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= neighbours).select("probe", "leaves").collect()
        owners, places = np.array([r["probe"] for r in true], np.int64), np.array([r["leaves"] for r in true], np.int64).reshape(-1, TREES)
        share = needed_share(forest, np.column_stack([probes, np.zeros(len(probes))]), owners, places, recall)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = lengthened(matrix(batch.column(0)))
                for t, tree in enumerate(load()):
                    places = t * leaves + tree.leaf_of(points)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], names=["vector", "ids", "leaf"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = matrix(batch.column(1))
                found = [[t * leaves + leaf for t, leaf in visited_leaves(load(), np.append(p, 0.0), share, enough)] for p in points]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=["query_id", "vector", "leaves"])

    kind = distinct.schema["vector"].dataType.simpleString()
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["leaf", "vector_block", "query_block"]
    indexed = distinct.select("vector", "ids").mapInArrow(index, f"vector {kind}, ids array<bigint>, leaf bigint")
    indexed = indexed.withColumn("vector_block", F.pmod(F.xxhash64("vector"), F.lit(vector_blocks)).cast("int")).withColumn("query_block", spread(query_blocks))
    visits = asked.select("id", "vector").mapInArrow(search, f"query_id bigint, vector {kind}, leaves array<bigint>")
    visits = visits.select("query_id", "vector", F.explode("leaves").alias("leaf"))
    visits = visits.withColumn("query_block", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")).withColumn("vector_block", spread(vector_blocks))

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.float64()), pa.array([], pa.list_(pa.int64()))], names=["query_id", "score", "ids"])
        return rank_block(left, right, neighbours + 1)

    ranked = indexed.groupBy(*key).cogroup(visits.groupBy(*key)).applyInArrow(rank, "query_id bigint, score double, ids array<bigint>")
    each = ranked.select("query_id", "score", F.explode("ids").alias("id")).where("id != query_id")
    best = each.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", place).where(F.col("rank") <= neighbours).select("query_id", "rank", F.col("id").alias(id_column), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), "vec_id", "embedding")
