"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edges that one task joins up; more are dealt to more tasks.
TASK_EDGES = 1_000_000


def joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, root`` of the graph that one task's edges make; a root is the smallest node of its component."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while (above := parent.setdefault(top, top)) != top:
            top = above
        while node != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = np.fromiter(parent, np.int64, len(parent))
    for start in range(0, len(nodes), 100_000):
        part = nodes[start : start + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([root(int(n)) for n in part], pa.int64())], names=["node", "root"])


def connected_components(edges: DataFrame, task_edges: int = TASK_EDGES) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``, 64-bit hashes); nodes that are linked share a root.

    Tasks first join up the edges dealt to them, at most about ``task_edges``
    each.  If that took several tasks, every node then moves to the smallest of
    itself and its neighbours, which merges nodes and shortens the graph, until
    no edge is left.  Ids are hashes, so each round merges a good part of the
    nodes whatever the graph's shape.  Neighbours are never gathered, only their
    smallest is.
    """
    tasks = 1 + edges.count() // task_edges
    local = edges.select("a", "b").repartitionById(tasks, F.pmod(F.xxhash64("a"), F.lit(tasks)).cast("int")).mapInArrow(joined_up, "node long, root long")
    if tasks == 1:
        return local.checkpoint()
    moved = []
    left = local.select(F.col("node").alias("a"), F.col("root").alias("b")).distinct()
    while True:
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")).checkpoint()
        if step.isEmpty():
            break
        moved.append(step)
        first = step.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        second = step.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        left = left.join(first, "a").join(second, "b").where("root_a != root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct().checkpoint()
    found = moved[0]
    for step in moved[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("later"))
        found = found.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return found
