"""Prefix sums along linked lists that are spread over a cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lists of up to this many elements are ranked by one task.
TASK_ELEMENTS = 100_000


def ranked_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefix sums of a whole list: each element looks twice as far back in every step."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    node = table.column("node").to_numpy()
    order = np.argsort(node)
    before = table.column("before").combine_chunks()
    at = np.searchsorted(node, before.fill_null(0).to_numpy(), sorter=order)
    # the element before the first is one more at the end, with no weight
    back = np.append(np.where(before.is_null().to_numpy(zero_copy_only=False), len(node), np.append(order, 0)[at]), len(node))
    sums = np.zeros((len(node) + 1, table.num_columns - 2), np.int64)
    sums[:-1] = np.stack([table.column(k).to_numpy() for k in range(2, table.num_columns)], axis=1)
    while (back < len(node)).any():
        sums, back = sums + sums[back], back[back]
    for k in range(0, len(node), 10_000):
        columns = [pa.array(node[k : k + 10_000]), *(pa.array(c) for c in sums[k : min(k + 10_000, len(node))].T)]
        yield pa.RecordBatch.from_arrays(columns, names=["node", *table.column_names[2:]])


def prefix_sums(elements: DataFrame, task_elements: int = TASK_ELEMENTS) -> DataFrame:
    """``node`` and, for each weight, its sum over the list from its start to the node.

    ``elements`` has ``node`` (long, unique), ``before`` (the node before it, null
    for the first) and any number of long weights; the caller has it stored.

    While the list is too long for one task, every element tosses a coin, and those
    with heads behind one with tails leave: no two neighbours leave together, so
    each leaves its weight to the next and about a quarter go at a time.  They come
    back in reverse order, each with the sums of the one it stood behind.
    """
    weights = [c for c in elements.columns if c not in ("node", "before")]
    gone = []
    left = elements.select("node", "before", *weights)
    while left.count() > task_elements:

        def heads(name: str) -> Column:
            return F.xxhash64(name, F.lit(len(gone))).bitwiseAND(F.lit(1)) == 1

        leaves = F.col("before").isNotNull() & heads("node") & ~heads("before")
        away = left.where(leaves)
        behind = away.select(F.col("node").alias("before"), F.col("before").alias("further"), *(F.col(w).alias(f"left_{w}") for w in weights))
        added = [(F.col(w) + F.coalesce(f"left_{w}", F.lit(0))).alias(w) for w in weights]
        left = left.where(~leaves).join(behind, "before", "left").select("node", F.coalesce("further", "before").alias("before"), *added).checkpoint()
        gone.append(away)
    schema = ", ".join(f"{c} long" for c in ("node", *weights))
    sums = left.repartition(1).mapInArrow(ranked_in_task, schema).checkpoint()
    for away in reversed(gone):
        reached = sums.select(F.col("node").alias("before"), *(F.col(w).alias(f"sum_{w}") for w in weights))
        back = away.join(reached, "before").select("node", *((F.col(w) + F.col(f"sum_{w}")).alias(w) for w in weights))
        sums = sums.unionByName(back).checkpoint()
    return sums
