"""The prefix tree of conversations: which openings they share and what storing each once would save.

Every distinct sequence of first turns is a node.  The tree is measured along its
Euler tour, which enters and leaves each node once: the arcs are linked into one
list, the list is ranked, and what a subtree holds is the difference between the
sums at the two arcs of its top.  Depth, width and popular openings don't matter
for that: no step gathers the children, members or descendants of a node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.list_ranking import TASK_ELEMENTS, prefix_sums
from tessera.llm.textblocks import run_starts, to_batch
from tessera.session import shared_checkpoint_dir


def prefixes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """``conv, depth, prefix, parent, chars``: every prefix of every conversation, the empty one included.

    A prefix is known by two 64-bit numbers in which its turns, hashed with their
    places, are combined; taking the last turn out again gives its parent.
    """
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = turns.select("*", F.row_number().over(order).alias("depth"))
    hashes = [F.xxhash64(F.lit(salt), "depth", "role", "text") for salt in (1, 2)]
    hashed = placed.select("conv", "depth", F.length("text").cast("long").alias("chars"), *(h.alias(f"h{k}") for k, h in enumerate(hashes)))
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = hashed.select("*", *(F.bit_xor(f"h{k}").over(so_far).alias(f"x{k}") for k in range(2)))
    before = F.struct(*(F.col(f"x{k}").bitwiseXOR(F.col(f"h{k}")).alias(f"x{k}") for k in range(2)))
    found = summed.select("conv", "depth", F.struct("x0", "x1").alias("prefix"), before.alias("parent"), "chars")
    empty = F.struct(F.lit(0).cast("long").alias("x0"), F.lit(0).cast("long").alias("x1"))
    roots = members.select("conv", F.lit(0).alias("depth"), empty.alias("prefix"), F.lit(None).cast("struct<x0:long,x1:long>").alias("parent"), F.lit(0).cast("long").alias("chars"))
    return found.unionByName(roots)


def tour_arcs(nodes: DataFrame, parts: int) -> DataFrame:
    """The Euler tour of ``nodes`` (``node, parent, own_saved``) as a linked list of arcs.

    Arc ``2 * node`` enters a node, ``2 * node + 1`` leaves it.  Siblings are linked in
    ``parts`` parts, then part to part, so that a node with very many children isn't one task's work.
    """
    children = nodes.where("parent is not null").select("node", "parent", F.pmod(F.xxhash64("node"), F.lit(parts)).alias("part"))
    in_part = Window.partitionBy("parent", "part").orderBy("node")
    linked = children.select("*", F.lag("node").over(in_part).alias("sibling"))
    ends = children.groupBy("parent", "part").agg(F.max("node").alias("last"), F.count(F.lit(1)).alias("n")).checkpoint()
    parts_before = ends.select("parent", "part", F.lag("last").over(Window.partitionBy("parent").orderBy("part")).alias("last_before"))
    siblings = linked.join(parts_before, ["parent", "part"]).select("node", F.coalesce("sibling", "last_before").alias("sibling"))
    below = ends.groupBy(F.col("parent").alias("node")).agg(F.max_by("last", "part").alias("last"), F.sum("n").alias("n_children"))
    around = nodes.join(siblings, "node", "left").join(below, "node", "left").select(
        "node", "parent", "sibling", "last", "own_saved", F.coalesce("n_children", F.lit(0)).alias("n_children")
    )
    zero = F.lit(0).cast("long")
    enter = F.struct(
        (2 * F.col("node")).alias("node"),
        F.coalesce(2 * F.col("sibling") + 1, 2 * F.col("parent")).alias("before"),
        F.lit(1).cast("long").alias("place"),
        F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"),
        F.col("own_saved").alias("saved"),
        F.col("n_children").alias("n_children"),
    )
    leave = F.struct(
        (2 * F.col("node") + 1).alias("node"),
        F.coalesce(2 * F.col("last") + 1, 2 * F.col("node")).alias("before"),
        F.lit(1).cast("long").alias("place"),
        zero.alias("leaves"),
        zero.alias("saved"),
        zero.alias("n_children"),
    )
    return around.select(F.inline(F.array(enter, leave)))


def conversation_tree(turns: DataFrame, members: DataFrame | None = None, task_elements: int = TASK_ELEMENTS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix tree, and the node where each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by ``turn``, null first,
    equal ones by role and text.  ``members`` (``conv_id``) names conversations that may have no
    turn; they belong to the root alone.

    Nodes have ``node`` (a number), ``conv_id`` (the smallest conversation that starts this way),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    and ``saved`` (characters of the last turn for each conversation but one, summed over the
    subtree), and ``enter, leave``, places in the Euler tour: a node lies below another if its
    places lie between the other's.  Ends have ``node, conv_id``.

    Null roles and texts are empty ones.  Rows without a ``conv_id`` are left out; other columns
    are ignored.  Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    shared_checkpoint_dir(spark)
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    everyone = said.select("conv")
    if members is not None:
        everyone = everyone.unionByName(members.where("conv_id is not null").select(F.col("conv_id").alias("conv")))
    held = prefixes(said, everyone.distinct()).checkpoint()
    nodes = held.groupBy("prefix").agg(
        F.min("conv").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("above"), F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars")
    )
    nodes = nodes.select("*", F.monotonically_increasing_id().alias("node")).checkpoint()
    above = nodes.select(F.col("prefix").alias("above"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(above, "above", "left").select(
        "node", "prefix", "conv_id", "depth", "parent", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("chars")).alias("own_saved")
    )
    tree = tree.checkpoint()
    arcs = tour_arcs(tree, int(spark.conf.get("spark.sql.shuffle.partitions"))).checkpoint()
    sums = prefix_sums(arcs.drop("n_children"), task_elements)
    span = sums.groupBy(F.shiftright("node", 1).alias("node")).agg(
        *(f(c).alias(f"{name}_{c}") for c in ("place", "leaves", "saved") for name, f in (("first", F.min), ("last", F.max)))
    )
    width = arcs.where("node % 2 = 0").select(F.shiftright("node", 1).alias("node"), "n_children")
    measured = tree.join(span, "node").join(width, "node").select(
        "node",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("last_leaves") - F.col("first_leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("n_leaves"),
        (F.col("last_saved") - F.col("first_saved") + F.col("own_saved")).alias("saved"),
        F.col("first_place").alias("enter"),
        F.col("last_place").alias("leave"),
    )
    last = held.groupBy("conv").agg(F.max_by("prefix", "depth").alias("prefix"))
    return measured, last.join(tree.select("prefix", "node"), "prefix").select("node", F.col("conv").alias("conv_id"))


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of the conversations that end at each node, ascending, joined by commas.

    Rows are sorted on their way and read one batch at a time, so it doesn't matter how many end together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            node, conv = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            starts = run_starts(node)
            done = []
            for a, b in zip(starts, np.append(starts[1:], len(node))):
                text = ",".join(map(str, conv[a:b])).encode()
                if node[a] == current:
                    digest.update(b"," + text)
                else:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = int(node[a]), hashlib.sha256(text)
            yield to_batch(done, ["node", "ends_sha256"], [pa.int64(), pa.string()])
        if digest:
            yield to_batch([(current, digest.hexdigest())], ["node", "ends_sha256"], [pa.int64(), pa.string()])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node long, ends_sha256 string")


def shared_openings(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for each node of the prefix tree of ``turns``, with a digest of the conversations that end there."""
    nodes, ends = conversation_tree(turns, members)
    digests = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    longs = [F.col(c).cast("long").alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves")]
    return nodes.join(end_digests(ends), "node", "left").select(*longs, F.col("saved").alias("saved_tokens"), digests)
