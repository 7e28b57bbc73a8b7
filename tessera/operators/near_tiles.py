"""Groups of near-duplicate tiles: an exact join on the number of differing features.

Features are cut into ``SEGMENTS`` equal pieces.  Two tiles that differ in at most
``most`` features agree in all pieces but so many, so among the ``most + 1`` rarest
pieces of each, in an order that all tiles share, they have one in common.  Pieces
that many tiles show, such as flat ground, thus bring nobody together unless a
tile has little else.

Tiles with equal features are one class.  Classes that share a piece are first
compared with one of them; linked classes become components, and only members of
different components are then compared with each other.  So a large family of near
copies takes work in proportion to its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.common import stored
from tessera.operators.components import connected_components

MOST_DIFFERENT = 15
SEGMENTS = 64
#: Columns of a class's sketch, 64 bits each.
SKETCH = tuple(f"bits_{k}" for k in range(8))


def outlines(tiles: DataFrame) -> DataFrame:
    """``tile, name, planes``, sketch and ``pieces`` of ``tile, features``.

    ``name`` stands for the features; ``planes`` are two bit maps of where they are 1 and -1.
    A sketch has a bit for each of 512 groups of places, set if an odd number of them is
    not 0; 1 and -1 count for different groups.  A feature that differs changes two bits at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for values in batch.column(1):
                x = values.values.to_numpy(zero_copy_only=False)
                places = np.random.default_rng(3).integers(0, 64 * len(SKETCH), (2, len(x)))
                odd = np.bincount(np.append(places[0][x == 1], places[1][x == -1]), minlength=64 * len(SKETCH)) & 1
                pieces = [hashlib.blake2b(bytes([k]) + part.tobytes(), digest_size=8).digest() for k, part in enumerate(np.array_split(x, SEGMENTS))]
                name = hashlib.blake2b(x.tobytes(), digest_size=8).digest()
                planes = np.concatenate([np.packbits(x == 1), np.packbits(x == -1)]).tobytes()
                rows.append((np.frombuffer(name, np.int64)[0], planes, *np.packbits(odd.astype(bool)).view(np.int64), np.frombuffer(b"".join(pieces), np.int64)))
            types = [pa.int64(), pa.binary(), *[pa.int64()] * len(SKETCH), pa.list_(pa.int64())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["tile", "name", "planes", *SKETCH, "pieces"])

    bits = ", ".join(f"{s} long" for s in SKETCH)
    return tiles.select("tile", "features").mapInArrow(run, f"tile string, name long, planes binary, {bits}, pieces array<long>")


def differences(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """``a, b, n_diff``: in how many places the features of two classes differ."""
    first = classes.select(F.col("name").alias("a"), F.col("planes").alias("first"))
    second = classes.select(F.col("name").alias("b"), F.col("planes").alias("second"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(batch.num_rows, 2, -1) if batch.num_rows else np.empty((0, 2, 1), np.uint8) for c in batch.columns[2:])
            differ = x ^ y
            count = np.bitwise_count(differ[:, 0] | differ[:, 1]).sum(axis=1, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(count)], names=["a", "b", "n_diff"])

    return pairs.join(first, "a").join(second, "b").select("a", "b", "first", "second").mapInArrow(run, "a long, b long, n_diff int")


def near_duplicate_groups(tiles: DataFrame, most: int = MOST_DIFFERENT) -> DataFrame:
    """``tile, keeper, n_tiles, n_diff`` for every tile that has a near-duplicate.

    Two tiles of ``tiles`` (``tile, features``) are near-duplicates if at most ``most``
    features differ; a group holds all tiles that such pairs connect.  ``keeper`` is its
    smallest tile name, ``n_diff`` the number of features in which a tile differs from it.
    """
    held = stored(outlines(tiles))
    once = [F.any_value(c).alias(c) for c in ("planes", *SKETCH, "pieces")]
    classes = stored(held.groupBy("name").agg(F.min("tile").alias("first_tile"), F.count(F.lit(1)).alias("n"), *once))

    pieces = classes.select("name", F.explode("pieces").alias("piece"))
    counts = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n_classes"))
    by_rarity = pieces.join(counts, "piece").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("n_classes", "piece"))).alias("pieces"))
    rarest = by_rarity.select("name", F.inline(F.slice("pieces", 1, most + 1))).where("n_classes > 1")
    met = stored(rarest.join(classes.select("name", *SKETCH), "name"))

    bits = sum((F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in SKETCH), F.lit(0))
    leaders = met.groupBy("piece").agg(*(F.min_by(c, "name").alias(c) for c in SKETCH), F.min("name").alias("name"))
    led = leaders.alias("x").join(met.alias("y"), "piece").where((F.col("x.name") != F.col("y.name")) & (bits <= 2 * most))
    pairs = led.select(F.col("x.name").alias("a"), F.col("y.name").alias("b")).distinct()
    links = stored(differences(pairs, classes).where(F.col("n_diff") <= most).select("a", "b"))
    roots = connected_components(links)

    # those that share a piece and are still apart
    apart = stored(met.join(roots.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name")))
    across = (F.col("x.piece") == F.col("y.piece")) & (F.col("x.root") < F.col("y.root")) & (bits <= 2 * most)
    others = apart.alias("x").join(apart.alias("y"), across).select(F.col("x.name").alias("a"), F.col("y.name").alias("b")).distinct()
    more = stored(differences(others, classes).where(F.col("n_diff") <= most).select("a", "b"))
    if not more.isEmpty():
        roots = connected_components(stored(links.unionByName(more)))

    rooted = classes.join(roots.withColumnRenamed("node", "name"), "name", "left").select("name", "first_tile", "n", F.coalesce("root", "name").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first_tile").alias("keeper"), F.min_by("name", "first_tile").alias("b"), F.sum("n").alias("n_tiles")).where("n_tiles > 1")
    placed = stored(rooted.join(groups, "root").select(F.col("name").alias("a"), "b", "keeper", "n_tiles"))
    measured = differences(placed.select("a", "b"), classes).select(F.col("a").alias("name"), "n_diff")
    found = placed.withColumnRenamed("a", "name").join(measured, "name")
    return held.select("tile", "name").join(found, "name").select("tile", "keeper", "n_tiles", "n_diff")
