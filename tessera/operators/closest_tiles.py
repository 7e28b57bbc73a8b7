"""The most similar tile of a large collection for each tile of a small set.

Candidates share the bucket of a band; among them the one whose features differ in the
fewest places wins.  Full buckets hold a large part of the collection, so nothing is
joined or shuffled: blocks of the small set, bounded in size, go to the tasks that
read the collection, and each task sends back one row for each tile of the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import lsh

#: Tiles that are sent to the tasks at a time, about 1.3 kB each.
BLOCK_TILES = 4_000


def packed_features(features: np.ndarray) -> np.ndarray:
    """Rows of -1/0/1 as two planes of bits, in 8-byte words: shape (2, rows, words)."""
    bits = np.packbits(np.stack([features > 0, features < 0]), axis=2)
    return np.pad(bits, ((0, 0), (0, 0), (0, -bits.shape[2] % 8))).view(np.uint64)


def places_that_differ(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """In how many features the tile ``one`` (planes, words) differs from each of ``many``."""
    return np.bitwise_count((many[0] ^ one[0]) | (many[1] ^ one[1])).sum(axis=1, dtype=np.int64)


def comparable(tiles: DataFrame) -> DataFrame:
    """``tiles`` (``tile, features, signature`` and more) with the ``keys`` of their bands in place of the signature."""
    return tiles.withColumn("keys", lsh.bucket_keys(F.col("signature"))).drop("signature")


def _held(column: pa.Array, dtype: type) -> np.ndarray:
    """A list column without nulls, all lists of one length, as a matrix."""
    return np.asarray(column.flatten(), dtype).reshape(len(column), -1)


def closest_of_block(block: list, collection: DataFrame) -> DataFrame:
    """``k, n_candidates, n_diff, match`` for the ``k``-th row of ``block`` (``keys, features``), if it has candidates."""
    keys = np.array([row["keys"] for row in block], np.int16)
    planes = packed_features(np.array([row["features"] for row in block], np.int8))
    shared = collection.sparkSession.sparkContext.broadcast((keys, planes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, planes = shared.value
        counts, fewest = np.zeros(len(keys), np.int64), np.full(len(keys), np.iinfo(np.int32).max, np.int64)
        names = [None] * len(keys)
        for batch in batches:
            if batch.num_rows:
                held = packed_features(_held(batch.column(2), np.int8))
                for i, (name, own) in enumerate(zip(batch.column(0).to_pylist(), _held(batch.column(1), np.int16))):
                    near = np.flatnonzero((keys == own).any(axis=1))
                    counts[near] += 1
                    n_diff = places_that_differ(held[:, i], planes[:, near])
                    for k, n in zip(near[n_diff <= fewest[near]].tolist(), n_diff[n_diff <= fewest[near]].tolist()):
                        if n < fewest[k] or name < names[k]:
                            fewest[k], names[k] = n, name
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(met), pa.array(counts[met]), pa.array(fewest[met].astype(np.int32)), pa.array([names[k] for k in met], pa.string())],
            names=["k", "n_candidates", "n_diff", "match"],
        )

    found = collection.select("tile", "keys", "features").mapInArrow(run, "k long, n_candidates long, n_diff int, match string")
    best = F.min(F.struct("n_diff", "match")).alias("best")
    return found.groupBy("k").agg(F.sum("n_candidates").alias("n_candidates"), best).select("k", "n_candidates", "best.*")


def closest_tiles(tiles: DataFrame, collection: DataFrame, block_tiles: int = BLOCK_TILES) -> Iterator[DataFrame]:
    """``archive_id, tile_no, tile, n_candidates, match, n_diff`` for the rows of ``tiles``, a block at a time.

    Both tables are :func:`comparable` ones, stored by the caller.  Ties go to the
    smallest name; a tile without candidates has a count of 0 and nulls.
    """
    spark = tiles.sparkSession
    arriving = tiles.select("archive_id", "tile_no", "tile", "keys", "features").toLocalIterator()
    while block := list(islice(arriving, block_tiles)):
        named = spark.createDataFrame([(k, *row[:3]) for k, row in enumerate(block)], "k long, archive_id long, tile_no int, tile string")
        found = named.join(closest_of_block(block, collection), "k", "left")
        yield found.select("archive_id", "tile_no", "tile", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"), "match", "n_diff")
