"""Substring deduplication by looking up every word window in everything that came before.

A window of ``window`` words is copied if a document with a smaller id holds it,
and every word that a copied window covers is a duplicate.  Neighbouring windows
may come from different documents, so a duplicate span is a passage without new
windows, not one copy from one place.  Every window is looked up by itself, which
a greedy parse would not do: that needs the whole reference in one index.

The reference is indexed block by block.  Each task turns its block of documents
into the hashes of all its word windows and keeps, for each, the smallest
document: later documents of the block are settled on the spot, so a passage
that half the corpus repeats leaves a task once.  The hashes are dealt out by
value; each index shard tells which blocks hold a window that an earlier one
has too.  What returns to a document are its own copied windows, packed with those of
other documents that are on their way to the same task, and its spans are read off
them in one pass.  A shard is sorted into slices and worked off slice by slice, so a task's
memory doesn't follow the size of its shard.

Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.textblocks import MULTIPLIER, WordBlock, lists, mix, run_starts, same_first, slices_for, to_batch, with_columns, word_blocks
from tessera.sources.tables import read_table

WINDOW = 13

#: Windows of some documents on their way to one slice: of an index shard, or of the texts.
ENTRIES = T.StructType(
    [
        T.StructField("slice", T.IntegerType()),
        T.StructField("settled", T.BooleanType()),
        T.StructField("ids", T.BinaryType()),  # int64 each
        T.StructField("counts", T.BinaryType()),  # int32 each, windows of each document
        T.StructField("hashes", T.BinaryType()),  # uint64 each
    ]
)
TYPES = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])

FOUND = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("spans", T.ArrayType(SPAN)),
        T.StructField("kept_text", T.StringType()),
    ]
)


def packed(part: np.ndarray, owner: np.ndarray, hashes: np.ndarray, settled: bool) -> Iterator[tuple[int, bool, bytes, bytes, bytes]]:
    """Rows of :data:`ENTRIES`: for each part the windows of its documents, document by document."""
    order = np.lexsort((owner, part))
    part, owner, hashes = part[order], owner[order], hashes[order]
    runs = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1]))[: len(part)])
    ends = np.append(runs, len(part))
    counts = np.diff(ends).astype(np.int32)
    cuts = np.append(run_starts(part[runs]), len(runs))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield int(part[runs[a]]), settled, owner[runs[a:b]].tobytes(), counts[a:b].tobytes(), hashes[ends[a] : ends[b]].tobytes()


def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every window in rows of :data:`ENTRIES`."""
    ids, counts, hashes = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("ids", np.int64), ("counts", np.int32), ("hashes", np.uint64)))
    return np.repeat(ids, counts), hashes


def slice_of(ids: np.ndarray, n_slices: int) -> np.ndarray:
    """The slice of the texts that holds each document."""
    return (mix(ids.view(np.uint64) * np.uint64(MULTIPLIER)) >> np.uint64(33)).astype(np.int64) % n_slices


def block_entries(block: WordBlock, ids: np.ndarray, window: int, n_slices: int) -> Iterator[tuple[int, bool, bytes, bytes, bytes]]:
    """The windows of one block: those settled here, on their way back, and the first of each for the index."""
    first, hashes = block.windows(window)
    if not len(first):
        return
    owner = ids[block.rows[first]]
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    starts = run_starts(hashes)
    least = np.minimum.reduceat(owner, starts)
    later = owner > np.repeat(least, np.diff(np.append(starts, len(hashes))))
    values = hashes[starts]
    yield from packed(((values >> np.uint64(32)) * np.uint64(n_slices) >> np.uint64(32)).astype(np.int64), least, values, False)
    yield from packed(slice_of(owner[later], n_slices), owner[later], hashes[later], True)


def window_entries(documents: DataFrame, window: int, n_slices: int) -> DataFrame:
    """The windows of ``id, text`` rows, combined block by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in word_blocks(batch.column(1)):
                rows = list(block_entries(block, ids[block.first_row : block.first_row + block.n_rows], window, n_slices))
                yield to_batch(rows, ENTRIES.names, TYPES)

    return documents.mapInArrow(run, ENTRIES)


def copied_windows(entries: DataFrame, n_slices: int) -> DataFrame:
    """Windows that a document with a smaller id has too, on their way to the documents; ``entries`` are sorted by slice.

    Those settled before only pass through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in same_first(batches):
            settled = table.column("settled")
            yield from table.filter(settled).to_batches()
            owner, values = unpacked(table.filter(pc.invert(settled)))
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            starts = run_starts(values)
            least = np.minimum.reduceat(owner, starts) if len(starts) else owner
            later = owner > np.repeat(least, np.diff(np.append(starts, len(values))))
            yield to_batch(list(packed(slice_of(owner[later], n_slices), owner[later], values[later], True)), ENTRIES.names, TYPES)

    return entries.mapInArrow(run, ENTRIES)


def factor_block(block: WordBlock, ids: np.ndarray, copied: np.ndarray, window: int) -> np.ndarray:
    """Marks the words inside a factor, given the :func:`marked` windows that are copied."""
    first, hashes = block.windows(window)
    steps = np.zeros(len(block.starts) + 1, np.int32)
    if len(copied) and len(first):
        found = first[np.isin(marked(ids[block.rows[first]], hashes), copied)]
        steps[found] += 1
        steps[found + window] -= 1  # no two windows start at one word
    return np.cumsum(steps[:-1]) > 0


def marked(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that stand for a window in one document, as a copied window counts only for its own."""
    return mix(hashes ^ mix(ids.view(np.uint64) + np.uint64(MULTIPLIER)))


def kept_text(block: WordBlock, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one space."""
    sizes = np.where(kept, block.ends - block.starts + 1, 0)
    edges = np.zeros(len(block.data) + 1, np.int8)
    edges[block.starts[kept]] = 1
    edges[block.ends[kept] + 1] -= 1
    data = block.data.copy()
    data[block.ends] = 0x20
    data = data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    lengths = np.diff(np.append(0, np.cumsum(sizes))[block.first_words])
    ends = np.cumsum(lengths)
    text = data.tobytes()
    return pa.array([text[e - n : max(e - n, e - 1)].decode() for n, e in zip(lengths, ends)], pa.string())


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row for each document with the passages that an earlier document holds taken out.

    Returns ``id_column, n_words, n_removed, spans, kept_text``: ``spans`` are
    the duplicate factors as word places (end exclusive), ``kept_text`` the
    words outside them joined by one space.  Words are runs of anything but
    ASCII white space.  Passages are judged on the input, so a passage that
    three documents share stays in the first alone.

    A null or empty text has no words.  Rows without an id come after all
    others: nothing is taken from them.  Rows that repeat an id are no
    reference to each other; each loses what smaller ids hold.
    """
    spark = documents.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    n_slices = shards * slices_for(rows, "text", shards)
    entries = window_entries(rows.where("id is not null"), window, n_slices)

    def dealt(df: DataFrame, *order: str) -> DataFrame:
        return df.repartitionById(shards, F.col("slice") % shards).sortWithinPartitions("slice", *order)

    copied = copied_windows(dealt(entries), n_slices)

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        # rows without an id have no copied windows and may go anywhere
        ids = batch.column(0)
        spread = pc.if_else(ids.is_null(), pc.binary_length(batch.column(1)).cast(pa.int64()), ids).fill_null(0)
        return [pa.array(slice_of(spread.to_numpy(), n_slices).astype(np.int32))]

    texts = with_columns(rows, [T.StructField("slice", T.IntegerType())], place)
    # a slice's copied windows come before its texts
    both = texts.withColumn("is_text", F.lit(True)).unionByName(copied.drop("settled").withColumn("is_text", F.lit(False)), allowMissingColumns=True)

    def factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, known = None, [], np.empty(0, np.uint64)
        for batch in batches:
            keys = 2 * batch.column(0).to_numpy().astype(np.int64) + batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.append(run_starts(keys), len(keys))
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(a, b - a)
                if keys[a] // 2 != current:
                    current, parts, known = keys[a] // 2, [], np.empty(0, np.uint64)
                if not keys[a] % 2:
                    parts.append(marked(*unpacked(pa.Table.from_batches([part]))))
                    continue
                if parts:
                    known, parts = np.concatenate(parts), []
                ids = part.column(2).fill_null(0).to_numpy()
                for block in word_blocks(part.column(3)):
                    yield factored(block, part.column(2).slice(block.first_row, block.n_rows), ids[block.first_row :], known)

    def factored(block: WordBlock, held: pa.Array, ids: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
        inside = factor_block(block, ids, known, window) & held.is_valid().to_numpy(zero_copy_only=False)[block.rows]
        bounds = block.first_words
        removed = np.diff(np.append(0, np.cumsum(inside))[bounds])
        starts = np.flatnonzero(inside & (np.append(True, ~inside[:-1]) | np.isin(np.arange(len(inside)), bounds)))
        ends = np.flatnonzero(inside & (np.append(~inside[1:], True) | np.isin(np.arange(len(inside)) + 1, bounds))) + 1
        base = bounds[block.rows[starts]]
        spans = pa.StructArray.from_arrays([pa.array(starts - base, pa.int32()), pa.array(ends - base, pa.int32())], names=SPAN.names)
        spans = lists(spans, np.diff(np.searchsorted(block.rows[starts], np.arange(block.n_rows + 1))))
        columns = [held, pa.array(np.diff(bounds), pa.int64()), pa.array(removed, pa.int64()), spans, kept_text(block, ~inside)]
        return pa.RecordBatch.from_arrays(columns, names=FOUND.names)

    sorted_rows = dealt(both, "is_text").select("slice", "is_text", "id", "text", "ids", "counts", "hashes")
    return sorted_rows.mapInArrow(factor, FOUND).withColumnRenamed("id", id_column)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier documents, with a digest of the words that stay."""
    found = remove_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
