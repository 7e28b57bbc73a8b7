"""Words of whole text columns as NumPy arrays, for the tasks that scan a corpus.

A text column arrives in a task as Arrow batches.  :func:`word_blocks` cuts a
batch into blocks of rows of a few megabytes and finds every word of a block
with a handful of array operations on its UTF-8 bytes: where words start and
end, the row each belongs to, and a 64-bit hash of each.  The word classes used
here are sets of ASCII characters, so they can be told from single bytes.

Memory follows the block size and, beyond it, the longest single document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 4 << 20
HASH_CHUNK = 1 << 19
#: Text behind one slice of an index, about.
SLICE_BYTES = 32 << 20

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

SPACED_WORDS = np.ones(256, bool)
SPACED_WORDS[list(WHITE_SPACE)] = False

#: Letters, digits and everything outside ASCII.
ALNUM_WORDS = np.zeros(256, bool)
ALNUM_WORDS[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
ALNUM_WORDS[128:] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Powers:
    """Powers of the multiplier and of its inverse, modulo 2**64; each process makes its own."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def __reduce__(self):
        return Powers, ()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.full(max(n, HASH_CHUNK + 64), base, np.uint64) for base in (MULTIPLIER, INVERSE))
            for values in (self.up, self.down):
                values[0] = 1
                np.multiply.accumulate(values, out=values)
        return self.up, self.down


POWERS = Powers()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span; spans are in order and may overlap.

    A polynomial hash taken from running sums, so each value is read once
    however many spans cover it.  ``table`` turns the values into 64-bit ones.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + HASH_CHUNK, side="right")))
        part = values[low : ends[j - 1]]
        up, down = POWERS.upto(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part if table is None else table[part]) * up[: len(part)], out=sums[1:])
        first = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[first]) * down[first]
        i = j
    return mix(out)


@dataclass
class WordBlock:
    """Words of rows ``first_row .. first_row + n_rows`` of a batch."""

    first_row: int
    n_rows: int
    data: np.ndarray  # bytes, each row followed by one space
    offsets: np.ndarray  # where each row starts in data; one more at the end
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray  # row of each word, from 0
    hashes: np.ndarray

    @property
    def first_words(self) -> np.ndarray:
        """Index of each row's first word; one more at the end."""
        return np.searchsorted(self.rows, np.arange(self.n_rows + 1))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of each run of ``length`` words inside one row."""
        n = len(self.rows) - length + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        first = np.flatnonzero(self.rows[:n] == self.rows[length - 1 :])
        return first, span_hashes(self.hashes, first, first + length)


def byte_blocks(text: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``first row, bytes, offsets`` of blocks of rows; each row ends in a space, null is empty."""
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    first = 0
    lengths = pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths + 1)
    while first < len(text):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + block_bytes, side="right")))
        part = pc.fill_null(text.slice(first, last - first).cast(pa.large_string()), "")
        joined = pc.binary_join_element_wise(part, *(pa.scalar(x, pa.large_string()) for x in ("", " ")))
        data = np.frombuffer(joined.buffers()[2], np.uint8)
        offsets = np.concatenate(([0], ends[first:last] - done))
        yield first, data[: offsets[-1]], offsets
        first = last


def word_blocks(
    text: pa.Array, word_bytes: np.ndarray = SPACED_WORDS, lower: bool = False, block_bytes: int = BLOCK_BYTES
) -> Iterator[WordBlock]:
    """Every word of a text column, block by block.

    Words are the longest runs of bytes marked in ``word_bytes``; ``lower``
    folds A-Z before they are hashed.
    """
    for first, data, offsets in byte_blocks(text, block_bytes):
        if lower:
            data = LOWER[data]
        edges = np.flatnonzero(np.diff(word_bytes[data], prepend=False))
        starts, ends = edges[0::2], edges[1::2]
        rows = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(np.searchsorted(starts, offsets)))
        yield WordBlock(first, len(offsets) - 1, data, offsets, starts, ends, rows, span_hashes(data, starts, ends, BYTE_VALUES))


def with_columns(df: DataFrame, fields: list[T.StructField], compute: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns that ``compute`` makes from each Arrow batch.

    All other columns pass through; a column of ``df`` that bears the name of a
    new one is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    places = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in new]
    schema = T.StructType(kept + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                arrays = [batch.column(i) for i in places] + compute(batch)
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)


def from_text(compute: Callable[[pa.Array], pa.Array], type: T.DataType) -> Callable[[str], Column]:
    """A function of a text column; only that column goes to Python and only the result comes back."""

    def apply(text: pa.Array) -> pa.Array:
        return compute(text)

    return F.arrow_udf(apply, type)


def shared(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Broadcast ``value``; the function returned gives it in a task.

    Callers pass only values whose size doesn't follow the corpus.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    held: list[Any] = []

    def load() -> Any:
        if not held:
            held.append(cloudpickle.loads(packed.value))
        return held[0]

    return load


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def same_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that share a value of the first column, in batches sorted by it, one value after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(0).to_numpy()
        cuts = np.append(run_starts(values), len(values))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held and held[0].column(0)[0].as_py() != values[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def slices_for(texts: DataFrame, column: str, shards: int) -> int:
    """In how many slices to take each of ``shards`` shards of an index of the texts' words, so that a slice fits a task."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return 1 + size // (shards * SLICE_BYTES)


def to_batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    """An Arrow batch of ``rows``."""
    columns = list(zip(*rows)) or [[] for _ in types]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column holding the next ``counts[i]`` of ``values`` in row i."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), values)
