"""Near-duplicate documents by SimHash, joined through the anchor points of a covering code.

A fingerprint has a bit set where over half of a document's word shingles have
it set in their hash.  Fingerprints that differ in at most ``BITS`` bits link
their documents.

Anchors are the words of a product of three perfect codes over 61 of the 64 bits:
every fingerprint lies within each code's covering radius of exactly one anchor,
its home.  A fingerprint is sent to all anchors within the radius plus the
bits that may differ, so it meets every fingerprint near it at that one's home.
Of two homes only the larger need be visited, as both sides visit.

At an anchor that is home to few, visitors are compared with each of them.  Large
families of near copies crowd into one home; there, comparing all would grow with
the square.  Their members are linked through half-way points instead: two
fingerprints differ in at most two bits exactly if some point is within one bit
of both, and a point has 65 such neighbours at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.textblocks import SPACED_WORDS, WordBlock, run_starts, word_blocks
from tessera.operators.components import connected_components
from tessera.session import shared_checkpoint_dir
from tessera.sources.tables import read_table

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints link at up to this many differing bits.  Half-way points need it to be 2.
BITS = 2
#: Anchors that are home to more fingerprints than this are crowded.
CROWD = 32
SLICE = 1 << 16

#: Generator polynomial, length and covering radius of each code: twice the binary Golay code, then a Hamming code.
CODES = ((0b101011100011, 23, 3), (0b101011100011, 23, 3), (0b10011, 15, 1))


def shingle_hashes(block: WordBlock, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hash of every shingle of a block, repeats included, some at a time."""
    inside = SPACED_WORDS[block.data]
    # words and the one byte after each, which becomes the space between them
    text = np.where(inside, block.data, 0x20)[inside | np.append(False, inside[:-1])].tobytes()
    ends = np.cumsum(block.ends - block.starts + 1) - 1
    starts = ends - (block.ends - block.starts)
    bounds = block.first_words
    whole = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < words))
    n = max(len(starts) - words + 1, 0)
    first = np.flatnonzero(block.rows[:n] == block.rows[words - 1 :]) if n else np.empty(0, np.int64)
    first, last = np.append(first, bounds[whole]), np.append(first + words, bounds[whole + 1]) - 1
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    for k in range(0, len(first), SLICE):
        a, b = first[k : k + SLICE], last[k : k + SLICE]
        hashes = (xxh64_intdigest(text[i:j], SEED) for i, j in zip(starts[a].tolist(), ends[b].tolist()))
        yield block.rows[a], np.fromiter(hashes, np.uint64, len(a))


def block_fingerprints(block: WordBlock, words: int) -> np.ndarray:
    """The fingerprint of each row of a block; 0 for rows without words."""
    ones = np.zeros((block.n_rows, 64), np.int64)
    total = np.zeros(block.n_rows, np.int64)
    for rows, hashes in shingle_hashes(block, words):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        starts = run_starts(rows)
        ones[rows[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        total[rows[starts]] += np.diff(np.append(starts, len(rows)))
    return np.packbits(2 * ones > total[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(rows: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``id, fingerprint`` of ``id, text`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1), lower=True) if batch.num_rows else ():
                found = pa.array(block_fingerprints(block, words).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.n_rows), found], names=["id", "fingerprint"])

    return rows.mapInArrow(run, "id long, fingerprint long")


def remainders(values: np.ndarray, generator: int, length: int) -> np.ndarray:
    """Remainder of each value, as a binary polynomial, by the generator: 0 for words of its code."""
    degree = generator.bit_length() - 1
    for bit in range(length - 1, degree - 1, -1):
        values = values ^ (values >> bit & 1) * (generator << (bit - degree))
    return values


def code_steps(generator: int, length: int, radius: int, extra: int) -> list[np.ndarray]:
    """How to get from a value to the code words near it, by the value's remainder.

    Entry ``e`` holds for each remainder the bit patterns that lead to code words
    at distance ``radius + e`` (for 0: up to ``radius``), filled up with -1.
    """
    found = []
    for e in range(extra + 1):
        weights = range(radius + 1) if e == 0 else [radius + e]
        patterns = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(length), w)], np.int64)
        owner = remainders(patterns, generator, length)
        order = np.argsort(owner, kind="stable")
        patterns, owner = patterns[order], owner[order]
        count = np.bincount(owner, minlength=1 << (generator.bit_length() - 1))
        table = np.full((len(count), count.max()), -1, np.int64)
        table[owner, np.arange(len(owner)) - (np.cumsum(count) - count)[owner]] = patterns
        found.append(table)
    return found


def anchors_near(values: np.ndarray, extra: int) -> tuple[np.ndarray, np.ndarray]:
    """``place, anchor``: for each fingerprint the anchors within the covering radius plus ``extra`` bits."""
    reached = {0: (np.arange(len(values)), np.zeros(len(values), np.int64))}
    shift = 0
    for generator, length, radius in CODES:
        part = (values >> np.uint64(shift)).astype(np.int64) & ((1 << length) - 1)
        owner = remainders(part, generator, length)
        grown: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for e, table in enumerate(code_steps(generator, length, radius, extra)):
            for spent, (place, anchor) in reached.items():
                if spent + e <= extra:
                    steps = table[owner[place]]
                    row, column = np.nonzero(steps >= 0)
                    word = part[place[row]] ^ steps[row, column]
                    grown.setdefault(spent + e, []).append((place[row], anchor[row] | word << shift))
        reached = {spent: tuple(map(np.concatenate, zip(*found))) for spent, found in grown.items()}
        shift += length
    return tuple(map(np.concatenate, zip(*reached.values())))


def visits(prints: DataFrame, extra: int) -> DataFrame:
    """``fingerprint, anchor`` for the anchors that each fingerprint goes to, none smaller than its home."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for k in range(0, len(values), 4096):
                part = values[k : k + 4096]
                home = anchors_near(part, 0)[1]
                place, anchor = anchors_near(part, extra)
                kept = anchor >= home[place]
                yield pa.RecordBatch.from_arrays([pa.array(part[place[kept]].view(np.int64)), pa.array(anchor[kept])], names=["fingerprint", "anchor"])

    return prints.select("fingerprint").mapInArrow(run, "fingerprint long, anchor long")


def fingerprint_links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links (``a, b``) that join up all of the distinct ``prints`` that differ in at most two bits.

    Fingerprints at crowded anchors are linked through one neighbour of each
    half-way point, so not every pair of them has a link of its own.
    """
    homes = visits(prints, 0).checkpoint()
    sizes = homes.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_homes"))
    met = visits(prints, BITS).join(sizes, "anchor").checkpoint()
    at_home = homes.select("anchor", F.col("fingerprint").alias("other"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))).between(1, BITS)
    compared = met.where(F.col("n_homes") <= crowd).join(at_home, "anchor").where(near).select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))

    crowded = met.where(F.col("n_homes") > crowd).select("fingerprint").distinct()
    flips = F.array(*[F.lit(np.uint64(1 << k).astype(np.int64).item()) for k in range(64)], F.lit(0))
    points = crowded.select("fingerprint", F.explode(flips).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
    around = points.groupBy("point").agg(F.collect_list("fingerprint").alias("held")).where(F.size("held") > 1)
    half_way = around.select(F.array_min("held").alias("a"), F.explode("held").alias("b")).where("a != b")
    return compared.unionByName(half_way).distinct()


def similar_fingerprints(documents: DataFrame, id_column: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_column, fingerprint, component_id`` for every document.

    The fingerprint is made from all runs of ``words`` words, repeats included;
    words are runs of anything but ASCII white space, without regard to ASCII
    case.  A text of fewer words is one shingle.  ``component_id`` is the
    smallest id that links lead to.

    Null and empty texts have the fingerprint 0, which links like any other.
    Rows that repeat an id are documents of their own with a common id.  Rows
    without an id belong to the group of their fingerprint, whose
    ``component_id`` is null if nobody in it has an id.  An empty table gives
    no rows; other columns are ignored.  A task holds a few megabytes of texts at a
    time, or the longest one.
    """
    shared_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    prints = fingerprints(rows, words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(distinct).checkpoint())
    joined = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    named = joined.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of each document, as hexadecimal digits, and its group of near-duplicates."""
    found = similar_fingerprints(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
