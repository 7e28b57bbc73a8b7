"""Benchmark decontamination: verbatim benchmark passages found through suffix arrays of the training text.

Each block of training documents becomes a suffix array over its words: the
positions at which a benchmark window could start, sorted by the words that
follow.  Every suffix of the benchmark that starts a window is binary-searched
in it.  Suffixes that run into a word foreign to the benchmark before a window
is full can match nothing, so they are left out before sorting, which keeps the
arrays small.  Consecutive hits on the same passage join into the longest
verbatim match.  A document lies whole in one block, so nothing is shuffled.

The benchmark is the query side.  It is read in parts of bounded size, and the
documents pass through one matcher after another, so a benchmark of any size is
searched whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.textblocks import ALNUM_WORDS, from_text, lists, shared, with_columns, word_blocks
from tessera.sources.tables import read_table

WINDOW = 10
PART_BYTES = 32 << 20

MATCH = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_start", T.IntegerType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("length", T.IntegerType()),
    ]
)


@dataclass
class Suffixes:
    """Distinct benchmark windows of one length, as byte strings that sort like their words."""

    length: int
    keys: np.ndarray
    holders: np.ndarray  # items holding each window, one window after another
    holder_places: np.ndarray  # and where, counted over the words of all items
    holder_offsets: np.ndarray
    item_starts: np.ndarray  # first word of each item in that count


@dataclass
class BenchmarkIndex:
    vocabulary: np.ndarray  # sorted word hashes; word ids are places in it, from 1
    item_ids: np.ndarray
    suffixes: list[Suffixes]


def suffix_keys(words: np.ndarray, positions: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` word ids from each position as big-endian byte strings, so that they compare word by word."""
    table = words[positions[:, None] + np.arange(length)].astype(">u4")
    return np.ascontiguousarray(table).view(f"S{4 * length}").ravel()


def benchmark_index(item_ids: list[str | None], texts: list[str | None], window: int = WINDOW) -> BenchmarkIndex:
    """Index benchmark texts; those shorter than a window form one window of their own length."""
    hashes, bounds = [np.empty(0, np.uint64)], [0]
    for block in word_blocks(pa.array(texts, pa.string()), ALNUM_WORDS, lower=True):
        hashes.append(block.hashes)
        bounds.extend(bounds[-1] + block.first_words[1:])
    flat = np.concatenate(hashes)
    vocabulary = np.unique(flat)
    words = (np.searchsorted(vocabulary, flat) + 1).astype(np.uint32)
    sizes = np.diff(bounds)
    found = []
    for length in np.unique(np.minimum(sizes[sizes > 0], window)):
        held = np.flatnonzero(np.minimum(sizes, window) == length)
        counts = sizes[held] - length + 1
        items = np.repeat(held, counts)
        positions = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = suffix_keys(words, np.asarray(bounds)[items] + positions, int(length))
        order = np.argsort(keys, kind="stable")
        distinct, first = np.unique(keys[order], return_index=True)
        starts = np.asarray(bounds)[:-1] + np.arange(len(sizes))  # one apart, so that no match runs into the next item
        found.append(Suffixes(int(length), distinct, items[order], (starts[items] + positions)[order], np.append(first, len(order)), starts))
    return BenchmarkIndex(vocabulary, np.array(item_ids, object), found)


def expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` of each range, one range after another."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def longest_matches(known: Suffixes, places: np.ndarray, window: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The longest matches that cover the windows found at ``places``, in order, each as far as it reaches both ways.

    A window may stand in many items.  Going along the document, those places of the benchmark
    are kept where the text goes on in the same way; when none is left, a match is complete.
    """
    found = []
    new = np.append(True, (np.diff(places) != 1) | (np.diff(rows[places]) != 0))[: len(places)]
    held = [known.holder_places[known.holder_offsets[w] : known.holder_offsets[w + 1]] for w in window]
    at = np.empty(0, np.int64)
    for k in range(len(places) + 1):
        on = np.empty(0, np.int64) if k == len(places) or new[k] else at[np.isin(at + 1, held[k], assume_unique=True)] + 1
        if not len(on):
            if len(at):
                first, last = k - 1, at
                # back to where it starts, which may be inside the match before
                while not new[first] and len(back := last[np.isin(last - 1, held[first - 1], assume_unique=True)] - 1):
                    first, last = first - 1, back
                place = int(last.min())
                item = np.searchsorted(known.item_starts, place, side="right") - 1
                found.append((places[first], item, place - known.item_starts[item], k - first + known.length - 1))
            on = held[k] if k < len(places) else on
        at = on
    return np.array(found, np.int64).reshape(-1, 4)


def match_block(index: BenchmarkIndex, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Search one block of words.

    Returns ``(row, item)`` pairs and the longest matches, in document order,
    as ``(first word, item, item start, length)``.
    """
    pairs, matches = [np.empty((0, 2), np.int64)], [np.empty((0, 4), np.int64)]
    if not len(hashes) or not len(index.vocabulary):
        return pairs[0], matches[0]
    place = np.minimum(np.searchsorted(index.vocabulary, hashes), len(index.vocabulary) - 1)
    words = np.where(index.vocabulary[place] == hashes, place + 1, 0).astype(np.uint32)
    # how far a suffix runs before it leaves the document or the benchmark's words
    stops = np.flatnonzero((words == 0) | np.append(rows[1:] != rows[:-1], True))
    run = np.repeat(stops + (words[stops] != 0), np.diff(stops, prepend=-1)) - np.arange(len(hashes))
    for known in index.suffixes:
        at = np.flatnonzero(run >= known.length)
        keys = suffix_keys(words, at, known.length)
        order = np.argsort(keys, kind="stable")
        suffix_array, keys = at[order], keys[order]
        low = np.searchsorted(keys, known.keys, side="left")
        counts = np.searchsorted(keys, known.keys, side="right") - low
        window = np.repeat(np.arange(len(known.keys)), counts)
        places = suffix_array[expand(low, counts)]
        held = np.unique(np.stack([rows[places], window], 1), axis=0)
        holders = np.diff(known.holder_offsets)[held[:, 1]]
        items = known.holders[expand(known.holder_offsets[held[:, 1]], holders)]
        pairs.append(np.stack([np.repeat(held[:, 0], holders), items], 1))
        order = np.argsort(places, kind="stable")
        matches.append(longest_matches(known, places[order], window[order], rows))
    found = np.concatenate(matches)
    return np.unique(np.concatenate(pairs), axis=0), found[np.argsort(found[:, 0], kind="stable")]


def search_batch(index: BenchmarkIndex, text: pa.Array) -> list[pa.Array]:
    """Word count, items found and longest matches of each text."""
    parts = []
    for block in word_blocks(text, ALNUM_WORDS, lower=True):
        pairs, found = match_block(index, block.hashes, block.rows)
        first, each, rows = block.first_words, np.arange(block.n_rows + 1), block.rows[found[:, 0]]
        columns = [index.item_ids[found[:, 1]], found[:, 2], found[:, 0] - first[rows], found[:, 3]]
        values = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int32(), pa.int32()))]
        parts.append(
            [
                pa.array(np.diff(first), pa.int64()),
                lists(pa.array(index.item_ids[pairs[:, 1]], pa.string()), np.diff(np.searchsorted(pairs[:, 0], each))),
                lists(pa.StructArray.from_arrays(values, names=MATCH.names), np.diff(np.searchsorted(rows, each))),
            ]
        )
    return [pa.concat_arrays(column) for column in zip(*parts)]


def benchmark_parts(benchmark: DataFrame, item_id: str, text: str, part_bytes: int) -> Iterator[BenchmarkIndex]:
    """Indexes of the benchmark's parts, each of about ``part_bytes`` of text."""
    rows = benchmark.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = 1 + total // part_bytes
    for part in range(n_parts):
        held = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part).collect()
        yield benchmark_index([r["item_id"] for r in held], [r["text"] for r in held])


def covered_words(matches: Column) -> Column:
    """Number of words inside any of the matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], (m["start"] + m["length"]).alias("end"))))
    zero = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    return F.aggregate(
        spans,
        zero,
        lambda done, s: F.struct(
            (done["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"]))).alias("total"),
            F.greatest(done["end"], s["end"]).alias("end"),
        ),
        lambda done: done["total"].cast("long"),
    )


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", part_bytes: int = PART_BYTES
) -> DataFrame:
    """``documents`` with the verbatim benchmark passages of each whole text.

    Adds ``n_words``, ``n_hit`` (words inside a passage), ``item_ids`` (distinct
    items found, as strings) and ``matches``: the longest verbatim matches with
    their places, counted in words, in item and document.  A passage is 10
    words, or a whole item that is shorter, compared without regard to ASCII
    case and punctuation.

    A null or empty text has no words and no matches; a null or empty item
    matches nothing; an item without an id marks words but isn't listed.
    Repeated rows are each judged alike.  Columns of ``documents`` that bear the
    new names are replaced.
    """
    found = documents
    names = []
    for part, index in enumerate(benchmark_parts(benchmark, item_id, item_text, part_bytes)):
        load = shared(documents.sparkSession, index)
        names.append((f"_items_{part}", f"_matches_{part}"))
        fields = [
            T.StructField("n_words", T.LongType()),
            T.StructField(names[-1][0], T.ArrayType(T.StringType())),
            T.StructField(names[-1][1], T.ArrayType(MATCH)),
        ]
        column = found.columns.index(text)
        found = with_columns(found, fields, lambda batch, load=load, column=column: search_batch(load(), batch.column(column)))
    matches = F.concat(*(F.col(m) for _, m in names))
    ids = F.filter(F.array_distinct(F.concat(*(F.col(i) for i, _ in names))), lambda i: i.isNotNull())
    return found.withColumns({"n_hit": covered_words(matches), "item_ids": ids, "matches": matches}).drop(*(c for pair in names for c in pair))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents whose ``text`` holds no passage of the benchmark, with their own columns.

    Null and empty texts stay.  Without a benchmark all documents stay.
    """
    for index in benchmark_parts(benchmark, "item_id", "text", PART_BYTES):
        load = shared(documents.sparkSession, index)

        def clean(text: pa.Array, load: Callable[[], BenchmarkIndex] = load) -> pa.Array:
            free = np.ones(len(text), bool)
            for block in word_blocks(text, ALNUM_WORDS, lower=True):
                free[block.first_row + block.rows[match_block(load(), block.hashes, block.rows)[1][:, 0]]] = False
            return pa.array(free)

        documents = documents.where(from_text(clean, T.BooleanType())("text"))
    return documents


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many words and from which items."""
    found = find_benchmark_passages(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
