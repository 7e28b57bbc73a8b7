"""Ranked search for the words of many items in one scan of the texts, without an index of the documents.

The distinct terms of all items become one Aho-Corasick automaton whose keys
have a space on either side.  Texts are folded so that everything between terms
is a space; the automaton then reports each whole term once, however terms adjoin.
Its matches, counted by document, are the term frequencies, and each term leads
to the items that hold it.

The texts are scanned twice.  The first scan counts documents, terms and the
documents that hold each term of the items.  The second knows every weight, scores
documents where they are read, and keeps the best of each item, so that only a few
rows of each task are ever moved.

Items are taken in blocks, so the automaton, the counts and the scores that a task
holds are bounded however many items there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.textblocks import ALNUM_WORDS, LOWER, byte_blocks, run_starts, shared
from tessera.session import shared_checkpoint_dir
from tessera.sources.tables import read_table

TOP = 10
#: A block of items ends when its terms, counted for each item, exceed this.
BLOCK_TERMS = 1_000_000
#: Scores that a task holds at once.
CELLS = 1 << 20

#: Upper-case letters folded, everything outside terms a space.
FOLDED = np.where(ALNUM_WORDS, LOWER, 0x20).astype(np.uint8)


@dataclass
class ItemBlock:
    """Some items with their distinct terms; ``items[bounds[t]:bounds[t + 1]]`` hold term ``t``."""

    ids: list
    terms: list[bytes]
    items: np.ndarray
    bounds: np.ndarray

    def automaton(self) -> Automaton:
        """Finds the terms, each between two spaces, in text whose bytes are read as characters."""
        found = Automaton()
        for place, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", place)
        if self.terms:
            found.make_automaton()
        return found


def item_blocks(rows: Iterable[tuple], block_terms: int = BLOCK_TERMS) -> Iterator[ItemBlock]:
    """Blocks of ``id, text`` rows."""

    def block() -> ItemBlock:
        names = {term: k for k, term in enumerate(sorted(set().union(*held)))}
        pairs = np.array([(names[term], k) for k, terms in enumerate(held) for term in terms], np.int64).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        return ItemBlock(ids, list(names), pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(names) + 1)))

    ids, held, size = [], [], 0
    for item, text in rows:
        terms = set((text or "").encode().translate(FOLDED.tobytes()).split())
        if ids and size + len(terms) > block_terms:
            yield block()
            ids, held, size = [], [], 0
        ids.append(item)
        held.append(terms)
        size += len(terms) + 1
    if ids:
        yield block()


def term_counts(texts: pa.Array, automaton: Automaton, n_terms: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``first row, terms of each row, row, term, tf`` of each block of texts; entries are in order of row."""
    for first, data, offsets in byte_blocks(texts):
        data = FOLDED[data]
        starts = np.flatnonzero((data != 0x20) & (np.append(0x20, data[:-1]) == 0x20))
        lengths = np.diff(np.searchsorted(starts, offsets))
        matches = automaton.iter(" " + data.tobytes().decode("latin-1")) if n_terms else ()
        ends, terms = np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        rows = np.searchsorted(offsets, ends - 1, side="right") - 1
        entries, tf = np.unique(rows * max(n_terms, 1) + terms, return_counts=True)
        yield first, lengths, *np.divmod(entries, max(n_terms, 1)), tf


def corpus_counts(texts: DataFrame, block: ItemBlock) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and how many documents hold each term of the block."""
    n = len(block.terms)
    load = shared(texts.sparkSession, block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n + 2, np.int64)
        automaton = load().automaton()
        for batch in batches:
            for _, lengths, _, terms, _ in term_counts(batch.column(0), automaton, n) if batch.num_rows else ():
                counts[:n] += np.bincount(terms, minlength=n)
                counts[n:] += (lengths > 0).sum(), lengths.sum()
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["place", "n"])

    total = np.zeros(n + 2, np.int64)
    for place, count in texts.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        total[place] = count
    return int(total[n]), int(total[n + 1]), total[:n]


class BestScores:
    """The highest scores of each item so far; equal scores go to the smaller document."""

    def __init__(self, n_items: int, top: int) -> None:
        self.top = top
        self.least = np.ones(n_items, np.int64)
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in ``scores``, one row for each of ``docs`` and one column for each item."""
        least = self.least
        if len(docs) > self.top:
            least = np.maximum(least, np.partition(scores, -self.top, axis=0)[-self.top])
        row, item = np.nonzero(scores >= least)
        item, doc, score = np.append(self.item, item), np.append(self.doc, docs[row]), np.append(self.score, scores[row, item])
        order = np.lexsort((doc, -score, item))
        starts = run_starts(item[order])
        rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
        kept = order[rank < self.top]
        self.item, self.doc, self.score = item[kept], doc[kept], score[kept]
        full = order[rank == self.top - 1]
        self.least[item[full]] = score[full]


def best_in_task(documents: DataFrame, block: ItemBlock, n_docs: int, n_terms: int, weights: np.ndarray, top: int) -> DataFrame:
    """``item, doc, score``: the best of each item among the documents of each task."""
    load = shared(documents.sparkSession, (block, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, weights = load()
        automaton = block.automaton()
        held = np.diff(block.bounds)
        best = BestScores(len(block.ids), top)
        step = max(1, CELLS // len(block.ids))
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, lengths, rows, terms, tf in term_counts(batch.column(1), automaton, len(block.terms)) if batch.num_rows else ():
                m = 10 + 90 * lengths * n_docs // max(n_terms, 1)
                gain = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * m[rows]))
                found, row = np.unique(rows, return_inverse=True)
                for low in range(0, len(found), step):
                    scores = np.zeros((min(step, len(found) - low), len(block.ids)), np.int64)
                    a, b = np.searchsorted(row, [low, low + step])
                    ends = np.cumsum(held[terms[a:b]])
                    while a < b:
                        # as many terms at a time as lead to about CELLS scores
                        done = ends[-(b - a) - 1] if b - a < len(ends) else 0
                        c = min(b, a + max(1, int(np.searchsorted(ends[len(ends) - (b - a) :], done + CELLS, side="right"))))
                        n = held[terms[a:c]]
                        place = np.arange(n.sum()) + np.repeat(block.bounds[terms[a:c]] - np.cumsum(n) + n, n)
                        np.add.at(scores.ravel(), np.repeat(row[a:c] - low, n) * len(block.ids) + block.items[place], np.repeat(gain[a:c], n))
                        a = c
                    best.add(ids[first + found[low : low + step]], scores)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (best.item, best.doc, best.score)], names=["item", "doc", "score"])

    return documents.mapInArrow(run, "item long, doc long, score long")


def search(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", item_column: str = "item_id", text: str = "text", top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``item_column, rank, id_column, score``: the ``top`` documents for each item, best first.

    Terms are runs of ASCII letters, digits and anything outside ASCII, without
    regard to ASCII case.  A term counts more the fewer documents hold it, and
    less the more it repeats and the longer the document is.  All arithmetic but
    the logarithm is on integers, so scores are the same however the documents are dealt out.
    Equal scores are ranked by document id.

    Null and empty texts have no terms.  Documents without an id are counted but
    never returned; rows that repeat an id are documents of their own.  Every row
    of ``items`` is an item, also if its id is null or repeats.  Items without a
    match have no rows, nor has an empty table.  Other columns are ignored.
    """
    spark = documents.sparkSession
    shared_checkpoint_dir(spark)
    named = items.select(F.col(item_column).alias("id"), F.col(text).alias("text"))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    schema = f"item long, {item_column} {named.schema['id'].dataType.simpleString()}"
    found = spark.createDataFrame([], f"{schema.split(', ', 1)[1]}, rank int, {id_column} long, score long")
    for block in item_blocks(named.toLocalIterator(), block_terms):
        n_docs, n_terms, held = corpus_counts(rows.select("text"), block)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
        best = best_in_task(rows.where("id is not null"), block, n_docs, n_terms, weights, top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ids = F.broadcast(spark.createDataFrame(list(enumerate(block.ids)), schema))
        found = found.unionByName(ranked.join(ids, "item").select(item_column, "rank", F.col("doc").alias(id_column), "score").checkpoint())
    return found


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents whose words fit each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
