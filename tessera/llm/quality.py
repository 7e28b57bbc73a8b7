"""Quality of documents by a factorisation machine.

Features are hashed words and, as classes, statistics of a text's structure and
size: shares of capitals, digits, punctuation and white space, word length,
repeated words, word pairs and lines, and counts of words, lines and bytes.
Beside a weight, each feature has a short vector; the product of two features'
vectors weighs their presence together.  The sum over all pairs takes time
linear in the number of features: half of (square of the sum - sum of the
squares), for each component of the vectors.

The model is fitted on the driver from a bounded sample of labelled documents,
then every document is scored where it is read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.sparse import SAMPLE_ROWS, SparseRows, adam, collect_features, counted, labelled_sample, sigmoid, sum_rows
from tessera.llm.textblocks import WHITE_SPACE, WordBlock, from_text, shared, span_hashes, word_blocks
from tessera.sources.tables import read_table

WORD_BITS = 15
N_WORDS = 1 << WORD_BITS
CLASSES = 16
N_STATISTICS = 13
N_FEATURES = N_WORDS + CLASSES * N_STATISTICS
FACTORS = 6
STEPS = 40
THRESHOLD = 0.3
BLOCK_BYTES = 1 << 20

#: Kind of each byte: 0 other, 1 capital, 2 digit, 3 punctuation, 4 white space, 5 outside ASCII.
KINDS = np.zeros(256, np.uint8)
KINDS[33:127] = 3
KINDS[48:58] = 2
KINDS[65:91] = 1
KINDS[97:123] = 0
KINDS[list(WHITE_SPACE)] = 4
KINDS[128:] = 5


@dataclass
class FactorisationMachine:
    bias: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Score of each row before the logistic function, in time linear in its features."""
        table = np.concatenate([self.weights[:, None], self.vectors], 1)
        sums = rows.times(table)
        squares = rows.times((self.vectors**2).sum(1, keepdims=True), power=2)[:, 0]
        return self.bias[0] + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares)


def distinct_share(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """Share of distinct values among each row's hashes; 1 for rows without any."""
    keys = np.sort(rows.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
    owner = (keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]] >> np.uint64(40)).astype(np.int64)
    total = np.bincount(rows, minlength=n_rows)
    return np.where(total, np.bincount(owner, minlength=n_rows) / np.maximum(total, 1), 1.0)


def structure(block: WordBlock) -> np.ndarray:
    """Statistics of each row, each as a number from 0 to 1."""
    n = block.n_rows
    size = np.maximum(np.diff(block.offsets) - 1, 1)
    kinds = KINDS[block.data]
    shares = [np.add.reduceat(kinds == k, block.offsets[:-1], dtype=np.int64) / size for k in (1, 2, 3, 4, 5)]
    words = np.diff(block.first_words)
    lengths = sum_rows(block.ends - block.starts, block.first_words) / np.maximum(words, 1)
    pairs, pair_hashes = block.windows(2)
    # a row's last line ends with the space that ends the row
    ends = np.union1d(np.flatnonzero(block.data == 10), block.offsets[1:] - 1)
    starts = np.append(0, ends[:-1] + 1)
    line_rows = np.searchsorted(block.offsets, starts, side="right") - 1
    lines = np.bincount(line_rows, minlength=n)
    log = lambda x: np.log2(1 + x) / 20
    return np.stack(
        [np.sqrt(np.minimum(s, 1)) for s in shares]
        + [
            np.minimum(lengths / 24, 1),
            distinct_share(block.rows, block.hashes, n),
            distinct_share(block.rows[pairs], pair_hashes, n),
            distinct_share(line_rows, span_hashes(block.data.astype(np.uint64) + np.uint64(1), starts, ends), n),
            log(words),
            log(size),
            log(lines),
            np.minimum(lines / np.maximum(words, 1), 1),
        ],
        1,
    )


def quality_features(text: pa.Array) -> Iterator[SparseRows]:
    """Features of each text, block by block: hashed words, then one class of each statistic."""
    for block in word_blocks(text, lower=True, block_bytes=BLOCK_BYTES):
        bounds, words, counts = counted(block.rows, (block.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), block.n_rows, N_WORDS)
        norms = np.sqrt(np.maximum(sum_rows(counts**2, bounds), 1))
        counts /= np.repeat(norms, np.diff(bounds))
        classes = np.minimum(structure(block) * CLASSES, CLASSES - 1).astype(np.int64)
        classes += N_WORDS + CLASSES * np.arange(N_STATISTICS)
        at = np.repeat(bounds[1:], N_STATISTICS)
        values = np.insert(counts, at, np.float32(N_STATISTICS**-0.5))
        yield SparseRows(bounds + N_STATISTICS * np.arange(block.n_rows + 1), np.insert(words, at, classes.ravel()), values)


def fit_machine(rows: SparseRows, labels: np.ndarray, factors: int = FACTORS, steps: int = STEPS, penalty: float = 1e-5) -> FactorisationMachine:
    """Fit labels 0 and 1 by logistic loss; without both labels the machine scores by their share."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    vectors = np.random.default_rng(7).normal(0, 0.05, (N_FEATURES, factors)).astype(np.float32)
    machine = FactorisationMachine(np.array([np.log(share / (1 - share))], np.float32), np.zeros(N_FEATURES, np.float32), vectors)
    if len(np.unique(labels)) < 2:
        vectors[:] = 0
        return machine
    columns = rows.transposed(N_FEATURES)

    def gradients() -> list[np.ndarray]:
        sums = rows.times(machine.vectors)
        error = ((sigmoid(machine.margins(rows)) - labels) / len(labels)).astype(np.float32)[:, None]
        found = columns.times(np.concatenate([error, error * sums], 1))
        squares = columns.times(error, power=2)
        return [error.sum(0), found[:, 0] + penalty * machine.weights, found[:, 1:] - machine.vectors * squares + penalty * machine.vectors]

    adam([machine.bias, machine.weights, machine.vectors], gradients, steps, 0.05)
    return machine


def train_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` of the labelled documents (``doc_id``, ``quality`` 0 or 1)."""
    rows, known = collect_features(labelled_sample(documents, labels, "doc_id", "quality", sample_rows), quality_features)
    return fit_machine(rows, (known == "1").astype(np.float32))


def quality_score(spark: SparkSession, machine: FactorisationMachine) -> Callable[[str], Column]:
    """The score of a text column; see :func:`score_quality`."""
    load = shared(spark, machine)

    def compute(text: pa.Array) -> pa.Array:
        margins = [load().margins(rows) for rows in quality_features(text)]
        return pa.array(sigmoid(np.concatenate([np.empty(0), *margins]).astype(np.float64)))

    return from_text(compute, T.DoubleType())


def score_quality(documents: DataFrame, machine: FactorisationMachine, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, from 0 to 1: how likely each whole text is a good one.

    A null text is scored as an empty one, a very long one as a whole; repeated
    rows score alike.  A column named ``score`` is replaced.
    """
    return documents.withColumn("score", quality_score(documents.sparkSession, machine)(text))


def keep_good(documents: DataFrame, machine: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose ``text`` scores at least ``threshold``, with their own columns, whatever their names.

    Repeated rows stay or go together; an empty table stays empty.
    """
    return documents.where(quality_score(documents.sparkSession, machine)("text") >= threshold)


def held_out(key: str, folds: int, fold: int):
    """Whether a row belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out fifth."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    machine = train_quality(documents, read_table(spark, folder, "labels").where(~held_out("doc_id", 5, 0)))
    return score_quality(documents, machine).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
