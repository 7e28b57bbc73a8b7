"""Language of documents by error-correcting output codes.

Each language has a codeword, and each bit of the codewords has a binary
classifier over hashed character n-grams.  A text's classifiers give margins;
the language whose codeword they contradict least, by logistic loss weighted
with each bit's reliability, is the prediction.  A runner-up nearly as close
makes the text ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.quality import held_out
from tessera.llm.sparse import SparseRows, adam, collect_features, counted, labelled_sample, sigmoid, sum_rows
from tessera.llm.textblocks import byte_blocks, shared, with_columns
from tessera.sources.tables import read_table

GRAM_BITS = 14
GRAMS = 1 << GRAM_BITS
GRAM_BYTES = 3
STEPS = 60
#: Documents to learn each language from, and all languages together.
LANGUAGE_ROWS = 500
SAMPLE_ROWS = 20_000
BLOCK_BYTES = 1 << 20
#: N-grams whose weights are looked up at once.
SLICE = 1 << 17
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.6

#: Letters in lower case and bytes outside ASCII as they are; anything else is a space.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageCode:
    languages: np.ndarray
    codewords: np.ndarray  # languages x bits, 1 or -1
    reliability: np.ndarray  # of each bit
    weights: np.ndarray  # n-grams x bits
    bias: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the nearest codeword and its share of the likelihood."""
        losses = np.logaddexp(0, -margins[:, None, :] * self.codewords) @ self.reliability
        likely = np.exp(losses.min(1, keepdims=True) - losses)
        return losses.argmin(1), likely.max(1) / likely.sum(1)


def gram_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-gram from each byte on, and where each row's n-grams start; those of white space are 0."""
    letters = LETTERS[data]
    padded = np.append(letters, np.full(GRAM_BYTES - 1, 32, np.uint8)).astype(np.uint32)
    joined = padded[: len(letters)]
    for k in range(1, GRAM_BYTES):
        joined = joined << np.uint32(8) | padded[k : len(letters) + k]
    grams = (joined * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
    return grams.astype(np.int64), offsets


def gram_features(text: pa.Array) -> Iterator[SparseRows]:
    """Share of each n-gram in each text."""
    for _, data, offsets in byte_blocks(text, BLOCK_BYTES):
        grams, bounds = gram_rows(data, offsets)
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        bounds, features, counts = counted(rows, grams, len(offsets) - 1, GRAMS)
        yield SparseRows(bounds, features, counts / np.repeat(np.diff(offsets), np.diff(bounds)).astype(np.float32))


def summed_weights(weights: np.ndarray, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the weights of each row's n-grams, a slice of them at a time."""
    sums = np.zeros((len(bounds) - 1, weights.shape[1]))
    for k in range(0, len(grams), SLICE):
        a, b = np.searchsorted(bounds, k, side="right") - 1, np.searchsorted(bounds, k + SLICE)
        sums[a:b] += sum_rows(weights[grams[k : k + SLICE]], np.clip(bounds[a : b + 1] - k, 0, min(SLICE, len(grams) - k)))
    return sums


def codebook(n: int) -> np.ndarray:
    """Codewords of ``n`` languages: every way to part them in two, or for many languages well-spread random ones."""
    if n <= 5:
        parts = np.arange(1, 1 << max(n - 1, 0))
        return np.where(parts[None, :] >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    bits = 4 * int(np.ceil(np.log2(n))) + 3
    draw = np.random.default_rng(11)
    books = [np.where(draw.permuted(np.tile(np.arange(n) % 2, (bits, 1)), axis=1).T, 1.0, -1.0) for _ in range(200)]
    return max(books, key=lambda book: -(book @ book.T - 2 * bits * np.eye(n)).max())


def fit_code(rows: SparseRows, labels: np.ndarray, steps: int = STEPS) -> LanguageCode:
    """Train one logistic classifier for each bit; every language weighs alike."""
    languages, label = np.unique(labels.astype(str), return_inverse=True)
    codewords = codebook(len(languages))
    bits = codewords.shape[1]
    weights, bias = np.zeros((GRAMS, bits), np.float32), np.zeros(bits, np.float32)
    reliability = np.ones(bits)
    if bits:
        columns, targets = rows.transposed(GRAMS), codewords[label]
        balance = (1 / np.bincount(label)[label] / len(languages)).astype(np.float32)[:, None]

        def gradients() -> list[np.ndarray]:
            error = (-targets * sigmoid(-targets * (rows.times(weights) + bias)) * balance).astype(np.float32)
            return [columns.times(error), error.sum(0)]

        adam([weights, bias], gradients, steps, 1.0)
        right = ((rows.times(weights) + bias) * targets > 0) * balance
        reliability = np.clip(2 * right.sum(0) - 1, 0.05, 1)
    return LanguageCode(languages, codewords, reliability, weights, bias)


def train_language(
    documents: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", language_rows: int = LANGUAGE_ROWS, sample_rows: int = SAMPLE_ROWS
) -> LanguageCode:
    """Fit on at most ``language_rows`` documents of each known language, however rare it is.

    If that makes more than ``sample_rows``, all languages get fewer.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = labelled_sample(rows.select("key", "text"), rows.select("key", "lang"), "key", "lang", sample_rows, language_rows)
    return fit_code(*collect_features(sample, gram_features))


def has_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each row holds a letter of any script."""
    letters = np.add.reduceat((LETTERS[data] != 32) & (data < 128), offsets[:-1], dtype=np.int64) > 0
    for row in np.flatnonzero(~letters):
        part = data[offsets[row] : offsets[row + 1]]
        letters[row] = part.max() > 127 and any(c.isalpha() for c in part.tobytes().decode())
    return letters


def predict_language(documents: DataFrame, code: LanguageCode, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` and ``ambiguous`` from each whole text.

    ``score`` is the prediction's share of the likelihood; below 0.6 the text is
    ambiguous.  A text that is null or has no letter of any script is ``und``
    with score 0, as is every text if no language was learnt.  Very long texts are
    judged as a whole, in slices; repeated rows alike.  Columns that bear the new
    names are replaced.
    """
    load = shared(documents.sparkSession, code)
    column = documents.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        code, names, scores = load(), [], []
        for _, data, offsets in byte_blocks(batch.column(column), BLOCK_BYTES):
            known = has_letters(data, offsets) & (len(code.languages) > 0)
            if len(code.languages):
                grams, bounds = gram_rows(data, offsets)
                sums = summed_weights(code.weights, grams, bounds)
                place, score = code.decode(sums / np.diff(offsets)[:, None] + code.bias)
                names.append(np.where(known, code.languages[place], UNKNOWN))
                scores.append(np.where(known, score, 0.0))
            else:
                names.append(np.full(len(known), UNKNOWN))
                scores.append(np.zeros(len(known)))
        score = np.concatenate(scores)
        return [pa.array(np.concatenate(names).astype(object), pa.string()), pa.array(score), pa.array(score < AMBIGUOUS_BELOW)]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType())]
    return with_columns(documents, fields, compute)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learnt from those outside the held-out quarter."""
    documents = read_table(spark, folder, "documents")
    code = train_language(documents.where(~held_out("doc_id", 4, 2)))
    return predict_language(documents.select("doc_id", "text"), code).select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "ambiguous")
