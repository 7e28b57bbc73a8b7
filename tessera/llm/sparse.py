"""Small models over sparse rows, trained on the driver from a bounded labelled sample."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 5000
#: A label's keys are sampled in so many parts at first, then in fewer, then together.
SAMPLE_PARTS = (4096, 64, 1)
#: A key that more documents bear is left out of samples.
MOST_COPIES = 10


def sum_rows(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each i; empty ranges give 0."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0)
    return out


@dataclass
class SparseRows:
    """Feature numbers and values of rows, one row after another."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """The rows, with values raised to ``power``, times ``weights``."""
        return sum_rows((self.values**power)[:, None] * weights[self.features], self.bounds)

    def transposed(self, n_features: int) -> SparseRows:
        order = np.argsort(self.features, kind="stable")
        rows = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        return SparseRows(np.searchsorted(self.features[order], np.arange(n_features + 1)), rows[order], self.values[order])


def counted(rows: np.ndarray, features: np.ndarray, n_rows: int, n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each row holds each feature: row bounds, features, counts."""
    keys = np.sort(rows.astype(np.int64) * n_features + features)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    row, feature = np.divmod(keys[first], n_features)
    return np.searchsorted(row, np.arange(n_rows + 1)), feature, np.diff(np.append(first, len(keys))).astype(np.float32)


def texts_of(documents: DataFrame, chosen: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The few rows of ``chosen`` with every ``text`` of their ``_key``, except for keys with over :data:`MOST_COPIES` documents."""
    texts = documents.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    copies = texts.select("_key").join(F.broadcast(chosen), "_key", "left_semi").groupBy("_key").count()
    chosen = chosen.join(copies.where(F.col("count") <= MOST_COPIES).select("_key"), "_key")
    return texts.join(F.broadcast(chosen), "_key")


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str, label: str, rows: int, label_rows: int | None = None) -> DataFrame:
    """At most ``rows`` labelled documents, chosen by a hash of their key, as ``text, label``.

    With ``label_rows``, every label has at most so many, and the first of each
    label come before the second of any.  Only the keys and labels are sorted; the texts are then looked up.
    Rows that repeat a key and its label count once, and keys that many documents share are left out.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).alias("label")).distinct()
    order = [F.xxhash64("_key"), F.col("_key"), F.col("label")]
    if label_rows is not None:
        # first within parts of each label, so that no task sorts all rows of a common one
        known = known.withColumn("_part", F.pmod(F.xxhash64("_key", F.lit(1)), F.lit(SAMPLE_PARTS[0])))
        for parts in SAMPLE_PARTS:
            group = Window.partitionBy("label", F.pmod("_part", F.lit(parts)))
            known = known.withColumn("_place", F.row_number().over(group.orderBy(*order))).where(F.col("_place") <= label_rows)
        order = [F.col("_place"), *order]
    chosen = known.orderBy(*order).limit(rows).select("_key", "label")
    return texts_of(documents, chosen, key).select("text", "label")


def collect_features(sample: DataFrame, extract: Callable[[pa.Array], Iterator[SparseRows]]) -> tuple[SparseRows, np.ndarray]:
    """Features of the sampled texts, made where the texts are, and their labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [
                (rows.features[a:b].astype(np.int32).tobytes(), rows.values[a:b].astype(np.float32).tobytes())
                for rows in extract(batch.column(0))
                for a, b in zip(rows.bounds[:-1], rows.bounds[1:])
            ]
            columns = [pa.array(c, pa.binary()) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([*columns, batch.column(1).cast(pa.string())], names=["features", "values", "label"])

    # in the order of their content, so that a rerun trains the same model
    held = sorted(sample.mapInArrow(run, "features binary, values binary, label string").collect())
    features = [np.frombuffer(r[0], np.int32) for r in held]
    values = [np.frombuffer(r[1], np.float32) for r in held]
    bounds = np.concatenate(([0], np.cumsum([len(f) for f in features]))).astype(np.int64)
    joined = SparseRows(bounds, np.concatenate([np.empty(0, np.int32), *features]), np.concatenate([np.empty(0, np.float32), *values]))
    return joined, np.array([r[2] for r in held], object)


def adam(parameters: list[np.ndarray], gradients: Callable[[], list[np.ndarray]], steps: int, rate: float) -> None:
    """Change ``parameters`` in place by ``steps`` steps of Adam."""
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        for p, g, m, v in zip(parameters, gradients(), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))
