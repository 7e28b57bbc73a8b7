"""Z-scores and SVD embeddings of feature vectors.

Global embedding: Z (rows x features, z-scored per column) = U S V^T; each row
gets its entries of the first k columns of U (not scaled by S).  V comes from a
block Krylov method: every pass over the rows multiplies Z^T Z by a whole block of
vectors, and all products so far are combined into the best estimate of V, whose
error they also tell.  A few passes do, where a method that multiplies one vector at a
time needs dozens.  Z itself is never stored: each task standardises the rows it reads.

Only sums and blocks of vectors reach the driver, (features x block) numbers at a time.
Z^T Z squares the condition number, so singular values are measured again as
sigma_j = ||Z v_j||; columns below ``rcond`` times the largest are dropped.  Each kept
column is signed so that its entry of largest absolute value is positive.

Grouped embedding: the same decomposition per group (for example per scene),
each group's matrix solved with NumPy inside ``applyInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.common import stored

K = 10
RCOND = 1e-9
#: Vectors multiplied in one pass beyond those asked for; they speed up convergence.
SPARE = 20
#: Error allowed in the leading vectors, relative to the largest eigenvalue of Z^T Z.
TOLERANCE = 1e-11
#: Vectors kept between passes, in blocks; then the best of them start over.
MAX_BLOCKS = 12
PIECE = 1 << 16
#: Numbers that a task turns into doubles at a time.
BLOCK = 1 << 21


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long lists as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def blocks(batches: Iterator[pa.RecordBatch], place: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A few rows of ``batches`` at a time, with the :func:`matrix` of their column ``place``.

    Doubles take eight times the room of small features, and what is made from them more.
    """
    for batch in batches:
        if batch.num_rows:
            n = max(1, BLOCK // max(1, len(batch.column(place)[0])))
            for start in range(0, batch.num_rows, n):
                part = batch.slice(start, n)
                yield part, matrix(part.column(place))


def summed(rows: DataFrame, column: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of what ``of`` makes from the vectors of each block.

    Each task adds up its own blocks; its sum is cut into pieces, which are added up apart.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(x).ravel() for _, x in blocks(batches, 0))
        if not np.isscalar(total):
            pieces = [total[k : k + PIECE].tobytes() for k in range(0, len(total), PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array(pieces)], names=["piece", "held"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, held in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[piece] = sums.get(piece, 0) + np.frombuffer(held.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["piece", "held"])

    schema = "piece int, held binary"
    found = rows.select(column).mapInArrow(partial, schema).repartition("piece").mapInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(held) for _, held in sorted(found)] or [np.empty(0)])


class Standard:
    """Column means and population deviations, and the z-scores they give."""

    def __init__(self, rows: DataFrame, column: str) -> None:
        total = summed(rows, column, lambda x: np.concatenate([x.sum(axis=0), (x * x).sum(axis=0), [len(x)]]))
        n = total[-1] if len(total) else 1
        first, second = np.split(total[:-1], 2)
        self.mean = first / n
        deviation = np.sqrt(np.maximum(second / n - self.mean**2, 0))
        # what is left of a constant column is rounding
        self.scale = np.divide(1, deviation, out=np.zeros_like(deviation), where=deviation > 1e-7 * np.sqrt(second / n))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) * self.scale


def zscore(df: DataFrame, col: str, out: str = "z") -> DataFrame:
    """Add ``out``: each entry of ``col`` centred on its column mean over all rows and divided
    by the column's population standard deviation; a constant column gives 0."""
    df = stored(df)
    return _row_vectors(df, col, Standard(df, col), out)


def _row_vectors(df: DataFrame, col: str, of: Callable[[np.ndarray], np.ndarray], out: str) -> DataFrame:
    """``df`` with ``out``, what ``of`` makes from each row's vector."""
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))])
    place = df.columns.index(col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in blocks(batches, place):
            found = of(x)
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, found.ravel())], names=schema.names)

    return df.mapInArrow(run, schema)


def _orthonormal(block: np.ndarray, basis: np.ndarray, least: float) -> np.ndarray:
    """An orthonormal basis of what ``block`` adds to ``basis``, without parts shorter than ``least``."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        left, size, _ = np.linalg.svd(block, full_matrices=False)
        block, least = left[:, size > least], 0.5
    return block


def right_singular_vectors(rows: DataFrame, column: str, standard: Standard, k: int = K) -> np.ndarray:
    """The leading right singular vectors of the standardised rows, at most ``k``, as columns."""
    d = len(standard.mean)
    basis = image = np.empty((d, 0))
    block = np.linalg.qr(np.random.default_rng(7).standard_normal((d, min(d, k + SPARE))))[0]
    width = block.shape[1]
    while block.shape[1]:

        def times(x: np.ndarray, block: np.ndarray = block) -> np.ndarray:
            z = standard(x)
            return z.T @ (z @ block)

        product = summed(rows, column, times)
        if not product.any():
            break
        basis, image = np.hstack([basis, block]), np.hstack([image, product.reshape(d, -1)])
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1][:width], turn[:, ::-1][:, :width]
        best, moved = basis @ turn, image @ turn
        error = moved - best * values
        if np.linalg.norm(error[:, :k], axis=0).max() <= TOLERANCE * values[0]:
            return best[:, :k]
        if basis.shape[1] > MAX_BLOCKS * width:
            basis, image = best, moved
        block = _orthonormal(error, basis, TOLERANCE / 10 * values[0])
    return best[:, :k] if basis.shape[1] else np.empty((d, 0))


def svd_embed(df: DataFrame, id_col: str, col: str, k: int = K, rcond: float = RCOND) -> DataFrame:
    """``<id_col>, u``: each row's entries of the first k' = min(k, rank) left singular vectors
    of the z-scored vectors in ``col``.  The caller has ``df`` stored: it is read in every pass."""
    standard = Standard(df, col)
    v = right_singular_vectors(df, col, standard, k)
    if not v.shape[1]:
        return df.select(id_col, F.array().cast("array<double>").alias("u"))
    raw = stored(_row_vectors(df.select(id_col, col), col, lambda x: standard(x) @ v, "w").select(id_col, "w"))
    # Column norms (the singular values) and the sign of each column's largest entry.
    per_col = raw.select(F.posexplode("w").alias("j", "x")).groupBy("j").agg(
        F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("sigma"), F.signum(F.max_by("x", F.abs("x"))).alias("sign")
    )
    found = sorted(per_col.collect())
    top = max((sigma for _, sigma, _ in found), default=0)

    def entry(j: int, sigma: float, sign: float) -> Column:
        return F.get("w", F.lit(j)) / F.lit(sigma * (sign or 1.0))

    return raw.select(id_col, F.array(*(entry(*f) for f in found if f[1] > rcond * top)).cast("array<double>").alias("u"))


def svd_embed_grouped(
    df: DataFrame, group_col: str, id_col: str, features_col: str, k: int = K, rcond: float = RCOND
) -> DataFrame:
    """``<id_col>, <group_col>, u``: z-score and decompose each group's rows on their own.

    Vectors of different groups lie in different bases.  A group is one
    ``applyInPandas`` call, so a group must fit one task (a scene holds at most
    a few hundred tiles).
    """

    def embed_matrix(x: np.ndarray) -> np.ndarray:
        """Rows of U[:, :k'] for one matrix: z-score, thin SVD, rank cut, sign fix."""
        mean = x.mean(axis=0)
        std = x.std(axis=0)
        z = np.divide(x - mean, std, out=np.zeros_like(x), where=std > 0)
        if z.size == 0 or not np.any(z):
            return np.zeros((x.shape[0], 0))
        u, s, _ = np.linalg.svd(z, full_matrices=False)
        kept = min(k, int(np.sum(s > rcond * s[0])))
        u = u[:, :kept]
        peaks = u[np.argmax(np.abs(u), axis=0), np.arange(kept)]
        return u * np.where(peaks < 0, -1.0, 1.0)

    def embed(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.array([np.asarray(f, dtype=np.float64) for f in pdf[features_col]])
        u = embed_matrix(x)
        return pd.DataFrame({id_col: pdf[id_col].values, group_col: pdf[group_col].values, "u": list(u)})

    schema = f"{id_col} string, {group_col} long, u array<double>"
    return df.select(id_col, group_col, features_col).groupBy(group_col).applyInPandas(embed, schema)

