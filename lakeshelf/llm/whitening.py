"""Whitening of embeddings: rotate and scale them so that their covariance is the identity.

The scatter of the centred vectors is summed on the executors; only that square
matrix, as wide as a vector, reaches the driver.  There a pivoted Cholesky
factorisation splits it into a triangular factor times its transpose, and
one-sided Jacobi rotations make the factor's columns orthogonal.  The squared
norms of the rotated columns are the eigenvalues of the covariance, the
normalised columns its eigenvectors.  The covariance itself is never rotated,
so small eigenvalues keep their precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshelf.llm.common import stored

MAX_SWEEPS = 60


@dataclass(frozen=True)
class Whitening:
    """What was fitted: the number of vectors, their sums, and the leading components with their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return (self.variances / self.total_variance).tolist()


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; components that a vector lacks are 0."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), values.dtype)
    out[np.arange(width) < np.diff(lists.offsets.to_numpy())[:, None]] = values
    return out


def _column_sums(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += _matrix(batch.column("vector"), width).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(width), "total": total})
    return run


def _scatter(mean: np.ndarray):
    """Products of centred components, summed: the upper triangle, row by row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch.column("vector"), len(mean)) - mean
            total += centred.T @ centred
        upper = total[np.triu_indices(len(mean))]
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(upper)), "total": upper})
    return run


def _summed(partial: DataFrame, cells: int, dtype: type) -> np.ndarray:
    out = np.zeros(cells, dtype)
    for row in partial.groupBy("cell").agg(F.sum("total").alias("total")).collect():
        out[row.cell] = row.total
    return out


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor with ``factor @ factor.T == matrix`` and one column for each rank.

    The largest remaining diagonal entry is the next pivot.  With rows in pivot
    order the factor is lower triangular.
    """
    rest, columns = matrix.copy(), []
    least = len(matrix) * np.finfo(float).eps * matrix.diagonal().max(initial=0)
    for _ in range(len(matrix)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """One-sided Jacobi: rotate pairs of columns until all are orthogonal.

    Each round rotates disjoint pairs at once; a sweep of rounds meets every pair.
    """
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order, half = np.arange(columns.shape[1]), columns.shape[1] // 2
    for _ in range(MAX_SWEEPS):
        rotated = False
        for _ in range(len(order) - 1):
            left, right = order[:half], order[half:][::-1]
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            turn = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            rotated |= bool(turn.any())
            slope = (bb - aa) / np.where(turn, 2 * ab, 1)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, left], columns[:, right] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not rotated:
            break
    return columns


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on every different vector of ``vectors`` (vector: array of long).

    Copies of a vector count once, however many there are.  NULL vectors take
    no part; components that a vector lacks count as 0.  Fewer components are
    returned where the vectors span fewer dimensions, and None where there is
    no vector.
    """
    distinct = stored(vectors.where("vector IS NOT NULL").select("vector").distinct(), "distinct-vectors")
    n, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return None
    sums = _summed(distinct.mapInArrow(_column_sums(width), "cell long, total long"), width, np.int64)
    upper = _summed(distinct.mapInArrow(_scatter(sums / n), "cell long, total double"), width * (width + 1) // 2, float)
    covariance = np.zeros((width, width))
    covariance[np.triu_indices(width)] = upper / n
    covariance += np.triu(covariance, 1).T
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns * columns).sum(0)
    best = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > 0]
    fitted = Whitening(n, sums, (columns[:, best] / np.sqrt(variances[best])).T, variances[best],
                       float(covariance.trace()))
    return replace(fitted, identity_error=_identity_error(distinct, fitted))


def _identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    k = len(fitted.variances)
    if not k:
        return 0.0
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = whiten(vectors, fitted).agg(*[
        F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Add ``whitened`` (one double per component) and ``deviation`` to rows with a ``vector``.

    ``deviation`` sums the squares of ``n * x - sum``, n times the distance from
    the mean, in whole numbers; beyond 64 bits it raises an OverflowError.  Rows
    without a vector are left out.  Columns of those names are replaced.
    """
    rows = vectors.where("vector IS NOT NULL").drop("whitened", "deviation")
    width, mean = len(fitted.sums), fitted.sums / fitted.n
    scaled = (fitted.components / np.sqrt(fitted.variances)[:, None]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column("vector"), width)
            away = matrix - mean
            if len(away) and (away * away).sum(axis=1).max() * float(fitted.n) ** 2 >= 2.0 ** 63:
                raise OverflowError("deviation exceeds 64 bits")
            whole = fitted.n * matrix - fitted.sums
            out = pa.array((away @ scaled).ravel())
            edges = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * scaled.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(edges, out), pa.array((whole * whole).sum(axis=1))],
                [*batch.schema.names, "whitened", "deviation"])
    schema = T.StructType([*rows.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.LongType())])
    return rows.mapInArrow(run, schema)
