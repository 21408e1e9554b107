"""Whitening of integer vectors: uncorrelated components of unit variance.

The vectors' scatter about their mean is factored by Cholesky with the largest remaining diagonal as
pivot. One-sided Jacobi then turns pairs of the triangular factor's columns until all are at right
angles: their squared lengths are the scatter's eigenvalues and their directions its eigenvectors, both
found without ever squaring the factor again, so small eigenvalues keep their precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import dimension
from ledgerflow.session import new_work_dir

# Columns count as being at right angles when their cosine is below this.
_RIGHT_ANGLE = 1e-15
_MAX_SWEEPS = 60


@dataclass
class Whitening:
    """Fitted components, those of the largest eigenvalues first; ``n`` vectors with the sums ``total``."""

    n: int
    total: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows of integers minus the mean, rounded only once."""
        whole = self.total // max(self.n, 1)
        return (x - whole) - (self.total - whole * self.n) / max(self.n, 1)

    def whitened(self, x: np.ndarray, components: int) -> np.ndarray:
        return self.centred(x) @ self.axes[:, :components] / np.sqrt(self.values[:components])


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """Factor ``f`` with ``f @ f.T == a`` for a positive semi-definite ``a``, one column per rank.

    Sorted by pivot its rows form a lower triangle. Stops where the remaining diagonal is rounding error.
    """
    n, columns = len(a), []
    left = np.diag(a).astype(float).copy()
    least = left.max(initial=0.0) * n * np.finfo(float).eps
    for _ in range(n):
        pivot = int(left.argmax())
        if left[pivot] <= least:
            break
        held = np.array(columns).reshape(len(columns), n)
        column = (a[:, pivot] - held.T @ held[:, pivot]) / np.sqrt(left[pivot])
        column[np.isneginf(left)] = 0.0
        left -= column ** 2
        left[pivot] = -np.inf
        columns.append(column)
    return np.array(columns).reshape(len(columns), n).T


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """The factor with its columns turned in pairs until all are orthogonal; ``g @ g.T`` stays the same.

    A sweep meets every pair once, in rounds of disjoint pairs that are turned together.
    """
    g = factor.copy()
    n = g.shape[1]
    if n < 2:
        return g
    seats = np.arange(n + n % 2)  # an odd column sits out one round
    for _ in range(_MAX_SWEEPS):
        turned = False
        for _ in range(len(seats) - 1):
            a, b = seats[:len(seats) // 2], seats[::-1][:len(seats) // 2]
            playing = (a < n) & (b < n)
            a, b = a[playing], b[playing]
            x, y = g[:, a], g[:, b]
            alpha, beta, gamma = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            slanted = np.abs(gamma) > _RIGHT_ANGLE * np.sqrt(alpha * beta)
            if slanted.any():
                turned = True
                a, b, x, y = a[slanted], b[slanted], x[:, slanted], y[:, slanted]
                zeta = (beta[slanted] - alpha[slanted]) / (2 * gamma[slanted])
                t = np.where(zeta >= 0, 1.0, -1.0) / (np.abs(zeta) + np.hypot(1, zeta))
                c = 1 / np.hypot(1, t)
                g[:, a], g[:, b] = c * (x - t * y), c * (t * x + y)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if not turned:
            break
    return g


def eigen(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above rounding error, falling, and their unit eigenvectors as columns."""
    g = one_sided_jacobi(pivoted_cholesky(scatter))
    lengths = np.sqrt((g * g).sum(0))
    order = np.argsort(-lengths, kind="stable")
    return lengths[order] ** 2, g[:, order] / lengths[order]


def fit(vectors: DataFrame, column: str = "vector", components: int = 4) -> Whitening:
    """Fit on every distinct vector of ``column`` (``array<bigint>``), however often it repeats.

    Covariances divide by the number of distinct vectors. ``identity_error`` is the largest deviation
    of the whitened vectors' own covariance from the identity over the first ``components``. Null
    vectors are left out, and shorter ones are filled up with zeros. No vector, or a single one, gives
    no component. What reaches Python is one number for each pair of dimensions.
    """
    path = f"{new_work_dir(vectors.sparkSession, 'whitening')}/distinct"
    size = max(dimension(vectors, column), 0)
    filled = F.concat(F.col(column).cast("array<bigint>"), F.array_repeat(F.lit(0).cast("bigint"), size - F.size(column)))
    vectors.filter(F.col(column).isNotNull()).select(filled.alias("x")).distinct().write.parquet(path)
    distinct = vectors.sparkSession.read.parquet(path)
    total = [0] * size
    for row in distinct.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s")).collect():
        total[row["i"]] = row["s"]
    model = Whitening(distinct.count(), np.array(total, np.int64), np.empty(0), np.empty((size, 0)), 0.0)
    if not size:
        return model
    covariance = _scatter(distinct, size, model.centred) / model.n
    model.values, model.axes = eigen(covariance)
    model.trace = float(np.trace(covariance))
    used = min(components, len(model.values))
    if used:
        again = _scatter(distinct, used, lambda x: model.whitened(x, used), size) / model.n
        model.identity_error = float(np.abs(again - np.eye(used)).max())
    return model


def _scatter(distinct: DataFrame, size: int, centred, vector_size: int | None = None) -> np.ndarray:
    """Sum of outer products of the centred rows; each task sends one matrix, added up by Spark."""
    length = vector_size or size

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            m = centred(whole_matrix(batch.column(0), length))
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(size), size)), pa.array(np.tile(np.arange(size), size)),
                                          pa.array(total.ravel())], ["i", "j", "s"])

    out = np.zeros((size, size))
    for r in distinct.select("x").mapInArrow(moments, "i bigint, j bigint, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect():
        out[r["i"], r["j"]] = r["s"]
    return out


def whole_matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column of integers as rows of ``size`` longs; shorter vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(lengths), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", column: str = "vector", components: int = 4) -> DataFrame:
    """One row for each vector and component: ``(id, component, n, deviation, whitened, explained, identity_error)``.

    ``whitened`` is the centred vector along the component over the square root of its eigenvalue.
    ``deviation`` is the exact sum over all dimensions of ``(n * x - S) ** 2``, with ``S`` the sums that the
    mean was taken from; it fails rather than wrap beyond 64 bits. Repeated rows and null ids are kept,
    null vectors are not. Components without variance are never returned, so a table of equal vectors
    gives no row. Vectors longer than the fitted ones are refused.
    """
    used, size = min(components, len(model.values)), len(model.total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            longest = int(np.diff(batch.column(1).offsets.to_numpy()).max(initial=0))
            if longest > size:
                raise ValueError(f"vector of {longest} components, fitted on {size}")
            x = whole_matrix(batch.column(1), size)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), used))), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))),
                pa.array(np.repeat(exact_deviation(x, model), used)), pa.array(model.whitened(x, used).ravel()),
                pa.array(np.tile(model.values[:used] / model.trace, len(x)) if used else np.empty(0))], ["id", "component", "deviation", "whitened", "explained"])

    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(column).cast("array<bigint>").alias("x")).filter("x is not null")
    found = rows.mapInArrow(run, "id bigint, component int, deviation bigint, whitened double, explained double")
    return found.select(F.col("id").alias(id_column), "component", F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
                        F.lit(model.identity_error).alias("identity_error"))


def exact_deviation(x: np.ndarray, model: Whitening) -> np.ndarray:
    """Sum over dimensions of ``(n * x - S) ** 2`` as longs."""
    if not len(x) or not x.shape[1]:
        return np.zeros(len(x), np.int64)
    # The float estimate is far more exact than the margin kept below 2 ** 63.
    if ((model.centred(x) * model.n) ** 2).sum(1).max() > 2.0 ** 62:
        raise OverflowError("deviation exceeds 64 bits")
    whole = model.total // model.n
    return ((model.n * (x - whole) - (model.total - whole * model.n)) ** 2).sum(1)
