"""Vector columns in Spark: which vectors count, their second moments, and packing for array code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that is not null or empty and holds only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A list column as rows of ``size`` doubles; shorter vectors are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(lengths) and (lengths == size).all():
        return flat.reshape(-1, size)
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = flat
    return out


def dimension(vectors: DataFrame, column: str) -> int:
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def principal_axes(vectors: DataFrame, column: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal axes as columns, those that hold most of all vectors' squared length first, and these sums.

    Each task adds up one ``size`` x ``size`` matrix, so what reaches the driver does not grow with
    the rows of a task.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            m = matrix(batch.column(0), size)
            total += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(size), size)), pa.array(np.tile(np.arange(size), size)),
                                          pa.array(total.ravel())], ["i", "j", "s"])

    sums = vectors.select(column).mapInArrow(moments, "i bigint, j bigint, s double").groupBy("i", "j").agg(F.sum("s").alias("s"))
    total = np.zeros((size, size))
    for r in sums.collect():
        total[r["i"], r["j"]] = r["s"]
    values, axes = np.linalg.eigh(total)
    return axes[:, ::-1], np.maximum(values[::-1], 0)
