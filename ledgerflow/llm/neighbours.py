"""Near-duplicate embeddings: every pair of vectors above a cosine, found slice by slice.

Distinct vectors are ordered along the axis that holds most of their length and packed into slices of
some thousand. Every slice meets every other that is near enough on that axis. Spark reads the slices
again from the table that they were written to, so no vector is copied for the vectors it is compared
with, and the disk in use grows in proportion to the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components, local_labels
from ledgerflow.llm.vectors import dimension, matrix, principal_axes, usable
from ledgerflow.session import new_work_dir

# Vectors of a slice; two slices are held and compared at once.
CELL_ROWS = 4_096
_FILE_SLICES = 64  # slices in a file at most, as one task reads whole files
_ROWS = 512  # rows compared with a slice at once
_PAIRS = 1 << 16  # pairs checked in double precision at once


def _pairs(a: np.ndarray, b: np.ndarray, min_cosine: float, within: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors with at least this cosine, some rows at a time; ``within``: ``a`` is ``b``, each pair once.

    Single precision decides all pairs but those within its rounding error of the bound.
    """
    slack = (a.shape[1] + 8) * 2.0 ** -23
    first, second = a.astype(np.float32), b.astype(np.float32).T
    for start in range(0, len(a), _ROWS):
        cosines = (first[start:start + _ROWS] @ second).ravel()
        at = np.flatnonzero(cosines >= min_cosine - slack)
        i, j = np.divmod(at, len(b))
        i += start
        if within:
            at, i, j = at[j > i], i[j > i], j[j > i]
        linked = cosines[at] > min_cosine + slack
        unsure = np.flatnonzero(~linked)
        for p in range(0, len(unsure), _PAIRS):
            some = unsure[p:p + _PAIRS]
            linked[some] = np.einsum("ij,ij->i", a[i[some]], b[j[some]]) >= min_cosine
        if linked.any():
            yield i[linked], j[linked]


def _links(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], min_cosine: float, within: bool) -> pa.RecordBatch:
    """Links of each vector found here, and one link that joins it to the rest of its group."""
    ids, copies, shift = (a[0], a[1], 0) if within else (np.append(a[0], b[0]), np.append(a[1], b[1]), len(a[0]))
    links, label = np.zeros(len(ids)), np.arange(len(ids))
    for i, j in _pairs(a[2], b[2], min_cosine, within):
        j = j + shift
        links += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        # What was linked before is one link to the label, however many pairs it took.
        known = np.flatnonzero(label != np.arange(len(ids)))
        label = local_labels(len(ids), np.append(i, known), np.append(j, label[known]))
    some = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(ids[label[some]])],
                                      ["vec_id", "links", "other"])


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    Two rows are linked when the cosine of their vectors is at least ``min_cosine``. Vectors that are
    null, zero or hold null or non-finite numbers link with nothing. Equal vectors are compared once
    and count as often as they occur. ``component_id`` is the smallest ``vec_id`` that links reach and
    ``kept`` marks that row.
    """
    spark = vectors.sparkSession
    work = new_work_dir(spark, "neighbours")
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    number = np.dtype("<f4" if single else "<f8")
    source = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<float>" if single else "array<double>").alias("v"))
    valid = source.filter(usable(F.col("v")) & F.exists("v", lambda x: x != 0))
    valid.groupBy("v").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")
    size, rows, slice_rows = dimension(distinct, "v"), distinct.count(), CELL_ROWS
    if not rows:
        return source.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    def units(raw: np.ndarray) -> np.ndarray:
        return raw / np.sqrt((raw ** 2).sum(1))[:, None]

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(units(matrix(batch.column("v"), size))), pa.list_(pa.float64()))], ["u"])

    axis = principal_axes(distinct.select("v").mapInArrow(scale, "u array<double>"), "u", size)[0][:, 0]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(units(matrix(batch.column("v"), size)) @ axis)], ["vec_id", "copies", "v", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held, count = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            while batch.num_rows:
                some = batch.slice(0, slice_rows - count)
                batch = batch.slice(some.num_rows)
                held.append((some.column("place").to_numpy(), some.column("vec_id").to_numpy(), some.column("copies").to_numpy(),
                             matrix(some.column("v"), size).astype(number)))
                count += some.num_rows
                if count == slice_rows:
                    yield _slice(first, held)
                    first, held, count = first + 1, [], 0
        if held:
            yield _slice(first, held)

    slices = -(-rows // slice_rows)
    files = max(min(slices, spark.sparkContext.defaultParallelism), -(-slices // _FILE_SLICES))
    placed = distinct.select("vec_id", "copies", "v").mapInArrow(place, f"vec_id bigint, copies bigint, v {source.schema['v'].dataType.simpleString()}, place double")
    # Rows are up to a megabyte long, so the writer has to look at its buffer after every few of them.
    (placed.repartitionByRange(files, "place", "vec_id").sortWithinPartitions("place", "vec_id")
     .mapInArrow(pack, "slice bigint, low double, high double, ids binary, copies binary, v binary")
     .write.option("parquet.block.size.row.check.min", "4").option("parquet.page.size.row.check.min", "4").parquet(f"{work}/slices"))
    packed = spark.read.parquet(f"{work}/slices")
    left, right = (packed.select([F.col(c).alias(f"{side}_{c}") for c in packed.columns]) for side in "ab")
    reach = float(np.sqrt(max(0.0, 2 - 2 * min_cosine))) + 1e-6
    near = ((F.col("a_slice") <= F.col("b_slice")) & (F.col("a_low") <= F.col("b_high") + reach) & (F.col("b_low") <= F.col("a_high") + reach))
    # This join reads both sides where they lie: it neither shuffles them nor sends them to every executor.
    met = left.join(right.hint("shuffle_replicate_nl"), near)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def opened(batch: pa.RecordBatch, row: int, side: str) -> tuple[np.ndarray, ...]:
            ids, copies, v = (batch.column(f"{side}_{c}")[row].as_buffer() for c in ("ids", "copies", "v"))
            return np.frombuffer(ids, np.int64), np.frombuffer(copies, np.int64), units(np.frombuffer(v, number).reshape(-1, size).astype(np.float64))

        here, a = None, None
        for batch in batches:
            for row, (one, other) in enumerate(zip(batch.column("a_slice").to_pylist(), batch.column("b_slice").to_pylist())):
                if one != here:
                    here, a = one, opened(batch, row, "a")
                yield _links(a, a if one == other else opened(batch, row, "b"), min_cosine, one == other)

    met.select("a_slice", "b_slice", *[f"{side}_{c}" for side in "ab" for c in ("ids", "copies", "v")]).mapInArrow(
        compare, "vec_id bigint, links bigint, other bigint").write.parquet(f"{work}/links")
    found = spark.read.parquet(f"{work}/links")
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")), f"{work}/groups")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    summary = (distinct.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
               .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
    return (source.join(summary, "v", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _slice(number: int, held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    places, ids, copies, v = (np.concatenate(x) for x in zip(*held))
    return pa.RecordBatch.from_arrays([pa.array([x]) for x in (number, places[0], places[-1], ids.tobytes(), copies.tobytes(), v.tobytes())],
                                      ["slice", "low", "high", "ids", "copies", "v"])
