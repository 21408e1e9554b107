"""Exact search for the largest inner products.

Candidates are dealt into slices by descending length. Queries and candidates are rotated onto the
axes that hold most of the candidates' length, so a few leading coordinates give most of a product.
By Cauchy-Schwarz the rest adds at most the product of both residual lengths; where even that stays
below a query's tenth-best score so far, the pair is dropped without looking at the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import dimension, matrix, principal_axes
from ledgerflow.session import new_work_dir

# Queries handled at once, candidates between two looks at the best scores, and such steps in a slice.
QUERY_BLOCK = 2_048
STEP = 2_048
SLICE_STEPS = 64
# Candidates of greatest length that give every query a first bar to pass.
LEADERS = 2_048


class BlockSearch:
    """The best ``k`` candidates so far of a block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, axes: np.ndarray, head: int, k: int, bar: np.ndarray):
        self.ids, self.queries, self.k, self.bar = ids, queries, k, bar.copy()
        rotated = queries @ axes
        self.head, self.rest = rotated[:, :head], np.sqrt((rotated[:, head:] ** 2).sum(1))
        self.lengths = np.sqrt((queries ** 2).sum(1))
        self.found = [np.empty(0, np.int64)] * 2 + [np.empty(0)]

    def add(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray) -> None:
        """Take in candidates; exact scores are computed only where the bound reaches the bar."""
        lengths = np.sqrt((vectors ** 2).sum(1))
        open_queries = np.flatnonzero(self.lengths * lengths.max(initial=0) * (1 + 1e-9) >= self.bar)
        if not len(open_queries):
            return
        head = self.head.shape[1]
        rotated = vectors @ axes
        rest = np.sqrt((rotated[:, head:] ** 2).sum(1))
        bound = self.head[open_queries] @ rotated[:, :head].T
        bound += self.rest[open_queries, None] * rest
        # The slack covers rounding of the rotation.
        slack = 1e-9 * (1 + self.lengths[open_queries, None] * lengths.max())
        q, c = np.nonzero((bound + slack >= self.bar[open_queries, None]) & (self.ids[open_queries, None] != ids))
        q = open_queries[q]
        scores = np.empty(len(q))
        for at in range(0, len(q), 1 << 17):
            part = slice(at, at + (1 << 17))
            scores[part] = np.einsum("ij,ij->i", self.queries[q[part]], vectors[c[part]])
        keep = scores >= self.bar[q]
        q, c, s = (np.concatenate(x) for x in zip(self.found, (q[keep], ids[c[keep]], scores[keep])))
        order = np.lexsort((c, -s, q))
        q, c, s = q[order], c[order], s[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        self.found = [x[rank < self.k] for x in (q, c, s)]
        last = np.flatnonzero(rank == self.k - 1)
        self.bar[q[last]] = np.maximum(self.bar[q[last]], s[last])


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, exactly.

    ``vectors(vec_id, vector)`` holds arrays of whole numbers below 2**20, so that scores are exact in
    double precision; null vectors take no part and shorter ones are filled up with zeros. Queries are
    the rows where the SQL condition ``is_query`` holds; every row with another ``vec_id`` is a
    candidate. Of rows that repeat a ``vec_id`` the greatest vector counts. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties going to the smaller ``vec_id``.

    Queries are spread over blocks and candidates over slices of bounded size. Each block meets each
    slice long enough to matter on its own, so the work is shared out evenly, however many rows there
    are and however many of them are equal.
    """
    spark = vectors.sparkSession
    rows = (vectors.filter("vec_id is not null and vector is not null").groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
            .agg(F.max(F.col("vector").cast("array<bigint>")).alias("vector"))
            .withColumn("length", F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))
    size = dimension(rows, "vector")
    if not size:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    axes, _ = principal_axes(rows, "vector", size)
    head = max(1, size // 4)
    queries = rows.filter(is_query)
    n_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    blocks = queries.select((F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))).alias("block"), "vec_id", "vector")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, steps = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                ids, own = part.column("vec_id").to_numpy(), matrix(part.column("vector"), size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([first + steps // SLICE_STEPS]), pa.array([np.sqrt((own ** 2).sum(1).max())]),
                     pa.array([ids.tobytes()]), pa.array([own.astype("<i4").tobytes()])], ["slice", "longest", "ids", "own"])
                steps += 1

    # The hash parts vectors of equal length.
    order = [F.desc("length"), F.xxhash64("vec_id")]
    packed = f"{new_work_dir(spark, 'products')}/candidates"
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).select("vec_id", "vector")
     .mapInArrow(pack, "slice bigint, longest double, ids binary, own binary").write.parquet(packed))
    candidates = spark.read.parquet(packed)
    # One row per slice; later slices hold shorter vectors.
    slices = sorted(map(tuple, candidates.groupBy("slice").agg(F.max("longest")).collect()))
    longest = np.array([length for _, length in slices])
    numbers = spark.createDataFrame([(name, i) for i, (name, _) in enumerate(slices)], "slice bigint, number bigint")

    # The first bar: the k-th best score among the longest candidates.
    leaders = rows.orderBy(F.desc("length"), "vec_id").limit(LEADERS).select("vec_id", "vector").toArrow()
    leader_ids, leader_vectors = leaders.column("vec_id").to_numpy(), matrix(leaders.column("vector"), size)

    def first_bar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, own = batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), size)
            scores = own @ leader_vectors.T
            scores[ids[:, None] == leader_ids] = -np.inf
            bar = np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(ids), -np.inf)
            most = np.sqrt((own ** 2).sum(1))[:, None] * longest * (1 + 1e-9)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bar), pa.array((most >= bar[:, None]).sum(1))],
                                             ["block", "vec_id", "vector", "bar", "slices"])

    asked = blocks.mapInArrow(first_bar, "block bigint, vec_id bigint, vector array<bigint>, bar double, slices bigint")
    # One row per block and slice that it has to see.
    asked = (asked.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("vec_id", "vector", "bar"))).alias("queries"), F.max("slices").alias("slices"))
             .filter("slices > 0").select("block", "queries", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("number")))
    candidates = (candidates.join(F.broadcast(numbers), "slice").select("number", "ids", "own", F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1).cast("bigint"))).alias("block")))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for frame in frames:
            for block, ids, own, queries in zip(frame["block"], frame["ids"], frame["own"], frame["queries"]):
                if block != current:  # what is found in one slice raises the bar for the next in this task
                    if running:
                        yield _found(running)
                    q = np.array([x["vector"] for x in queries], np.float64) if len({len(x["vector"]) for x in queries}) == 1 else \
                        np.array([np.pad(x["vector"], (0, size - len(x["vector"]))) for x in queries], np.float64)
                    q = np.pad(q, ((0, 0), (0, size - q.shape[1])))
                    current, running = block, BlockSearch(np.array([x["vec_id"] for x in queries]), q, axes, head, k,
                                                          np.array([x["bar"] for x in queries]))
                running.add(np.frombuffer(ids, np.int64), np.frombuffer(own, "<i4").reshape(-1, size).astype(np.float64), axes)
        if running:
            yield _found(running)

    best = candidates.join(asked, ["block", "number"]).select("block", "ids", "own", "queries").mapInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(ranking)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _found(block: BlockSearch) -> pd.DataFrame:
    q, c, s = block.found
    return pd.DataFrame({"query_id": block.ids[q], "vec_id": c, "score": s.astype(np.int64)})
