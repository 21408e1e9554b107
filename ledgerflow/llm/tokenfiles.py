"""Files of token ids in document order, and reading them back.

The files are a Parquet table with one row per segment of some million ids: the documents in it, the
order-0 counts, and the coded blocks with their checksums (see ``idcoder``). Spark writes and commits
them, so any storage that it reaches will do and a lost executor leaves no half-written file behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.idcoder import CodedIds, decode_ids, encode_ids
from ledgerflow.llm.wordsplit import library_encoder

# A segment is closed by the document that brings it to this size.
SEGMENT_IDS = 1 << 21

SEGMENT = pa.schema([
    ("part", pa.int64()), ("first", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("counts", pa.binary()),
    ("blocks", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64()))])
SEGMENT_DDL = ("part bigint, first bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, counts binary, "
               "blocks array<binary>, checksums array<bigint>")


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0,
                      segment_ids: int = SEGMENT_IDS) -> None:
    """Encode every whole text of ``docs(doc_id, text)`` and write the ids in ascending ``doc_id`` order.

    Each document ends with ``end_id``; a null or empty text is that id alone. Null ids come first,
    and rows that repeat an id are ordered by a hash of their text. ``path`` must not exist.
    """

    def segment(part: int, first: int, held: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
        coded = encode_ids(np.concatenate([ids for _, ids in held]))
        row = (part, first, coded.n_ids, [d for d, _ in held], [len(ids) for _, ids in held], coded.counts, coded.blocks, coded.checksums)
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SEGMENT)], schema=SEGMENT)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder = TaskContext.get().partitionId(), library_encoder(tokenizer_file)
        first, size, held = 0, 0, []
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                for doc_id, ids in zip(some.column("doc_id").to_pylist(), encoder.encode(some.column("text").to_pylist())):
                    held.append((doc_id, np.append(ids, np.uint32(end_id))))
                    size += len(ids) + 1
                    if size >= segment_ids:
                        yield segment(part, first, held)
                        first, size, held = first + size, 0, []
        if held:
            yield segment(part, first, held)

    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    # Rows are megabytes long, so the writer has to look at its buffer after every few of them.
    (ordered.mapInArrow(encode, SEGMENT_DDL).write.option("parquet.block.size.row.check.min", "4")
     .option("parquet.page.size.row.check.min", "4").parquet(path))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked for, ``ids``.

    ``start`` counts the ids of all documents before it. A damaged block fails the read.
    """
    segments = spark.read.parquet(path)
    ids_type = ", ids array<bigint>" if with_ids else ""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = decode_ids(CodedIds(row["n_ids"], row["counts"], row["blocks"], row["checksums"]))
                ends = np.cumsum(row["lengths"])
                each = np.split(ids, ends[:-1])
                columns = [pa.array([row["part"]] * len(each), pa.int64()), pa.array(row["doc_ids"], pa.int64()),
                           pa.array(row["first"] + ends - row["lengths"], pa.int64()), pa.array(row["lengths"], pa.int64()),
                           pa.array([zlib.crc32(np.ascontiguousarray(d)) for d in each], pa.int64())]
                names = ["part", "doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([d.astype(np.int64) for d in each], pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    read = segments.mapInArrow(decode, "part bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ids_type)
    # One row per writing task.
    sizes = {r["part"]: r["n"] for r in segments.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    before, offsets = 0, []
    for part in sorted(sizes):
        offsets.append((part, before))
        before += sizes[part]
    parts = spark.createDataFrame(offsets, "part bigint, before bigint")
    return read.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *(["ids"] if with_ids else []))
