"""Packing token sequences into training windows of a fixed length.

Each partition keeps a fixed number of open windows and reads its documents once. A piece goes to
the open window that it fills best. When it fits in none, it first tops up the fullest window, which
is then closed, so closed windows carry no padding. The windows still open at the end of every
partition are merged in a second pass over a small table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.wordsplit import library_encoder
from ledgerflow.session import new_work_dir

WINDOW = 2048
OPEN_WINDOWS = 32
# Partitions whose left-over windows are merged by one task.
MERGED_PARTITIONS = 64
_MERGE_BIT = 1 << 62  # set in the sequence ids of the merging pass

PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                   ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                   ("ids", pa.binary()), ("part", pa.int64())])
PIECE_DDL = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, "
             "offset bigint, ids binary, part bigint")


class Packer:
    """Open windows of one partition. A piece is ``(doc_id, start, doc_tokens, ids)``."""

    def __init__(self, window: int, open_windows: int, first_sequence: int):
        self.window, self.limit, self.next_sequence = window, open_windows, first_sequence
        self.open: list[tuple[int, list]] = []  # (ids held, pieces)
        self.closed: list[tuple] = []

    def add(self, doc_id: int | None, start: int, doc_tokens: int, ids: np.ndarray) -> None:
        while len(ids) >= self.window:
            self._close([(doc_id, start, doc_tokens, ids[:self.window])])
            start, ids = start + self.window, ids[self.window:]
        if not len(ids):
            return
        fitting = [i for i, (held, _) in enumerate(self.open) if held + len(ids) <= self.window]
        if fitting:
            at = max(fitting, key=lambda i: self.open[i][0])
        elif len(self.open) < self.limit:
            at = len(self.open)
            self.open.append((0, []))
        else:
            at = max(range(len(self.open)), key=lambda i: self.open[i][0])
            held, pieces = self.open[at]
            head = self.window - held
            self._close([*pieces, (doc_id, start, doc_tokens, ids[:head])])
            start, ids = start + head, ids[head:]
            self.open[at] = (0, [])
        held, pieces = self.open[at]
        pieces.append((doc_id, start, doc_tokens, ids))
        if held + len(ids) == self.window:
            self._close(pieces)
            del self.open[at]
        else:
            self.open[at] = (held + len(ids), pieces)

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            crc = zlib.crc32(np.ascontiguousarray(ids, "<u4"))
            self.closed.append((doc_id, start, len(ids), crc, doc_tokens, self.next_sequence, offset, None, None))
            offset += len(ids)
        self.next_sequence += 1

    def take_closed(self) -> pa.RecordBatch:
        rows, self.closed = self.closed, []
        return _batch(rows)

    def left_over(self, part: int) -> pa.RecordBatch:
        """Pieces of the windows still open, with their ids, for the merging pass."""
        return _batch([(d, s, len(ids), None, n, None, None, np.ascontiguousarray(ids, "<u4").tobytes(), part)
                       for _, pieces in self.open for d, s, n, ids in pieces])

    def finish(self) -> None:
        """Close what is left: whole windows, then lengths that are powers of two, which need no padding."""
        pieces = [p for _, window in self.open for p in window]
        self.open = []
        total = sum(len(p[3]) for p in pieces)
        while total:
            size = min(self.window, 1 << (total.bit_length() - 1))
            taken, room = [], size
            while room:
                doc_id, start, doc_tokens, ids = pieces.pop(0)
                taken.append((doc_id, start, doc_tokens, ids[:room]))
                if len(ids) > room:
                    pieces.insert(0, (doc_id, start + room, doc_tokens, ids[room:]))
                room -= len(taken[-1][3])
            self._close(taken)
            total -= size


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(PIECE)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECE)], schema=PIECE)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, window: int = WINDOW,
                   open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack every text of ``docs(doc_id, text)`` into windows of at most ``window`` token ids.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers), ``doc_tokens`` (ids of the
    whole document, ``end_id`` included), ``sequence_id`` and ``offset`` in that sequence. Each id
    lies in exactly one piece. A null or empty text is its end id alone; rows with equal or null
    ``doc_id`` are packed as separate documents. ``window`` must be a power of two.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    spark = docs.sparkSession

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        packer, encoder = Packer(window, open_windows, part << 36), library_encoder(tokenizer_file)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for at in range(0, len(doc_ids), 512):  # so that only a few hundred texts are held as ids
                texts = batch.column("text").slice(at, 512).to_pylist()
                for doc_id, ids in zip(doc_ids[at:at + 512], encoder.encode(texts)):
                    packer.add(doc_id, 0, len(ids) + 1, np.append(ids, np.uint32(end_id)))
                yield packer.take_closed()
        yield packer.left_over(part)

    work = new_work_dir(spark, "packing")
    docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(pack, PIECE_DDL).write.parquet(f"{work}/pieces")
    pieces = spark.read.parquet(f"{work}/pieces")

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
        packer = Packer(window, open_windows, _MERGE_BIT + (table.column("part")[0].as_py() // MERGED_PARTITIONS << 24))
        for row in table.select(["doc_id", "start", "doc_tokens", "ids"]).to_pylist():
            packer.add(row["doc_id"], row["start"], row["doc_tokens"], np.frombuffer(row["ids"], "<u4"))
        packer.finish()
        return pa.Table.from_batches([packer.take_closed()])

    merged = (pieces.filter(F.col("part").isNotNull()).groupBy(F.floor(F.col("part") / MERGED_PARTITIONS))
              .applyInArrow(merge, PIECE_DDL))
    return pieces.filter(F.col("part").isNull()).union(merged).drop("ids", "part")
