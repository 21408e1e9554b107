"""WARC archives of web pages, written and read as a table of payload chunks.

A payload of any size travels as rows of one record id and rising chunk numbers, so neither writer nor
reader holds more than a chunk. Readers carry the SHA-1 of the payload along: each chunk row has the
digest up to its end, and the last one has that of the whole payload. Every record is a gzip member
of its own, as archive readers expect.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
# Smaller payloads are stored again: a reference would save nothing.
LEAST_REVISIT_BYTES = 1_000
_RECORD = "tag:ledgerflow,2025:record/"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"


def chunked(payloads: DataFrame, columns: list[str], chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``payload`` cut into rows of ``columns``, ``chunk_no`` and ``data``, in order; an empty one gives one row."""
    last = F.greatest(F.ceil(F.length("payload") / chunk_bytes) - 1, F.lit(0)).cast("int")
    numbers = payloads.select(*columns, "payload", F.explode(F.sequence(F.lit(0), last)).alias("chunk_no"))
    return numbers.select(*columns, "chunk_no", F.substring(F.col("payload"), F.col("chunk_no") * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data"))


def payload_digests(chunks: DataFrame) -> DataFrame:
    """``(record_id, payload_bytes, payload_digest)`` of a chunk table whose rows lie in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record, size, digest, rows = None, 0, None, []
        for batch in batches:
            for record_id, chunk_no, data in zip(*(batch.column(c) for c in ("record_id", "chunk_no", "data"))):
                if chunk_no.as_py() == 0:
                    if digest:
                        rows.append((record, size, digest.hexdigest()))
                    record, size, digest = record_id.as_py(), 0, hashlib.sha1()
                digest.update(data.as_buffer())
                size += len(data.as_buffer())
            yield _rows(rows)
            rows = []
        yield _rows([(record, size, digest.hexdigest())] if digest else [])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                                          ["record_id", "payload_bytes", "payload_digest"])

    return chunks.select("record_id", "chunk_no", "data").mapInArrow(run, "record_id bigint, payload_bytes bigint, payload_digest string")


def with_revisits(digests: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Adds ``refers_to``: for payloads of at least ``least_bytes`` that recur, the largest record id with it.

    It is null on that record itself, on smaller payloads and on those that occur once.
    """
    large = digests.filter(F.col("payload_bytes") >= least_bytes)
    stored = large.groupBy("payload_digest", "payload_bytes").agg(F.max("record_id").alias("stored"), F.count("*").alias("n")).filter("n > 1")
    return (digests.join(stored.drop("n"), ["payload_digest", "payload_bytes"], "left")
            .withColumn("refers_to", F.when(F.col("stored") != F.col("record_id"), F.col("stored"))).drop("stored"))


def record_headers(record_id: int, url: str | None, size: int, digest: str, refers_to: int | None) -> tuple[bytes, bytes]:
    """The WARC header of a record, and the HTTP header that opens its block."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{_RECORD}{record_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
             f"Content-Length: {len(http) + (size if refers_to is None else 0)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=_URL_CHARACTERS)}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_RECORD}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(lines).encode() + _END, http


_URL_CHARACTERS = "".join(map(chr, range(0x21, 0x7F)))


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write a chunk table as ``.warc.gz`` files under ``folder``; returns ``(file, records)`` for each.

    ``chunks`` has ``record_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``refers_to``,
    ``chunk_no`` and ``data``, the chunks of a record in order. Files that a lost or repeated task
    left behind are not in the result, which is the list to read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(path)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        records, member = 0, None
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                columns = [batch.column(c) for c in ("record_id", "url", "payload_bytes", "payload_digest", "refers_to", "chunk_no")]
                for at, (record_id, url, size, digest, refers_to, chunk_no) in enumerate(zip(*(c.to_pylist() for c in columns))):
                    if chunk_no == 0:
                        if member:
                            out.write(member.compress(_END) + member.flush())
                        member = zlib.compressobj(wbits=31)
                        out.write(member.compress(b"".join(record_headers(record_id, url, size, digest, refers_to))))
                        records += 1
                    if refers_to is None:
                        out.write(member.compress(batch.column("data")[at].as_buffer()))
            if member:
                out.write(member.compress(_END) + member.flush())
        yield pa.RecordBatch.from_arrays([pa.array([name] if records else [], pa.string()), pa.array([records] if records else [], pa.int64())], ["file", "records"])

    wanted = chunks.select("record_id", "url", "payload_bytes", "payload_digest", "refers_to", "chunk_no", "data")
    wanted.mapInArrow(run, "file string, records bigint").write.parquet(f"{folder}/written")
    return chunks.sparkSession.read.parquet(f"{folder}/written")


class ArchiveStream:
    """Bytes of a file of gzip members, decompressed a chunk at a time."""

    def __init__(self, source, chunk_bytes: int):
        self.source, self.chunk, self.ready, self.packed, self.member = source, chunk_bytes, b"", b"", None

    def _more(self) -> bool:
        if not self.packed:
            self.packed = self.source.read(self.chunk)
            if not self.packed:
                return False
        self.member = self.member or zlib.decompressobj(wbits=31)
        self.ready += self.member.decompress(self.packed, self.chunk)
        self.packed = self.member.unconsumed_tail
        if self.member.eof:
            self.packed, self.member = self.member.unused_data, None
        return True

    def until(self, mark: bytes) -> bytes | None:
        """Everything before ``mark``, which is passed over; None at the end of the file."""
        while mark not in self.ready:
            if not self._more():
                return None
        found, _, self.ready = self.ready.partition(mark)
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in pieces of at most a chunk; one empty piece if there are none."""
        while size > 0 and (len(self.ready) >= min(size, self.chunk) or self._more()):
            if len(self.ready) >= min(size, self.chunk):
                piece, self.ready = self.ready[:min(size, self.chunk)], self.ready[min(size, self.chunk):]
                size -= len(piece)
                yield piece
        if size > 0:
            raise ValueError("an archive ends within a record")


def _fields(header: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in header.decode("utf-8", "replace").split("\r\n")[1:])}


def _record_id(uri: str | None) -> int | None:
    """The id in a record's URI; a record without an id was written as ``None``."""
    name = (uri or "None").strip("<>").removeprefix(_RECORD)
    return None if name == "None" else int(name)


CHUNK = pa.schema([("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                   ("chunk_no", pa.int64()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())])


def read_archives(spark: SparkSession, folder: str, written: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of the archives listed in ``written(file)``.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the end of each chunk, so the row
    marked ``last`` describes the whole. A revisit has one row without data, and both values from its
    header. A payload that does not match its record's digest fails the read. ``with_data`` False
    leaves ``data`` null.
    """

    def records(stream: ArchiveStream) -> Iterator[tuple]:
        while (header := stream.until(_END)) is not None:
            f = _fields(header)
            record_id = _record_id(f["warc-record-id"])
            refers = f.get("warc-refers-to")
            stated = base64.b32decode(f["warc-payload-digest"].removeprefix("sha1:")).hex()
            about = (record_id, f.get("warc-target-uri"), f["warc-type"], _record_id(refers))
            size = int(_fields(stream.until(_END))["content-length"])
            if refers:
                yield (*about, 0, None, size, stated, True)
            else:
                digest, done = hashlib.sha1(), 0
                for n, piece in enumerate(stream.take(size) if size else [b""]):
                    digest.update(piece)
                    done += len(piece)
                    yield (*about, n, piece if with_data else None, done, digest.hexdigest(), done == size)
                if digest.hexdigest() != stated:
                    raise ValueError(f"record {record_id} does not match its digest")
            stream.until(_END)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with files.open_input_stream(f"{path}/{name}", compression=None) as source:
                    rows, held = [], 0
                    for row in records(ArchiveStream(source, chunk_bytes)):
                        rows.append(row)
                        held += len(row[5] or b"") + 200
                        if held > 8 * chunk_bytes:
                            yield _chunk_rows(rows)
                            rows, held = [], 0
                    yield _chunk_rows(rows)

    ddl = ("record_id bigint, url string, record_type string, refers_to bigint, chunk_no bigint, data binary, payload_bytes bigint, "
           "payload_digest string, last boolean")
    return written.select("file").repartition(max(1, written.count())).mapInArrow(run, ddl)


def _chunk_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(CHUNK)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, CHUNK)], schema=CHUNK)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive every row of ``pages(page_id, url, html)`` under ``folder`` and return the list of files.

    Payloads are the html in UTF-8, a null one being empty. Of equal payloads of at least 1000 bytes
    the one with the largest ``page_id`` is stored and the others refer to it.
    """
    spark = pages.sparkSession
    payloads = pages.select(F.col("page_id").cast("bigint").alias("record_id"), "url",
                            F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    with_revisits(payload_digests(chunked(payloads, ["record_id"]))).write.parquet(f"{folder}/digests")
    known = spark.read.parquet(f"{folder}/digests").withColumnRenamed("record_id", "id")
    # The digest in the condition keeps rows that repeat a page id apart.
    matched = payloads.join(known.distinct(), F.col("record_id").eqNullSafe(F.col("id")) & (F.sha1("payload") == F.col("payload_digest")))
    return write_archives(chunked(matched, ["record_id", "url", "payload_bytes", "payload_digest", "refers_to"]), folder)
