"""Byte-pair encoding and decoding of whole texts.

A word is one array of part boundaries and, beside it, the merge rank of every two neighbouring
parts. The smallest rank is found by a scan, its boundary is deleted and the two ranks next to it are
looked up again, until no neighbours can merge. Words are short, so the scan beats any queue; the rare
run of hundreds of letters without a break keeps its parts linked and its ranks in a heap instead.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.wordsplit import WordEncoder

NO_MERGE = 1 << 62
# Bytes up to which a word is merged by scanning its ranks, whose time grows with the square of the length.
SHORT_WORD = 256


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from
    U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(rest)}}


class BytePairCodec:
    """Encoder and decoder for a byte-level vocabulary file with merges in order of rank."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        letters = byte_letters()
        vocabulary = described["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        text_of = {i: t.encode() for t, i in self.special.items()}
        as_bytes = {t: bytes(letters[c] for c in t) for t in vocabulary if t not in self.special}
        text_of |= {vocabulary[t]: b for t, b in as_bytes.items()}
        self.ids = {b: vocabulary[t] for t, b in as_bytes.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"]]
        self.ranks = {(as_bytes[a], as_bytes[b]): rank for rank, (a, b) in enumerate(merges)}
        sizes = np.array([len(text_of.get(i, b"")) for i in range(max(text_of) + 1)])
        self.token_size, self.token_start = sizes, np.cumsum(sizes) - sizes
        self.token_bytes = np.frombuffer(b"".join(text_of.get(i, b"") for i in range(len(sizes))), np.uint8)
        self.words = WordEncoder(lambda words: [self.encode_word(w.encode()) for w in words], self._with_special,
                                 list(self.special), spaced=True)
        self.plain = WordEncoder(lambda words: [self.encode_word(w.encode()) for w in words], self._with_special,
                                 [], spaced=True)

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word: merge the neighbours of lowest rank, the first of equals, until none is left."""
        if word in self.ids and len(word) == 1:
            return [self.ids[word]]
        if len(word) > SHORT_WORD:
            return self._encode_long_word(word)
        ranks, bounds = self.ranks, list(range(len(word) + 1))
        beside = [ranks.get((word[i:i + 1], word[i + 1:i + 2]), NO_MERGE) for i in range(len(word) - 1)]
        while beside:
            least = min(beside)
            if least == NO_MERGE:
                break
            at = beside.index(least)
            del bounds[at + 1], beside[at]
            if at < len(beside):
                beside[at] = ranks.get((word[bounds[at]:bounds[at + 1]], word[bounds[at + 1]:bounds[at + 2]]), NO_MERGE)
            if at:
                beside[at - 1] = ranks.get((word[bounds[at - 1]:bounds[at]], word[bounds[at]:bounds[at + 1]]), NO_MERGE)
        return [self.ids[word[a:b]] for a, b in zip(bounds, bounds[1:])]

    def _encode_long_word(self, word: bytes) -> list[int]:
        """The same merges with a heap of ranks; entries whose parts have changed since are passed over."""
        n, ranks = len(word), self.ranks
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that begins at each byte
        heap = [(rank, i, i + 1, i + 2) for i in range(n - 1) if (rank := ranks.get((word[i:i + 1], word[i + 1:i + 2]))) is not None]
        heapify(heap)
        while heap:
            _, left, right, stop = heappop(heap)
            if end[left] != right or end[right] != stop:
                continue
            end[left], end[right] = stop, -1
            if stop < n:
                before[stop] = left
            for a in (before[left], left):
                b = end[a] if a >= 0 else n
                if b < n and (rank := ranks.get((word[a:b], word[b:end[b]]))) is not None:
                    heappush(heap, (rank, a, b, end[b]))
        ids, at = [], 0
        while at < n:
            ids.append(self.ids[word[at:end[at]]])
            at = end[at]
        return ids

    def _with_special(self, text: str) -> np.ndarray:
        """A text that holds special strings: each becomes its own id, the earliest and longest first."""
        parts = []
        while text:
            found = min(((text.find(s), -len(s), s) for s in self.special if s in text), default=None)
            before = text[:found[0]] if found else text
            parts += self.plain.encode([before])
            if not found:
                break
            parts.append(np.array([self.special[found[2]]], np.uint32))
            text = text[found[0] + len(found[2]):]
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        return self.words.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of ids; bytes that form no character become U+FFFD."""
        size = self.token_size[ids]
        total = np.cumsum(size)
        at = np.repeat(self.token_start[ids] - (total - size), size)
        at += np.arange(len(at))
        raw = self.token_bytes[at].tobytes()
        return raw.decode("utf-8", "replace").encode()


@lru_cache(1)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids)`` with the token ids of every whole text; a null or empty text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, _ in _encoded(batches, tokenizer_file):
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32()))], ["doc_id", "ids"])

    return _texts(docs).mapInArrow(run, "doc_id bigint, ids array<int>")


def round_trip_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every whole text of ``docs(doc_id, text)`` and return digests of both.

    One row per input row: ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (the decoded text in UTF-8). Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, of in _encoded(batches, tokenizer_file):
            yield pa.RecordBatch.from_arrays([
                doc_ids, pa.array([len(i) for i in ids], pa.int64()),
                pa.array([hashlib.sha256(np.ascontiguousarray(i, "<u4")).hexdigest() for i in ids]),
                pa.array([hashlib.sha256(of.decode(i)).hexdigest() for i in ids]),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.Array, list[np.ndarray], BytePairCodec]]:
    """A few hundred documents at a time, so that memory does not follow the batch size."""
    of = codec(path)
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            yield part.column("doc_id"), of.encode(part.column("text").to_pylist()), of
