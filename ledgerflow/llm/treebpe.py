"""Byte-pair encoding and decoding by rank files, with a segment tree over the bytes of each word.

A rank file lists byte strings in the order in which they were learned. A word starts as single bytes,
and the two neighbouring parts whose joined bytes have the lowest rank are merged, the leftmost of
equals first, until no joined pair is listed. The tree has one leaf for each byte position: the rank of
the pair of parts that begins there. Its root is the leftmost lowest rank, and a merge changes three
leaves, so a word of any length takes time in proportion to its length and the logarithm of it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.wordsplit import LETTER, NUMBER, SPACE, WordEncoder, every_character

# Leaf of a position where no mergeable pair begins; it stands above every rank and position.
NO_PAIR = 1 << 62
_POSITION_BITS = 32
# Documents encoded at once, so that memory does not follow the size of a batch.
_DOCUMENTS = 512


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Class of every code point by the Unicode version of the library whose ids are matched."""
    table = np.zeros(0x110000, np.uint8)
    every = every_character()
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        # With single bytes as its only tokens, the library returns the characters that match.
        single = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        found = bytes(single.encode_ordinary(every)).decode()
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    return table


class PairTree:
    """Segment tree whose leaves hold a rank and its position in one number, and each node the lesser child."""

    def __init__(self, ranks: list[int | None]):
        self.size = size = len(ranks)
        leaves = [NO_PAIR if rank is None else rank << _POSITION_BITS | at for at, rank in enumerate(ranks)]
        self.nodes = nodes = [NO_PAIR] * size + leaves
        for at in range(size - 1, 0, -1):
            left, right = nodes[2 * at], nodes[2 * at + 1]
            nodes[at] = left if left < right else right

    def first_lowest(self) -> int | None:
        """Position of the lowest rank, the leftmost of equals; None when no pair is left."""
        least = self.nodes[1]
        return None if least == NO_PAIR else least & (1 << _POSITION_BITS) - 1

    def put(self, at: int, rank: int | None) -> None:
        """Set the rank at one position; stops climbing where a node keeps its value."""
        nodes = self.nodes
        value = NO_PAIR if rank is None else rank << _POSITION_BITS | at
        at += self.size
        nodes[at] = value
        while at > 1:
            beside = nodes[at ^ 1]
            if beside < value:
                value = beside
            at >>= 1
            if nodes[at] == value:
                return
            nodes[at] = value


class RankedCodec:
    """Encoder and decoder for a rank file with lines of base64 bytes and rank."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.words = WordEncoder(lambda words: [self.encode_word(w.encode()) for w in words], lambda text: [], [], spaced=True,
                                 classes=character_classes())

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one word; a word that is listed itself is one id, whether merges reach it or not."""
        ranks = self.ranks
        if (whole := ranks.get(word)) is not None:
            return [whole]
        n = len(word)
        following = list(range(1, n + 1))  # where the part after the one at this position begins
        before = list(range(-1, n))
        tree = PairTree([ranks.get(word[at:at + 2]) for at in range(n - 1)] + [None])
        while (left := tree.first_lowest()) is not None:
            gone = following[left]
            end = following[left] = following[gone]
            before[end] = left
            tree.put(gone, None)
            tree.put(left, ranks.get(word[left:following[end]]) if end < n else None)
            if left:
                tree.put(before[left], ranks.get(word[before[left]:end]))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[word[at:following[at]]])
            at = following[at]
        return ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts, each distinct word encoded once; a null or empty text has none."""
        return self.words.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(1)
def ranked_codec(path: str) -> RankedCodec:
    """The codec of a rank file, kept per Python worker."""
    return RankedCodec(path)


def encode_by_ranks(docs: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, ids)`` with the token ids of every whole text of ``docs(doc_id, text)``.

    One row per input row, repeated rows and null ids included. A null or empty text has no ids;
    strings that stand for special tokens elsewhere are ordinary text here.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, _ in _encoded(batches, rank_file):
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32()))], ["doc_id", "ids"])

    return _texts(docs).mapInArrow(run, "doc_id bigint, ids array<int>")


def decode_by_ranks(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, data)`` with the bytes of every row of ``encoded(doc_id, ids)``; null ids count as none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = ranked_codec(rank_file)
        for batch in batches:
            data = [of.decode(np.asarray(ids.as_py() or [], np.int64)) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(data, pa.binary())], ["doc_id", "data"])

    return encoded.select(F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")).mapInArrow(run, "doc_id bigint, data binary")


def ranked_round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every whole text of ``docs(doc_id, text)``, decode the ids and return digests of both.

    One row per input row: ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (the decoded bytes). Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, of in _encoded(batches, rank_file):
            yield pa.RecordBatch.from_arrays([
                doc_ids, pa.array([len(i) for i in ids], pa.int64()),
                pa.array([hashlib.sha256(np.ascontiguousarray(i, "<u4")).hexdigest() for i in ids], pa.string()),
                pa.array([hashlib.sha256(of.decode(i)).hexdigest() for i in ids], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(docs).mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.Array, list[np.ndarray], RankedCodec]]:
    of = ranked_codec(path)
    for batch in batches:
        for at in range(0, batch.num_rows, _DOCUMENTS):
            part = batch.slice(at, _DOCUMENTS)
            yield part.column("doc_id"), of.encode(part.column("text").to_pylist()), of
