"""Byte-pair encoding by rank files against the tiktoken library and against repeated scanning."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from ledgerflow.llm import jobs, treebpe

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CODEC = treebpe.ranked_codec(RANK_FILE)
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=CODEC.ranks, special_tokens={})


def odd_texts():
    rng = random.Random(5)
    mixed = ["".join(rng.choice("ab'srtvel dm \n\t.,!1é́Σ中🙂\x1c\x85　") for _ in range(rng.randrange(1, 40))) for _ in range(3_000)]
    return [None, "", " ", "<|endoftext|>", "it's 'sure I'll'll", "long " * 30_000, "\U00010ee7a\U00016ea71", *mixed, mixed[0]]


def test_documents_equal_the_library(spark, tmp_path):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "y")], "doc_id bigint, text string, ids string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in jobs.ranked_byte_pair_round_trip(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        ids = LIBRARY.encode_ordinary(text or "")
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_ids_and_bytes_come_back_as_columns(spark):
    docs = spark.createDataFrame(list(enumerate(odd_texts()[:200])), "doc_id bigint, text string")
    encoded = treebpe.encode_by_ranks(docs, RANK_FILE)
    assert {r.doc_id: bytes(r.data) for r in treebpe.decode_by_ranks(encoded, RANK_FILE).collect()} == {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert treebpe.encode_by_ranks(docs.limit(0), RANK_FILE).count() == 0


@pytest.mark.parametrize("letters", ["ab", "etaoinsh", "é中"])
def test_long_unbroken_words(letters):
    rng = random.Random(6)
    word = "".join(rng.choice(letters) for _ in range(30_000))
    assert CODEC.encode([word])[0].tolist() == LIBRARY.encode_ordinary(word)


def test_tree_finds_the_leftmost_lowest_rank():
    rng = random.Random(7)
    for size in (1, 2, 3, 7, 64, 100):
        ranks = [rng.choice([None, *range(5)]) for _ in range(size)]
        tree = treebpe.PairTree(ranks)
        for _ in range(200):
            known = [r for r in ranks if r is not None]
            assert tree.first_lowest() == (ranks.index(min(known)) if known else None)
            at = rng.randrange(size)
            ranks[at] = rng.choice([None, *range(5)])
            tree.put(at, ranks[at])
