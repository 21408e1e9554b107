"""Token codecs, token files, vector searches and page archives on small made-up rows."""

import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import bpe, idcoder, neighbours, tokenfiles, topk, warc, wordsplit
from ledgerflow.session import new_work_dir

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [None, "", " ", "\n\n a", "it's 'sure 's!'s ''s I'll'll", "x  \n", "<|endoftext|>hi <|endoftext|>", "ΑΣ ΣΑΣ. İstanbul é",
             "１２３ ½ 🙂🙂", "a b\u0085c", "long " * 20_000, "long " * 20_000]


def random_texts(n):
    rng = random.Random(1)
    return ["".join(rng.choice("ab'srtvel dm \n\t.,!1é́Σ中🙂") for _ in range(rng.randrange(1, 40))) for _ in range(n)]


@pytest.mark.parametrize("path", [BYTE_FILE, WORD_FILE])
def test_word_splitting_equals_the_library(path):
    texts = ODD_TEXTS + random_texts(3_000)
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids.tolist() for ids in wordsplit.library_encoder(path).encode(texts)] == want


def alike_words(n):
    """Two different words of 2 ** n letters whose sums under any polynomial key modulo 2 ** 64 agree."""
    a, b = "a", "b"
    for _ in range(n):
        a, b = a + b, b + a
    return a, b


@pytest.mark.parametrize("path", [BYTE_FILE, WORD_FILE])
def test_words_with_equal_keys_keep_their_own_ids(path):
    a, b = alike_words(11)
    texts = [a, b, f"{b} {a} {b}"]
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert want[0] != want[1] and [ids.tolist() for ids in wordsplit.library_encoder(path).encode(texts)] == want


@pytest.mark.parametrize("path", [BYTE_FILE, WORD_FILE])
def test_long_texts_are_cut_between_words(path, monkeypatch):
    monkeypatch.setattr(wordsplit, "BATCH_CHARS", 50)
    text = " ".join(random_texts(500)) + "x" * 300 + "it's" * 100 + "。中" * 200 + " " * 200
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert wordsplit.library_encoder(path).encode(["a", text, "b"])[1].tolist() == want


def test_long_unbroken_words_take_the_same_merges():
    rng, of = random.Random(8), bpe.codec(BYTE_FILE)
    for letters in ("a", "ab", "etaoinsh"):
        word = "".join(rng.choice(letters) for _ in range(20_000))
        assert of.encode_word(word.encode()) == Tokenizer.from_file(BYTE_FILE).encode(word, add_special_tokens=False).ids


def test_byte_pair_codec_equals_the_library(spark):
    texts, tokenizer = ODD_TEXTS + random_texts(500), Tokenizer.from_file(BYTE_FILE)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in bpe.round_trip_digests(docs, BYTE_FILE).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[i].n_tokens == len(ids) and found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("ids", [[], [7], [0] * 5_000, np.random.default_rng(2).choice(4, 60_000, p=[0.97, 0.01, 0.01, 0.01]).tolist(), list(range(70_000)), [1, 2, 3, 50_000] * 3_000,
                                 np.random.default_rng(1).integers(0, 50_000, 30_000).tolist()])
def test_coded_ids_come_back(ids):
    coded = idcoder.encode_ids(np.array(ids, np.uint32))
    assert idcoder.decode_ids(coded).tolist() == ids


def test_repeats_are_learned_once_in_two_thousand_ids():
    coded = idcoder.encode_ids(np.tile(np.random.default_rng(1).integers(0, 50_000, 150), 40))
    assert sum(map(len, coded.blocks)) < 3_000


def test_a_damaged_block_is_found():
    coded = idcoder.encode_ids(np.arange(10_000) % 321)
    coded.blocks[2] = bytes([coded.blocks[2][0] ^ 255]) + coded.blocks[2][1:]
    with pytest.raises(ValueError):
        idcoder.decode_ids(coded)


def test_token_files_keep_document_order(spark):
    texts = dict(enumerate(ODD_TEXTS + random_texts(200)))
    docs = spark.createDataFrame([(i * 3, t) for i, t in texts.items()], "doc_id bigint, text string").repartition(5)
    path = f"{new_work_dir(spark, 't')}/ids"
    tokenfiles.write_token_files(docs, BYTE_FILE, path, segment_ids=3_000)
    found, start = tokenfiles.read_token_files(spark, path).orderBy("doc_id").collect(), 0
    tokenizer = Tokenizer.from_file(BYTE_FILE)
    for (i, text), row in zip(texts.items(), found, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (i * 3, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("step", [2_048, 16])
def test_largest_products_equal_a_full_scan(spark, monkeypatch, step):
    for name in ("STEP", "QUERY_BLOCK", "LEADERS"):
        monkeypatch.setattr(topk, name, step)
    monkeypatch.setattr(topk, "SLICE_STEPS", 2)
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(700, 12)) * rng.integers(1, 900, (700, 1))).astype(int)
    vectors[10:20] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (5, vectors[5].tolist())]
    found = topk.top_inner_products(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").repartition(4), "vec_id % 7 = 0", 10)
    want = []
    for q in range(0, 700, 7):
        scores = vectors @ vectors[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:10]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == want
    few = spark.createDataFrame(rows[:3], "vec_id bigint, vector array<bigint>")
    assert topk.top_inner_products(few, "vec_id = 0", 10).count() == 2 and topk.top_inner_products(few.limit(0), "true").count() == 0


@pytest.mark.parametrize("cell_rows", [8_192, 60])
def test_linked_vectors_equal_a_full_scan(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(neighbours, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(120, 20))
    vectors = np.concatenate([centres, centres[:60] + rng.normal(size=(60, 20)) * 0.2, centres[:1] + rng.normal(size=(150, 20)) * 0.15]).astype(np.float32)
    rows = [(i + 1, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(0, vectors[3].tolist()), (2000, vectors[3].tolist()), (2001, None), (2002, [0.0] * 20), (2003, [float("nan")] + [1.0] * 19), (2004, [None] + [1.0] * 19), (2005, [])]
    found = {r.vec_id: r for r in neighbours.linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), 0.95).collect()}
    ids = [i for i, v in rows[:-5]]
    unit = np.array([v for _, v in rows[:-5]])
    unit /= np.sqrt((unit ** 2).sum(1))[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    label = np.array(ids)
    for _ in ids:
        label = np.minimum(label, np.where(near, label, 1 << 40).min(1))
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {
        **{i: (int(n), int(c), i == c) for i, n, c in zip(ids, near.sum(1), label)}, **{i: (0, i, True) for i in range(2001, 2006)}}


def test_linking_vectors_writes_no_copies_for_each_slice(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 50)
    rng, tables = np.random.default_rng(4), {}
    for rows in (500, 2_000):
        monkeypatch.setattr(neighbours, "new_work_dir", lambda *_: str(tmp_path / f"{rows}"))
        vectors = [(i, v) for i, v in enumerate(rng.normal(size=(rows, 16)).tolist())]
        linked = neighbours.linked_vectors(spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>"), 0.95)
        assert linked.count() == rows
        slices = spark.read.parquet(str(tmp_path / f"{rows}" / "slices"))
        tables[rows] = sum(len(r.v) for r in slices.select("v").collect())
    assert tables == {500: 500 * 16 * 8, 2_000: 2_000 * 16 * 8}


def test_archives_hold_each_payload_once(spark):
    big = "<p>" + "é" * 30_000 + "\r\n\r\n</p>"
    pages = [(1, "http://a.test/x y", big), (2, None, "small"), (3, "http://a.test/3", "small"), (4, "u", big), (9, "v", big), (5, "w", None), (6, "w", ""), (None, "n", "no id")]
    folder = new_work_dir(spark, "t")
    written = warc.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2), folder)
    rows = warc.read_archives(spark, folder, written, chunk_bytes=4_096).collect()
    assert max(len(r.data or b"") for r in rows) <= 4_096
    for page_id, _, html in pages:
        payload = (html or "").encode()
        own = sorted((r for r in rows if r.record_id == page_id), key=lambda r: r.chunk_no)
        last = own[-1]
        assert [r.last for r in own] == [False] * (len(own) - 1) + [True]
        assert (last.payload_bytes, last.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if page_id in (1, 4):
            assert (last.record_type, last.refers_to, last.data) == ("revisit", 9, None)
        else:
            assert last.record_type == "response" and last.refers_to is None and b"".join(r.data for r in own) == payload
    files = [f"{folder}/{r.file}" for r in written.collect()]
    text = b"".join(gzip.open(f.removeprefix("file://")).read() for f in files)
    assert text.count(b"WARC/1.1\r\n") == len(pages)


def test_packed_batches_survive_extra_columns(spark):
    docs = spark.createDataFrame([(1, "one two", "a"), (2, None, "b")], "doc_id bigint, text string, ids string")
    assert bpe.encode_documents(docs, BYTE_FILE).agg(F.sum(F.size("ids"))).first()[0] == 2


def test_carries_are_added_together_and_passed_on():
    words = np.array([7, 0xFFFFFFFF, 0xFFFFFFFE, 5], np.uint32)
    idcoder._carry(words, np.array([2, 3, 2]))
    assert words.tolist() == [8, 0, 0, 6]
