"""Fingerprints, toxicity, languages, packing and licence notices on small made-up texts."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import language, licences, packing, simhash, toxicity
from ledgerflow.llm.components import connected_components
from ledgerflow.session import new_work_dir

DOC = "doc_id bigint, text string, bits string, score string, part string"
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, texts):
    """Rows with further columns whose names the operations use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], DOC).repartition(3)


def smallest_reachable(n, linked):
    label = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if linked(a, b):
                    label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint"), new_work_dir(spark, "t")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200}


def test_close_fingerprints_meet_in_some_shard_and_in_crowds(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = list({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (1 << 64) - 1 for b in base for _ in range(5)})
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    want = smallest_reachable(len(values), lambda a, b: (values[a] ^ values[b]).bit_count() <= 2)
    prints = spark.createDataFrame([(v,) for v in signed], "bits bigint")
    for shard_rows, crowd_rows in ((20, 1000), (20, 5), (10_000, 10_000)):
        work = new_work_dir(spark, "t")
        found = dict(connected_components(simhash.close_links(prints, 2, work, shard_rows, crowd_rows), f"{work}/g").collect())
        groups = {}
        for i, v in enumerate(signed):
            groups.setdefault(found.get(v, v), set()).add(want[i])
        assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want))


def test_crowds_apart_are_split_and_one_crowd_is_not(spark):
    rng = random.Random(8)
    values = np.array(sorted({c ^ 1 << i ^ 1 << j for c in [rng.getrandbits(64) for _ in range(4)] for i in range(0, 64, 16) for j in range(64)}), np.uint64)
    rows = spark.createDataFrame([(0, b) for b in values.view(np.int64).tolist()], "shard bigint, bits bigint")
    close = np.bitwise_count(values[:, None] ^ values) <= 2
    for crowd_rows, splits_all in ((300, True), (30, False)):
        fitting, tight = simhash.split_crowds(rows, 2, crowd_rows, new_work_dir(spark, "t"))
        shards = {"tight": {r.bits for r in tight.collect()}}
        for r in fitting.collect():
            shards.setdefault(r.shard, set()).add(r.bits)
        assert splits_all == (not shards["tight"])
        assert all(len(s) <= crowd_rows for name, s in shards.items() if name != "tight")
        held = np.array([[b in s for b in values.view(np.int64).tolist()] for s in shards.values()])
        assert not (close & ~(held.T.astype(int) @ held > 0)).any()


def test_near_duplicates_of_odd_texts(spark):
    long = " ".join(f"word{i % 977}" for i in range(70_000))
    rows = [(5, "One two three four"), (3, "one TWO three\nfour"), (9, None), (8, " \t"), (7, ""), (2, "solo"), (4, long), (6, long), (None, "solo"), (2, "solo")]
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id) for r in found} == {(5, 3), (3, 3), (9, 7), (8, 7), (7, 7), (2, 2), (4, 4), (6, 4), (None, 2)}
    assert {r.fingerprint for r in found if r.doc_id in (7, 8, 9)} == {"0" * 16}
    assert simhash.near_duplicates(documents(spark, []).limit(0)).count() == 0


def test_one_near_copy_is_kept_whatever_the_ids(spark, tmp_path):
    rows = [(None, "red apples grow here"), (None, "RED apples grow here"), (None, "a boat at sea"), (None, "ten old maps"),
            (7, "green hills far away"), (7, "the last train home"), (3, "green hills far away"), (7, "the last train home"),
            (None, "the last train home"), (1, "ten new maps")]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, documents(spark, rows), str(tmp_path))
    assert kept.columns == ["doc_id", "text", "bits", "score", "part"]
    assert sorted(((r.doc_id, r.text.lower()) for r in kept.collect()), key=str) == sorted([
        (None, "red apples grow here"), (None, "a boat at sea"), (None, "ten old maps"), (3, "green hills far away"),
        (7, "the last train home"), (1, "ten new maps")], key=str)


def test_toxicity_learns_marked_words_and_skips_odd_texts(spark):
    rng = random.Random(2)
    plain = ["ba" + rng.choice("abcdefgh") + rng.choice("klmnop") for _ in range(60)]
    # "grumblefoo" stands for an insult; it is made up for this test.
    texts = [(i, " ".join(rng.choices(plain, k=30)) + (" Grumblefoo!" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(1, None), (None, 1), (9999, 1), (3, 0)], "doc_id bigint, toxic int")
    docs = documents(spark, texts + [(1000, None), (1001, ""), (1002, "grumblefoo"), (1003, "x " * 50_000)])
    model = toxicity.fit(docs, labels, F.lit(True))
    found = {r.doc_id: r.t for r in docs.select("doc_id", toxicity.toxicity(spark, model, F.col("text")).alias("t")).collect()}
    assert all((found[i].score >= 0.5) == (i % 4 == 0) for i in range(400))
    assert found[1002].score >= 0.5 and found[1002].evidence[0].toxic == 1
    assert max(found[i].score for i in (1000, 1001, 1003)) < 0.5 and found[1000].evidence == []
    empty = toxicity.fit(docs, labels.limit(0), F.lit(True))
    assert docs.select(toxicity.toxicity(spark, empty, F.col("text"))["score"].alias("s")).filter("s between 0 and 1").count() == 404


def test_texts_without_marks_have_like_examples(spark):
    rng = random.Random(3)
    topics = [[f"{t}{a}{b}" for a in "abcdef" for b in "klmnop"] for t in ("ba", "du")]
    texts = [(i, " ".join(rng.choices(topics[i % 2], k=40)) + (" grumblefoo" if i % 8 < 2 else "")) for i in range(240)]  # a made-up insult
    docs = documents(spark, texts)
    model = toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") % 8 < 2).cast("int").alias("toxic")), F.col("doc_id") < 200)
    found = docs.filter("doc_id >= 200 and doc_id % 8 >= 2").select("doc_id", toxicity.toxicity(spark, model, F.col("text")).alias("t")).collect()
    assert found and all(len(r.t.evidence) == 3 and r.t.score < 0.5 for r in found)
    assert all(e.doc_id % 2 == r.doc_id % 2 and e.toxic == 0 for r in found for e in r.t.evidence)


@pytest.mark.parametrize("frequent, block", [(16, 512), (1, 64), (10**9, 64)])
def test_nearest_examples_equal_a_full_scan(monkeypatch, frequent, block):
    monkeypatch.setattr(toxicity, "FREQUENT", frequent)
    monkeypatch.setattr(toxicity, "BLOCK", block)
    rng = np.random.default_rng(3)
    vectors = []
    for _ in range(500):
        terms = np.sort(rng.choice(40, rng.integers(1, 8), replace=False))
        weights = rng.random(len(terms)) + 0.1
        vectors.append((terms, weights / np.sqrt(weights @ weights)))
    dense = np.zeros((500, 40))
    for i, (t, w) in enumerate(vectors):
        dense[i, t] = w
    index = toxicity.NearestExamples(40, vectors)
    for i in range(0, 500, 7):
        scores = dense @ dense[i]
        scores[i] = 0
        want = np.sort(scores[scores > 0])[::-1][:15]
        assert np.allclose(index.search(*vectors[i], 15, skip=i)[1], want)


def test_language_by_smallest_dictionary(spark):
    # Two made-up languages with syllables of their own.
    rng = random.Random(4)
    tongues = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sche", "pfi", "zwa", "gru"]}

    def text(name):
        return " ".join("".join(rng.choices(tongues[name], k=3)) for _ in range(60))

    rows = [(i, text("aa" if i % 2 else "bb"), "aa" if i % 2 else "bb") for i in range(120)]
    docs = spark.createDataFrame(rows + [(500, None, "aa"), (501, "123 !?", "bb"), (502, "kalomi", None)], "doc_id bigint, text string, lang string")
    content = language.fit(docs, F.col("doc_id") < 60)
    assert sorted(content) == ["aa", "bb"]
    found = {r.doc_id: r.p for r in docs.select("doc_id", language.language(spark, content, F.col("text")).alias("p")).collect()}
    assert all(found[i].lang_pred == ("aa" if i % 2 else "bb") and found[i].accepted for i in range(60, 120))
    assert [(found[i].lang_pred, found[i].score, found[i].accepted) for i in (500, 501)] == [("und", 0.0, False)] * 2
    assert found[502].lang_pred == "aa"


def test_dictionaries_hold_whole_texts_once_and_short_ones_first(spark):
    long, short = "lang " * 300, ["eins zwei", "drei vier"]
    rows = [(1, long, "aa"), (2, short[0], "aa"), (3, short[0], "aa"), (4, short[1], "aa"), (5, "x" * 3_000, "bb"), (6, "1 ½", "cc")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    content = language.fit(docs, F.lit(True), dictionary_bytes=2_000)
    assert sorted(content) == ["aa"] and content["aa"].endswith(long.encode() + b"\n")
    assert sorted(content["aa"][:-len(long) - 1].decode().split("\n")) == ["", *sorted(short)]


def test_numbers_and_signs_alone_have_no_language(spark):
    learned = {"aa": b"kalo mitu " * 50, "bb": b"zwa gru " * 50}
    texts = spark.createDataFrame([("½ ² ①",), ("12 _ !",), ("",), ("½ kalo mitu kalo",), ("kalo mitu " * 100_000,)], "text string")
    found = texts.select(language.language(spark, learned, F.col("text")).alias("p")).select("p.*").collect()
    assert [r.lang_pred for r in found] == ["und"] * 3 + ["aa"] * 2


@pytest.mark.parametrize("open_windows", [1, 8])
def test_packing_places_every_id_once(spark, open_windows):
    rng = random.Random(6)
    texts = [(i, " ".join(rng.choices(["alpha", "beta", "gamma", "don't", "42"], k=rng.randrange(300)))) for i in range(60)]
    rows = texts + [(100, None), (101, ""), (102, "word " * 5_000), (None, "no id"), (7, texts[7][1])]
    pieces = packing.pack_documents(documents(spark, rows), WORD_FILE, window=256, open_windows=open_windows).collect()
    tokenizer = Tokenizer.from_file(WORD_FILE)
    filled, placed = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
        placed.setdefault(p.doc_id, []).append(p)
    assert all(n <= 256 and n & (n - 1) == 0 for n in filled.values())
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = placed[doc_id]
        assert sum(p.length for p in own) == len(ids) * (2 if doc_id == 7 else 1)
        assert all(p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes()) for p in own)
    assert packing.pack_documents(documents(spark, rows).limit(0), WORD_FILE).count() == 0


def test_licence_notices_with_changes_and_places(spark):
    grant = licences.NOTICES["MIT grant"]
    changed = grant.replace("free of charge", "at no charge").replace("merge, ", "")
    rows = [(1, f"Ünten\n{licences.NOTICES['Apache-2.0']} More text."), (2, f"so {changed} end"), (3, "the licence of this text is unknown to us all"),
            (4, None), (5, ""), (6, "Released under the MIT License. " + "filler words here " * 30 + "released UNDER the mit license")]
    found = licences.find_notices(documents(spark, rows)).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.licence) for r in found] == [(1, "Apache-2.0"), (2, "MIT grant"), (6, "MIT"), (6, "MIT")]
    assert rows[0][1][found[0].start:found[0].end] == "Licensed under the Apache License, Version 2.0"
    assert found[0].coverage == 1 and 0.8 <= found[1].coverage < 1
    with pytest.raises(ValueError):
        licences.NoticeIndex({"no words": " ... "})


def test_notices_of_few_words():
    text = b"(c) 2020 A. Body. All Rights Reserved. All seats by the door and at both of the tables were reserved; all rights are reserved"
    found = licences.NoticeIndex(licences.NOTICES).scan(text)
    assert [(name, text[start:end]) for name, _, _, start, end in found] == [
        ("All rights reserved", b"All Rights Reserved"), ("All rights reserved", b"all rights are reserved")]
    assert licences.NoticeIndex({"one": "Copyleft"}).scan(b"copyleft") == [("one", 1.0, 1, 0, 8)]


@pytest.mark.parametrize("text, names", [
    ("Released under an MIT License", ["MIT"]), ("Licensed under the MIT License", ["MIT"]), ("released under the new MIT license", ["MIT"]),
    ("Licensed under this Apache License, Version 2.0", ["Apache-2.0"]), ("Available under CC BY-NC 4.0", ["CC-BY-NC-4.0"]),
    ("Released under the BSD License", []), ("Licensed under CC BY-SA 4.0", []), ("Licensed under the Apache License, Version 1.0", [])])
def test_reworded_short_notices(text, names):
    assert [found[0] for found in licences.NoticeIndex(licences.NOTICES).scan(text.encode())] == names


@pytest.mark.parametrize("name", ["MIT", "Apache-2.0", "CC-BY-NC-4.0", "GPL", "All rights reserved", "BSD"])
def test_notices_that_repeat_back_to_back(name):
    notice = licences.NOTICES[name]
    found = licences.NoticeIndex({name: notice}).scan(" ".join([notice] * 7).encode())
    assert [start for *_, start, _ in found] == [i * (len(notice) + 1) for i in range(7)]


def test_reworded_notice_next_to_an_exact_one():
    text = b"Released under an MIT License. Released under the MIT License. Released under the BSD License. Released under my MIT License."
    found = licences.NoticeIndex({"MIT": licences.NOTICES["MIT"]}).scan(text)
    assert [text[start:end] for *_, start, end in found] == [
        b"Released under an MIT License", b"Released under the MIT License", b"Released under my MIT License"]
