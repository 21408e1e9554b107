"""One job per operation over a folder of tables: ``(spark, tables_dir) -> DataFrame``.

Each job applies its operation to the whole table with the settings used in production.
Tokenizer files are looked up in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (bpe, filteraudit, language, licences, neighbours, packing, simhash, tokenfiles, topk, toxicity, treebpe, warc,
                            whitening)
from ledgerflow.llm.vectors import usable
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(of: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``of``; a null id has none."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside fold 0 of 5."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"), fold(5) != 0)
    judged = docs.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"),
                         toxicity.toxicity(spark, model, F.col("text")).alias("t"))
    return judged.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.evidence")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from documents outside fold 1 of 3."""
    docs = read_table(spark, tables_dir, "documents")
    content = language.fit(docs, fold(3) != 1)
    found = docs.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"),
                        language.language(spark, content, F.col("text")).alias("l"))
    return found.select("doc_id", "held_out", "l.lang_pred", "l.score", "l.accepted")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into windows of 2048 token ids, one row per piece."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return bpe.round_trip_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document written to compressed token files and read back."""
    path = f"{new_work_dir(spark, 'tokens')}/ids"
    tokenfiles.write_token_files(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return tokenfiles.read_token_files(spark, path, with_ids=False)


def largest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, components as floor(1024 x)."""
    vectors = read_table(spark, tables_dir, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("bigint"))
    return topk.top_inner_products(vectors.filter(usable(F.col("embedding"))).select("vec_id", whole.alias("vector")), "vec_id % 100 = 0", k=10)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 or more, and the groups they form."""
    return neighbours.linked_vectors(read_table(spark, tables_dir, "embeddings"), min_cosine=0.95)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    folder = new_work_dir(spark, "archives")
    written = warc.archive_pages(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder, written, with_data=False).filter("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice found in the documents, with coverage and place."""
    return licences.find_notices(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest whitened components of every usable embedding, components as floor(256 x)."""
    vectors = read_table(spark, tables_dir, "embeddings").filter(usable(F.col("embedding")))
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("bigint")).alias("vector"))
    return whitening.whiten(whole, whitening.fit(whole))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove per language, in every order that they could run in."""
    masks = filteraudit.failure_masks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return filteraudit.filter_interactions(masks)


def ranked_byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document by a rank file, and the bytes decoded from them, as digests."""
    return treebpe.ranked_round_trip(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
