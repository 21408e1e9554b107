"""Corpus preparation: from raw documents to packed training windows.

Stages run in order, each over all documents that the stage before it kept: toxic documents go, then
those whose language cannot be told, then all but one of each group of near copies; the rest is
packed. ``run`` writes each stage as Parquet under the shared folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import language, packing, simhash, toxicity
from ledgerflow.llm.jobs import fold, tokenizer_file
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity below one half, learned from the ``labels`` table."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"), fold(5) != 0)
    return docs.filter(toxicity.toxicity(spark, model, F.col("text"))["score"] < 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is told with a clear margin."""
    content = language.fit(docs, fold(3) != 1)
    return docs.filter(language.language(spark, content, F.col("text"))["accepted"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, whether or not ids are null or repeat."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_bits=2)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training windows of 2048 token ids, one row per piece."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last stage's rows."""
    work = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
