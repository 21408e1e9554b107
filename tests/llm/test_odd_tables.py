"""Empty tables, and tables whose further columns have names that the operations use themselves."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import bpe, language, licences, neighbours, packing, simhash, tokenfiles, topk, toxicity, warc
from ledgerflow.session import new_work_dir

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
CLASHING = ["part", "ids", "bits", "kept_id", "component_id", "record_id", "payload", "id", "v", "copies", "block", "length", "slice", "n", "words"]


def token_files(spark, docs):
    path = f"{new_work_dir(spark, 't')}/ids"
    tokenfiles.write_token_files(docs, BYTE_FILE, path)
    return tokenfiles.read_token_files(spark, path)


def archives(spark, docs):
    folder = new_work_dir(spark, "t")
    pages = docs.withColumnsRenamed({"doc_id": "page_id", "text": "html"}).withColumn("url", F.lit("u"))
    return warc.read_archives(spark, folder, warc.archive_pages(pages, folder)).filter("last")


def vectors(docs, name):
    return docs.withColumn(name, F.array(F.lit(1), F.col("doc_id").cast("int"))).withColumnRenamed("doc_id", "vec_id")


OPERATIONS = {
    "toxicity": lambda spark, docs: docs.select(toxicity.toxicity(
        spark, toxicity.fit(docs, docs.select("doc_id", F.lit(1).alias("toxic")), F.lit(True)), F.col("text"))),
    "linked vectors": lambda spark, docs: neighbours.linked_vectors(vectors(docs, "embedding")),
    "archives": archives,
    "largest products": lambda spark, docs: topk.top_inner_products(vectors(docs, "vector"), "vec_id = 1"),
    "codec": lambda spark, docs: bpe.round_trip_digests(docs, BYTE_FILE),
    "language": lambda spark, docs: docs.select(language.language(spark, language.fit(docs, F.lit(True)), F.col("text"))),
    "token files": token_files,
    "near copies": lambda spark, docs: simhash.near_duplicates(docs),
    "packing": lambda spark, docs: packing.pack_documents(docs, WORD_FILE),
    "notices": lambda spark, docs: licences.find_notices(docs),
}
# Two documents: one has no notice, and one query has one other vector to find.
ROWS = {"notices": 0, "largest products": 1}


@pytest.mark.parametrize("name", OPERATIONS)
def test_empty_tables_and_clashing_names(spark, name):
    docs = spark.createDataFrame([(1, "one word", "en"), (2, None, None)], "doc_id bigint, text string, lang string")
    docs = docs.withColumns({c: F.lit("x") for c in CLASHING})
    assert OPERATIONS[name](spark, docs).count() == ROWS.get(name, 2)
    assert OPERATIONS[name](spark, docs.limit(0)).count() == 0


def test_stages_take_empty_tables_and_keep_columns(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs, str(tmp_path)).count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 0
