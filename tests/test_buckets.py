"""Bucketed tables: merges touch only their own buckets."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.relational import latest_by
from ledgerflow.sources.buckets import merge_buckets, read_buckets


def newest(current, rows):
    return latest_by(rows if current is None else current.unionByName(rows), ["id"], [F.col("n")])


def test_a_merge_leaves_other_buckets_alone(spark, tmp_path):
    root = str(tmp_path)
    assert read_buckets(spark, root) is None
    first = spark.range(200).select("id", F.lit(1).alias("n"))
    assert merge_buckets(root, first, ["id"], newest, buckets=8).count() == 200
    files = {p: p.stat().st_mtime_ns for p in Path(root, "data").rglob("*.parquet")}
    table = merge_buckets(root, spark.createDataFrame([(7, 5), (7, 4), (900, 1)], "id bigint, n int"), ["id"], newest, buckets=3)
    assert table.count() == 201 and {r.id: r.n for r in table.filter("id in (7, 8, 900)").collect()} == {7: 5, 8: 1, 900: 1}
    assert {p: p.stat().st_mtime_ns for p in files} == files
    rewritten = {p.parent.name for p in Path(root, "data", "v=1").rglob("*.parquet")}
    assert 1 <= len(rewritten) <= 2
    assert merge_buckets(root, first.limit(0), ["id"], newest).count() == 201


def test_a_failed_merge_changes_nothing(spark, tmp_path):
    root = str(tmp_path)
    merge_buckets(root, spark.range(5).select("id", F.lit(1).alias("n")), ["id"], newest)
    broken = spark.range(5).select("id", F.raise_error(F.lit("made to fail")).cast("int").alias("n"))
    with pytest.raises(Exception, match="made to fail"):
        merge_buckets(root, broken, ["id"], newest)
    assert [r.n for r in read_buckets(spark, root).collect()] == [1] * 5
    assert merge_buckets(root, spark.createDataFrame([(1, 9)], "id bigint, n int"), ["id"], newest).agg(F.sum("n")).first()[0] == 13
