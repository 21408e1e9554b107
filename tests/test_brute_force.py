"""Queries without reference SQL checked against plain-Python versions, including a hot key."""

import os
import re

import pandas as pd
from pyspark.sql import functions as F

from ledgerflow.jobs import seats as seat_jobs
from ledgerflow.operators.relational import latest_by
from ledgerflow.plans import spend


def test_row_hash_keys_against_python(spark, data_root):
    tables = os.path.join(data_root, "odd")
    out = seat_jobs.row_hash_keys(spark, tables)
    raw = pd.read_parquet(os.path.join(tables, "seat_exports.parquet"))
    distinct = raw.astype(object).where(raw.notna(), None).drop_duplicates()
    assert out.count() == len(distinct)
    keys = [r.row_key for r in out.select("row_key").collect()]
    assert len(set(keys)) == len(keys) and all(re.fullmatch(r"[0-9a-f]{64}", k) for k in keys)


def test_latest_by_with_a_hot_key(spark):
    # one key holds a third of the rows
    rows = [("hot" if i % 3 == 0 else f"k{i}", i % 97, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, n int").repartition(7)
    got = {r.k: (r.v, r.n) for r in latest_by(df, ["k"], [F.col("v"), F.col("n")]).collect()}
    want = {}
    for k, v, n in rows:
        if k not in want or (v, n) > want[k]:
            want[k] = (v, n)
    assert got == want


def test_classification_against_python_rules(spark):
    descriptions = ["NIMBUS AI", "Quillwork", "Parsec Labs", "Latticewell Cloud", "Cobalt Desk", "Mirabel Cafe", "Nimbus AI", "Orbital Compute", "quillwork", None]
    amounts = [-20.0, -250.0, -2.63, -10.0, -40.0, 0.0, 0.0, -11.0, 3.0, -1.0]
    df = spark.createDataFrame(list(zip(descriptions, amounts)), "description string, total_amount double")
    got = {(r.description, r.total_amount): r for r in spend.classify_spend(df).collect()}
    for d, a in zip(descriptions, amounts):
        for name, rules in spend.RULE_LISTS.items():
            want = next((r.value for r in rules if re.search(r.words, (d or "").lower()) and r.least <= abs(a) < r.below), None)
            assert got[(d, a)][name] == want, (d, a, name)
