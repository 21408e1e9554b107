"""Filter audit against its reference SQL and against plain counting."""

import itertools
import math
import os
import random
from pathlib import Path

import pytest

from ledgerflow.llm import filteraudit, jobs
from tests.helpers import assert_same_rows, duckdb_rows

SQL = (Path(filteraudit.__file__).parent / "sql" / "filter_audit.sql").read_text()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_equals_reference_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    found = jobs.filter_audit(spark, tables)
    assert_same_rows(found.columns, [tuple(r) for r in found.collect()], *duckdb_rows(tables, SQL))


@pytest.mark.parametrize("filters", ["A", "AB", "ABCDE", "ABCDEF"])
def test_every_order_equals_plain_counting(filters):
    rng = random.Random(len(filters))
    masks = {rng.randrange(1 << len(filters)): (rng.randrange(1, 9), rng.randrange(3), rng.randrange(3)) for _ in range(12)}
    found = filteraudit.audit_part(filters, masks)
    assert set(found["filter_order"]) == set(map("".join, itertools.permutations(filters)))
    assert len(found) == math.factorial(len(filters)) * len(filters)
    for row in found.itertuples():
        bit = {name: 1 << i for i, name in enumerate(filters)}
        earlier = sum(bit[f] for f in row.filter_order[:row.step - 1])
        own = bit[row.filter]
        here = [w for m, w in masks.items() if not m & earlier and m & own]
        assert (row.removed, row.good_lost, row.toxic_lost) == tuple(sum(w[i] for w in here) for i in range(3))
        assert row.kept == sum(w[0] for m, w in masks.items() if not m & (earlier | own))
        assert row.redundant == sum(w[0] for m, w in masks.items() if m & earlier and m & own)
        assert row.unique_fails == sum(w[0] for m, w in masks.items() if m == own)


def test_masks_of_odd_rows(spark):
    words = " ".join(f"w{i}" for i in range(120))
    docs = [(5, words, "en"), (3, words, None), (4, words, "en"), (None, words, "en"), (6, None, "en"), (7, "", "en"), (8, " \t\n", "en"),
            (9, "É" * 9 + "A", "de"), (10, "É" * 8 + "A", "de"), (11, words + " a|b", "de"), (12, "x " * 50_000, "de"), (12, "x " * 50_000, "de")]
    labels = [(5, 1, None), (5, None, 1), (4, 0, 1), (99, 1, 1), (None, 1, 1)]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, lang string").selectExpr("*", "1 as part", "'x' as mask", "2 as n", "3 as good")
    found = filteraudit.failure_masks(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    a, b, c, d, e = (1 << i for i in range(5))
    assert {(r.part, r.mask): (r.documents, r.good, r.toxic) for r in found.collect()} == {
        ("", 0): (1, 0, 0),             # the smallest id of the copied text
        ("en", e): (3, 1, 2),           # its copies, the one without an id included
        ("en", a): (2, 0, 0),           # the first empty text, and white space alone
        ("en", a | e): (1, 0, 0),       # null counts as empty, so '' is its copy
        ("de", a): (1, 0, 0),           # one capital in ten characters is not too many
        ("de", a | c): (1, 0, 0),
        ("de", d): (1, 0, 0), ("de", b): (1, 0, 0), ("de", b | e): (1, 0, 0)}
    assert filteraudit.filter_interactions(found).count() == 3 * 600
    assert filteraudit.filter_interactions(found.limit(0)).count() == 0
