"""Flattening raw CRM pages; the records are made up for the test."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from ledgerflow.sources.flatten import (ASSOCIATION_PAGE_SCHEMA, OBJECT_PAGE_SCHEMA, flatten_association_pages,
                                        flatten_object_pages)


def test_object_pages_id_and_time_fallbacks(spark):
    rows = [("", "0-7", None, None, None, "1748293080152", False, None, {"createdate": "2025-01-02T00:00:00Z"}),
            (None, None, None, "Deals", "2025-01-01T00:00:00Z", "", None, None, {"lastmodifieddate": "2025-02-01 10:00:00"})]
    out = {r.object_id: r for r in flatten_object_pages(spark.createDataFrame(rows, OBJECT_PAGE_SCHEMA), "deals", "r1").collect()}
    assert out["0-7"].created_at == dt.datetime(2025, 1, 2) and out["0-7"].updated_at == dt.datetime(2025, 5, 26, 20, 58, 0, 152000)
    assert out["Deals"].updated_at == dt.datetime(2025, 2, 1, 10) and out["Deals"].archived is False
    bad = spark.createDataFrame([("", "", None, None, None, None, None, None, {})], OBJECT_PAGE_SCHEMA)
    with pytest.raises(PySparkException):
        flatten_object_pages(bad, "deals", "r1").collect()


def test_association_pages(spark):
    rows = [(("d1",), [("l1", [("SYSTEM_DEFINED", "19", None), ("USER_DEFINED", "7", "Main")]), ("l2", [])])]
    out = sorted((r.to_object_id, r.association_type_id) for r in
                 flatten_association_pages(spark.createDataFrame(rows, ASSOCIATION_PAGE_SCHEMA), "deals", "line_items").collect())
    assert out == [("l1", "19"), ("l1", "7"), ("l2", "unknown")]
    bad = spark.createDataFrame([(("d1",), [(None, [])])], ASSOCIATION_PAGE_SCHEMA)
    with pytest.raises(PySparkException):
        flatten_association_pages(bad, "deals", "line_items").collect()
