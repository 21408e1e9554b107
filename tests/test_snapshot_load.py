"""Full-snapshot loads of several tables, and schema comparison field by field."""

import datetime as dt

import pytest
from ledgerflow.sources.snapshot_load import Snapshot, load_snapshots

DAYS = [f"2026-0{n}-01 00:00:00" for n in range(1, 6)]


def counts(report):
    return {r.table_name: (r.staged_rows, r.inserted, r.updated, r.tombstoned, r.mirror_rows) for r in report.collect()}


def test_rows_without_a_key_are_keyed_by_their_values(spark, tmp_path):
    def load(day, rows):
        return counts(load_snapshots(spark, {"t": Snapshot(spark.createDataFrame(rows, "name string, n int"), None)}, str(tmp_path), day))["t"]

    assert load(DAYS[0], [("a", 1), ("a", 1), ("b", 2)]) == (3, 2, 0, 0, 2)
    assert load(DAYS[1], [("a", 1), ("b", 3)]) == (2, 1, 1, 1, 3)  # an edit deletes the old row and adds a new one
