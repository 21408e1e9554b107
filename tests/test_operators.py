"""Relational and graph operators on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators.changes import first_sighting, merge_snapshot, merge_with_lookback, upsert
from ledgerflow.operators.graph import total_reach, walk_weighted
from ledgerflow.operators.relational import asof_lookup, expand_months, first_per_key, latest_by
from tests.helpers import normalised


def test_first_per_key_and_latest_by_agree(spark):
    rows = [(1, 5, "a"), (1, 7, "b"), (1, None, "c"), (2, None, "d"), (3, 1, "e"), (3, 1, "f")]
    df = spark.createDataFrame(rows, "k int, v int, s string")
    a = {r.k: r.s for r in first_per_key(df, ["k"], [F.col("v").desc_nulls_last(), F.col("s").desc()]).collect()}
    b = {r.k: r.s for r in latest_by(df, ["k"], [F.col("v"), F.col("s")]).collect()}
    assert a == b == {1: "b", 2: "d", 3: "f"}


def test_expand_months_clips_and_skips_reversed(spark):
    rows = [("a", dt.date(2019, 11, 20), dt.date(2020, 2, 3)), ("b", dt.date(2025, 5, 1), dt.date(2025, 4, 1)),
            ("c", None, dt.date(2025, 1, 1))]
    df = spark.createDataFrame(rows, "id string, s date, e date")
    out = sorted((r.id, r.m) for r in expand_months(df, F.col("s"), F.col("e"), "m").collect())
    assert out == [("a", dt.date(2020, 1, 1)), ("a", dt.date(2020, 2, 1))]


def test_asof_lookup_edges(spark):
    rates = spark.createDataFrame([(dt.date(2025, 1, 2), 1.0), (dt.date(2025, 1, 6), 2.0), (dt.date(2025, 1, 9), None)],
                                  "rate_date date, r double")
    facts = spark.createDataFrame([(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 2)), (3, dt.date(2025, 1, 8)),
                                   (4, dt.date(2025, 1, 9)), (5, dt.date(2030, 1, 1)), (6, None)], "id int, d date")
    got = {r.id: r.r for r in asof_lookup(facts, F.col("d"), rates, "rate_date", ["r"]).collect()}
    assert got == {1: None, 2: 1.0, 3: 2.0, 4: None, 5: None, 6: None}


def _walk(spark, lines, batches=None):
    starts = spark.createDataFrame([("A", c, q) for p, c, q in lines if p == "A"], "root string, node string, qty double")
    edges = spark.createDataFrame([(p, c, q / (batches or {}).get(p, 1.0)) for p, c, q in lines],
                                  "parent string, child string, weight double")
    return {r.node: (r.qty, r.depth_max, r.paths) for r in total_reach(walk_weighted(starts, edges, 15)).collect()}


def test_walk_sums_paths(spark):
    lines = [("A", "B", 2.0), ("A", "C", 3.0), ("B", "D", 4.0), ("C", "D", 5.0)]
    got = _walk(spark, lines)
    assert got["D"] == (23.0, 2, 2) and got["B"] == (2.0, 1, 1) and got["C"] == (3.0, 1, 1)
    assert _walk(spark, lines, {"B": 2.0})["D"][0] == 19.0


def test_walk_stops_at_depth_on_cycles(spark):
    lines = [("A", "B", 1.0), ("B", "A", 1.0)]
    got = _walk(spark, lines)
    assert got["B"][1] == 15 and got["A"][1] == 14


def test_merge_snapshot_tombstones_revives_and_is_idempotent(spark):
    t0 = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    m1 = merge_snapshot(None, t0, ["k"], ["v"], "2026-01-01 00:00:00")
    s2 = spark.createDataFrame([(2, None), (3, "z")], "k int, v string")
    m2 = merge_snapshot(m1, s2, ["k"], ["v"], "2026-02-01 00:00:00")
    rows = {r.k: (r.v, r.deleted_at) for r in m2.collect()}
    assert rows[1] == ("x", dt.datetime(2026, 2, 1)) and rows[2] == (None, None) and rows[3] == ("z", None)
    m3 = merge_snapshot(m2, s2, ["k"], ["v"], "2026-03-01 00:00:00")
    assert normalised(m3.collect()) == normalised(m2.collect())
    m4 = merge_snapshot(m2, t0, ["k"], ["v"], "2026-04-01 00:00:00")
    assert {r.k: r.deleted_at for r in m4.collect()} == {1: None, 2: None, 3: dt.datetime(2026, 4, 1)}


def test_upsert_replaces_or_inserts(spark):
    t = spark.createDataFrame([("r1", "running", 1)], "run_id string, status string, at int")
    rows = spark.createDataFrame([("r1", "success", 2), ("r2", "running", 3)], "run_id string, status string, at int")
    got = {r.run_id: r.status for r in upsert(t, rows, ["run_id"], [F.col("at").desc()]).collect()}
    assert got == {"r1": "success", "r2": "running"}


def test_merge_with_lookback(spark):
    def ts(day):
        return dt.datetime(2026, 1, day)

    target = spark.createDataFrame([("a", ts(1)), ("b", ts(20))], "k string, ts timestamp")
    source = spark.createDataFrame([("a", ts(2)), ("c", ts(1)), ("d", ts(25))], "k string, ts timestamp")
    got = {r.k: r.from_source for r in merge_with_lookback(target, source, "k", "ts", 10, "2025-01-01").collect()}
    assert got == {"a": False, "b": False, "d": True}


def test_first_sighting_keeps_idless_rows(spark):
    rows = [("t1", 2), ("t1", 1), ("", 5), (None, 6), (None, 7)]
    df = spark.createDataFrame(rows, "id string, n int")
    got = {(r.id, r.n) for r in first_sighting(df, "id", [F.col("n").asc()]).collect()}
    assert got == {("t1", 1), ("", 5), (None, 6), (None, 7)}


def test_snapshot_rows_deleted_at_the_source_keep_their_time(spark):
    from ledgerflow.operators.changes import merge_snapshot
    from ledgerflow.operators.relational import latest_by
    staged = spark.createDataFrame([(1, "old", dt.datetime(2026, 1, 1), None), (1, "new", dt.datetime(2026, 1, 2), None),
                                    (2, "x", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 3))],
                                   "id int, v string, write_date timestamp, _dlt_deleted_at timestamp")
    latest = latest_by(staged, ["id"], [F.col("write_date")])
    merged = merge_snapshot(None, latest, ["id"], ["v"], "2026-02-01 00:00:00", tombstone="_dlt_deleted_at")
    m = {r.id: (r.v, r.deleted_at) for r in merged.collect()}
    assert m == {1: ("new", None), 2: ("x", dt.datetime(2026, 1, 3))}
