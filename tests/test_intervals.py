"""Joins in time against plain loops over every pair."""

import datetime as dt
import random

import pytest

from ledgerflow.operators.intervals import asof_join, overlap_join, versions_by_period

DAY = dt.date(2026, 1, 1)


@pytest.mark.parametrize("ranges", [1, 7, 64])
def test_asof_join_equals_every_pair(spark, ranges):
    rng = random.Random(ranges)

    def moment():
        return dt.datetime(2026, 1, 1) + dt.timedelta(microseconds=rng.randrange(300)) if rng.random() < 0.95 else None

    def key():  # one key holds most rows
        return rng.choice(["hot"] * 8 + ["a", "b", None])

    facts = [(i, key(), moment()) for i in range(600)]
    events = [(key(), moment(), i, rng.choice([None, float(i)])) for i in range(250)]
    found = asof_join(spark.createDataFrame(facts, "id int, k string, at timestamp"),
                      spark.createDataFrame(events, "k string, seen timestamp, event int, price double"), "at", "seen", ["k"], ["event", "price"], ["event"], ranges)
    assert found.columns == ["id", "k", "at", "event", "price"]
    want = set()
    for i, k, at in facts:
        before = [e for e in events if None not in (k, at, e[1]) and e[0] == k and e[1] <= at]
        best = max(before, key=lambda e: (e[1], e[2]), default=(None, None, None, None))
        want.add((i, k, at, best[2], best[3]))
    assert {tuple(r) for r in found.collect()} == want


def test_asof_join_without_events_or_facts(spark):
    facts = spark.createDataFrame([(1, "a", dt.datetime(2026, 1, 1))], "id int, k string, at timestamp")
    events = spark.createDataFrame([("a", dt.datetime(2026, 1, 2), 5)], "k string, seen timestamp, v int")
    assert [r.v for r in asof_join(facts, events, "at", "seen", ["k"], ["v"]).collect()] == [None]
    assert [r.v for r in asof_join(facts, events.limit(0), "at", "seen", ["k"], ["v"]).collect()] == [None]
    assert asof_join(facts.limit(0), events, "at", "seen", ["k"], ["v"]).count() == 0


def spans(rng, n):
    """Short, long, open, reversed and repeated intervals."""
    out = []
    for i in range(n):
        start = DAY + dt.timedelta(days=rng.randrange(-400, 400))
        end = start + dt.timedelta(days=rng.choice([0, 1, 6, 30, 365, 4000, -3]))
        out.append((i, rng.choice("ab"), None if rng.random() < 0.1 else start, None if rng.random() < 0.1 else end))
    return out


def test_overlap_join_equals_every_pair(spark):
    rng = random.Random(9)
    left, right = spans(rng, 120), spans(rng, 90)
    schema = "id int, k string, start date, stop date"
    found = overlap_join(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ("start", "stop"), ("start", "stop"), ["k"])
    pairs = [(r.left.id, r.right.id) for r in found.collect()]

    def bounds(row):
        return row[2] or dt.date.min, row[3] or dt.date.max

    want = {(a[0], b[0]) for a in left for b in right if a[1] == b[1] and max(bounds(a)[0], bounds(b)[0]) <= min(bounds(a)[1], bounds(b)[1])
            and bounds(a)[0] <= bounds(a)[1] and bounds(b)[0] <= bounds(b)[1]}
    assert len(pairs) == len(set(pairs)) and set(pairs) == want


def test_the_last_version_of_a_period_counts(spark):
    versions = [("u", DAY, DAY + dt.timedelta(days=9), "old"), ("u", DAY + dt.timedelta(days=10), None, "new"), ("v", None, None, "only")]
    quarters = [("first days", DAY, DAY + dt.timedelta(days=5)), ("month", DAY, DAY + dt.timedelta(days=30)), ("before", DAY - dt.timedelta(days=9), DAY - dt.timedelta(days=1))]
    found = versions_by_period(spark.createDataFrame(versions, "who string, start date, stop date, plan string"),
                               spark.createDataFrame(quarters, "name string, since date, until date"), ("start", "stop"), ("since", "until"), ["who"])
    assert {(r.name, r.who, r.plan) for r in found.collect()} == {
        ("first days", "u", "old"), ("month", "u", "new"), ("first days", "v", "only"), ("month", "v", "only"), ("before", "v", "only")}
