"""Joins in time: the latest event before a fact, and intervals that overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Time ranges that an as-of join is split into, so that one busy key is shared out over as many tasks.
ASOF_RANGES = 64
# Doublings of a day that an interval is cut into: 2 ** 17 days reach from 1811 to 2169.
LEVELS, FIRST_DAY = 17, "1811-01-01"


def asof_join(facts: DataFrame, events: DataFrame, fact_time: str, event_time: str, by: Sequence[str], values: Sequence[str],
              latest: Sequence[str] = (), ranges: int = ASOF_RANGES) -> DataFrame:
    """Every fact with ``values`` of the latest event at or before its time, within the same ``by`` columns.

    Of events at the same time the greatest by ``latest`` counts. Values are NULL without an earlier event,
    and for facts whose time or key is NULL. Facts and events run through one window, sorted by time and
    cut at the quantiles of all times; the last event of each range is carried into the later ranges of its
    key, so even a key that holds most rows is never sorted by one task.
    """
    tie = F.struct(*[F.col(c) for c in (latest or values)])
    old = events.filter(F.col(event_time).isNotNull()).select(
        *by, F.col(event_time).alias("__at"), F.lit(0).alias("__side"), tie.alias("__tie"), F.struct(*values).alias("__value"))
    new = facts.select(*by, F.col(fact_time).alias("__at"), F.lit(1).alias("__side"), F.struct(*[F.col(f"`{c}`") for c in facts.columns]).alias("__fact"))
    both = old.unionByName(new, allowMissingColumns=True)
    shares = [i / ranges for i in range(1, ranges)] or [1.0]
    cuts = sorted(set(both.agg(F.percentile_approx(F.unix_micros(F.col("__at").cast("timestamp")), shares, 10_000)).first()[0] or []))
    both = both.withColumn("__range", sum(((F.unix_micros(F.col("__at").cast("timestamp")) >= c).cast("int") for c in cuts), F.lit(0)))
    cells = both.groupBy(*by, "__range").agg(F.max_by("__value", F.when(F.col("__side") == 0, F.struct("__at", "__tie"))).alias("__value"))
    before = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = cells.withColumn("__value", F.last("__value", ignorenulls=True).over(before)).filter(F.col("__value").isNotNull())
    together = both.unionByName(carried.withColumn("__side", F.lit(-1)), allowMissingColumns=True)
    order = [(F.col("__side") >= 0).asc(), F.col("__at").asc_nulls_first(), F.col("__side").asc(), F.col("__tie").asc_nulls_first()]
    so_far = Window.partitionBy(*by, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = together.withColumn("__value", F.last("__value", ignorenulls=True).over(so_far)).filter("__side = 1")
    known = F.col("__at").isNotNull()
    for c in by:
        known = known & F.col(f"`{c}`").isNotNull()
    return found.select("__fact.*", *[F.when(known, F.col(f"__value.{v}")).alias(v) for v in values])


def _days(date: Column) -> Column:
    return F.datediff(date, F.lit(FIRST_DAY).cast("date"))


def _blocks(start: Column, end: Column) -> Column:
    """The fewest blocks of 1, 2, 4, ... days, each beginning at a multiple of its length, that make up an interval."""
    found = []
    for level in range(LEVELS):
        size = 1 << level
        first, after = F.ceil(start / size), F.floor((end + 1) / size)
        within = first < after
        found.append(F.when(within & (first % 2 == 1), F.struct(F.lit(level).alias("level"), first.cast("bigint").alias("block"))))
        found.append(F.when(within & (after % 2 == 1), F.struct(F.lit(level).alias("level"), (after - 1).cast("bigint").alias("block"))))
    return F.array_compact(F.array(*found))


def _starts_within(points: DataFrame, spans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pairs where the day ``p.from`` lies in the interval of ``s``: it meets exactly one of the interval's blocks."""
    nested = F.array(*[F.struct(F.lit(level).alias("level"), F.shiftright("__from", level).cast("bigint").alias("block")) for level in range(LEVELS)])
    points = points.select("*", F.inline(nested))
    spans = spans.select("*", F.inline(_blocks(F.col("__from"), F.col("__to")))).withColumnsRenamed({"__row": "__other", "__from": "__start"})
    return points.join(spans.drop("__to"), [*by, "level", "block"])


def overlap_join(left: DataFrame, right: DataFrame, left_span: tuple[str, str], right_span: tuple[str, str], by: Sequence[str] = ()) -> DataFrame:
    """Pairs ``(left, right)`` of rows, as structs, whose date intervals share a day, within the same ``by`` columns.

    Intervals include both ends; a NULL start or end is open, and one that ends before it starts meets
    nothing. Two intervals overlap where one begins inside the other. Every interval is cut into at most
    two nested blocks for each doubling of its length, and a day lies in one block of each size, so both
    cases are plain equi-joins that find each pair once, for intervals of any length.
    """
    last = (1 << LEVELS) - 2

    def spans(rows: DataFrame, span: tuple[str, str]) -> DataFrame:
        start, end = (F.col(f"`{c}`").cast("date") for c in span)
        return rows.select(*by, F.struct("*").alias("__row"), F.greatest(F.coalesce(_days(start), F.lit(0)), F.lit(0)).alias("__from"),
                           F.least(F.coalesce(_days(end), F.lit(last)), F.lit(last)).alias("__to")).filter("__from <= __to")

    a, b = spans(left, left_span), spans(right, right_span)
    # A shared first day is found from the left side only.
    from_left = _starts_within(a, b, by).select(F.col("__row").alias("left"), F.col("__other").alias("right"))
    from_right = _starts_within(b, a, by).filter(F.col("__from") > F.col("__start")).select(F.col("__other").alias("left"), F.col("__row").alias("right"))
    return from_left.unionByName(from_right)


def versions_by_period(versions: DataFrame, periods: DataFrame, span: tuple[str, str], period: tuple[str, str], key: Sequence[str]) -> DataFrame:
    """For each key and period the version that is valid in it; of several the one that starts last.

    Returns the period's columns and then the version's. Periods may have any length and overlap.
    """
    met = overlap_join(versions, periods, span, period)
    start = F.coalesce(F.col(f"left.{span[0]}").cast("date"), F.lit(FIRST_DAY).cast("date"))
    met = met.select("*", *[F.col(f"left.{c}").alias(f"__k{i}") for i, c in enumerate(key)])
    return met.groupBy("right", *[f"__k{i}" for i in range(len(key))]).agg(F.max_by("left", F.struct(start, "left")).alias("left")).select("right.*", "left.*")
