"""Relational building blocks: top-1 per key, intervals, fills, as-of lookups, month expansion."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OrderSpec = Sequence[Column]


def _cols(cols: Iterable[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str], order: OrderSpec, rank_col: str | None = None) -> DataFrame:
    """Keep the first row of each key under ``order`` (give a full tiebreak for determinism).

    ``row_number() == 1`` is planned with a partial window-group limit before the shuffle, so each
    map task sends at most one row per key.
    """
    rn = rank_col or "__rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1)
    return out if rank_col else out.drop(rn)


def rank_within(df: DataFrame, keys: Sequence[str], order: OrderSpec, name: str = "rank_no") -> DataFrame:
    """Add the 1-based ``row_number`` of each row within its key."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def validity_intervals(df: DataFrame, keys: Sequence[str], start: str, end_name: str = "valid_until") -> DataFrame:
    """Close each row's interval at the next row's start (exclusive); the last stays open (NULL)."""
    w = Window.partitionBy(*keys).orderBy(F.col(start)) if keys else Window.orderBy(F.col(start))
    return df.withColumn(end_name, F.lead(start).over(w))


def forward_fill(df: DataFrame, keys: Sequence[str], order: OrderSpec, cols: Sequence[str]) -> DataFrame:
    """Replace each listed column with its last non-NULL value so far within the key."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def with_previous(df: DataFrame, keys: Sequence[str], order: OrderSpec, cols: Sequence[str],
                  prefix: str = "previous_") -> DataFrame:
    """Add the previous row's value of each column within the key."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in cols})


def island_ids(df: DataFrame, keys: Sequence[str], order: OrderSpec, flag: str, name: str) -> DataFrame:
    """Running count of change flags: rows between two changes share an island id."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(F.col(flag).cast("int")).over(w))


def classify(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """First matching rule wins: ``[(condition, value), ...]`` folded into one CASE expression."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def latest_snapshot(df: DataFrame, date_col: str) -> DataFrame:
    """All rows at the greatest ``date_col``; the one-row maximum is broadcast to every task."""
    top = df.agg(F.max(date_col).alias("__top"))
    return df.join(F.broadcast(top), F.col(date_col) == F.col("__top"), "inner").drop("__top")


def expand_months(df: DataFrame, start: Column, end: Column, name: str = "month_date",
                  lower: str = "2020-01-01", upper: str = "2030-12-01") -> DataFrame:
    """One row per calendar month touched by ``[start, end]`` (both months included).

    Months are clipped to ``lower``..``upper``; a reversed or empty range yields no row. The months
    are generated per row, so no join against a month table is needed.
    """
    lo = F.greatest(F.trunc(start, "month"), F.lit(lower).cast("date"))
    hi = F.least(F.trunc(end, "month"), F.lit(upper).cast("date"))
    months = F.when(start.isNotNull() & end.isNotNull() & (lo <= hi),
                    F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    return df.withColumn(name, F.explode(months))


def day_calendar(rates: DataFrame, date_col: str, value_cols: Sequence[str], name: str = "__day") -> DataFrame:
    """Expand dated rows to one row per day of their validity ``[date, next date)``.

    The output size is bounded by the number of days between the first and last date, not by
    the data, which makes an as-of lookup an equi-join.
    """
    w = Window.orderBy(F.col(date_col))
    iv = rates.select(date_col, *value_cols).withColumn("__next", F.lead(date_col).over(w))
    last_day = F.coalesce(F.date_sub(F.col("__next"), 1), F.col(date_col))
    return iv.select(F.explode(F.sequence(F.col(date_col), last_day)).alias(name),
                     F.col(date_col), *value_cols, F.col("__next").isNull().alias("__is_last"))


def asof_lookup(facts: DataFrame, fact_date: Column, rates: DataFrame, date_col: str,
                value_cols: Sequence[str]) -> DataFrame:
    """Attach the latest rate row on or before each fact's date (NULL values before the first rate).

    Rates become a per-day calendar and the lookup an equi-join on the day. Dates after the last
    rate map to the last rate. Spark chooses how to join the calendar by its size.
    """
    bounds = rates.agg(F.max(date_col).alias("hi")).first()
    hi = bounds["hi"]
    out_cols = [F.col(f"__r.{c}").alias(c) for c in value_cols]
    if hi is None:
        return facts.select("*", *[F.lit(None).alias(c) for c in value_cols])
    cal = day_calendar(rates, date_col, value_cols)
    cal = cal.select(F.col("__day"), *value_cols).alias("__r")
    key = F.when(fact_date.isNotNull(), F.least(fact_date, F.lit(hi)))
    f = facts.withColumn("__lookup", key).alias("__f")
    joined = f.join(cal, F.col("__f.__lookup") == F.col("__r.__day"), "left")
    return joined.select("__f.*", *out_cols).drop("__lookup")


def signed_legs(df: DataFrame, src_loc: str, dest_loc: str, qty: str, carry: Sequence[str]) -> DataFrame:
    """Unpivot a transfer into a ``src`` leg (-qty at the source) and a ``dest`` leg (+qty).

    One scan: both legs come from an inline array per input row.
    """
    legs = F.array(
        F.struct(F.lit("src").alias("leg_role"), F.col(src_loc).alias("location_id"),
                 (-F.col(qty)).alias("quantity_signed")),
        F.struct(F.lit("dest").alias("leg_role"), F.col(dest_loc).alias("location_id"),
                 F.col(qty).alias("quantity_signed")),
    )
    return df.select(*carry, F.inline(legs))


def latest_by(df: DataFrame, keys: Sequence[str], rank: Sequence[Column], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``rank`` tuple, each part descending, NULLs last.

    Runs as a ``max_by`` aggregate, which is computed partially in every task before the
    shuffle; a key holding a large share of the rows is reduced where it is read.
    """
    cols = [c for c in (cols or df.columns) if c not in keys]
    payload = F.struct(*[F.col(c) for c in cols])
    order = F.struct(*[r.alias(f"__r{i}") for i, r in enumerate(rank)])
    agg = df.groupBy(*keys).agg(F.max_by(payload, order).alias("__w"))
    return agg.select(*keys, *[F.col(f"__w.{c}").alias(c) for c in cols])
