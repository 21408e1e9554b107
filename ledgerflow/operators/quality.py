"""Data-quality checks. Each returns the violating rows (or groups); an empty result means pass."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_null_violations(df: DataFrame, required: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Rows missing any required value, with the missing column names joined by ',' in listed order."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return (df.withColumn("failed_columns", F.array_join(missing, ","))
              .filter(F.size(missing) > 0).select(*carry, "failed_columns"))


def duplicate_values(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values held by more than one row, with their counts."""
    return (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
              .filter(F.col("rows") > 1))


def unaccepted_values(df: DataFrame, col: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with their row counts."""
    return (df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*accepted))
              .groupBy(col).agg(F.count(F.lit(1)).alias("rows")))


def orphans(child: DataFrame, col: str, parent: DataFrame, key: str, severity: str = "error") -> DataFrame:
    """Child rows whose non-NULL foreign key resolves to no parent row, tagged with a severity."""
    if severity not in ("error", "warn"):
        raise ValueError("severity must be 'error' or 'warn'")
    keys = parent.select(F.col(key).alias("__k")).filter(F.col("__k").isNotNull()).distinct()
    return (child.filter(F.col(col).isNotNull())
                 .join(keys, F.col(col) == F.col("__k"), "left_anti")
                 .withColumn("severity", F.lit(severity)))


def freshness(newest: DataFrame, now: str | dt.datetime, warn_hours: float = 36, error_hours: float = 72) -> DataFrame:
    """Grade ``newest_load_at`` per source by hours since it: ok, warn (> warn) or error (> error)."""
    hours = (F.unix_micros(F.lit(str(now)).cast("timestamp")) - F.unix_micros(F.col("newest_load_at"))) / 3.6e9
    return newest.select("source", "newest_load_at", hours.alias("hours_since")).withColumn(
        "status", F.when(F.col("hours_since").isNull() | (F.col("hours_since") > error_hours), "error")
                   .when(F.col("hours_since") > warn_hours, "warn").otherwise("ok"))


def ledger_mismatches(ledger: DataFrame, quants: DataFrame, keys: Sequence[str], tol: float = 1e-6) -> DataFrame:
    """Keys where the ledger's on-hand differs from the stock quants (a missing side counts 0)."""
    l = ledger.groupBy(*keys).agg(F.sum("on_hand").alias("ledger_qty"))
    q = quants.groupBy(*keys).agg(F.sum("quantity").alias("quant_qty"))
    j = l.join(q, list(keys), "full_outer").fillna(0.0, ["ledger_qty", "quant_qty"])
    return j.filter(F.abs(F.col("ledger_qty") - F.col("quant_qty")) > tol)


def baseline_mismatches(actual: DataFrame, baseline: DataFrame, keys: Sequence[str], value: str,
                        tol: float = 1.0) -> DataFrame:
    """Baseline cells whose recomputed value (missing counts 0) differs by more than ``tol``."""
    a = actual.groupBy(*keys).agg(F.sum(value).alias("actual"))
    j = baseline.withColumnRenamed(value, "baseline").join(a, list(keys), "left")
    j = j.withColumn("actual", F.coalesce(F.col("actual"), F.lit(0.0)))
    return j.filter(F.abs(F.col("actual") - F.col("baseline")) > tol)
