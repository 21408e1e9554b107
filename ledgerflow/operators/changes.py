"""Change capture: snapshot merges with tombstones, upserts, lookback merges, first sightings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.hashing import row_hash
from ledgerflow.operators.relational import first_per_key


def _ts(value: str | dt.datetime) -> Column:
    return F.lit(str(value)).cast("timestamp")


def merge_snapshot(target: DataFrame | None, snapshot: DataFrame, keys: Sequence[str], values: Sequence[str],
                   now: str | dt.datetime, tombstone: str | None = None, outcome: str | None = None) -> DataFrame:
    """Merge a full snapshot into a mirror with tombstones.

    Present keys take the snapshot's values and are revived (``deleted_at`` NULL); new keys get
    ``first_loaded_at = now``; live keys absent from the snapshot get ``deleted_at = now``; keys
    already tombstoned and absent keep their tombstone. The side is chosen by presence flags, so
    a real NULL in the snapshot replaces an old value. Merging the same snapshot twice is a no-op.
    When ``tombstone`` names a snapshot column, present keys take their ``deleted_at`` from it
    (a source row deleted at the origin) instead of being revived. ``outcome`` names a further column that
    tells what the merge did to each key: ``inserted``, ``updated``, ``tombstoned`` or ``kept`` (deleted before).
    """
    now_c = _ts(now)
    present_deleted = F.col(tombstone) if tombstone else F.lit(None).cast("timestamp")
    s = snapshot.select(*keys, *values, present_deleted.alias("__s_deleted")).withColumn("__in_s", F.lit(True))
    if target is None:
        done = [F.lit("inserted").alias(outcome)] if outcome else []
        return s.select(*keys, *values, now_c.alias("first_loaded_at"), F.col("__s_deleted").alias("deleted_at"), *done)
    t = target.select(*keys, *[F.col(v).alias(f"__t_{v}") for v in values], "first_loaded_at", "deleted_at") \
              .withColumn("__in_t", F.lit(True))
    j = t.join(s, list(keys), "full_outer")
    in_s = F.coalesce(F.col("__in_s"), F.lit(False))
    vals = [F.when(in_s, F.col(v)).otherwise(F.col(f"__t_{v}")).alias(v) for v in values]
    first = F.coalesce(F.col("first_loaded_at"), now_c).alias("first_loaded_at")
    deleted = (F.when(in_s, F.col("__s_deleted"))
                .otherwise(F.coalesce(F.col("deleted_at"), now_c)).alias("deleted_at"))
    done = [F.when(in_s & F.col("__in_t"), "updated").when(in_s, "inserted").when(F.col("deleted_at").isNull(), "tombstoned")
            .otherwise("kept").alias(outcome)] if outcome else []
    return j.select(*keys, *vals, first, deleted, *done)


def upsert(target: DataFrame | None, rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Replace-or-insert: per key the last row under ``order`` (old rows first, then new ones) wins."""
    new = rows.withColumn("__batch", F.lit(1))
    if target is None:
        both = new
    else:
        both = target.withColumn("__batch", F.lit(0)).unionByName(new, allowMissingColumns=True)
    win = first_per_key(both, list(keys), [*order, F.col("__batch").desc()])
    return win.drop("__batch")


def merge_with_lookback(target: DataFrame | None, source: DataFrame, key: str, ts: str,
                        days: int, floor: str | dt.datetime) -> DataFrame:
    """Upsert source rows newer than ``max(target.ts) - days`` (``floor`` if the target is empty).

    Other target rows stay; older source rows absent from the target are not added. Adds
    ``from_source`` telling whether a row came from the source in this run.
    """
    if target is None:
        cutoff_df = source.sparkSession.range(1).select(_ts(floor).alias("__cutoff"))
        t = None
    else:
        cutoff_df = target.agg(F.max(ts).alias("__m")).select(
            F.coalesce(F.col("__m") - F.expr(f"INTERVAL {days} DAYS"), _ts(floor)).alias("__cutoff"))
        t = target
    fresh = (source.join(F.broadcast(cutoff_df), F.lit(True))
                   .filter(F.col(ts) >= F.col("__cutoff")).drop("__cutoff")
                   .withColumn("from_source", F.lit(True)))
    if t is None:
        return fresh
    kept = t.join(fresh.select(key), key, "left_anti").withColumn("from_source", F.lit(False))
    return kept.unionByName(fresh)


def first_sighting(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each non-empty key under ``order``; rows without a key all stay."""
    has_key = F.col(key).isNotNull() & (F.col(key) != "")
    keyed = first_per_key(df.filter(has_key), [key], list(order))
    return keyed.unionByName(df.filter(~has_key | F.col(key).isNull()))


def distinct_with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Collapse exact duplicate rows (NULL equals NULL) and key each by a SHA-256 of all columns."""
    cols = df.columns
    return df.distinct().withColumn(name, row_hash(*cols))
