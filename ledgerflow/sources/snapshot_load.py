"""Loading full snapshots of many tables into their mirrors, side by side.

Every table is staged, checked against its mirror's schema and merged on its own, so one that drifted or
broke does not hold up the others. Row counts and NULL counts are observed while the rows are written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.hashing import row_hash
from ledgerflow.operators.changes import merge_snapshot
from ledgerflow.operators.relational import first_per_key
from ledgerflow.sources.landing import compare_schemas, drop_columns, evolved_type, reshape
from ledgerflow.sources.versions import read_latest, write_new_version

# Key of tables without one of their own: a hash of all their columns.
ROW_KEY = "row_key"
# Columns that a mirror adds to its table.
MIRROR_TIMES = ["first_loaded_at", "synced_at", "deleted_at"]
REPORT_SCHEMA = ("table_name string, staged_rows bigint, inserted bigint, updated bigint, tombstoned bigint, mirror_rows bigint, "
                 "status string, error string")


@dataclass(frozen=True)
class Snapshot:
    """One exported table: its rows, its key (None: the whole row), and columns that must not be NULL."""

    rows: DataFrame
    key: str | None
    required: Sequence[str] = ()
    version: str = "write_date"


@dataclass(frozen=True)
class TableLoad:
    """What a load did to one table; counts are None where it failed."""

    table_name: str
    staged_rows: int | None = None
    inserted: int | None = None
    updated: int | None = None
    tombstoned: int | None = None
    mirror_rows: int | None = None
    status: str = "success"
    error: str | None = None


class SnapshotLoadError(RuntimeError):
    """At least one table of a load failed; the others are loaded and the report names each."""


def merge_table(name: str, snapshot: Snapshot, state_dir: str, now: str | dt.datetime) -> TableLoad:
    """Stage one full snapshot and merge it into the table's mirror as a new version.

    Denylisted columns are dropped before anything is written, and the staging copy replaces the last
    one. New columns are NULL on old rows, columns that the snapshot lacks keep their old values, and a
    changed type or a NULL in a required column rejects the table. Of several rows with one key the
    latest by ``version`` counts. Present keys are updated and revived, new ones inserted, and live ones
    that the snapshot lacks get ``deleted_at``.
    """
    spark, key = snapshot.rows.sparkSession, snapshot.key
    rows = drop_columns(snapshot.rows, name)
    required = [c for c in dict.fromkeys([*([key] if key else []), *snapshot.required]) if c in rows.columns]
    seen = Observation(f"{name}-staged")
    rows.observe(seen, F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(required)]) \
        .write.mode("overwrite").parquet(f"{state_dir}/staging/{name}")
    staged, counts = spark.read.parquet(f"{state_dir}/staging/{name}"), seen.get
    drifted = [f"{c} holds NULL" for i, c in enumerate(required) if counts[f"null_{i}"]]
    mirror = read_latest(spark, f"{state_dir}/mirror/{name}")
    if mirror is not None:
        held = T.StructType([f for f in mirror.schema.fields if f.name not in [*MIRROR_TIMES, ROW_KEY]])
        drifted += [f"{c} changed its type" for c in compare_schemas(name, held, staged.schema).drifted]
    if drifted:
        raise ValueError(f"{name}: " + ", ".join(drifted))
    if key is None:
        staged, key = staged.distinct().withColumn(ROW_KEY, row_hash(*staged.columns)), ROW_KEY
    else:
        latest = [F.col(snapshot.version).desc_nulls_last()] if snapshot.version in staged.columns else []
        ties = [F.col(f"`{f.name}`") for f in staged.schema.fields if not isinstance(f.dataType, T.MapType)]
        staged = first_per_key(staged, [key], latest + ties)
    staged = staged.withColumn("synced_at", F.lit(str(now)).cast("timestamp"))
    if mirror is not None:
        times = {"first_loaded_at", "deleted_at"}
        held = T.StructType([f for f in mirror.schema.fields if f.name not in times])
        together = evolved_type(held, staged.schema)
        mirror = reshape(mirror, T.StructType([*together.fields, *[f for f in mirror.schema.fields if f.name in times]]))
        # A column that the export no longer has keeps its old value on keys that are still there.
        gone = [c for c in held.names if c not in staged.columns]
        if gone:
            staged = staged.join(mirror.select(key, *gone), key, "left")
        staged = reshape(staged, together)
    merged = merge_snapshot(mirror, staged, [key], [c for c in staged.columns if c != key], now, outcome="__outcome")
    done = Observation(f"{name}-merged")
    merged = merged.observe(done, F.count(F.lit(1)).alias("rows"), *[
        F.count_if(F.col("__outcome") == o).alias(o) for o in ("inserted", "updated", "tombstoned")])
    write_new_version(merged.drop("__outcome"), f"{state_dir}/mirror/{name}")
    result = done.get
    return TableLoad(name, counts["rows"], result["inserted"], result["updated"], result["tombstoned"], result["rows"])


def load_snapshots(spark: SparkSession, snapshots: Mapping[str, Snapshot], state_dir: str, now: str | dt.datetime,
                   at_once: int = 4) -> DataFrame:
    """Merge every snapshot into its mirror, ``at_once`` of them at a time, and report on each.

    The report, one row for each table with its counts or its error, is appended to ``load_report`` before
    :class:`SnapshotLoadError` is raised for the tables that failed. A rerun of the same snapshots inserts
    and deletes nothing.
    """

    def load(item: tuple[str, Snapshot]) -> TableLoad:
        try:
            return merge_table(*item, state_dir, now)
        except Exception as exc:  # the table's own failure: reported, and raised for the run below
            return TableLoad(item[0], status="failed", error=str(exc).split("\n")[0])

    with ThreadPoolExecutor(at_once) as pool:
        loads = list(pool.map(load, snapshots.items()))
    report = spark.createDataFrame([astuple(one) for one in loads], REPORT_SCHEMA).coalesce(1)
    report.withColumn("loaded_at", F.lit(str(now)).cast("timestamp")).write.mode("append").parquet(f"{state_dir}/load_report")
    failed = [one.error for one in loads if one.status == "failed"]
    if failed:
        raise SnapshotLoadError(f"{len(failed)} of {len(loads)} tables failed: " + "; ".join(map(str, failed)))
    return report
