"""Seat roster jobs: member snapshots, current members, presence grid, seat history and row keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.changes import distinct_with_row_key
from ledgerflow.plans import seats
from ledgerflow.session import new_work_dir
from ledgerflow.sources.tables import Tables
from ledgerflow.sources.versions import read_latest, write_new_version


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seats.member_snapshots(Tables(spark, tables_dir).seat_exports)


def member_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster exports with normalised emails, display names and the active flag."""
    return _snapshots(spark, tables_dir)


def current_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members in the latest roster export."""
    return seats.current_members(_snapshots(spark, tables_dir))


def member_presence_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member-by-export grid from first sighting with presence and forward-filled names."""
    return seats.presence_grid(_snapshots(spark, tables_dir))


def seat_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slowly changing seat versions with change type and monthly cost."""
    return seats.seat_history(seats.presence_grid(_snapshots(spark, tables_dir)))


def seat_history_update(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Seat history kept as a table: the newest export is loaded into it, then one that arrives late.

    Equals ``seat_history`` over all exports.
    """
    state = state_dir or new_work_dir(spark, "seat-history")
    snapshots = _snapshots(spark, tables_dir)
    days = [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]  # one a week
    coming = days[-1:] + days[-2:-1]
    stored = seats.seat_history(seats.presence_grid(snapshots.filter(~F.col("snapshot_date").isin(coming)))) if coming else seat_history(spark, tables_dir)
    write_new_version(stored, state)
    for place, day in enumerate(coming):
        export = snapshots.filter(F.col("snapshot_date") == F.lit(day))
        write_new_version(seats.history_with_export(read_latest(spark, state), export, day, days[-1] if place else None), state)
    return read_latest(spark, state)


def row_hash_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct roster rows keyed by a SHA-256 of all columns."""
    return distinct_with_row_key(Tables(spark, tables_dir).seat_exports)


def dq_grain_seat_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows repeated per export date and normalised email; empty means pass."""
    return seats.roster_grain_violations(Tables(spark, tables_dir).seat_exports)
