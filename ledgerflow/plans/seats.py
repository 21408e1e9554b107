"""Seat roster: member snapshots, presence grid and slowly changing seat history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.hashing import sha256_hex_of
from ledgerflow.functions.text import display_name_from_email, normalise_email
from ledgerflow.operators.relational import (
    forward_fill, island_ids, latest_by, latest_snapshot, rank_within, validity_intervals, with_previous)

# Monthly price of an active seat per tier; other tiers and inactive seats cost nothing.
SEAT_PRICES = {"premium": 125.0, "standard": 25.0}
SNAPSHOT_COLUMNS = ["user_email", "snapshot_date", "member_name", "member_display_name", "member_role",
                    "member_status", "seat_tier", "is_active_member"]


def member_snapshots(exports: DataFrame) -> DataFrame:
    """Dated roster rows keyed by normalised email and export date, one per key.

    Among rows sharing a key, the greatest by (role, status, tier, name) with NULLs first wins.
    """
    rows = exports.withColumn("user_email", normalise_email(F.col("user_email"))).filter(F.col("user_email").isNotNull())
    rows = rows.withColumnRenamed("export_date", "snapshot_date")
    win = latest_by(rows, ["user_email", "snapshot_date"],
                    [F.col("member_role"), F.col("member_status"), F.col("seat_tier"), F.col("member_name")],
                    ["member_role", "member_status", "seat_tier", "member_name"])
    return win.select(
        "user_email", "snapshot_date", F.nullif(F.col("member_name"), F.lit("")).alias("member_name"),
        display_name_from_email(F.col("user_email")).alias("member_display_name"), "member_role", "member_status",
        F.lower(F.col("seat_tier")).alias("seat_tier"),
        (F.lower(F.col("member_status")) == "active").alias("is_active_member"))


def current_members(snapshots: DataFrame) -> DataFrame:
    """Members in the latest export, every status kept."""
    return latest_snapshot(snapshots, "snapshot_date").select(*SNAPSHOT_COLUMNS)


def presence_grid(snapshots: DataFrame) -> DataFrame:
    """Every member at every export date from their first sighting, with presence and filled names.

    Export dates get a sequence number; each member's dates are generated as a number range and
    resolved by an equi-join on that number, so no inequality join is needed.
    """
    dates = snapshots.select("snapshot_date").distinct()
    dates = rank_within(dates, [], [F.col("snapshot_date")], "__n")
    last_n = dates.agg(F.max("__n").alias("__last"))
    first = (snapshots.groupBy("user_email").agg(F.min("snapshot_date").alias("__first"))
                      .join(dates.withColumnRenamed("snapshot_date", "__first"), "__first")
                      .join(F.broadcast(last_n), F.lit(True)))
    grid = first.select("user_email", F.explode(F.sequence(F.col("__n"), F.col("__last"))).alias("__n")) \
                .join(dates, "__n")
    snap = snapshots.select("user_email", "snapshot_date", "member_role", "member_status", "seat_tier", "member_name",
                            F.lit(True).alias("__present"))
    g = grid.join(snap, ["user_email", "snapshot_date"], "left")
    present = F.coalesce(F.col("__present"), F.lit(False))
    g = g.select("user_email", "snapshot_date", present.alias("is_present"),
                 F.when(present, F.col("member_role")).alias("member_role"),
                 F.when(present, F.lower(F.col("member_status"))).otherwise(F.lit("removed")).alias("member_status"),
                 F.when(present, F.col("seat_tier")).alias("seat_tier"), "member_name")
    return forward_fill(g, ["user_email"], [F.col("snapshot_date")], ["member_name"])


def seat_history(grid: DataFrame, prices: dict[str, float] = SEAT_PRICES) -> DataFrame:
    """Versions of (role, status, tier, presence) per member with change type and monthly cost.

    A version starts at the first date and whenever the tracked tuple changes (NULL equals NULL);
    versions are the islands of a running count of changes.
    """
    tracked = ["member_role", "member_status", "seat_tier", "is_present"]
    by_date, member = [F.col("snapshot_date")], ["user_email"]
    g = with_previous(grid, member, by_date, ["snapshot_date", *tracked])
    changed = F.col("previous_snapshot_date").isNull()
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"previous_{c}"))
    g = island_ids(g.withColumn("__chg", changed), member, by_date, "__chg", "version_number")
    versions = g.filter(F.col("__chg")).select("user_email", F.col("version_number").cast("int"),
                                               F.col("snapshot_date").alias("valid_from"), *tracked)
    versions = with_previous(versions, member, [F.col("valid_from")], ["member_role", "member_status", "seat_tier"])
    versions = (validity_intervals(versions, member, "valid_from", "__next")
                .withColumn("valid_to", F.date_sub("__next", 1)))

    def differs(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit("")) != F.coalesce(F.col(f"previous_{c}"), F.lit(""))

    change = (F.when(~F.col("is_present"), "removed")
               .when(F.col("version_number") == 1, "added")
               .when(differs("seat_tier"), "seat_tier_changed")
               .when(differs("member_status"), "status_changed")
               .when(differs("member_role"), "role_changed")
               .otherwise("unchanged"))
    price = F.try_element_at(F.create_map(*[x for k, v in prices.items() for x in (F.lit(k), F.lit(v))]),
                             F.col("seat_tier"))
    cost = F.when(F.col("member_status") == "active", F.coalesce(price, F.lit(0.0))).otherwise(F.lit(0.0))
    return versions.select(
        sha256_hex_of(F.col("user_email"), F.col("valid_from").cast("string")).alias("version_id"),
        "user_email", "version_number", "valid_from", "valid_to", "is_present", "member_role", "member_status",
        "seat_tier", "previous_member_role", "previous_member_status", "previous_seat_tier",
        change.alias("seat_change_type"), cost.alias("monthly_cost"))


def history_with_export(history: DataFrame, export: DataFrame, exported_on: dt.date, next_export_on: dt.date | None = None) -> DataFrame:
    """Stored seat history brought up to date by one more roster export, in any order of arrival.

    ``export`` holds the ``member_snapshots`` of that day; ``next_export_on`` is the next later day that was
    exported before, so a late export only counts until then. Only members whose state on the day differs
    from the stored one get new versions; nothing is rebuilt from the snapshots. Equals ``seat_history``
    over all exports, and loading a day again replaces it.
    """
    state, day = ["member_role", "member_status", "seat_tier", "is_present"], F.lit(exported_on)

    def removed(on: Column) -> list[Column]:
        return [on.alias("snapshot_date"), F.lit(None).cast("string").alias("member_role"), F.lit("removed").alias("member_status"),
                F.lit(None).cast("string").alias("seat_tier"), F.lit(False).alias("is_present")]

    def valid_on(on: Column) -> DataFrame:
        return history.filter((F.col("valid_from") <= on) & F.coalesce(F.col("valid_to") >= on, F.lit(True))).select("user_email", *state)

    listed = export.select("user_email", "member_role", F.lower("member_status").alias("member_status"), "seat_tier", F.lit(True).alias("is_present"))
    stored = valid_on(day)
    absent = stored.join(listed, "user_email", "left_anti").select("user_email", *removed(day)[1:])
    now = listed.unionByName(absent)
    same = F.lit(True)
    for c in state:
        same = same & F.col(f"now.{c}").eqNullSafe(F.col(f"stored.{c}"))
    changed = now.alias("now").join(stored.alias("stored"), "user_email", "left").filter(~same).select("user_email")
    kept = history.join(changed, "user_email", "left_semi").filter(F.col("valid_from") != day).select("user_email", F.col("valid_from").alias("snapshot_date"), *state)
    points = kept.unionByName(now.join(changed, "user_email", "left_semi").withColumn("snapshot_date", day))
    if next_export_on is not None:
        later = F.lit(next_export_on)
        goes_on = valid_on(later).join(changed, "user_email", "left_semi").withColumn("snapshot_date", later)
        gone = changed.join(goes_on, "user_email", "left_anti").select("user_email", *removed(later))
        points = points.filter(F.col("snapshot_date") != later).unionByName(goes_on).unionByName(gone)
    rest = history.join(changed, "user_email", "left_anti")
    return rest.unionByName(seat_history(points)).select(*history.columns)


def roster_grain_violations(exports: DataFrame) -> DataFrame:
    """Export date and normalised email groups holding more than one roster row (NULL emails together)."""
    email = F.lower(F.trim(F.col("user_email")))
    return (exports.groupBy("export_date", email.alias("user_email")).agg(F.count(F.lit(1)).alias("rows"))
                   .filter(F.col("rows") > 1))
