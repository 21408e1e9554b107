"""CRM extraction log: flattening, current mirror, watermarks, incremental windows and edges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_instant, parse_ymd_date
from ledgerflow.functions.money import number_text
from ledgerflow.operators.relational import latest_by

# Days of overlap re-read before each type's watermark, and the earliest time ever read.
CRM_LOOKBACK_DAYS = 14
CRM_FLOOR = "2025-01-01 00:00:00"

MIRROR_COLUMNS = ["object_type", "object_id", "created_at", "updated_at", "archived", "archived_at",
                  "deletion_source", "properties_json", "first_seen_at", "last_seen_at", "last_run_id", "deleted_at"]
EDGE_KEY = ["from_object_type", "from_object_id", "to_object_type", "to_object_id", "association_category",
            "association_type_id"]


def ts_lit(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal."""
    return F.lit(str(value)).cast("timestamp")


def flatten_objects(log: DataFrame, now: str | dt.datetime) -> DataFrame:
    """Typed rows of the extraction log, one per input row, with UTC times and deletion evidence.

    Times fall back to properties: created to ``createdate``; updated to ``hs_lastmodifieddate``,
    then ``lastmodifieddate``. Archived rows carry their archive time (else ``now``) and the
    reason ``archived``; absence from a run is never taken as deletion.
    """
    props = F.from_json(F.col("properties_json"), "map<string,string>")

    def prop(key: str) -> Column:
        return F.try_element_at(F.col("__p"), F.lit(key))

    archived = F.coalesce(F.col("archived"), F.lit(False))
    return log.withColumn("__p", props).select(
        "object_type", "object_id", "run_id", "attempt", "extracted_at",
        F.coalesce(parse_instant(F.col("created_at")), parse_instant(prop("createdate"))).alias("created_at"),
        F.coalesce(parse_instant(F.col("updated_at")), parse_instant(prop("hs_lastmodifieddate")),
                   parse_instant(prop("lastmodifieddate"))).alias("updated_at"),
        "archived",
        F.when(archived, F.coalesce(parse_instant(F.col("archived_at")), ts_lit(now))).alias("archived_at"),
        F.when(archived, F.lit("archived")).alias("deletion_source"),
        "properties_json")


def _version_rank(updated: Column, extracted: Column, attempt: Column, run_id: Column) -> Column:
    """Recency of a version: updated time (NULL oldest), then extraction time, then attempt.

    The run id only makes the pick among otherwise tied copies stable.
    """
    return F.struct(updated.alias("u"), extracted.alias("e"), attempt.alias("a"), run_id.alias("r"))


def mirror_candidates(flat: DataFrame) -> DataFrame:
    """Flattened rows shaped as mirror rows that can be merged with an existing mirror."""
    return flat.select(
        "object_type", "object_id", "created_at", "updated_at", "archived", "archived_at", "deletion_source",
        "properties_json", F.col("extracted_at").alias("first_seen_at"), F.col("extracted_at").alias("last_seen_at"),
        F.col("run_id").alias("last_run_id"), F.col("archived_at").alias("deleted_at"),
        F.col("extracted_at").alias("_winner_extracted_at"), F.col("attempt").alias("_winner_attempt"))


def merge_mirror(current: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Upsert object versions into the mirror with a recency guard.

    Per key the newest version wins (greatest updated time, NULLs oldest, then latest extraction,
    then higher attempt), so a late-landed older version never replaces a newer one. First and
    last sighting are the min and max over old and new rows. Absent keys are left alone; merging
    the same rows twice changes nothing. The aggregate is partial per task, so a hot key is
    pre-reduced before the shuffle.
    """
    rows = candidates if current is None else current.unionByName(candidates)
    payload = F.struct(*[F.col(c) for c in ["created_at", "updated_at", "archived", "archived_at", "deletion_source",
                                             "properties_json", "last_run_id", "deleted_at",
                                             "_winner_extracted_at", "_winner_attempt"]])
    rank = _version_rank(F.col("updated_at"), F.col("_winner_extracted_at"), F.col("_winner_attempt"),
                         F.col("last_run_id"))
    agg = rows.groupBy("object_type", "object_id").agg(
        F.max_by(payload, rank).alias("__w"), F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"))
    return agg.select("object_type", "object_id", "__w.created_at", "__w.updated_at", "__w.archived",
                      "__w.archived_at", "__w.deletion_source", "__w.properties_json", "first_seen_at",
                      "last_seen_at", "__w.last_run_id", "__w.deleted_at", "__w._winner_extracted_at",
                      "__w._winner_attempt")


def object_mirror(flat: DataFrame) -> DataFrame:
    """The current mirror built from all flattened rows at once."""
    return merge_mirror(None, mirror_candidates(flat)).select(*MIRROR_COLUMNS)


def watermarks(flat: DataFrame, now: str | dt.datetime, lookback_days: int = CRM_LOOKBACK_DAYS,
               floor: str = CRM_FLOOR) -> DataFrame:
    """Per object type: the greatest updated time and the next extraction window.

    The window starts ``lookback_days`` before the watermark, never before ``floor`` (the floor
    when there is no watermark), and ends at ``now``.
    """
    wm = flat.groupBy("object_type").agg(F.max("updated_at").alias("watermark_at"))
    start = F.coalesce(F.greatest(F.col("watermark_at") - F.expr(f"INTERVAL {lookback_days} DAYS"), ts_lit(floor)),
                       ts_lit(floor))
    return wm.select("object_type", "watermark_at", start.alias("window_start"), ts_lit(now).alias("window_end"))


def later_watermarks(known: DataFrame | None, new: DataFrame) -> DataFrame:
    """Per object type the row with the greater watermark; types that only one side has stay."""
    if known is None:
        return new
    return latest_by(known.unionByName(new), ["object_type"], [F.col("watermark_at"), F.col("window_end")])


def incremental_slice(source: DataFrame, marks: DataFrame, floor: str = CRM_FLOOR,
                      now: str | dt.datetime | None = None) -> DataFrame:
    """Source rows whose updated time lies in their type's window ``[window_start, window_end]``.

    Types without a watermark start at ``floor``. The window table has one row per object type.
    """
    w = marks.select("object_type", "window_start", "window_end")
    rows = source.join(w, "object_type", "left")
    start = F.coalesce(F.col("window_start"), ts_lit(floor))
    end = F.coalesce(F.col("window_end"), ts_lit(now)) if now is not None else F.col("window_end")
    return rows.filter(F.col("updated_at").isNotNull() & (F.col("updated_at") >= start) & (F.col("updated_at") <= end))


def flatten_edges(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per (page row, association type); an empty list gives one ``'unknown'`` type row.

    Returns ``(edges, quarantine)``: rows without a target id are errors and go to the quarantine.
    """
    unknown = F.array(F.struct(F.lit(None).cast("string").alias("category"), F.lit("unknown").alias("type_id"),
                               F.lit(None).cast("string").alias("label")))
    types = F.col("association_types")
    elems = F.when(F.coalesce(F.size(types), F.lit(0)) <= 0, unknown).otherwise(types)
    good = pages.filter(F.col("to_object_id").isNotNull())
    bad = pages.filter(F.col("to_object_id").isNull())
    edges = good.select("run_id", "loaded_at", "from_object_type", "from_object_id", "to_object_type",
                        "to_object_id", F.explode(elems).alias("__t")).select(
        "run_id", "loaded_at", "from_object_type", "from_object_id", "to_object_type", "to_object_id",
        F.col("__t.category").alias("association_category"), F.col("__t.type_id").alias("association_type_id"),
        F.col("__t.label").alias("association_label"))
    return edges, bad


def merge_edges(current: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Upsert edges on the six-column key (NULL equals NULL); the latest load wins; never deletes.

    A re-landed edge clears any tombstone, so ``deleted_at`` is NULL on every merged row.
    """
    rows = edges.select(*EDGE_KEY, "association_label", "run_id", "loaded_at")
    if current is not None:
        rows = current.select(*EDGE_KEY, "association_label", "run_id", "loaded_at").unionByName(rows)
    agg = rows.groupBy(*EDGE_KEY).agg(
        F.max_by(F.struct("association_label", "run_id"), F.struct("loaded_at", "run_id", "association_label")).alias("__w"),
        F.max("loaded_at").alias("loaded_at"))
    return agg.select(*EDGE_KEY, "__w.association_label", "__w.run_id", "loaded_at",
                      F.lit(None).cast("timestamp").alias("deleted_at"))


def recent_runs(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent extraction runs with row and attempt counts, newest first."""
    runs = log.groupBy("run_id").agg(F.max("extracted_at").alias("last_extracted_at"),
                                     F.count(F.lit(1)).alias("rows"),
                                     F.count_distinct("attempt").alias("attempts"))
    top = runs.orderBy(F.col("last_extracted_at").desc_nulls_last(), F.col("run_id").desc()).limit(n)
    w = Window.orderBy(F.col("last_extracted_at").desc_nulls_last(), F.col("run_id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "run_id", "last_extracted_at",
                      "rows", "attempts")


def clean_contacts(live_mirror: DataFrame) -> DataFrame:
    """Live CRM contacts with their properties lifted: names, normalised email, lifecycle stage,
    lead status (empty as NULL) and last-contacted time."""
    from ledgerflow.functions.text import blank_to_null, normalise_email

    c = live_mirror.filter(F.col("object_type") == "contacts").withColumn(
        "__p", F.from_json("properties_json", "map<string,string>"))

    def prop(key: str) -> Column:
        return F.try_element_at(F.col("__p"), F.lit(key))

    return c.select(
        F.col("object_id").alias("contact_id"), blank_to_null(prop("firstname")).alias("first_name"),
        blank_to_null(prop("lastname")).alias("last_name"), normalise_email(prop("email")).alias("email"),
        blank_to_null(prop("lifecyclestage")).alias("lifecycle_stage"),
        blank_to_null(prop("hs_lead_status")).alias("lead_status"),
        parse_instant(prop("notes_last_contacted")).alias("last_contacted_at"),
        "created_at", "updated_at")


def clean_companies(live_mirror: DataFrame) -> DataFrame:
    """Live CRM companies with name, lower-cased domain and country."""
    from ledgerflow.functions.text import blank_to_null

    c = live_mirror.filter(F.col("object_type") == "companies").withColumn(
        "__p", F.from_json("properties_json", "map<string,string>"))
    p = F.col("__p")
    return c.select(F.col("object_id").alias("company_id"),
                    blank_to_null(F.try_element_at(p, F.lit("name"))).alias("company_name"),
                    F.lower(blank_to_null(F.try_element_at(p, F.lit("domain")))).alias("domain"),
                    blank_to_null(F.try_element_at(p, F.lit("country"))).alias("country"), "created_at", "updated_at")


def _lifted(live_mirror: DataFrame, object_type: str) -> DataFrame:
    return live_mirror.filter(F.col("object_type") == object_type).withColumn("__p", F.from_json("properties_json", "map<string,string>"))


def _property(key: str) -> Column:
    return F.try_element_at(F.col("__p"), F.lit(key))


def clean_deals(live_mirror: DataFrame) -> DataFrame:
    """Live deals of every stage with close and cloud start dates, currency and amount."""
    return _lifted(live_mirror, "deals").select(
        F.col("object_id").alias("deal_id"), _property("dealstage").alias("deal_stage_id"),
        parse_ymd_date(F.left(_property("closedate"), F.lit(10))).alias("close_date"),
        parse_ymd_date(_property("cloud_license_start_date")).alias("cloud_license_start_date"),
        F.nullif(_property("deal_currency_code"), F.lit("")).alias("deal_currency_code"), number_text(_property("amount")).alias("amount"),
        "created_at", "updated_at")


def clean_line_items(live_mirror: DataFrame) -> DataFrame:
    """Live line items with their SKU as written, currency, quantity, price and stated amount."""
    return _lifted(live_mirror, "line_items").select(
        F.col("object_id").alias("line_item_id"), _property("hs_sku").alias("sku"),
        F.nullif(_property("hs_line_item_currency_code"), F.lit("")).alias("line_item_currency_code"),
        *[number_text(_property(c)).alias(c) for c in ("quantity", "price", "amount")], "created_at", "updated_at")
