"""CRM jobs: flatten the extraction log, build the mirror and edge mirror, watermarks and windows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans import crm
from ledgerflow.session import new_work_dir
from ledgerflow.sources.buckets import merge_buckets
from ledgerflow.sources.landing import append_log, write_raw_archive
from ledgerflow.sources.ledger import record_run
from ledgerflow.sources.schemas import TARGET_SCHEMAS
from ledgerflow.sources.seeds import read_raw_pages
from ledgerflow.sources.tables import Tables
from ledgerflow.sources.versions import read_latest, write_new_version

# Clock of the CRM loads: the time the current run is taken to happen.
CRM_NOW = "2027-01-01 00:00:00"
# Cut between history and the next run for the incremental-window job.
SLICE_NOW = "2026-07-01 00:00:00"
# Buckets of the mirror; an incremental run touches those of the objects that it brings.
MIRROR_BUCKETS = 16


def flattened(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crm.flatten_objects(Tables(spark, tables_dir).crm_object_log, CRM_NOW)


def crm_object_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed CRM rows with UTC times and deletion evidence, one per log row."""
    return flattened(spark, tables_dir)


def load_objects(spark: SparkSession, flat: DataFrame, state_dir: str, run_id: str) -> DataFrame:
    """One CRM object load: log every flattened row, upsert the mirror, then commit watermarks.

    The run is recorded as running, then success or failed, in the run ledger. Only the mirror's buckets
    that hold loaded objects are rewritten, never over the version being read.
    """
    record_run(spark, f"{state_dir}/run_ledger", run_id, "crm", "running")
    try:
        load = f"{state_dir}/extraction_log/load_id={uuid.uuid4().hex[:12]}"
        append_log(flat, load, ["object_type"])
        logged = spark.read.parquet(load)  # parsed once, and read back for the mirror and the watermarks
        mirror = merge_buckets(f"{state_dir}/mirror", crm.mirror_candidates(logged), ["object_type", "object_id"], crm.merge_mirror, MIRROR_BUCKETS)
        marks = crm.watermarks(logged, CRM_NOW)
        known = read_latest(spark, f"{state_dir}/watermarks")
        write_new_version(crm.later_watermarks(known, marks), f"{state_dir}/watermarks")
    except Exception:
        record_run(spark, f"{state_dir}/run_ledger", run_id, "crm", "failed")
        raise
    record_run(spark, f"{state_dir}/run_ledger", run_id, "crm", "success")
    return mirror


def crm_object_mirror(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Whole CRM object load: log, mirror with first and last sightings, watermarks, run ledger."""
    state = state_dir or new_work_dir(spark, "crm-mirror")
    mirror = load_objects(spark, flattened(spark, tables_dir), state, "crm-batch-load")
    return mirror.select(*crm.MIRROR_COLUMNS)


def live_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current CRM objects that are not archived (computed in one pass, nothing written)."""
    return crm.object_mirror(flattened(spark, tables_dir)).filter(F.col("deleted_at").isNull())


def crm_watermarks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per object type: watermark and the next window with a 14-day lookback."""
    return crm.watermarks(flattened(spark, tables_dir), CRM_NOW)


def crm_incremental_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the next run re-reads, given the history before the cut and all landed rows."""
    flat = flattened(spark, tables_dir)
    history = flat.filter(F.col("extracted_at") < crm.ts_lit(SLICE_NOW))
    marks = crm.watermarks(history, SLICE_NOW)
    rows = crm.incremental_slice(flat, marks, now=SLICE_NOW)
    return rows.select("object_type", "object_id", "run_id", "updated_at")


def crm_edge_flatten(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Association rows per edge and type; rows without a target id are written to a quarantine."""
    edges, bad = crm.flatten_edges(Tables(spark, tables_dir).crm_edge_pages)
    bad.write.mode("append").parquet(quarantine_dir or new_work_dir(spark, "edge-quarantine"))
    return edges


def crm_edge_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge mirror on the six-column key: latest load wins, never deletes."""
    edges, _ = crm.flatten_edges(Tables(spark, tables_dir).crm_edge_pages)
    return crm.merge_edges(None, edges)


def recent_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most recent CRM extraction runs, newest first."""
    return crm.recent_runs(Tables(spark, tables_dir).crm_object_log, 10)


def raw_archive_write(spark: SparkSession, tables_dir: str, archive_dir: str | None = None, extra_line: str | None = None) -> DataFrame:
    """Archive the extraction log as JSONL per type, run date, run and attempt; list the folders.

    Each listed folder carries the number of lines written to it. Folders that already exist are
    refused, so a run is archived once and a retry lands under its new attempt number. ``extra_line``
    is added to every folder as it stands.
    """
    root = archive_dir or new_work_dir(spark, "crm-archive")
    log = Tables(spark, tables_dir).crm_object_log
    parts = ["object_type", "run_date", "run_id", "attempt"]
    staged = log.withColumn("run_date", F.to_date("extracted_at"))
    return write_raw_archive(staged, root, parts, extra_line).select("object_type", "run_date", "run_id", F.col("attempt").cast("int"), "records")


def crm_stream_mirror(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                      batches: int = 4) -> DataFrame:
    """The CRM load as a restartable stream: land the log as files, then stream them into the mirror.

    The result equals the batch mirror for any number of batches, after restarts or replays.
    """
    from ledgerflow.streaming.crm_mirror import run_crm_mirror_stream
    from ledgerflow.streaming.landing import land_as_files

    state = state_dir or new_work_dir(spark, "crm-stream")
    landing = land_as_files(Tables(spark, tables_dir).crm_object_log, f"{state}/landing", "extracted_at", batches)
    return run_crm_mirror_stream(spark, landing, state, CRM_NOW)


def crm_contacts_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live CRM contacts with their properties lifted."""
    return crm.clean_contacts(live_mirror(spark, tables_dir))


def crm_companies_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live CRM companies with name, domain and country."""
    return crm.clean_companies(live_mirror(spark, tables_dir))


def crm_deals_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live CRM deals with stage, dates, currency and amount."""
    return crm.clean_deals(live_mirror(spark, tables_dir))


def crm_line_items_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live CRM line items with SKU, currency, quantity, price and amount."""
    return crm.clean_line_items(live_mirror(spark, tables_dir))


# Columns held by the archive's folder names.
ARCHIVE_FOLDERS = "object_type string, run_date date, run_id string, attempt int"


def replay_archive(spark: SparkSession, archive_dir: str, state_dir: str) -> DataFrame:
    """Rebuild the extraction log and the mirror from the raw archive alone; one row per object type.

    Lines that are not a complete JSON object go to ``quarantine`` with their file and folder, and all others
    back to ``log`` with the columns that landed. Each replay writes new versions of the three tables, so
    replaying twice changes nothing.
    """
    pages = read_raw_pages(spark, archive_dir, TARGET_SCHEMAS["crm_object_log"], ARCHIVE_FOLDERS)
    parsed = f"{state_dir}/parsed/{uuid.uuid4().hex[:12]}"
    # Only broken lines are kept as text: the others are whole in their page.
    pages.withColumn("raw_json", F.when(F.col("page").isNull(), F.col("raw_json"))).write.parquet(parsed)
    pages = spark.read.parquet(parsed)
    write_new_version(pages.filter("page is null").drop("page"), f"{state_dir}/quarantine")
    log = spark.read.parquet(write_new_version(pages.filter("page is not null").select("page.*"), f"{state_dir}/log"))
    mirror = spark.read.parquet(write_new_version(crm.object_mirror(crm.flatten_objects(log, CRM_NOW)), f"{state_dir}/mirror"))
    lines = pages.groupBy("object_type").agg(F.count_distinct("run_date", "run_id", "attempt").alias("folders"),
                                             F.count("page").alias("restored_rows"), F.count_if(F.col("page").isNull()).alias("quarantined_lines"))
    objects = mirror.groupBy("object_type").agg(F.count(F.lit(1)).alias("objects"), F.count_if(F.col("deleted_at").isNull()).alias("live_objects"),
                                                F.max("updated_at").alias("newest_updated_at"))
    return lines.join(objects, "object_type", "left").fillna(0, ["objects", "live_objects"])
