"""Data-quality and operations jobs: required values, uniqueness, accepted values, relationships,
source freshness and the run ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import quality
from ledgerflow.plans.erp import live
from ledgerflow.sources.ledger import ledger_from_events
from ledgerflow.sources.tables import Tables

# Accepted stock move states.
MOVE_STATES = ("draft", "waiting", "confirmed", "partially_available", "assigned", "done", "cancel")
# Clock of the freshness check and its thresholds in hours.
FRESHNESS_NOW = "2027-01-01 00:00:00"
WARN_HOURS, ERROR_HOURS = 36, 72


def dq_not_null_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged stock moves missing quantity, done flag, product or a location."""
    moves = Tables(spark, tables_dir).erp_stock_moves
    return quality.not_null_violations(moves, ["quantity", "is_done", "product_id", "location_id", "location_dest_id"],
                                       ["stock_move_id", "write_date"])


def dq_unique_product_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes held by more than one live product."""
    return quality.duplicate_values(live(Tables(spark, tables_dir).erp_products), "default_code")


def dq_accepted_move_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock move states outside the accepted list, with counts."""
    return quality.unaccepted_values(Tables(spark, tables_dir).erp_stock_moves, "state", MOVE_STATES)


def dq_bom_line_products(spark: SparkSession, tables_dir: str, severity: str = "error") -> DataFrame:
    """Live BOM lines whose component resolves to no live product."""
    t = Tables(spark, tables_dir)
    bad = quality.orphans(live(t.erp_bom_lines), "product_id", live(t.erp_products), "product_id", severity)
    return bad.select("bom_line_id", "bom_id", "product_id", "severity")


def load_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours since the newest load of each landed source, graded ok, warn or error."""
    t = Tables(spark, tables_dir)
    newest = (t.crm_object_log.agg(F.max("extracted_at").alias("newest_load_at")).withColumn("source", F.lit("crm_object_log"))
              .unionByName(t.crm_edge_pages.agg(F.max("loaded_at").alias("newest_load_at"))
                           .withColumn("source", F.lit("crm_edge_pages")))
              .unionByName(t.bank_txn_pages.agg(F.max("extracted_at").alias("newest_load_at"))
                           .withColumn("source", F.lit("bank_txn_pages"))))
    return quality.freshness(newest, FRESHNESS_NOW, WARN_HOURS, ERROR_HOURS)


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ledger rebuilt from the landed runs: running at the first extraction, then success
    (or failed for CRM runs that needed a retry) at the last."""
    t = Tables(spark, tables_dir)
    crm_runs = t.crm_object_log.groupBy("run_id").agg(
        F.min("extracted_at").alias("first"), F.max("extracted_at").alias("last"),
        F.max(F.col("attempt") == 2).alias("retried")).withColumn("source", F.lit("crm"))
    bank_runs = t.bank_txn_pages.groupBy("run_id").agg(
        F.min("extracted_at").alias("first"), F.max("extracted_at").alias("last")).withColumns(
        {"retried": F.lit(False), "source": F.lit("bank")})
    runs = crm_runs.unionByName(bank_runs)
    events = runs.select("run_id", "source", F.lit("running").alias("status"), F.col("first").alias("at")).unionByName(
        runs.select("run_id", "source",
                    F.when(F.coalesce(F.col("retried"), F.lit(False)), "failed").otherwise("success").alias("status"),
                    F.col("last").alias("at")))
    return ledger_from_events(events)


def schema_drift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed table schemas against their declared targets: added columns evolve the target,
    type changes or NULLs in required columns reject that table only."""
    from ledgerflow.sources.schemas import check_landed_tables

    return check_landed_tables(spark, tables_dir, "additive")
