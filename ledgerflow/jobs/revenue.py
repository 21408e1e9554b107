"""Revenue jobs: FX intervals, licences, cloud subscriptions, monthly recognition, ARR and commissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs.crm import live_mirror
from ledgerflow.plans import crm, revenue
from ledgerflow.session import new_work_dir
from ledgerflow.sources.publish import publish_table
from ledgerflow.sources.tables import Tables, record_table

# Day on which "recognising today" is judged.
REVENUE_AS_OF = "2026-12-31"


def fx_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FX fixings as half-open validity intervals."""
    return revenue.fx_intervals(Tables(spark, tables_dir).fx_fixings)


def _licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.licences_clean(live_mirror(spark, tables_dir), Tables(spark, tables_dir).fx_fixings, REVENUE_AS_OF)


def licences_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed licences with USD amount, term, scope and expiry convention."""
    return _licences(spark, tables_dir)


def licence_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly recognised revenue per licence by both methods."""
    return revenue.licence_months(_licences(spark, tables_dir), Tables(spark, tables_dir).fx_fixings)


def _subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges, _ = crm.flatten_edges(Tables(spark, tables_dir).crm_edge_pages)
    return revenue.cloud_subscriptions(live_mirror(spark, tables_dir), crm.merge_edges(None, edges))


def cloud_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cloud subscriptions from won deals' cloud line items."""
    return _subscriptions(spark, tables_dir)


def cloud_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly recognised cloud revenue by both methods."""
    return revenue.cloud_months(_subscriptions(spark, tables_dir), Tables(spark, tables_dir).fx_fixings)


def arr_by_month(spark: SparkSession, tables_dir: str, publish_dir: str | None = None) -> DataFrame:
    """Recurring-revenue report per month and licence type.

    Licence months, cloud months and the report are published as fully replaced tables (and
    temp views of the same names); the report is returned as read from its table.
    """
    root = publish_dir or new_work_dir(spark, "arr")
    lm = publish_table(licence_months(spark, tables_dir), f"{root}/licence_months", "licence_months")
    cm = publish_table(cloud_months(spark, tables_dir), f"{root}/cloud_months", "cloud_months")
    return publish_table(revenue.arr_by_month(lm, cm), f"{root}/arr_by_month", "arr_by_month")


def commissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed 2026 commission records with the counted flag."""
    return revenue.commissions(live_mirror(spark, tables_dir), "2026")


def licence_type_mapping_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence types that the type lookup would drop, with counts; empty means pass."""
    return revenue.licence_type_mapping_check(_licences(spark, tables_dir))


def arr_bridge_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, returning, growing, shrinking and lost annual run rate per month."""
    edges = crm.merge_edges(None, crm.flatten_edges(Tables(spark, tables_dir).crm_edge_pages)[0])
    licences = licence_months(spark, tables_dir).select(
        F.lit("licenses").alias("item_type"), F.col("licence_id").alias("item_id"), "month_date", F.col("monthly_rr_sheet_usd").alias("monthly_usd"))
    cloud = cloud_months(spark, tables_dir).select(
        F.lit("line_items").alias("item_type"), F.col("line_item_id").alias("item_id"), "month_date", F.col("monthly_rr_sheet_usd").alias("monthly_usd"))
    return revenue.arr_bridge(licences.unionByName(cloud), edges)


def dq_unpriced_licence_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted licence commissions whose price the price list lacks; empty means pass."""
    return revenue.unpriced_licence_revenue(commissions(spark, tables_dir), record_table(spark, tables_dir, "landed_files", "licence_price_lookup"))
