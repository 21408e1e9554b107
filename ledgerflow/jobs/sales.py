"""Sales jobs: order flags, merged-order sources, shipment lead times and their indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import sales
from ledgerflow.sources.tables import Tables


def sale_order_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live sale order headers with state, merge, intercompany and CRM status flags."""
    return sales.sale_order_flags(Tables(spark, tables_dir).erp_sale_orders)


def merged_order_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled source orders and earliest clearance behind each merged confirmed order."""
    return sales.merged_order_sources(Tables(spark, tables_dir).erp_sale_orders)


def shipment_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clearance-to-pickup days for confirmed external main-entity orders."""
    return sales.shipment_lead_times(Tables(spark, tables_dir).erp_sale_orders)


def lead_time_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead-time indicators per pickup month."""
    return sales.lead_time_kpis(sales.shipment_lead_times(Tables(spark, tables_dir).erp_sale_orders))


def lead_time_kpis_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead-time indicators per pickup week (Monday)."""
    return sales.lead_time_kpis(sales.shipment_lead_times(Tables(spark, tables_dir).erp_sale_orders), "week")
