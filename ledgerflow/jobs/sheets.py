"""Jobs over landed sheets, seeds and file exports: planning, aliases, request log, usage, revenue seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs import revenue as revenue_jobs
from ledgerflow.plans import ctb, erp, people, planning, revenue
from ledgerflow.sources.tables import Tables, record_table

# Types of the planning sheet's text columns.
SHEET_CASTS = {"take_rate": "percent", "demand_per_day": "double", "min_stock": "double", "can_be_purchased_flag": "flag",
               "annualised_spend_chf": "double", "complexity_score": "double"}
PLANNED_ON = "2026-12-31"


def _file(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return record_table(spark, tables_dir, "landed_files", name)


def sheet_export_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The planning sheet with typed columns and without its empty trailer rows."""
    return planning.clean_sheet(_file(spark, tables_dir, "planning_sheet"), "product_code", SHEET_CASTS).withColumnsRenamed({
        "demand_per_day": "daily_demand", "can_be_purchased_flag": "is_buy_sku", "annualised_spend_chf": "annual_spend"})


def take_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take rate of each SKU that has one."""
    return planning.take_rates(sheet_export_clean(spark, tables_dir))


def planned_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly and six-week demand of active, purchasable buy SKUs."""
    sheet = sheet_export_clean(spark, tables_dir).filter("is_buy_sku")
    return planning.planned_demand(sheet, erp.products_clean(Tables(spark, tables_dir).erp_products), PLANNED_ON)


def sourcing_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sourcing quadrant of each SKU by spend and complexity."""
    return planning.sourcing_category(sheet_export_clean(spark, tables_dir))


def clear_to_build(spark: SparkSession, tables_dir: str, on_hand: DataFrame | None = None) -> DataFrame:
    """Shortage outlook per SKU from stock, open purchase order lines and the planning sheet.

    ``on_hand`` is the stock on hand, if it has been built already.
    """
    t = Tables(spark, tables_dir)
    if on_hand is None:
        on_hand = erp.stock_on_hand(erp.stock_move_legs(t.erp_stock_moves, t.erp_locations), t.erp_locations)
    orders = erp.live(record_table(spark, tables_dir, "erp_records", "erp_purchase_orders")).filter("state in ('sent', 'purchase')")
    lines = erp.live(record_table(spark, tables_dir, "erp_records", "erp_purchase_order_lines")).filter("display_type is null")
    left = F.col("product_qty") - F.coalesce("qty_received", F.lit(0.0))
    open_lines = lines.join(orders.select("purchase_order_id"), "purchase_order_id", "left_semi").filter(left > 0).select(
        "product_id", F.col("purchase_order_line_id").alias("line_id"), F.to_date("date_planned").alias("planned_date"), left.alias("qty_remaining"))
    master = sheet_export_clean(spark, tables_dir).withColumn("max_stock", F.lit(None).cast("double"))
    return ctb.clear_to_build(erp.products_clean(t.erp_products), t.erp_boms, t.erp_supplier_prices, on_hand, t.erp_locations, open_lines,
                              master, PLANNED_ON)


def dq_latest_snapshot_populated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row when the latest clear-to-build snapshot carries no planning data; none means pass."""
    return ctb.latest_snapshot_unpopulated(clear_to_build(spark, tables_dir))


def email_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aliases per source system with the canonical email and person."""
    seed = _file(spark, tables_dir, "email_alias_seed").select(
        F.col("source_system").alias("system"), F.col("alternate_email").alias("alias_email"), "canonical_email", F.col("canonical_person").alias("person"))
    return people.email_aliases(seed)


def request_log_redaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The CRM request log with the values of secret parameters masked."""
    secret = F.transform("params", lambda p: p.withField("value", F.when(
        p["value"].isNotNull() & F.coalesce(F.lower(p["name"]).isin(*people.SECRET_PARAMS), F.lit(False)), F.lit(people.MASK)).otherwise(p["value"])))
    return _file(spark, tables_dir, "crm_request_log").withColumn("params", secret)


def seat_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AI-tool usage per person, product, model and period; old addresses count for their owner."""
    usage = people.resolve_alias(_file(spark, tables_dir, "seat_usage_exports"), "user_email", email_aliases(spark, tables_dir), "ai_seats")
    person = F.coalesce("user_email", F.concat(F.lit("id:"), F.col("user_id")))
    return usage.groupBy(person.alias("person"), "product", "model", "report_period_start", "report_period_end").agg(
        F.sum("total_requests").alias("requests"), F.sum("total_prompt_tokens").alias("prompt_tokens"),
        F.sum("total_completion_tokens").alias("completion_tokens"), F.round(F.sum("total_net_spend_usd"), 4).alias("net_spend_usd"))


def nrr_by_quarter(spark: SparkSession, tables_dir: str, commissions: DataFrame | None = None) -> DataFrame:
    """Non-recurring and recurring revenue per quarter and product type; ``commissions`` if they have been built already."""
    if commissions is None:
        commissions = revenue_jobs.commissions(spark, tables_dir)
    return revenue.nrr_by_quarter(commissions, _file(spark, tables_dir, "licence_price_lookup"),
                                  _file(spark, tables_dir, "nrr_manual_amounts"))


def revenue_baseline_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frozen monthly revenue that the current method misses by more than 1; none means pass."""
    frozen = _file(spark, tables_dir, "arr_baseline_licences").select(
        "*", F.lit(None).cast("date").alias("blu_end_date"), F.lit(False).alias("is_excluded"),
        F.coalesce(F.col("licence_type_label").isin(*revenue.IN_SCOPE_TYPES), F.lit(False)).alias("in_scope"))
    months = revenue.licence_months(frozen, Tables(spark, tables_dir).fx_fixings)
    matrix = _file(spark, tables_dir, "arr_baseline_matrix").withColumnRenamed("monthly_rr_usd", "baseline_usd")
    return revenue.revenue_baseline_mismatches(months, matrix)
