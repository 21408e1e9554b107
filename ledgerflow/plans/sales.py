"""Sale orders: header flags, merged-order clearance recovery and shipment lead times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import first_of_month, monday_of
from ledgerflow.plans.erp import live

# Partner ids of the group's own companies; orders to them are intercompany.
GROUP_PARTNERS = (1, 2, 3)
# The main legal entity.
MAIN_COMPANY = 1
# Lead-time targets in days.
LEAD_TIME_TARGETS = (7, 14)
MERGED_UNRECOVERABLE = "merged order — sources not recoverable"


def _flags(orders: DataFrame, group_partners: Sequence[int]) -> DataFrame:
    status = F.lower(F.trim(F.col("shipment_status")))
    return orders.withColumns({
        "is_confirmed": F.col("state").isin("sale", "done"),
        "is_cancelled": F.col("state") == "cancel",
        "is_merged_order": F.coalesce(F.col("legacy_shipment_ids").contains(","), F.lit(False)),
        "is_intercompany_customer": F.col("partner_id").isin(*group_partners),
        "is_shipped_in_crm": F.coalesce(status.startswith("shipped"), F.lit(False)),
        "is_canceled_in_crm": F.coalesce(status.startswith("canceled"), F.lit(False)),
    })


def sale_order_flags(orders: DataFrame, group_partners: Sequence[int] = GROUP_PARTNERS) -> DataFrame:
    """Live sale order headers with state, merge, intercompany and CRM shipment-status flags."""
    return _flags(live(orders), group_partners).select(
        "sale_order_id", F.col("name").alias("sale_order_name"), "partner_id", "company_id", "state",
        "cleared_date", "pickup_date", "legacy_shipment_ids", "is_confirmed", "is_cancelled", "is_merged_order",
        "is_intercompany_customer", "is_shipped_in_crm", "is_canceled_in_crm")


def merged_order_sources(orders: DataFrame, group_partners: Sequence[int] = GROUP_PARTNERS) -> DataFrame:
    """For each merged confirmed order, its cancelled source orders and their earliest clearance.

    The merged order's comma list is split on a literal comma and trimmed; a source is another
    live cancelled order whose shipment id equals a part exactly. The join is an equi-join on the
    id, so no pair of orders is compared unless the ids match.
    """
    flagged = _flags(live(orders), group_partners)
    merged = flagged.filter(F.col("is_confirmed") & F.col("is_merged_order"))
    parts = merged.select("sale_order_id", F.explode(F.split(F.col("legacy_shipment_ids"), ",")).alias("part"))
    parts = parts.select("sale_order_id", F.trim(F.col("part")).alias("part")).distinct()
    sources = flagged.filter(F.col("is_cancelled")).select(
        F.col("sale_order_id").alias("source_id"), F.col("legacy_shipment_ids").alias("part"),
        F.col("name").alias("source_name"), F.col("cleared_date").alias("source_cleared"))
    pairs = parts.join(sources, "part").filter(F.col("source_id") != F.col("sale_order_id"))
    return pairs.groupBy("sale_order_id").agg(
        F.min("source_cleared").alias("recovered_cleared_date"),
        F.array_join(F.array_sort(F.collect_set("source_name")), ", ").alias("merged_source_sale_orders"))


def shipment_lead_times(orders: DataFrame, group_partners: Sequence[int] = GROUP_PARTNERS,
                        company: int = MAIN_COMPANY, targets: tuple[int, int] = LEAD_TIME_TARGETS) -> DataFrame:
    """Days from goods clearance to pickup for confirmed external main-entity orders.

    A missing clearance date is recovered from the merged order's sources. Missing and negative
    values stay, flagged, with a reason for a missing clearance.
    """
    flagged = _flags(live(orders), group_partners)
    rows = flagged.filter(F.col("is_confirmed") & (F.col("company_id") == company)
                          & ~F.coalesce(F.col("is_intercompany_customer"), F.lit(False))
                          & F.col("pickup_date").isNotNull())
    recovered = merged_order_sources(orders, group_partners).select("sale_order_id", "recovered_cleared_date")
    rows = rows.join(recovered, "sale_order_id", "left")
    cleared = F.coalesce(F.col("cleared_date"), F.col("recovered_cleared_date"))
    lead = F.datediff(F.col("pickup_date"), F.col("__cleared"))
    short, long_ = targets
    return rows.withColumn("__cleared", cleared).select(
        "sale_order_id", F.col("__cleared").alias("cleared_date"), "pickup_date",
        monday_of(F.col("pickup_date")).alias("pickup_week"),
        first_of_month(F.col("pickup_date")).alias("pickup_month"),
        lead.cast("int").alias("lead_time_days"),
        F.coalesce(lead >= 0, F.lit(False)).alias("has_valid_lead_time"),
        F.coalesce(lead < 0, F.lit(False)).alias("is_negative_lead_time"),
        F.coalesce(lead.between(0, short), F.lit(False)).alias(f"is_within_{short}_days"),
        F.coalesce(lead.between(0, long_), F.lit(False)).alias(f"is_within_{long_}_days"),
        (F.col("cleared_date").isNull() & F.col("recovered_cleared_date").isNotNull()).alias("is_cleared_date_recovered"),
        F.when(F.col("__cleared").isNotNull(), F.lit(None).cast("string"))
         .when(F.col("is_merged_order"), F.lit(MERGED_UNRECOVERABLE))
         .otherwise(F.lit("unexplained")).alias("missing_clearance_reason"))


def lead_time_kpis(lead_times: DataFrame, period: str = "month") -> DataFrame:
    """Per pickup month (or ``period="week"``): clearance coverage, on-target shares of valid rows,
    median and mean lead time over valid rows."""
    valid = F.col("has_valid_lead_time")
    period_col = {"month": "pickup_month", "week": "pickup_week"}[period]
    agg = lead_times.groupBy(period_col).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("cleared_date").alias("with_clearance"),
        F.count_if(valid).alias("valid"),
        F.count_if(F.col("is_within_7_days")).alias("__w7"),
        F.count_if(F.col("is_within_14_days")).alias("__w14"),
        F.median(F.when(valid, F.col("lead_time_days"))).alias("median_lead_time_days"),
        F.avg(F.when(valid, F.col("lead_time_days"))).alias("mean_lead_time_days"))
    return agg.select(
        period_col, "orders", "with_clearance",
        (F.col("with_clearance") / F.col("orders")).alias("clearance_coverage"), "valid",
        F.try_divide(F.col("__w7"), F.when(F.col("valid") > 0, F.col("valid"))).cast("double").alias("share_within_7"),
        F.try_divide(F.col("__w14"), F.when(F.col("valid") > 0, F.col("valid"))).cast("double").alias("share_within_14"),
        F.col("median_lead_time_days").cast("double"), F.col("mean_lead_time_days").cast("double"))


def sale_order_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sale order lines without display-only rows, with the physical-goods flag: product type
    Goods and a category path mentioning neither licences nor services."""
    p = products.select("product_id", "product_type", "category_path")
    path = F.lower(F.coalesce(F.col("category_path"), F.lit("")))
    physical = (F.col("product_type") == "Goods") & ~path.contains("licen") & ~path.contains("service")
    return (lines.filter(F.col("display_type").isNull()).join(p, "product_id", "left")
                 .withColumn("is_physical_good", F.coalesce(physical, F.lit(False))))


def order_content_flags(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per order: whether it has physical goods, and whether it is service-only (lines exist and
    none is physical). Line counts are aggregated before the join to the headers."""
    per_order = order_lines.groupBy("sale_order_id").agg(
        F.count(F.lit(1)).alias("__lines"), F.count_if(F.col("is_physical_good")).alias("__physical"))
    o = orders.join(per_order, "sale_order_id", "left")
    lines_n = F.coalesce(F.col("__lines"), F.lit(0))
    return o.withColumns({"has_physical_goods": F.coalesce(F.col("__physical"), F.lit(0)) > 0,
                          "is_service_only": (lines_n > 0) & (F.coalesce(F.col("__physical"), F.lit(0)) == 0)}
                         ).drop("__lines", "__physical")
