"""Bill-of-materials jobs: explosion, leaf requirements, vendor prices and costing."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.relational import latest_snapshot
from ledgerflow.plans import bom, erp, orders
from ledgerflow.session import new_work_dir, shared_dir
from ledgerflow.sources.snapshots import write_snapshot
from ledgerflow.sources.tables import Tables, record_table

# Reporting date of the weekly cost snapshot.
COST_AS_OF = "2026-12-31"


def bom_all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active BOM exploded through all levels, per top template and component."""
    t = Tables(spark, tables_dir)
    return bom.bom_all_levels(t.erp_boms, t.erp_bom_lines, t.erp_products)


def bom_leaf_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf raw-material quantity per unit of each active root product."""
    t = Tables(spark, tables_dir)
    return bom.bom_leaf_components(t.erp_boms, t.erp_bom_lines, t.erp_products)


def primary_vendor_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary vendor and net CHF unit price per active variant."""
    t = Tables(spark, tables_dir)
    return bom.primary_vendor_prices(t.erp_supplier_prices, t.erp_products, t.fx_fixings, COST_AS_OF)


def bom_material_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly leaf material costs per root at average cost and vendor price, with flags."""
    t = Tables(spark, tables_dir)
    leaves = bom.bom_leaf_components(t.erp_boms, t.erp_bom_lines, t.erp_products)
    prices = bom.primary_vendor_prices(t.erp_supplier_prices, t.erp_products, t.fx_fixings, COST_AS_OF)
    return bom.bom_material_costs(leaves, erp.products_clean(t.erp_products), prices, COST_AS_OF)


def bom_cost_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Material cost totals per root and week on both bases."""
    return bom.bom_cost_totals(bom_material_costs(spark, tables_dir))


def bom_cost_snapshot_job(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Write this week's cost snapshot as a date partition and serve the latest week.

    Only the batch's week partition is replaced; earlier weeks stay frozen. The history defaults
    to a folder under the shared checkpoint dir, one per source folder. The latest week is
    published as the temp view ``bom_material_costs_current``.
    """
    if history_path is None:
        tag = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
        history_path = f"{shared_dir(spark)}/ledgerflow-history/{tag}/bom_material_costs"
    costs = bom_material_costs(spark, tables_dir)
    write_snapshot(costs, history_path, "snapshot_week", ["root_product_id", "component_product_id"])
    history = spark.read.parquet(history_path)
    current = latest_snapshot(history, "snapshot_week").select(*costs.columns)
    current.createOrReplaceTempView("bom_material_costs_current")
    return current.withColumn("snapshot_week", F.col("snapshot_week").cast("date"))


def bom_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All live BOM headers with the made product's name and code."""
    t = Tables(spark, tables_dir)
    return bom.bom_headers(t.erp_boms, erp.products_clean(t.erp_products))


def bom_line_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BOM lines with component and parent details."""
    t = Tables(spark, tables_dir)
    return bom.bom_line_details(t.erp_bom_lines, t.erp_boms, erp.products_clean(t.erp_products))


def product_supplier_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary and other suppliers per live product variant."""
    t = Tables(spark, tables_dir)
    return bom.product_supplier_lists(t.erp_supplier_prices, t.erp_products)


def nearest_supplier_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per template, the supplier price starting closest to the reference date."""
    return bom.nearest_supplier_price(Tables(spark, tables_dir).erp_supplier_prices, "2026-07-06")


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension of variants in use, with units, owners, type labels, BOM role and suppliers."""
    from ledgerflow.plans.products import product_dimension as build

    t = Tables(spark, tables_dir)
    exports = [record_table(spark, tables_dir, "erp_records", name) for name in ("erp_purchase_order_lines", "erp_quants", "erp_template_owners")]
    people = orders.users(*[erp.live(record_table(spark, tables_dir, "erp_records", name)) for name in ("erp_users", "erp_partners")])
    return build(erp.products_clean(t.erp_products), t.erp_products, t.erp_stock_moves, t.erp_boms,
                 t.erp_bom_lines, t.erp_supplier_prices, *exports, people)


def bom_cost_week_over_week(spark: SparkSession, tables_dir: str, weeks: int = 4,
                            history_path: str | None = None) -> DataFrame:
    """Weekly cost history of the last ``weeks`` weeks up to the reporting date, and the
    week-over-week change per root.

    The leaf requirements do not depend on the week, so they are exploded once; prices and costs
    are computed for each week's Monday and written as that week's snapshot partition.
    """
    import datetime as dt

    t = Tables(spark, tables_dir)
    last = dt.date.fromisoformat(COST_AS_OF)
    leaves = bom.bom_leaf_components(t.erp_boms, t.erp_bom_lines, t.erp_products).checkpoint(eager=True)
    clean = erp.products_clean(t.erp_products)
    parts = []
    for k in range(weeks):
        day = last - dt.timedelta(days=7 * k)
        prices = bom.primary_vendor_prices(t.erp_supplier_prices, t.erp_products, t.fx_fixings, day)
        parts.append(bom.bom_material_costs(leaves, clean, prices, day))
    costs = parts[0]
    for p in parts[1:]:
        costs = costs.unionByName(p)
    path = history_path or f"{new_work_dir(spark, 'bom-history')}/bom_material_costs"
    write_snapshot(costs, path, "snapshot_week", ["root_product_id", "component_product_id"])
    history = spark.read.parquet(path).withColumn("snapshot_week", F.col("snapshot_week").cast("date"))
    return bom.cost_week_over_week(bom.bom_cost_totals(history))
