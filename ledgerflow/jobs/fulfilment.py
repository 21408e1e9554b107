"""Purchasing, transfers, deliveries, organisations and counted stock from the ERP exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans import bom, erp, orders, sales
from ledgerflow.sources.tables import Tables, record_table


def _export(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Live rows of one export, without the retired company where the export has companies."""
    rows = erp.live(record_table(spark, tables_dir, "erp_records", name))
    return erp.exclude_company(rows) if "company_id" in rows.columns else rows


def purchase_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per purchase order line, or per order without lines, with vendor, buyer and both open flags."""
    heads = _export(spark, tables_dir, "erp_purchase_orders")
    lines = _export(spark, tables_dir, "erp_purchase_order_lines")
    partners = erp.live(record_table(spark, tables_dir, "erp_records", "erp_partners"))
    people = orders.users(erp.live(record_table(spark, tables_dir, "erp_records", "erp_users")), partners)
    return orders.purchase_order_status(heads, lines, partners, people)


def delivery_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers with their type and completed, cancelled and assigned-or-draft flags."""
    types = record_table(spark, tables_dir, "erp_records", "erp_picking_types")
    return orders.delivery_transfers(_export(spark, tables_dir, "erp_pickings"), types)


def unconfirmed_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open outgoing deliveries of orders that the CRM already marks shipped or canceled."""
    t = Tables(spark, tables_dir)
    flags = sales.sale_order_flags(t.erp_sale_orders).join(erp.live(t.erp_sale_orders).select("sale_order_id", "currency_code"), "sale_order_id")
    return orders.unconfirmed_deliveries(flags, delivery_transfers(spark, tables_dir), erp.move_ledger(t.erp_stock_moves, t.erp_locations),
                                         _export(spark, tables_dir, "erp_sale_order_lines"))


def open_delivery_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of unconfirmed deliveries per customer and currency, odd prices left out."""
    return orders.open_delivery_value(unconfirmed_deliveries(spark, tables_dir))


def organizations_and_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisations with vendor and customer flags, and the contact persons of each."""
    partners = erp.live(record_table(spark, tables_dir, "erp_records", "erp_partners"))
    users = erp.live(record_table(spark, tables_dir, "erp_records", "erp_users"))
    return orders.organizations_and_contacts(partners, users, _export(spark, tables_dir, "erp_purchase_orders"),
                                             erp.live(Tables(spark, tables_dir).erp_sale_orders))


def stock_at_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted stock per product, location and lot with the quantity still available."""
    t = Tables(spark, tables_dir)
    return erp.stock_at_locations(_export(spark, tables_dir, "erp_quants"), t.erp_locations, erp.products_clean(t.erp_products))


def stock_ledger_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storable products whose done moves do not add up to the counted stock of an internal location."""
    t = Tables(spark, tables_dir)
    on_hand = erp.stock_on_hand(erp.stock_move_legs(t.erp_stock_moves, t.erp_locations), t.erp_locations)
    return erp.stock_ledger_check(on_hand, _export(spark, tables_dir, "erp_quants"), t.erp_locations, erp.products_clean(t.erp_products))


def sale_order_line_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale order lines with customer, product and a flag for goods that physically ship."""
    t = Tables(spark, tables_dir)
    lines = erp.live(record_table(spark, tables_dir, "erp_records", "erp_sale_order_lines")).filter("display_type is null")
    heads = erp.exclude_company(erp.live(t.erp_sale_orders)).select(
        "sale_order_id", F.col("name").alias("sale_order_name"), F.col("state").alias("sale_order_state"), "partner_id")
    parents = orders.resolve_parent(erp.live(record_table(spark, tables_dir, "erp_records", "erp_partners")))
    products = erp.products_clean(t.erp_products).select("product_id", "product_code", "product_name", "product_type", "category_full_path")
    path = F.lower(F.coalesce("category_full_path", F.lit("")))
    physical = (F.col("product_type") == "consu") & ~path.contains("licen") & ~path.contains("service")
    return (lines.join(heads, "sale_order_id").join(parents, "partner_id", "left").join(products, "product_id", "left").select(
        "sale_order_line_id", "sale_order_id", "sale_order_name", "sale_order_state", F.col("organization_id").alias("customer_organization_id"),
        "product_id", "product_code", "product_name", F.coalesce(physical, F.lit(False)).alias("is_physical_good"),
        "qty_ordered", "qty_delivered", "price_unit", F.col("discount").alias("discount_percent")))


def sale_order_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale orders flagged by whether they hold goods that physically ship."""
    heads = erp.exclude_company(erp.live(Tables(spark, tables_dir).erp_sale_orders))
    return orders.sale_order_contents(heads, sale_order_line_details(spark, tables_dir))


def open_order_material_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components short for open customer orders after stock and purchase orders."""
    t = Tables(spark, tables_dir)
    on_hand = erp.stock_on_hand(erp.stock_move_legs(t.erp_stock_moves, t.erp_locations), t.erp_locations)
    leaves = bom.bom_leaf_components(t.erp_boms, t.erp_bom_lines, t.erp_products)
    return orders.open_order_material_needs(sale_order_line_details(spark, tables_dir), leaves, on_hand, purchase_order_status(spark, tables_dir))


def delivered_goods_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of every completed customer delivery by the last purchase receipt before it."""
    t = Tables(spark, tables_dir)
    return erp.delivered_goods_cost(erp.classified_moves(t.erp_stock_moves, t.erp_locations))
