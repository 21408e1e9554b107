"""Building the warehouse: every model of a selector in dependency order, then its grain checks.

Each selector lists its models upstream first as ``(model, build, key columns)``; ``build``
receives the landed tables and the models already built, so a downstream model reads its
upstream models from their written tables instead of recomputing them. Each model is written as
a fully replaced table under the output folder (and registered as a temp view). Row counts, missing key
values and values outside an accepted list are observed while it is written; only repeated keys need
the written table. Selectors do not depend on each other and are built side by side.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.jobs import bom as bom_jobs
from ledgerflow.jobs import fulfilment, quality, sheets
from ledgerflow.jobs import spend as spend_jobs
from ledgerflow.plans import bank, bom, crm, erp, revenue, sales, seats, spend
from ledgerflow.session import new_work_dir
from ledgerflow.sources.publish import publish_table
from ledgerflow.sources.tables import Tables

Build = Callable[[Tables, dict[str, DataFrame]], DataFrame]
CRM_NOW, AS_OF, SPEND_SINCE = "2027-01-01 00:00:00", "2026-12-31", "2026-01-01"


def _live_mirror(t: Tables, m: dict[str, DataFrame]) -> DataFrame:
    return crm.object_mirror(crm.flatten_objects(t.crm_object_log, CRM_NOW)).filter(F.col("deleted_at").isNull())


def _edges(t: Tables, m: dict[str, DataFrame]) -> DataFrame:
    return crm.merge_edges(None, crm.flatten_edges(t.crm_edge_pages)[0])


def _classified(m: dict[str, DataFrame]) -> DataFrame:
    """Classified spend, written by the first model that reads it."""
    if "classify_spend" not in m:
        m["classify_spend"] = spend_jobs.written_once(spend.classify_spend(m["spend_transactions"]))
    return m["classify_spend"]


def _seat_charges(t: Tables, m: dict[str, DataFrame]) -> DataFrame:
    paid = _classified(m)
    return spend.seat_charges(m["seat_history"], m["member_snapshots"], paid, spend.seat_payer(paid), AS_OF)


# Models per selector, upstream first, with the key each model is unique on.
SELECTORS: dict[str, list[tuple[str, Build, list[str]]]] = {
    "ops": [
        ("erp_products_clean", lambda t, m: erp.products_clean(t.erp_products), ["product_id"]),
        ("stock_locations_flagged", lambda t, m: erp.locations_flagged(t.erp_locations), ["location_id"]),
        ("stock_move_legs", lambda t, m: erp.stock_move_legs(t.erp_stock_moves, t.erp_locations),
         ["stock_move_id", "leg_role"]),
        ("stock_on_hand", lambda t, m: erp.stock_on_hand(m["stock_move_legs"], t.erp_locations),
         ["product_id", "location_id"]),
        ("stock_flow_by_month", lambda t, m: erp.stock_flow_by_month(m["stock_move_legs"]),
         ["month", "product_id", "move_type"]),
        ("bom_headers", lambda t, m: bom.bom_headers(t.erp_boms, m["erp_products_clean"]), ["bom_id"]),
        ("bom_line_details", lambda t, m: bom.bom_line_details(t.erp_bom_lines, t.erp_boms, m["erp_products_clean"]),
         ["bom_line_id"]),
        ("bom_leaf_components", lambda t, m: bom.bom_leaf_components(t.erp_boms, t.erp_bom_lines, t.erp_products),
         ["root_product_id", "component_product_id"]),
        ("primary_vendor_prices",
         lambda t, m: bom.primary_vendor_prices(t.erp_supplier_prices, t.erp_products, t.fx_fixings, AS_OF),
         ["product_id"]),
        ("bom_material_costs",
         lambda t, m: bom.bom_material_costs(m["bom_leaf_components"], m["erp_products_clean"],
                                             m["primary_vendor_prices"], AS_OF),
         ["root_product_id", "component_product_id"]),
        ("bom_cost_totals", lambda t, m: bom.bom_cost_totals(m["bom_material_costs"]),
         ["snapshot_week", "root_product_id"]),
        ("sale_order_flags", lambda t, m: sales.sale_order_flags(t.erp_sale_orders), ["sale_order_id"]),
        ("shipment_lead_times", lambda t, m: sales.shipment_lead_times(t.erp_sale_orders), ["sale_order_id"]),
        ("lead_time_kpis", lambda t, m: sales.lead_time_kpis(m["shipment_lead_times"]), ["pickup_month"]),
        ("product_dimension", lambda t, m: bom_jobs.product_dimension(t.spark, t.tables_dir), ["product_id"]),
        ("purchase_order_status", lambda t, m: fulfilment.purchase_order_status(t.spark, t.tables_dir), ["purchase_order_id", "purchase_order_line_id"]),
        ("delivery_transfers", lambda t, m: fulfilment.delivery_transfers(t.spark, t.tables_dir), ["picking_id"]),
        ("sale_order_line_details", lambda t, m: fulfilment.sale_order_line_details(t.spark, t.tables_dir), ["sale_order_line_id"]),
        ("stock_at_locations", lambda t, m: fulfilment.stock_at_locations(t.spark, t.tables_dir), ["quant_id"]),
        ("clear_to_build", lambda t, m: sheets.clear_to_build(t.spark, t.tables_dir, m["stock_on_hand"]), ["snapshot_date", "product_id"]),
    ],
    "revops": [
        ("crm_live_objects", _live_mirror, ["object_type", "object_id"]),
        ("crm_edge_mirror", _edges, crm.EDGE_KEY),
        ("licences_clean", lambda t, m: revenue.licences_clean(m["crm_live_objects"], t.fx_fixings, AS_OF),
         ["licence_id"]),
        ("licence_months", lambda t, m: revenue.licence_months(m["licences_clean"], t.fx_fixings),
         ["licence_id", "month_date"]),
        ("cloud_subscriptions",
         lambda t, m: revenue.cloud_subscriptions(m["crm_live_objects"], m["crm_edge_mirror"]),
         ["line_item_id", "deal_id"]),
        ("cloud_months", lambda t, m: revenue.cloud_months(m["cloud_subscriptions"], t.fx_fixings),
         ["line_item_id", "deal_id", "month_date"]),
        ("arr_by_month", lambda t, m: revenue.arr_by_month(m["licence_months"], m["cloud_months"]),
         ["month_date", "licence_type_label"]),
        ("commissions", lambda t, m: revenue.commissions(m["crm_live_objects"], "2026"), ["commission_id"]),
        ("nrr_by_quarter", lambda t, m: sheets.nrr_by_quarter(t.spark, t.tables_dir, m["commissions"]), ["year", "quarter", "product_type"]),
        ("crm_deals_clean", lambda t, m: crm.clean_deals(m["crm_live_objects"]), ["deal_id"]),
        ("crm_line_items_clean", lambda t, m: crm.clean_line_items(m["crm_live_objects"]), ["line_item_id"]),
    ],
    "finance": [
        ("bank_leg_current", lambda t, m: bank.current_legs(bank.flatten_legs(t.bank_txn_pages)),
         ["transaction_leg_key"]),
        ("bank_accounts_current", lambda t, m: bank.current_accounts(t.bank_account_pages), ["account_id"]),
        ("bank_expenses_current", lambda t, m: bank.current_expenses(t.bank_expense_pages), ["expense_id"]),
        ("spend_transactions", lambda t, m: bank.spend_transactions(m["bank_leg_current"], SPEND_SINCE),
         ["transaction_leg_key"]),
        ("member_snapshots", lambda t, m: seats.member_snapshots(t.seat_exports), ["user_email", "snapshot_date"]),
        ("member_presence_grid", lambda t, m: seats.presence_grid(m["member_snapshots"]),
         ["user_email", "snapshot_date"]),
        ("seat_history", lambda t, m: seats.seat_history(m["member_presence_grid"]), ["user_email", "valid_from"]),
        ("seat_charges", _seat_charges, ["month", "user_email"]),
        ("spend_report", lambda t, m: spend.spend_report(_classified(m), m["seat_charges"], spend.seat_payer(_classified(m))), ["row_id"]),
    ],
}
# Values that a model's column may hold besides NULL.
ACCEPTED: dict[str, tuple[str, tuple[str, ...]]] = {
    "stock_move_legs": ("move_state", quality.MOVE_STATES),
    "bom_headers": ("bom_type", ("normal", "phantom", "subcontract")),
    "bank_leg_current": ("state", ("pending", "completed", "declined", "reverted", "failed")),
    "seat_history": ("seat_change_type", ("added", "removed", "seat_tier_changed", "status_changed", "role_changed", "unchanged")),
    "sale_order_line_details": ("sale_order_state", ("draft", "sent", "sale", "done", "cancel")),
}
# Key columns that may be NULL: an order without lines has one row, and some association types have no category.
OPTIONAL_KEYS = {"purchase_order_status": ("purchase_order_line_id",), "crm_edge_mirror": ("association_category",)}


def build_model(table: DataFrame, name: str, keys: list[str], path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write one model and return it as read back, with the figures of its checks."""
    required = [k for k in keys if k not in OPTIONAL_KEYS.get(name, ())]
    missing = F.lit(False)
    for key in required:
        missing = missing | F.col(key).isNull()
    column, values = ACCEPTED.get(name, (keys[0], None))
    odd = ~F.col(column).isin(*values) if values else F.lit(False)
    seen = Observation(f"{name}-checks")
    written = publish_table(table.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing_keys"),
                                          F.count_if(odd).alias("unaccepted_values")), path, name)
    repeated = written.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").count()
    return written, {**seen.get, "duplicate_keys": repeated}


def build_selector(spark: SparkSession, tables_dir: str, selector: str, out_dir: str) -> DataFrame:
    """Build and check one selector's models in order; one row per model."""
    tables, built, report = Tables(spark, tables_dir), {}, []
    for order, (name, make, keys) in enumerate(SELECTORS[selector], start=1):
        built[name], found = build_model(make(tables, built), name, keys, f"{out_dir}/{name}")
        checks = [found[c] for c in ("duplicate_keys", "missing_keys", "unaccepted_values")]
        report.append((selector, order, name, found["rows"], *checks, "fail" if any(checks) else "pass"))
    return spark.createDataFrame(report, "selector string, build_order int, model string, rows bigint, duplicate_keys bigint, missing_keys bigint, "
                                         "unaccepted_values bigint, status string")


def warehouse_model_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build every selector into a fresh folder and report rows and checks per model."""
    root = out_dir or new_work_dir(spark, "warehouse")
    with ThreadPoolExecutor(len(SELECTORS)) as pool:
        first, *others = pool.map(lambda s: build_selector(spark, tables_dir, s, f"{root}/{s}"), SELECTORS)
    for other in others:
        first = first.unionByName(other)
    return first
