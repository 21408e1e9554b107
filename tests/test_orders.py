"""Purchasing, transfers, open deliveries and ledger/baseline checks on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions.text import format_general
from ledgerflow.operators import quality
from ledgerflow.plans import orders


def test_parent_and_purchase_open_rules(spark):
    partners = spark.createDataFrame([(10, True, None), (11, False, 10), (12, False, None)],
                                     "partner_id int, is_company boolean, parent_partner_id int")
    assert {r.partner_id: r.organization_id for r in orders.resolve_parent(partners).collect()} == {10: 10, 11: 10, 12: 12}
    heads = spark.createDataFrame([(1, "P1", 11, 5, "purchase"), (2, "P2", 10, None, "sent"), (3, "P3", 12, 5, "done"), (4, "P4", 12, 5, "draft")],
                                  "purchase_order_id int, name string, partner_id int, user_id int, state string").withColumns(
        {"date_order": F.lit(None).cast("timestamp"), "currency_code": F.lit("CHF")})
    lines = spark.createDataFrame([(1, 1, 5.0, 2.0, None), (2, 2, 3.0, None, None), (3, 3, 1.0, 1.0, None), (4, 1, 9.0, None, "line_note")],
                                  "purchase_order_line_id int, purchase_order_id int, product_qty double, qty_received double, display_type string").withColumns(
        {"product_id": F.lit(1), "price_unit": F.lit(2.0), "date_planned": F.lit(None).cast("timestamp")})
    people = spark.createDataFrame([(5, "Kim")], "user_id int, user_name string")
    got = {r.purchase_order_id: r for r in orders.purchase_order_status(heads, lines, partners, people).collect()}
    assert {k: (r.vendor_organization_id, r.buyer_name, r.qty_remaining, r.is_order_open, r.is_line_open) for k, r in got.items()} == {
        1: (10, "Kim", 3.0, True, True), 2: (10, None, 3.0, False, True), 3: (12, "Kim", 0.0, False, False), 4: (12, "Kim", None, False, False)}


def test_unconfirmed_deliveries_and_value(spark):
    types = spark.createDataFrame([(1, "outgoing"), (2, "incoming")], "picking_type_id int, code string")
    picks = spark.createDataFrame([(100, 1, "assigned", 7), (101, 1, "done", 7), (102, 2, "draft", 7)],
                                  "picking_id int, picking_type_id int, state string, sale_order_id int")
    transfers = orders.delivery_transfers(picks, types)
    assert {r.picking_id: r.is_assigned_or_draft for r in transfers.collect()} == {100: True, 101: False, 102: True}
    flags = spark.createDataFrame([(7, 50, 1, "CHF", False, True, False)],
                                  "sale_order_id int, partner_id int, company_id int, currency_code string, is_intercompany_customer boolean, "
                                  "is_shipped_in_crm boolean, is_canceled_in_crm boolean")
    legs = spark.createDataFrame([(1, "dest", "delivery", 100, 900, 5, 3, 2.0), (1, "src", "delivery", 100, 900, 5, 2, -2.0),
                                  (2, "dest", "delivery", 100, 901, 5, 3, 1.0), (3, "dest", "delivery", 101, 900, 5, 3, 4.0),
                                  (4, "dest", "return", 100, 900, 5, 3, 4.0)],
                                 "stock_move_id int, leg_role string, move_type string, picking_id int, sale_line_id int, product_id int, "
                                 "location_id int, quantity_signed double")
    sale_lines = spark.createDataFrame([(900, 10.005, 10.0), (901, -1.0, None)], "sale_order_line_id int, price_unit double, discount double")
    un = orders.unconfirmed_deliveries(flags, transfers, legs, sale_lines)
    got = {r.stock_move_id: (r.line_amount, r.has_negative_net_price) for r in un.collect()}
    assert got == {1: (18.01, False), 2: (-1.0, True)}
    val = orders.open_delivery_value(un).collect()
    assert [(r.partner_id, r.currency_code, r.open_value, r.lines) for r in val] == [(50, "CHF", 18.01, 1)]


def test_ledger_and_baseline_checks(spark):
    ledger = spark.createDataFrame([(1, 7, 5.0), (2, 7, 1.0)], "product_id int, location_id int, on_hand double")
    quants = spark.createDataFrame([(1, 7, 5.0), (3, 7, 2.0)], "product_id int, location_id int, quantity double")
    bad = {r.product_id for r in quality.ledger_mismatches(ledger, quants, ["product_id", "location_id"]).collect()}
    assert bad == {2, 3}
    base = spark.createDataFrame([(dt.date(2025, 1, 1), "A", 100.0), (dt.date(2025, 1, 1), "B", 5.0)],
                                 "m date, t string, v double")
    act = spark.createDataFrame([(dt.date(2025, 1, 1), "A", 100.6)], "m date, t string, v double")
    assert [r.t for r in quality.baseline_mismatches(act, base, ["m", "t"], "v").collect()] == ["B"]


def test_format_general(spark):
    df = spark.createDataFrame([(18.0,), (0.1234567,), (1234567.0,), (None,), (-2.5,)], "x double")
    got = [r[0] for r in df.select(format_general(F.col("x"))).collect()]
    assert got == ["18", "0.123457", "1.23457e+06", None, "-2.5"]


def test_revenue_baseline_check(spark):
    from ledgerflow.plans import revenue
    months = spark.createDataFrame([("l1", dt.date(2025, 1, 1), "Subscription", 100.4, None),
                                    ("c1", dt.date(2025, 1, 1), "Cloud", 50.0, None)],
                                   "licence_id string, month_date date, licence_type_label string, "
                                   "monthly_rr_sheet_usd double, monthly_rr_prorated_usd double")
    base = revenue.stamped_baseline(spark.createDataFrame(
        [(dt.date(2025, 1, 1), "Subscription", 100.0), (dt.date(2025, 1, 1), "Maintenance", 3.0),
         (dt.date(2025, 1, 1), "Cloud", 1.0)], "month_date date, licence_type_label string, baseline_usd double"),
        "2026-07-03")
    bad = revenue.revenue_baseline_mismatches(months, base).collect()
    assert [(r.licence_type_label, r.actual) for r in bad] == [("Maintenance", 0.0)]
    assert bad[0].baseline_export_date == dt.date(2026, 7, 3)


def test_sale_order_lines_and_content_flags(spark):
    from ledgerflow.plans import sales
    products = spark.createDataFrame([(1, "Goods", "All / Drones"), (2, "Goods", "All / Licences"), (3, "Service", None)],
                                     "product_id int, product_type string, category_path string")
    lines = spark.createDataFrame([(10, 100, 1, None), (11, 100, 2, None), (12, 101, 3, None), (13, 101, None, "line_section")],
                                  "line_id int, sale_order_id int, product_id int, display_type string")
    ol = sales.sale_order_lines(lines, products)
    assert {r.line_id: r.is_physical_good for r in ol.collect()} == {10: True, 11: False, 12: False}
    orders_df = spark.createDataFrame([(100,), (101,), (102,)], "sale_order_id int")
    got = {r.sale_order_id: (r.has_physical_goods, r.is_service_only)
           for r in sales.order_content_flags(orders_df, ol).collect()}
    assert got == {100: (True, False), 101: (False, True), 102: (False, False)}


def test_counted_stock_keeps_zero_and_negative_quantities(spark, small_dir):
    from ledgerflow.plans import erp
    from ledgerflow.sources.tables import Tables
    t = Tables(spark, small_dir)
    place = t.erp_locations.first().location_id
    quants = spark.createDataFrame([(1, 1, place, None, 5.0, 2.0), (2, 1, place, 4, -3.0, None), (3, 1, place, None, 0.0, None), (4, 1, place, None, None, 1.0)],
                                   "quant_id long, product_id long, location_id long, lot_id long, quantity double, reserved_quantity double")
    got = {r.quant_id: r.available_quantity for r in erp.stock_at_locations(quants, t.erp_locations, erp.products_clean(t.erp_products)).collect()}
    assert got == {1: 3.0, 2: -3.0, 3: 0.0}


def test_stock_ledger_check_storable_products_at_internal_locations(spark):
    from ledgerflow.plans import erp
    on_hand = spark.createDataFrame([(1, 7, 5.0), (2, 7, 9.0)], "product_id int, location_id int, on_hand double")
    quants = spark.createDataFrame([(1, 7, 4.0), (2, 7, 1.0), (1, 8, 6.0)], "product_id int, location_id int, quantity double")
    places = spark.createDataFrame([(7, "internal"), (8, "customer")], "location_id int, usage string")
    products = spark.createDataFrame([(1, True), (2, False)], "product_id int, is_storable boolean")
    bad = erp.stock_ledger_check(on_hand, quants, places, products).collect()
    assert [(r.product_id, r.location_id, r.ledger_qty, r.quant_qty) for r in bad] == [(1, 7, 5.0, 4.0)]
