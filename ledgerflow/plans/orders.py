"""Purchasing and fulfilment models: parent resolution, purchase order status, transfers and
open delivery value. They read ERP tables shaped like the clean layer (purchase orders and
lines, partners, pickings and picking types, sale order lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def resolve_parent(partners: DataFrame) -> DataFrame:
    """One hop up the partner tree: a company maps to itself, a person to its parent, else to itself."""
    return partners.select(
        "partner_id",
        F.when(F.col("is_company"), F.col("partner_id"))
         .otherwise(F.coalesce(F.col("parent_partner_id"), F.col("partner_id"))).alias("organization_id"))


def purchase_order_status(heads: DataFrame, lines: DataFrame, partners: DataFrame, people: DataFrame) -> DataFrame:
    """Orders with their lines, vendor organisation, buyer and remaining quantity; an order without lines has one row.

    Two open rules differ on purpose: an order is open in state ``purchase`` or ``done`` while any line
    is under-received; a line is open in state ``sent`` or ``purchase`` while it is. Section and note
    lines are left out.
    """
    left = F.col("product_qty") - F.coalesce("qty_received", F.lit(0.0))
    goods = lines.filter("display_type is null").select(
        "purchase_order_line_id", "purchase_order_id", "product_id", F.col("product_qty").alias("qty_ordered"), "qty_received",
        left.alias("qty_remaining"), "price_unit", "date_planned")
    waiting = goods.filter("qty_remaining > 0").select("purchase_order_id").distinct().withColumn("waits", F.lit(True))
    vendors = resolve_parent(partners).select("partner_id", F.col("organization_id").alias("vendor_organization_id"))
    buyers = people.select("user_id", F.col("user_name").alias("buyer_name"))
    orders = heads.join(waiting, "purchase_order_id", "left").join(vendors, "partner_id", "left").join(buyers, "user_id", "left").select(
        "purchase_order_id", F.col("name").alias("purchase_order_name"), "state", "vendor_organization_id", "buyer_name", "date_order", "currency_code",
        (F.col("state").isin("purchase", "done") & F.coalesce("waits", F.lit(False))).alias("is_order_open"))
    return orders.join(goods, "purchase_order_id", "left").withColumn(
        "is_line_open", F.coalesce(F.col("state").isin("sent", "purchase") & (F.col("qty_remaining") > 0), F.lit(False)))


def delivery_transfers(pickings: DataFrame, types: DataFrame) -> DataFrame:
    """Transfers with their type code and completed, cancelled and assigned-or-draft flags."""
    kinds = types.select("picking_type_id", F.col("code").alias("picking_type_code"))
    return pickings.join(kinds, "picking_type_id", "left").withColumns({
        "is_completed": F.col("state") == "done",
        "is_cancelled": F.col("state") == "cancel",
        "is_assigned_or_draft": F.col("state").isin("assigned", "draft")})


def unconfirmed_deliveries(order_flags: DataFrame, transfers: DataFrame, ledger: DataFrame, sale_lines: DataFrame, company: int = 1) -> DataFrame:
    """Delivery legs of open outgoing transfers for external main-company orders that the CRM marks shipped or canceled.

    ``line_amount`` is the quantity at the line's price after discount; a negative net price is flagged.
    """
    waiting = transfers.filter((F.col("picking_type_code") == "outgoing") & F.col("is_assigned_or_draft")).select("picking_id", "sale_order_id")
    orders = order_flags.filter((F.col("company_id") == company) & ~F.col("is_intercompany_customer")
                                & (F.col("is_shipped_in_crm") | F.col("is_canceled_in_crm"))).select(
        "sale_order_id", "partner_id", "currency_code", "is_shipped_in_crm", "is_canceled_in_crm")
    legs = ledger.filter("leg_role = 'dest' and move_type = 'delivery'").select(
        "stock_move_id", "picking_id", "sale_line_id", "product_id", "location_id", "quantity_signed")
    prices = sale_lines.select(F.col("sale_order_line_id").alias("sale_line_id"), "price_unit", F.col("discount").alias("discount_percent"))
    net = F.col("price_unit") * (1 - F.coalesce("discount_percent", F.lit(0.0)) / 100)
    rows = legs.join(waiting, "picking_id").join(orders, "sale_order_id").join(prices, "sale_line_id", "left")
    return rows.withColumns({"line_amount": F.round(F.col("quantity_signed") * net, 2), "has_negative_net_price": F.coalesce(net < 0, F.lit(False))})


def open_delivery_value(unconfirmed: DataFrame) -> DataFrame:
    """Value of open deliveries per customer and currency, rows with a negative net price left out."""
    return unconfirmed.filter("not has_negative_net_price").groupBy("partner_id", "currency_code").agg(
        F.sum("line_amount").alias("open_value"), F.count(F.lit(1)).alias("lines"))


def users(res_users: DataFrame, partners: DataFrame) -> DataFrame:
    """Users with the display name of their partner record (users carry no name themselves)."""
    p = partners.select(F.col("partner_id").alias("__pid"), F.col("partner_name").alias("user_name"))
    return res_users.join(p, res_users.partner_id == p.__pid, "left").drop("__pid")


def organizations(partners: DataFrame, user_partner_ids: DataFrame, purchase_orders: DataFrame,
                  sale_orders: DataFrame) -> DataFrame:
    """All companies, plus parentless individuals that are not users and have an order.

    Vendor and customer flags hold when the supplier or customer rank is above zero or the
    organisation has purchase or sale history; sale history is counted one parent up.
    """
    buyers = purchase_orders.select("partner_id").distinct()
    parents = partners.select("partner_id", "parent_partner_id")
    sellers = (sale_orders.select("partner_id").distinct().join(parents, "partner_id", "left")
                          .select(F.coalesce("parent_partner_id", "partner_id").alias("partner_id"))
                          .unionByName(sale_orders.select("partner_id")).distinct())
    ordered = buyers.unionByName(sale_orders.select("partner_id")).distinct()
    people = (partners.filter(~F.col("is_company") & F.col("parent_partner_id").isNull())
                      .join(user_partner_ids, "partner_id", "left_anti").join(ordered, "partner_id", "left_semi"))
    orgs = partners.filter(F.col("is_company")).unionByName(people)
    flags = (orgs.join(buyers.withColumn("__bought", F.lit(True)), "partner_id", "left")
                 .join(sellers.withColumn("__sold", F.lit(True)), "partner_id", "left"))
    return flags.select(
        "*", ((F.coalesce(F.col("supplier_rank"), F.lit(0)) > 0) | F.coalesce(F.col("__bought"), F.lit(False))).alias("is_vendor"),
        ((F.coalesce(F.col("customer_rank"), F.lit(0)) > 0) | F.coalesce(F.col("__sold"), F.lit(False))).alias("is_customer")
    ).drop("__bought", "__sold")


def contacts(partners: DataFrame, orgs: DataFrame) -> DataFrame:
    """Contact persons: non-company partners of type ``contact`` whose parent is an organisation."""
    o = orgs.select(F.col("partner_id").alias("parent_partner_id"))
    return (partners.filter(~F.col("is_company") & (F.col("address_type") == "contact"))
                    .join(o, "parent_partner_id", "left_semi"))


def organizations_and_contacts(partners: DataFrame, res_users: DataFrame, purchase_orders: DataFrame, sale_orders: DataFrame) -> DataFrame:
    """One row per organisation and contact person; an organisation without contacts has one row."""
    orgs = organizations(partners, res_users.select("partner_id"), purchase_orders, sale_orders)
    persons = contacts(partners, orgs).select(
        F.col("parent_partner_id").alias("organization_id"), F.col("partner_id").alias("contact_id"), F.trim("partner_name").alias("contact_name"),
        F.col("job_position").alias("contact_position"), F.lower(F.trim("email")).alias("contact_email"))
    heads = orgs.select(F.col("partner_id").alias("organization_id"), F.trim("partner_name").alias("organization_name"), "is_company",
                        "is_vendor", "is_customer")
    return heads.join(persons, "organization_id", "left")


def sale_order_contents(order_heads: DataFrame, line_details: DataFrame) -> DataFrame:
    """What each order holds: goods that physically ship, or only software and services.

    Orders without a product line have neither flag.
    """
    lines = line_details.filter("product_id is not null").groupBy("sale_order_id").agg(
        F.count(F.lit(1)).alias("product_lines"), F.count_if("is_physical_good").alias("physical_goods_lines"))
    orders = order_heads.select("sale_order_id", F.col("name").alias("sale_order_name"))
    counted = orders.join(lines, "sale_order_id", "left").fillna(0, ["product_lines", "physical_goods_lines"])
    return counted.withColumns({"has_physical_goods": F.col("physical_goods_lines") > 0,
                                "is_software_or_service_only": (F.col("product_lines") > 0) & (F.col("physical_goods_lines") == 0)})


def open_order_material_needs(line_details: DataFrame, leaf_components: DataFrame, on_hand: DataFrame, purchase_lines: DataFrame) -> DataFrame:
    """Purchased components that open customer orders still need, net of stock and open purchase orders.

    A sold product with a bill of materials needs its leaf components, any other needs itself. A need is
    NULL where a quantity per unit is unknown, and so is the shortage; it is never below zero.
    """
    waiting = F.col("qty_ordered") - F.coalesce("qty_delivered", F.lit(0.0))
    sold = line_details.filter(F.col("is_physical_good") & F.col("sale_order_state").isin("sale", "done") & (waiting > 0)).groupBy("product_id").agg(
        F.sum(waiting).alias("open_qty"))
    parts = leaf_components.select(F.col("root_product_id").alias("product_id"), "component_product_id", "qty_per_unit")
    needs = sold.join(parts, "product_id", "left").select(
        "product_id", F.coalesce("component_product_id", "product_id").alias("component_product_id"),
        (F.col("open_qty") * F.when(F.col("component_product_id").isNull(), 1.0).otherwise(F.col("qty_per_unit"))).alias("need"))
    needed = needs.groupBy("component_product_id").agg(
        F.when(~F.bool_or(F.col("need").isNull()), F.sum("need")).alias("required_qty"), F.count_distinct("product_id").alias("sold_products"))
    stock = on_hand.groupBy(F.col("product_id").alias("component_product_id")).agg(F.sum("on_hand").alias("on_hand_qty"))
    ordered = purchase_lines.filter("is_line_open").groupBy(F.col("product_id").alias("component_product_id")).agg(F.sum("qty_remaining").alias("on_order_qty"))
    rows = needed.join(stock, "component_product_id", "left").join(ordered, "component_product_id", "left").fillna(0.0, ["on_hand_qty", "on_order_qty"])
    short = F.col("required_qty") - F.col("on_hand_qty") - F.col("on_order_qty")
    return rows.withColumn("shortage_qty", F.when(F.col("required_qty").isNotNull(), F.greatest(short, F.lit(0.0))))
