"""ERP master data and the stock ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import first_of_month
from ledgerflow.operators.intervals import asof_join
from ledgerflow.operators.quality import ledger_mismatches
from ledgerflow.operators.relational import classify, first_per_key, signed_legs

# The retired company whose rows are dropped from clean tables.
RETIRED_COMPANY = 8
# Path prefix of the main warehouse's locations.
MAIN_WAREHOUSE_PREFIX = "1/7/"


def live(df: DataFrame, tombstone: str = "_dlt_deleted_at") -> DataFrame:
    """Rows whose tombstone is NULL."""
    return df.filter(F.col(tombstone).isNull())


def exclude_company(df: DataFrame, col: str = "company_id", company: int = RETIRED_COMPANY) -> DataFrame:
    """Drop one company's rows, keeping shared rows whose company is NULL."""
    return df.filter(~F.col(col).eqNullSafe(F.lit(company)))


def products_clean(products: DataFrame) -> DataFrame:
    """Live product variants without the retired company, with conformed names.

    The name is the ``en_GB`` translation, else ``en_US``; the average cost is the main company's
    (key ``"1"``) value in the per-company cost JSON.
    """
    names = F.from_json("name_json", "map<string,string>")
    costs = F.from_json("standard_price_json", "map<string,string>")
    return (exclude_company(live(products))
            .select("product_id", "product_tmpl_id",
                    F.col("default_code").alias("product_code"),
                    F.coalesce(F.try_element_at(names, F.lit("en_GB")),
                               F.try_element_at(names, F.lit("en_US"))).alias("product_name"),
                    F.col("detailed_type").alias("product_type"),
                    "is_storable",
                    F.col("purchase_ok").alias("is_purchasable"),
                    F.col("active").alias("is_active"),
                    F.col("tmpl_active").alias("is_template_active"),
                    "company_id",
                    F.col("categ_complete_name").alias("category_full_path"),
                    "uom_factor", "uom_po_factor",
                    F.try_element_at(costs, F.lit("1")).try_cast("double").alias("standard_price"),
                    F.col("write_date").alias("updated_at")))


def locations_flagged(locations: DataFrame, prefix: str = MAIN_WAREHOUSE_PREFIX) -> DataFrame:
    """Every location with its usage and whether it is internal and under the main warehouse path."""
    return locations.select(
        "location_id",
        F.col("complete_name").alias("location_full_path"),
        "parent_path",
        F.col("usage").alias("location_usage"),
        "company_id",
        F.col("active").alias("is_active"),
        ((F.col("usage") == "internal") & F.col("parent_path").startswith(prefix))
        .alias("is_main_warehouse").cast("boolean"))


MOVE_COLUMNS = ["stock_move_id", "product_id", "location_id", "location_dest_id", "state", "quantity",
                "price_unit", "date", "write_date", "company_id"]


# Columns that only make the pick among rows tied on write_date stable.
MOVE_TIEBREAK = ["state", "quantity", "is_done", "product_id", "location_id", "location_dest_id", "price_unit",
                 "company_id", "date", "scrapped", "is_inventory", "origin_returned_move_id"]


def dedupe_moves(moves: DataFrame) -> DataFrame:
    """One row per move id: the staged row with the latest ``write_date``.

    Rows tied on ``write_date`` are copies; the remaining order columns only make the pick stable.
    """
    order = [F.col("write_date").desc_nulls_last(), F.col("_dlt_deleted_at").asc_nulls_first()]
    order += [F.col(c).asc_nulls_last() for c in MOVE_TIEBREAK]
    return first_per_key(moves, ["stock_move_id"], order)


def classified_moves(moves: DataFrame, locations: DataFrame) -> DataFrame:
    """Every move that counts in the stock ledger, once, with its movement type.

    Moves are deduplicated, then tombstoned moves, the retired company and moves without a
    quantity or done flag are dropped. The movement type is the first matching rule: scrap,
    inventory adjustment, return, then by source and destination usage.
    """
    m = dedupe_moves(moves)
    m = exclude_company(m.filter(F.col("_dlt_deleted_at").isNull()))
    m = m.filter(F.col("quantity").isNotNull() & F.col("is_done").isNotNull())
    loc = locations.select("location_id", "usage")
    src = loc.select(F.col("location_id").alias("__src_id"), F.col("usage").alias("__src_usage"))
    dst = loc.select(F.col("location_id").alias("__dst_id"), F.col("usage").alias("__dst_usage"))
    m = (m.join(src, m.location_id == src.__src_id, "left")
          .join(dst, m.location_dest_id == dst.__dst_id, "left"))
    su, du = F.col("__src_usage"), F.col("__dst_usage")
    move_type = classify([
        (F.col("scrapped").eqNullSafe(True), "scrap"),
        (F.col("is_inventory").eqNullSafe(True), "inventory_adjustment"),
        (F.col("origin_returned_move_id").isNotNull(), "return"),
        ((su == "supplier") & (du == "internal"), "receipt"),
        ((su == "internal") & (du == "customer"), "delivery"),
        ((su == "internal") & (du == "production"), "manufacturing_consumption"),
        ((su == "production") & (du == "internal"), "manufacturing_output"),
        ((su == "internal") & (du == "internal"), "internal_transfer"),
    ], "other")
    return m.select("stock_move_id", "product_id", "location_id", "location_dest_id", "quantity", "price_unit", "picking_id", "sale_line_id",
                    F.col("state").alias("move_state"), "is_done", move_type.alias("move_type"), F.col("date").alias("moved_at"))


def move_ledger(moves: DataFrame, locations: DataFrame) -> DataFrame:
    """Signed stock ledger with each move's transfer and sale order line: a negative source leg and a
    positive destination leg for each of :func:`classified_moves`."""
    m = classified_moves(moves, locations).withColumn("move_date", F.to_date("moved_at"))
    legs = signed_legs(m, "location_id", "location_dest_id", "quantity",
                       ["stock_move_id", "product_id", "price_unit", "move_state", "is_done", "move_type",
                        "move_date", "picking_id", "sale_line_id"])
    return legs.select("stock_move_id", "leg_role", "product_id", "location_id", "quantity_signed",
                       (F.col("quantity_signed") * F.col("price_unit")).alias("value_signed"),
                       "move_state", "is_done", "move_type", "move_date", "picking_id", "sale_line_id")


def stock_move_legs(moves: DataFrame, locations: DataFrame) -> DataFrame:
    """The stock ledger without the links to transfers and sale order lines."""
    return move_ledger(moves, locations).drop("picking_id", "sale_line_id")


def stock_on_hand(legs: DataFrame, locations: DataFrame) -> DataFrame:
    """On-hand quantity per product and internal location from done legs.

    Aggregation is partial per task before the shuffle, so a product holding a large share of
    the rows is pre-summed where it is read.
    """
    internal = locations.filter(F.col("usage") == "internal").select("location_id")
    done = legs.filter(F.col("move_state") == "done").join(internal, "location_id", "left_semi")
    return (done.groupBy("product_id", "location_id")
                .agg(F.sum("quantity_signed").alias("on_hand"), F.count(F.lit(1)).alias("legs"),
                     F.max("move_date").alias("last_move_date")))


def stock_flow_by_month(legs: DataFrame) -> DataFrame:
    """Monthly quantity and value of done moves per product and movement type (destination legs).

    Legs come from ``stock_move_legs``, where each move id has exactly one destination leg, so a
    plain count is the distinct move count without a second aggregation pass.
    """
    dest = legs.filter((F.col("leg_role") == "dest") & (F.col("move_state") == "done"))
    return (dest.groupBy(first_of_month(F.col("move_date")).alias("month"), "product_id", "move_type")
                .agg(F.count(F.lit(1)).alias("moves"),  # one destination leg per deduplicated move
                     F.sum("quantity_signed").alias("quantity"),
                     F.sum("value_signed").alias("value")))


def move_mirror(moves: DataFrame) -> DataFrame:
    """Current mirror of a full move snapshot: the latest version per id, tombstone as ``deleted_at``."""
    return dedupe_moves(moves).select(*MOVE_COLUMNS, F.col("_dlt_deleted_at").alias("deleted_at"))



# Standard renames of ERP bookkeeping columns in clean tables.
STANDARD_RENAMES = {"create_date": "created_at", "write_date": "updated_at", "active": "is_active"}


def conform(raw: DataFrame, entity: str, renames: dict[str, str] | None = None, tenant: bool = False,
            locale_fields: dict[str, tuple[str, ...]] | None = None,
            company_fields: dict[str, str] | None = None, company_key: str = "1") -> DataFrame:
    """Spec-driven clean table: live rows, optional retired-company exclusion, conformed names.

    ``id`` becomes ``<entity>_id`` and the bookkeeping columns get standard names; ``renames``
    maps further columns; ``locale_fields`` maps an output name to ``(json_column, locale, ...)``
    taking the first locale present; ``company_fields`` maps an output name to a per-company JSON
    column read at ``company_key``. Columns not named anywhere are kept as they are.
    """
    df = live(raw)
    if tenant:
        df = exclude_company(df)
    names = {"id": f"{entity}_id", **STANDARD_RENAMES, **(renames or {})}
    cols = [F.col(c).alias(names.get(c, c)) for c in df.columns if c != "_dlt_deleted_at"]
    for out, (json_col, *locales) in (locale_fields or {}).items():
        m = F.from_json(F.col(json_col), "map<string,string>")
        cols.append(F.coalesce(*[F.try_element_at(m, F.lit(loc)) for loc in locales]).alias(out))
    for out, json_col in (company_fields or {}).items():
        m = F.from_json(F.col(json_col), "map<string,string>")
        cols.append(F.try_element_at(m, F.lit(company_key)).try_cast("double").alias(out))
    return df.select(*cols)


def stock_at_locations(quants: DataFrame, locations: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Counted stock with location flags and product names; quantities of 0 and below stay.

    Available stock is the quantity minus the reserved quantity, NULL counting as 0.
    """
    places = locations_flagged(locations).select("location_id", "location_usage", "is_main_warehouse")
    names = products_clean.select("product_id", "product_code", "product_name")
    counted = quants.filter(F.col("quantity").isNotNull())
    return counted.join(places, "location_id", "left").join(names, "product_id", "left").select(
        "quant_id", "product_id", "location_id", "lot_id", "product_code", "product_name", "location_usage", "is_main_warehouse",
        "quantity", "reserved_quantity", (F.col("quantity") - F.coalesce("reserved_quantity", F.lit(0.0))).alias("available_quantity"))


def stock_ledger_check(on_hand: DataFrame, quants: DataFrame, locations: DataFrame, products_clean: DataFrame) -> DataFrame:
    """For storable products, internal locations where the done moves do not add up to the counted stock."""
    storable = products_clean.filter("is_storable").select("product_id")
    internal = locations.filter("usage = 'internal'").select("location_id")
    counted = quants.join(internal, "location_id", "left_semi")
    return ledger_mismatches(on_hand.join(storable, "product_id", "left_semi"), counted.join(storable, "product_id", "left_semi"),
                             ["product_id", "location_id"])


def delivered_goods_cost(moves: DataFrame) -> DataFrame:
    """Every completed customer delivery at the price of the product's last purchase receipt before it.

    ``moves`` come from :func:`classified_moves`. Receipts without a price don't count, and of receipts at
    the same time the one with the highest id does. A delivery before any receipt has no cost.
    """
    done = moves.filter("move_state = 'done'")
    receipts = done.filter("move_type = 'receipt' and price_unit > 0").select(
        "product_id", F.col("moved_at").alias("received_at"), F.col("stock_move_id").alias("receipt_move_id"), F.col("price_unit").alias("unit_cost"))
    sent = done.filter("move_type = 'delivery'").select("stock_move_id", "product_id", F.col("moved_at").alias("delivered_at"), "quantity")
    priced = asof_join(sent, receipts, "delivered_at", "received_at", ["product_id"], ["receipt_move_id", "unit_cost"], ["receipt_move_id"])
    return priced.withColumn("total_cost", F.col("quantity") * F.col("unit_cost"))
