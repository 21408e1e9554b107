"""Bills of materials: explosion, leaf requirements, vendor prices and material costing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import monday_of
from ledgerflow.operators.graph import total_reach, walk_weighted
from ledgerflow.operators.relational import first_per_key
from ledgerflow.plans.erp import live

# Deepest level a bill of materials is expanded to; it is also the only guard against cycles.
MAX_BOM_DEPTH = 15
# Priority given to a supplier row whose priority text is not an integer.
UNRANKED_PRIORITY = 999
# A vendor price this many times the average cost (or the reverse) is flagged.
EXTREME_PRICE_RATIO = 20.0


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def bom_all_levels(boms: DataFrame, lines: DataFrame, products: DataFrame,
                   max_depth: int = MAX_BOM_DEPTH) -> DataFrame:
    """Every active BOM expanded through all levels, intermediates included.

    Each live, active header starts a walk from its template; a component expands through every
    active header of its template (batch size ignored). Per (top template, component): summed
    path quantities, deepest level and number of paths.
    """
    headers = live(boms).filter(F.col("active")).select("bom_id", "product_tmpl_id")
    lns = live(lines).filter(F.col("product_qty") > 0).select("bom_id", "product_id", "product_qty")
    bom_lines = headers.join(lns, "bom_id")
    starts = bom_lines.select(F.col("product_tmpl_id").alias("root"), F.col("product_id").alias("node"),
                              F.col("product_qty").alias("qty"))
    variants = live(products).select(F.col("product_id").alias("parent"), "product_tmpl_id")
    edges = variants.join(bom_lines, "product_tmpl_id").select(
        "parent", F.col("product_id").alias("child"), F.col("product_qty").alias("weight"))
    reach = total_reach(walk_weighted(starts, edges, max_depth))
    return reach.select(F.col("root").alias("top_template_id"), F.col("node").alias("component_product_id"),
                        F.col("qty").alias("qty_total"), F.col("depth_max").cast("int").alias("depth_max"),
                        F.col("paths").alias("path_count"))


def chosen_boms(boms: DataFrame) -> DataFrame:
    """The BOM used for each template: its live, active header with the lowest sequence, then id."""
    return first_per_key(live(boms).filter(F.col("active")), ["product_tmpl_id"],
                         [F.col("sequence").asc_nulls_last(), F.col("bom_id").asc()])


def bom_leaf_components(boms: DataFrame, lines: DataFrame, products: DataFrame,
                        max_depth: int = MAX_BOM_DEPTH) -> DataFrame:
    """Raw-material quantity per unit of each active root product, leaves only.

    One BOM per template; each step contributes ``line qty / batch size`` (a zero batch makes the
    path NULL, and a NULL path makes the sum NULL). Leaves are components with a product row
    whose template has no BOM.
    """
    prods = live(products).select("product_id", "product_tmpl_id", "active")
    chosen = chosen_boms(boms).select("bom_id", "product_tmpl_id", F.col("product_qty").alias("batch"))
    lns = (live(lines).filter((F.col("product_qty") > 0) & F.col("product_id").isNotNull())
                      .select("bom_id", F.col("product_id").alias("child"), "product_qty"))
    steps = chosen.join(lns, "bom_id").select(
        "product_tmpl_id", "child", F.try_divide(F.col("product_qty"), F.col("batch")).alias("weight"))
    roots = prods.filter(F.col("active")).select(F.col("product_id").alias("root"), "product_tmpl_id")
    starts = roots.join(steps, "product_tmpl_id").select("root", F.col("child").alias("node"),
                                                        F.col("weight").alias("qty"))
    edges = prods.select(F.col("product_id").alias("parent"), "product_tmpl_id").join(steps, "product_tmpl_id")
    reach = total_reach(walk_weighted(starts, edges, max_depth))
    leaf_products = prods.join(chosen.select("product_tmpl_id"), "product_tmpl_id", "left_anti")
    leaves = reach.join(leaf_products.select(F.col("product_id").alias("node")), "node", "left_semi")
    return leaves.select(F.col("root").alias("root_product_id"), F.col("node").alias("component_product_id"),
                         F.col("qty").alias("qty_per_unit"), F.col("depth_max").cast("int").alias("depth_max"))


def applicable_prices(prices: DataFrame, variants: DataFrame) -> DataFrame:
    """Supplier rows per variant: a row applies to its product, or to every variant of its template
    when it names no product. Two equi-joins, no OR condition."""
    v = variants.select("product_id", F.col("product_tmpl_id").alias("variant_tmpl_id"))
    direct = prices.filter(F.col("product_id").isNotNull()).join(v, "product_id")
    by_tmpl = (prices.filter(F.col("product_id").isNull()).drop("product_id")
                     .join(v, F.col("product_tmpl_id") == F.col("variant_tmpl_id")))
    return direct.unionByName(by_tmpl)


def chf_rate_as_of(fx: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One row: the latest complete fixing on or before ``as_of`` (USD and EUR per CHF)."""
    day = _date(as_of)
    fixing = (fx.filter((F.col("rate_date") <= F.lit(day)) & F.col("chf_to_usd").isNotNull()
                        & F.col("eur_to_usd").isNotNull())
                .orderBy(F.col("rate_date").desc()).limit(1))
    return fixing.select(F.col("chf_to_usd").alias("usd_per_chf"),
                         F.try_divide(F.col("chf_to_usd"), F.col("eur_to_usd")).alias("eur_per_chf"))


def primary_vendor_prices(prices: DataFrame, products: DataFrame, fx: DataFrame,
                          as_of: str | dt.date = "2026-12-31") -> DataFrame:
    """Primary vendor and net unit price in CHF per active variant with any supplier price.

    Pick order: priority (999 when not an integer), sequence, unexpired first, minimum quantity,
    supplier row id. The price net of discount is converted from the purchase unit to the base
    unit and from the row's currency to CHF at the latest fixing on or before ``as_of``.
    """
    day = _date(as_of)
    variants = live(products).filter(F.col("active") & F.col("tmpl_active")).select(
        "product_id", "product_tmpl_id", "uom_factor", "uom_po_factor")
    rows = applicable_prices(prices, variants.select("product_id", "product_tmpl_id"))
    prio_text = F.trim(F.col("vendor_priority"))
    priority = F.when(prio_text.rlike(r"^[+-]?[0-9]+$"), prio_text.try_cast("int")).otherwise(UNRANKED_PRIORITY)
    expired = F.coalesce(F.col("date_end") < F.lit(day), F.lit(False))
    rows = rows.withColumn("__prio", F.coalesce(priority, F.lit(UNRANKED_PRIORITY))).withColumn("is_price_expired", expired)
    best = first_per_key(rows, ["product_id"], [F.col("__prio").asc(), F.col("sequence").asc_nulls_last(),
                                                F.col("is_price_expired").asc(), F.col("min_qty").asc_nulls_last(),
                                                F.col("supplierinfo_id").asc()])
    rate = chf_rate_as_of(fx, day)
    net = F.col("price") * (1 - F.col("discount") / 100)
    per_chf = (F.when(F.col("currency_code") == "CHF", F.lit(1.0))
                .when(F.col("currency_code") == "USD", F.col("usd_per_chf"))
                .when(F.col("currency_code") == "EUR", F.col("eur_per_chf")))
    base = F.try_divide(net * F.coalesce(F.col("uom_po_factor"), F.lit(1.0)), F.coalesce(F.col("uom_factor"), F.lit(1.0)))
    # The rate is one row at most; a left join on TRUE keeps every price when no fixing exists.
    joined = (best.join(variants.select("product_id", "uom_factor", "uom_po_factor"), "product_id")
                  .join(F.broadcast(rate), F.lit(True), "left"))
    return joined.select("product_id", "supplierinfo_id", F.col("partner_id").alias("vendor_partner_id"),
                         "currency_code", net.alias("net_price_purchase_uom"),
                         F.try_divide(base, F.coalesce(per_chf, F.lit(1.0))).alias("net_price_base_unit_chf"),
                         "is_price_expired")


def bom_material_costs(leaves: DataFrame, products_clean: DataFrame, vendor_prices: DataFrame,
                       as_of: str | dt.date = "2026-12-31") -> DataFrame:
    """Cost of each root's leaf components at average cost and at primary vendor price, with flags.

    Flags, in order: missing_vendor_price, zero_vendor_price, missing_avco, zero_avco,
    expired_vendor_price, extreme_ratio (one price over 20 times the other); NULL when clean.
    """
    day = _date(as_of)
    pc = products_clean.select("product_id", "standard_price")
    rows = (leaves.join(pc.select(F.col("product_id").alias("root_product_id")), "root_product_id", "left_semi")
                  .join(pc.select(F.col("product_id").alias("component_product_id"),
                                  F.col("standard_price").alias("avco_unit_cost_chf")), "component_product_id")
                  .join(vendor_prices.select(F.col("product_id").alias("component_product_id"),
                                             F.col("net_price_base_unit_chf").alias("vendor_unit_cost_chf"),
                                             "vendor_partner_id", "is_price_expired"),
                        "component_product_id", "left"))
    avco, vendor = F.col("avco_unit_cost_chf"), F.col("vendor_unit_cost_chf")
    ratio_high = (F.coalesce(F.try_divide(vendor, F.when(avco != 0, avco)) > EXTREME_PRICE_RATIO, F.lit(False))
                  | F.coalesce(F.try_divide(avco, F.when(vendor != 0, vendor)) > EXTREME_PRICE_RATIO, F.lit(False)))
    flags = F.array_compact(F.array(
        F.when(vendor.isNull(), F.lit("missing_vendor_price")),
        F.when(vendor == 0, F.lit("zero_vendor_price")),
        F.when(avco.isNull(), F.lit("missing_avco")),
        F.when(avco == 0, F.lit("zero_avco")),
        F.when(F.col("is_price_expired").eqNullSafe(True), F.lit("expired_vendor_price")),
        F.when(ratio_high, F.lit("extreme_ratio")),
    ))
    return rows.select(
        monday_of(F.lit(day)).alias("snapshot_week"), "root_product_id", "component_product_id", "qty_per_unit",
        "avco_unit_cost_chf", "vendor_unit_cost_chf",
        (F.col("qty_per_unit") * avco).alias("avco_cost_chf"),
        (F.col("qty_per_unit") * vendor).alias("vendor_cost_chf"),
        "vendor_partner_id",
        F.when(F.size(flags) > 0, F.array_join(flags, ",")).alias("price_flags"))


def bom_cost_totals(costs: DataFrame) -> DataFrame:
    """Material cost per root and week on both bases, with leaf and flagged-leaf counts."""
    agg = costs.groupBy("snapshot_week", "root_product_id").agg(
        F.sum("avco_cost_chf").alias("avco_total"), F.sum("vendor_cost_chf").alias("vendor_total"),
        F.count(F.lit(1)).alias("leaves"), F.count("price_flags").alias("flagged_leaves"))
    return agg.withColumn("vendor_vs_avco", F.try_divide(F.col("vendor_total"),
                                                         F.when(F.col("avco_total") != 0, F.col("avco_total"))))


def bom_headers(boms: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Every live BOM header with its made product's name and code and type flags.

    The product is the header's own variant when set, else the lowest-id variant of its template.
    """
    pc = products_clean.select("product_id", "product_tmpl_id", "product_name", "product_code")
    by_variant = pc.select(F.col("product_id").alias("__pid"), F.col("product_name").alias("__vname"),
                           F.col("product_code").alias("__vcode"))
    by_tmpl = first_per_key(pc, ["product_tmpl_id"], [F.col("product_id").asc()]).select(
        F.col("product_tmpl_id").alias("__tid"), F.col("product_name").alias("__tname"),
        F.col("product_code").alias("__tcode"))
    h = live(boms)
    h = (h.join(by_variant, h.product_id == by_variant.__pid, "left")
          .join(by_tmpl, h.product_tmpl_id == by_tmpl.__tid, "left"))
    own = F.col("product_id").isNotNull()
    return h.select("bom_id", "product_tmpl_id", "product_id", F.col("type").alias("bom_type"),
                    F.col("active").alias("is_active"), "sequence", F.col("product_qty").alias("batch_size"),
                    F.when(own, F.col("__vname")).otherwise(F.col("__tname")).alias("product_name"),
                    F.when(own, F.col("__vcode")).otherwise(F.col("__tcode")).alias("product_code"),
                    (F.col("type") == "phantom").alias("is_phantom"),
                    (F.col("type") == "subcontract").alias("is_subcontract"))


def bom_line_details(lines: DataFrame, boms: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Live BOM lines of live headers, with header fields and the component's code, name and storability."""
    h = live(boms).select("bom_id", F.col("product_tmpl_id").alias("parent_tmpl_id"),
                          F.col("type").alias("bom_type"), F.col("active").alias("is_bom_active"))
    comp = products_clean.select(F.col("product_id").alias("component_product_id"),
                                 F.col("product_code").alias("component_code"),
                                 F.col("product_name").alias("component_name"),
                                 F.col("is_storable").alias("component_is_storable"))
    ln = live(lines).select("bom_line_id", "bom_id", F.col("product_id").alias("component_product_id"), "product_qty")
    return (ln.join(h, "bom_id").join(comp, "component_product_id", "left")
              .select("bom_line_id", "bom_id", "parent_tmpl_id", "bom_type", "is_bom_active", "component_product_id",
                      "component_code", "component_name", "component_is_storable", "product_qty"))


def product_supplier_lists(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Per live variant: primary supplier by (sequence, row id) and the ordered other suppliers."""
    variants = live(products).select("product_id", "product_tmpl_id")
    rows = applicable_prices(prices, variants)
    ranked = rows.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("sequence", "supplierinfo_id", "partner_id"))).alias("__s"))
    out = variants.select("product_id").join(ranked, "product_id", "left")
    s = F.coalesce(F.col("__s"), F.array().cast("array<struct<sequence:bigint,supplierinfo_id:bigint,partner_id:bigint>>"))
    return out.select(
        "product_id",
        F.get(s, 0).getField("partner_id").alias("primary_vendor_id"),
        F.transform(F.filter(s, lambda x, i: i > 0), lambda x: x.getField("partner_id")).alias("other_vendor_ids"),
        F.size(s).cast("bigint").alias("supplier_rows"))


def nearest_supplier_price(prices: DataFrame, as_of: str | dt.date = "2026-07-06") -> DataFrame:
    """Per template, the supplier price whose start date is closest to ``as_of`` in either direction.

    Ties go to the earlier start date, then the lower supplier row id.
    """
    day = _date(as_of)
    rows = prices.filter(F.col("date_start").isNotNull()).withColumn(
        "days_from_as_of", F.datediff(F.col("date_start"), F.lit(day)).cast("int"))
    best = first_per_key(rows, ["product_tmpl_id"], [F.abs(F.col("days_from_as_of")).asc(),
                                                     F.col("date_start").asc(), F.col("supplierinfo_id").asc()])
    return best.select("product_tmpl_id", "supplierinfo_id", "partner_id", "date_start", "days_from_as_of", "price")


def cost_week_over_week(totals: DataFrame) -> DataFrame:
    """Per root product and snapshot week, both cost totals with the change from the previous
    snapshot week of that root (NULL for its first week)."""
    from pyspark.sql import Window

    w = Window.partitionBy("root_product_id").orderBy("snapshot_week")
    return totals.select(
        "snapshot_week", "root_product_id", "avco_total", "vendor_total",
        (F.col("avco_total") - F.lag("avco_total").over(w)).alias("avco_change"),
        (F.col("vendor_total") - F.lag("vendor_total").over(w)).alias("vendor_change"),
        F.lag("snapshot_week").over(w).alias("previous_week"))
