"""Product dimension: variants in use with category, units, suppliers, type labels and BOM role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.plans.bom import product_supplier_lists
from ledgerflow.plans.erp import live


def bom_outputs(boms: DataFrame, products: DataFrame) -> DataFrame:
    """Variants made by an active BOM: its pinned variant, or every variant of its template."""
    active = live(boms).filter(F.col("active"))
    pinned = active.filter(F.col("product_id").isNotNull()).select("product_id")
    by_tmpl = (active.filter(F.col("product_id").isNull()).select("product_tmpl_id")
                     .join(live(products).select("product_id", "product_tmpl_id"), "product_tmpl_id")
                     .select("product_id"))
    return pinned.unionByName(by_tmpl).distinct()


def bom_components(boms: DataFrame, lines: DataFrame) -> DataFrame:
    """Variants used as a component on a line of an active BOM."""
    active = live(boms).filter(F.col("active")).select("bom_id")
    return live(lines).join(active, "bom_id").filter(F.col("product_id").isNotNull()).select("product_id").distinct()


def _owned(owners: DataFrame, people: DataFrame) -> DataFrame:
    """Unit and the names of both owners of each template."""
    def named(id_column: str, name: str) -> DataFrame:
        return people.select(F.col("user_id").alias(id_column), F.col("user_name").alias(name))

    return (owners.join(named("responsible_user_id", "responsible_name"), "responsible_user_id", "left")
                  .join(named("scm_user_id", "supply_owner_name"), "scm_user_id", "left")
                  .select("product_tmpl_id", "uom_name", "responsible_name", "supply_owner_name"))


def product_dimension(products_clean: DataFrame, products: DataFrame, moves: DataFrame, boms: DataFrame,
                      lines: DataFrame, prices: DataFrame, purchase_lines: DataFrame, quants: DataFrame, owners: DataFrame,
                      people: DataFrame) -> DataFrame:
    """Variants that are active or referenced by stock moves, counted stock, purchase order lines, BOM headers or BOM lines.

    Adds the type label (Service, Storable Product, Consumable), the BOM role (subassembly when
    both made by and used in active BOMs, end_product when only made, component when only used,
    else standalone), the template's unit and owners (``owners``, named by ``people``) and the primary and other suppliers. References are reduced to distinct ids
    before the semi join, so each fact contributes one row per product.
    """
    referenced = (moves.select("product_id").unionByName(live(boms).select("product_id"))
                       .unionByName(live(lines).select("product_id"))
                       .unionByName(live(purchase_lines).select("product_id")).unionByName(live(quants).select("product_id"))
                       .filter(F.col("product_id").isNotNull()).distinct())
    active = products_clean.filter("is_active").select("product_id")
    keep = active.unionByName(referenced).distinct()
    outputs = bom_outputs(boms, products).withColumn("__made", F.lit(True))
    comps = bom_components(boms, lines).withColumn("__used", F.lit(True))
    suppliers = product_supplier_lists(prices, products).select("product_id", "primary_vendor_id", "other_vendor_ids")
    p = (products_clean.join(keep, "product_id", "left_semi")
                       .join(outputs, "product_id", "left").join(comps, "product_id", "left")
                       .join(suppliers, "product_id", "left").join(_owned(owners, people), "product_tmpl_id", "left"))
    made, used = F.coalesce(F.col("__made"), F.lit(False)), F.coalesce(F.col("__used"), F.lit(False))
    role = (F.when(made & used, "subassembly").when(made, "end_product").when(used, "component").otherwise("standalone"))
    ptype = F.col("product_type")
    type_name = F.when(ptype == "consu", "Goods").when(ptype == "service", "Service").otherwise(ptype)
    type_label = (F.when(ptype == "service", "Service")
                   .when((ptype == "consu") & F.col("is_storable"), "Storable Product")
                   .when(ptype == "consu", "Consumable"))
    return p.select(
        "product_id", "product_tmpl_id", "product_code", "product_name", "category_full_path", "company_id",
        type_name.alias("product_type"), type_label.alias("product_type_label"), role.alias("product_role"),
        "uom_name", "uom_factor", "uom_po_factor", "responsible_name", "supply_owner_name", "primary_vendor_id",
        F.coalesce(F.col("other_vendor_ids"), F.array().cast("array<bigint>")).alias("other_vendor_ids"),
        "is_active", "is_purchasable", "is_storable",
        "standard_price", "updated_at")
