"""Flattening raw CRM API pages (as archived JSON) into object and association rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_instant

# Schemas of raw CRM pages.
OBJECT_PAGE_SCHEMA = ("id string, objectTypeId string, name string, label string, createdAt string, updatedAt string, "
                      "archived boolean, archivedAt string, properties map<string,string>")
ASSOCIATION_PAGE_SCHEMA = ("from struct<id:string>, to array<struct<toObjectId:string, "
                           "associationTypes:array<struct<category:string, typeId:string, label:string>>>>")


def _first_non_empty(*cols: Column) -> Column:
    return F.coalesce(*[F.when(F.trim(c) != "", c) for c in cols])


def flatten_object_pages(pages: DataFrame, object_type: str, run_id: str) -> DataFrame:
    """One row per CRM record of a page: the id is the first non-empty of ``id``, ``objectTypeId``,
    ``name``, ``label`` (a record with none fails the job); times fall back to properties."""

    def prop(key: str) -> Column:
        return F.try_element_at(F.col("properties"), F.lit(key))

    oid = _first_non_empty(F.col("id"), F.col("objectTypeId"), F.col("name"), F.col("label"))
    return pages.select(
        F.lit(object_type).alias("object_type"),
        F.when(oid.isNotNull(), oid).otherwise(F.raise_error(F.lit("CRM record without an id"))).alias("object_id"),
        F.lit(run_id).alias("run_id"),
        F.coalesce(parse_instant(F.col("createdAt")), parse_instant(prop("createdate"))).alias("created_at"),
        F.coalesce(parse_instant(F.col("updatedAt")), parse_instant(prop("hs_lastmodifieddate")),
                   parse_instant(prop("lastmodifieddate"))).alias("updated_at"),
        F.coalesce(F.col("archived"), F.lit(False)).alias("archived"),
        parse_instant(F.col("archivedAt")).alias("archived_at"),
        F.to_json(F.col("properties")).alias("properties_json"))


def flatten_association_pages(pages: DataFrame, from_type: str, to_type: str) -> DataFrame:
    """One row per (from, to, association type); no types gives one row of type ``'unknown'``.

    A target without an id fails the job.
    """
    unknown = F.array(F.struct(F.lit(None).cast("string").alias("category"), F.lit("unknown").alias("typeId"),
                               F.lit(None).cast("string").alias("label")))
    targets = pages.select(F.col("from.id").alias("from_object_id"), F.explode("to").alias("__to"))
    types = F.col("__to.associationTypes")
    rows = targets.select(
        "from_object_id",
        F.when(F.col("__to.toObjectId").isNotNull(), F.col("__to.toObjectId"))
         .otherwise(F.raise_error(F.lit("association without a target id"))).alias("to_object_id"),
        F.explode(F.when(F.coalesce(F.size(types), F.lit(0)) <= 0, unknown).otherwise(types)).alias("__t"))
    return rows.select(F.lit(from_type).alias("from_object_type"), "from_object_id", F.lit(to_type).alias("to_object_type"),
                       "to_object_id", F.col("__t.category").alias("association_category"),
                       F.col("__t.typeId").alias("association_type_id"), F.col("__t.label").alias("association_label"))
