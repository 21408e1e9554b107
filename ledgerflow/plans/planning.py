"""Planning-sheet models: typed sheet exports, take rates, planned demand and sourcing quadrants.

The planning sheet arrives as an all-text export; these functions type it and derive the
planning inputs of the clear-to-build and buying reports.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import monday_of
from ledgerflow.functions.text import strip_all

# Spreadsheet error text that means "no value".
SHEET_ERRORS = ("#DIV/0!", "#N/A", "#VALUE!", "#REF!")
# Kraljic thresholds: annualised spend and complexity score (equal counts as high).
SPEND_MIN, COMPLEXITY_MIN = 66729.06, 7


def sheet_value(col: Column, kind: str) -> Column:
    """Type one sheet cell: errors and blanks are NULL, ``12%`` is 0.12, ``y`` is true."""
    text = strip_all(col)
    blank = (text == "") | text.isin(*SHEET_ERRORS)
    if kind == "percent":
        number = F.regexp_replace(text, "%$", "").try_cast("double")
        value = F.when(text.endswith("%"), number / 100).otherwise(text.try_cast("double"))
    elif kind == "flag":
        value = F.lower(text) == "y"
    elif kind == "double":
        value = text.try_cast("double")
    elif kind == "int":
        value = text.try_cast("int")
    else:
        value = text
    return F.when(~blank, value)


def clean_sheet(df: DataFrame, key: str, casts: Mapping[str, str]) -> DataFrame:
    """Type an all-text sheet: drop empty trailer rows (no key), trim the key, type the listed columns."""
    k = strip_all(F.col(key))
    rows = df.filter(k.isNotNull() & (k != ""))
    return rows.select(k.alias(key), *[sheet_value(F.col(c), kind).alias(c) for c, kind in casts.items()])


def take_rates(master: DataFrame) -> DataFrame:
    """Non-NULL take rate per SKU."""
    return master.filter(F.col("take_rate").isNotNull()).select("product_code", "take_rate")


def planned_demand(master: DataFrame, products_clean: DataFrame, as_of: str | dt.date, weeks: int = 6) -> DataFrame:
    """Active, purchasable buy-SKUs with positive daily demand: weekly is 7 x daily and the horizon
    ``weeks`` x weekly, starting at the ISO week of ``as_of``."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    prods = products_clean.filter(F.col("is_active") & F.col("is_purchasable")).select(
        "product_id", strip_all(F.col("product_code")).alias("product_code"))
    rows = master.filter(F.col("daily_demand") > 0).join(prods, "product_code")
    return rows.select("product_id", "product_code", monday_of(F.lit(day)).alias("week_start"),
                       "daily_demand", (F.col("daily_demand") * 7).alias("weekly_demand"),
                       (F.col("daily_demand") * 7 * weeks).alias("horizon_demand"))


def sourcing_category(spend: DataFrame, spend_min: float = SPEND_MIN, complexity_min: float = COMPLEXITY_MIN) -> DataFrame:
    """Kraljic quadrant per SKU: both high ``strategic``, spend only ``leverage``, complexity
    only ``bottleneck``, else ``routine``; rows with a NULL input are dropped."""
    rows = spend.filter(F.col("annual_spend").isNotNull() & F.col("complexity_score").isNotNull())
    high_spend = F.col("annual_spend") >= spend_min
    high_cx = F.col("complexity_score") >= complexity_min
    quadrant = (F.when(high_spend & high_cx, "strategic").when(high_spend, "leverage")
                 .when(high_cx, "bottleneck").otherwise("routine"))
    return rows.withColumn("sourcing_category", quadrant)
