"""Recurring revenue: FX intervals, licences, cloud subscriptions, monthly recognition, ARR, commissions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_ymd_date, term_months
from ledgerflow.functions.money import number_text
from ledgerflow.functions.text import blank_to_null
from ledgerflow.operators.relational import asof_lookup, expand_months, validity_intervals

# Licence types recognised as recurring revenue.
IN_SCOPE_TYPES = ("Subscription", "Maintenance", "Support Plan", "Term Licence", "Floating", "Legacy Bundle")
# Every licence type the type lookup knows.
KNOWN_TYPES = ("Subscription", "Maintenance", "Support Plan", "Term Licence", "Floating", "Legacy Bundle",
               "Perpetual", "Trial")
# Cloud SKUs and their term in years; deal stage whose line items count.
CLOUD_SKU_YEARS = {"CLD-1Y": 1, "CLD-3Y": 3, "CLD-5Y": 5}
CLOUD_DEAL_STAGES = ("closedwon",)
# Average days per month used when a licence currency has no USD rate.
DAYS_PER_MONTH = 30.44
# Months outside this range are not recognised.
FIRST_MONTH, LAST_MONTH = "2020-01-01", "2030-12-01"


def _props(col: str = "properties_json") -> Column:
    return F.from_json(F.col(col), "map<string,string>")


def _prop(key: str) -> Column:
    return F.try_element_at(F.col("__p"), F.lit(key))


def fx_intervals(fx: DataFrame) -> DataFrame:
    """Each fixing is valid from its date until the next fixing date (exclusive); the last is open.

    One ordered pass over the fixing list, whose size is bounded by the calendar.
    """
    closed = validity_intervals(fx, [], "rate_date", "valid_until_date")
    return closed.select("rate_date", "valid_until_date", "eur_to_usd", "chf_to_usd")


def _usd_rate(currency: Column) -> Column:
    return (F.when(currency == "USD", F.lit(1.0))
             .when(currency == "EUR", F.col("eur_to_usd"))
             .when(currency == "CHF", F.col("chf_to_usd")))


def licences_clean(live_mirror: DataFrame, fx: DataFrame, as_of: str | dt.date = "2026-12-31") -> DataFrame:
    """Typed licences with USD amount at the start-date fixing, term, scope and expiry convention."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    lic = live_mirror.filter(F.col("object_type") == "licenses").withColumn("__p", _props())
    lic = lic.select(
        F.col("object_id").alias("licence_id"), _prop("type").alias("licence_type_label"),
        parse_ymd_date(_prop("warranty_service_start_date")).alias("start_date"),
        parse_ymd_date(_prop("expiration_date")).alias("end_date"),
        parse_ymd_date(_prop("blu_end_date")).alias("blu_end_date"),
        F.nullif(_prop("associated_deal_currency"), F.lit("")).alias("currency"),
        number_text(_prop("recurring_revenue_amount_net__usd_")).alias("amount_source"),
        _prop("exclude_license_from_the_main_arr_workflow").isNotNull().alias("is_excluded"))
    lic = asof_lookup(lic, F.col("start_date"), fx, "rate_date", ["eur_to_usd", "chf_to_usd"])
    start, end = F.col("start_date"), F.col("end_date")
    today = F.lit(day)
    convention = (F.when(start.isNull() | end.isNull(), "missing dates")
                   .when(F.dayofmonth(start) == F.dayofmonth(end), "anniversary day")
                   .when(F.dayofmonth(F.date_add(end, 1)) == F.dayofmonth(start), "day before")
                   .otherwise("other"))
    return lic.select(
        "licence_id", "licence_type_label", "start_date", "end_date", "blu_end_date", "currency", "amount_source",
        (F.col("amount_source") * _usd_rate(F.col("currency"))).alias("amount_usd"), "is_excluded",
        F.datediff(end, start).cast("int").alias("term_days"), term_months(start, end).alias("term_months"),
        F.coalesce(F.col("licence_type_label").isin(*IN_SCOPE_TYPES), F.lit(False)).alias("in_scope"),
        F.coalesce((start <= today) & (today <= F.coalesce("end_date", "blu_end_date")), F.lit(False)).alias("is_recognising_today"),
        convention.alias("expiry_convention"))


def _overlap_days(start: Column, end: Column, month: Column) -> Column:
    """Days of ``[start, end)`` inside the calendar month starting at ``month``."""
    lo = F.greatest(start, month)
    hi = F.least(end, F.add_months(month, 1))
    return F.datediff(hi, lo)


def _recognise(rows: DataFrame, item_cols: list[str], label: Column, sheet: Column, base: Column) -> DataFrame:
    """Expand to months and compute the straight-line (sheet) and day-prorated values."""
    months = expand_months(rows, F.col("start_date"), F.col("__end"), "month_date", FIRST_MONTH, LAST_MONTH)
    overlap = _overlap_days(F.col("start_date"), F.col("__end"), F.col("month_date"))
    prorated = F.when(overlap > 0, F.try_divide(F.col("__base") * overlap, F.col("__term_days")))
    return (months.withColumns({"__sheet": sheet, "__base": base})
                  .select(*item_cols, "month_date", label.alias("licence_type_label"),
                          F.col("__sheet").alias("monthly_rr_sheet_usd"),
                          prorated.alias("monthly_rr_prorated_usd")))


def licence_months(licences: DataFrame, fx: DataFrame) -> DataFrame:
    """Monthly recognised revenue per licence by the straight-line and the day-prorated method.

    Straight-line spreads ``amount x rate / term_months`` over every month from start to end;
    a currency without a rate spreads ``amount / round(days / 30.44)`` unconverted. Prorated
    assigns ``amount x rate x days in month / term days`` over ``[start, end)``. A missing rate
    counts as 1.0.
    """
    end = F.coalesce(F.col("end_date"), F.col("blu_end_date"))
    rows = licences.filter(F.col("in_scope") & ~F.col("is_excluded") & F.col("amount_source").isNotNull()
                           & F.col("start_date").isNotNull() & end.isNotNull() & (end > F.col("start_date")))
    rows = asof_lookup(rows.withColumn("__end", end), F.col("start_date"), fx, "rate_date", ["eur_to_usd", "chf_to_usd"])
    rows = rows.withColumns({"__term_days": F.datediff(F.col("__end"), F.col("start_date")),
                             "__term_months": term_months(F.col("start_date"), F.col("__end"))})
    known = F.coalesce(F.col("currency").isin("USD", "EUR", "CHF"), F.lit(False))
    rate = F.coalesce(_usd_rate(F.col("currency")), F.lit(1.0))
    avg_months = F.round(F.col("__term_days") / DAYS_PER_MONTH, 0)
    sheet = F.when(known, F.try_divide(F.col("amount_source") * rate, F.col("__term_months"))).otherwise(
        F.try_divide(F.col("amount_source"), F.when(avg_months != 0, avg_months)))
    base = F.when(known, F.col("amount_source") * rate).otherwise(F.col("amount_source"))
    return _recognise(rows, ["licence_id"], F.col("licence_type_label"), sheet, base)


def cloud_subscriptions(live_mirror: DataFrame, edges: DataFrame, sku_years: dict[str, int] = CLOUD_SKU_YEARS,
                        stages: tuple[str, ...] = CLOUD_DEAL_STAGES) -> DataFrame:
    """Line items on cloud SKUs linked to won deals with a start date, with term dates and currency."""
    deals = live_mirror.filter(F.col("object_type") == "deals").withColumn("__p", _props()).select(
        F.col("object_id").alias("deal_id"), _prop("dealstage").alias("dealstage"),
        parse_ymd_date(_prop("cloud_license_start_date")).alias("start_date"),
        blank_to_null(_prop("deal_currency_code")).alias("deal_currency"))
    items = live_mirror.filter(F.col("object_type") == "line_items").withColumn("__p", _props()).select(
        F.col("object_id").alias("line_item_id"), _prop("hs_sku").alias("sku"),
        blank_to_null(_prop("hs_line_item_currency_code")).alias("item_currency"),
        number_text(_prop("amount")).alias("amount"))
    links = (edges.filter((F.col("from_object_type") == "deals") & (F.col("to_object_type") == "line_items"))
                  .select(F.col("from_object_id").alias("deal_id"), F.col("to_object_id").alias("line_item_id"))
                  .distinct())
    sku_map = F.create_map(*[x for k, v in sku_years.items() for x in (F.lit(k), F.lit(v))])
    items = items.withColumn("term_years", F.try_element_at(sku_map, F.upper(F.col("sku"))).cast("int")) \
                 .filter(F.col("term_years").isNotNull())
    deals = deals.filter(F.col("dealstage").isin(*stages) & F.col("start_date").isNotNull())
    rows = links.join(items, "line_item_id").join(deals, "deal_id")
    end = F.date_sub(F.add_months(F.col("start_date"), F.col("term_years") * 12), 1)
    return rows.select("line_item_id", "deal_id", "sku", "term_years", "start_date", end.alias("end_date"),
                       F.coalesce(F.col("item_currency"), F.col("deal_currency")).alias("currency"), "amount",
                       (F.col("amount") == 0).alias("is_zero_amount"))


def cloud_months(subscriptions: DataFrame, fx: DataFrame) -> DataFrame:
    """Monthly recognised revenue of positive cloud line items by both methods, labelled ``Cloud``.

    USD counts 1, EUR and CHF take the fixing valid on the start date; any other or missing rate
    counts 1.0. There is no average-month fallback.
    """
    rows = subscriptions.filter((F.col("amount") > 0) & (F.col("end_date") > F.col("start_date")))
    rows = asof_lookup(rows, F.col("start_date"), fx, "rate_date", ["eur_to_usd", "chf_to_usd"])
    rate = F.coalesce(_usd_rate(F.col("currency")), F.lit(1.0))
    rows = rows.withColumns({"__end": F.col("end_date"), "__amount_usd": F.col("amount") * rate,
                             "__term_days": F.datediff(F.col("end_date"), F.col("start_date")),
                             "__term_months": term_months(F.col("start_date"), F.col("end_date"))})
    sheet = F.try_divide(F.col("__amount_usd"), F.col("__term_months"))
    return _recognise(rows, ["line_item_id", "deal_id"], F.lit("Cloud"), sheet, F.col("__amount_usd"))


def arr_by_month(licence_months_df: DataFrame, cloud_months_df: DataFrame) -> DataFrame:
    """Per month and licence type: both methods' sums rounded to cents, distinct items and ARR."""
    both = licence_months_df.select(F.col("licence_id").alias("item_id"), "month_date", "licence_type_label",
                                    "monthly_rr_sheet_usd", "monthly_rr_prorated_usd").unionByName(
        cloud_months_df.select(F.col("line_item_id").alias("item_id"), "month_date", "licence_type_label",
                               "monthly_rr_sheet_usd", "monthly_rr_prorated_usd"))
    agg = both.groupBy("month_date", "licence_type_label").agg(
        F.round(F.sum("monthly_rr_sheet_usd"), 2).alias("monthly_rr_sheet_usd"),
        F.round(F.sum("monthly_rr_prorated_usd"), 2).alias("monthly_rr_prorated_usd"),
        F.count_distinct("item_id").alias("items"))
    return agg.select("month_date", "licence_type_label", "monthly_rr_sheet_usd", "monthly_rr_prorated_usd", "items",
                      (F.col("monthly_rr_sheet_usd") * 12).alias("arr_sheet_usd"),
                      (F.col("monthly_rr_prorated_usd") - F.col("monthly_rr_sheet_usd")).alias("method_delta_usd"))


def commissions(live_mirror: DataFrame, year: str = "2026") -> DataFrame:
    """Typed commission records of one year; counted means Confirmed with positive revenue."""
    c = live_mirror.filter(F.col("object_type") == "commissions").withColumn("__p", _props())
    c = c.select(F.col("object_id").alias("commission_id"), _prop("year").alias("year"),
                 _prop("quarter").alias("quarter"), _prop("object_type").alias("object_type"),
                 _prop("status").alias("status"), number_text(_prop("sku_revenue")).alias("sku_revenue"),
                 F.coalesce(_prop("split_deal") == "true", F.lit(False)).alias("is_split_deal"))
    c = c.filter(F.col("year") == year)
    return c.withColumn("is_counted", F.coalesce((F.col("status") == "Confirmed") & (F.col("sku_revenue") > 0),
                                                 F.lit(False)))


def licence_type_mapping_check(licences: DataFrame, known: tuple[str, ...] = KNOWN_TYPES) -> DataFrame:
    """Licence type values the type lookup would silently drop (NULL included), with counts."""
    unmapped = licences.filter(~F.coalesce(F.col("licence_type_label").isin(*known), F.lit(False)))
    return unmapped.groupBy("licence_type_label").agg(F.count(F.lit(1)).alias("licences"))


# The product type whose revenue is split by a price list; every other type is sold once.
LICENCE_TYPE = "Licence"
OTHER_TYPE = "Other"


def product_type(commission_type: Column) -> Column:
    """Product type of a commission, whatever its case; a missing one is ``Other``."""
    return F.coalesce(F.initcap(blank_to_null(F.trim(commission_type))), F.lit(OTHER_TYPE))


def nrr_by_quarter(commissions_df: DataFrame, price_split: DataFrame, manual: DataFrame | None = None) -> DataFrame:
    """Non-recurring versus recurring revenue per year, quarter and product type, counted rows only.

    Licences are split by an exact lookup of their revenue in ``price_split`` (``sku_revenue, nrr_amount,
    rr_amount``) plus ``manual`` non-recurring amounts (``year, quarter, nrr_usd``) of quarters that have
    licence sales; their units are NULL. All other types are wholly non-recurring, with units sold.
    Licences without a listed price are in no row here but in :func:`unpriced_licence_revenue`.
    """
    counted = commissions_df.filter(F.col("is_counted")).withColumn("product_type", product_type(F.col("object_type")))
    one_time = (counted.filter(F.col("product_type") != LICENCE_TYPE).groupBy("year", "quarter", "product_type")
                       .agg(F.round(F.sum("sku_revenue"), 2).alias("nrr_usd"), F.lit(0.0).alias("rr_usd"),
                            F.count(F.lit(1)).alias("units_sold")))
    lic = (counted.filter(F.col("product_type") == LICENCE_TYPE)
                  .join(price_split.select("sku_revenue", "nrr_amount", "rr_amount"), "sku_revenue")
                  .groupBy("year", "quarter").agg(F.sum("nrr_amount").alias("__nrr"), F.sum("rr_amount").alias("__rr")))
    if manual is not None:
        m = manual.groupBy(F.col("year").cast("string").alias("year"), "quarter").agg(F.sum("nrr_usd").alias("__manual"))
        lic = lic.join(m, ["year", "quarter"], "left")
    else:
        lic = lic.withColumn("__manual", F.lit(None).cast("double"))
    licences = lic.select("year", "quarter", F.lit(LICENCE_TYPE).alias("product_type"),
                          F.round(F.col("__nrr") + F.coalesce(F.col("__manual"), F.lit(0.0)), 2).alias("nrr_usd"),
                          F.round(F.col("__rr"), 2).alias("rr_usd"), F.lit(None).cast("bigint").alias("units_sold"))
    return one_time.unionByName(licences)


def unpriced_licence_revenue(commissions_df: DataFrame, price_split: DataFrame) -> DataFrame:
    """Counted licence revenue values that the price list lacks, with counts and sums; none means pass."""
    licences = commissions_df.filter(F.col("is_counted") & (product_type(F.col("object_type")) == LICENCE_TYPE))
    return (licences.join(price_split.select("sku_revenue"), "sku_revenue", "left_anti")
                    .groupBy("sku_revenue").agg(F.count(F.lit(1)).alias("commissions"), F.sum("sku_revenue").alias("revenue")))


def arr_bridge(items: DataFrame, edges: DataFrame) -> DataFrame:
    """How customers move annual run rate from month to month.

    ``items(item_type, item_id, month_date, monthly_usd)`` are licences and cloud line items. An item
    belongs to the company of a deal that it is linked to, the first by id of several, else to itself. A
    customer is there in a month if an item has a row in it. Changes under a cent are left out.
    """
    of_deals = edges.filter("from_object_type = 'deals'")
    companies = of_deals.filter("to_object_type = 'companies'").groupBy("from_object_id").agg(F.min("to_object_id").alias("company"))
    owners = (of_deals.filter(F.col("to_object_type").isin("licenses", "line_items")).join(companies, "from_object_id")
              .groupBy(F.col("to_object_type").alias("item_type"), F.col("to_object_id").alias("item_id")).agg(F.min("company").alias("company")))
    # An item that is its own customer must not be taken for a company with the same id.
    customer = F.when(F.col("company").isNotNull(), F.struct(F.lit("companies").alias("type"), F.col("company").alias("id"))).otherwise(
        F.struct(F.col("item_type").alias("type"), F.col("item_id").alias("id")))
    arr = (items.join(owners, ["item_type", "item_id"], "left").groupBy(customer.alias("customer"), "month_date")
           .agg((12 * F.sum(F.coalesce("monthly_usd", F.lit(0.0)))).alias("arr")))
    order = Window.partitionBy("customer").orderBy("month_date")
    seen = arr.select("*", F.lag("month_date").over(order).alias("earlier"), F.lag("arr").over(order).alias("earlier_arr"),
                      F.lead("month_date").over(order).alias("later"))
    last_month = F.add_months("month_date", -1)
    stays = F.coalesce(F.col("earlier") == last_month, F.lit(False))
    change = F.when(stays, F.col("arr") - F.col("earlier_arr")).otherwise(F.col("arr"))
    matters = F.abs(change) >= 0.01
    moves = seen.select("month_date", "arr", F.lit(1).alias("present"), *[F.when(matters & when, change).otherwise(0.0).alias(name) for name, when in (
        ("new_arr", F.col("earlier").isNull()), ("returned_arr", F.col("earlier").isNotNull() & ~stays),
        ("expansion_arr", stays & (change > 0)), ("contraction_arr", stays & (change < 0)))], F.lit(0.0).alias("churned_arr"))
    next_month = F.add_months("month_date", 1)
    left = seen.filter((F.col("later").isNull() | (F.col("later") != next_month)) & (F.abs("arr") >= 0.01)).select(
        next_month.alias("month_date"), (-F.col("arr")).alias("churned_arr"))
    span = arr.agg(F.min("month_date").alias("first"), F.max("month_date").alias("last"))
    months = span.filter("first is not null").select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month_date"))
    parts = ["new_arr", "returned_arr", "expansion_arr", "contraction_arr", "churned_arr"]
    totals = moves.unionByName(left, allowMissingColumns=True).groupBy("month_date").agg(
        *[F.sum(c).alias(c) for c in ("arr", "present", *parts)])
    bridge = months.join(totals, "month_date", "left").fillna(0)
    # One row for each calendar month, so the ordered pass is bounded by the calendar.
    opening = F.coalesce(F.lag("arr").over(Window.orderBy("month_date")), F.lit(0.0))
    return bridge.select("month_date", opening.alias("opening_arr"), *parts, F.col("arr").alias("closing_arr"), F.col("present").cast("bigint").alias("customers"))


def stamped_baseline(seed: DataFrame, export_date: str | dt.date) -> DataFrame:
    """A frozen baseline seed (licence rows or the month x type matrix) stamped with its export date,
    so baselines exported on different days can be kept side by side and compared."""
    day = export_date if isinstance(export_date, dt.date) else dt.date.fromisoformat(export_date)
    return seed.withColumn("baseline_export_date", F.lit(day))


def revenue_baseline_mismatches(months: DataFrame, baseline: DataFrame, tol: float = 1.0) -> DataFrame:
    """Frozen baseline cells (``month_date, licence_type_label, baseline_usd``) that the recomputed
    straight-line revenue misses by more than ``tol``; missing actuals count 0 and Cloud is skipped."""
    from ledgerflow.operators.quality import baseline_mismatches

    actual = months.filter(F.col("licence_type_label") != "Cloud").select(
        "month_date", "licence_type_label", F.col("monthly_rr_sheet_usd").alias("baseline_usd"))
    base = baseline.filter(F.col("licence_type_label") != "Cloud")
    return baseline_mismatches(actual, base, ["month_date", "licence_type_label"], "baseline_usd", tol)
