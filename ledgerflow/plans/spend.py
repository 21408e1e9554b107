"""Spend on AI tools: rule lists over bank payments, inferred seat charges and the report of both."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.intervals import versions_by_period


@dataclass(frozen=True)
class Rule:
    """Gives ``value`` to payments whose lower-cased description has ``words`` and whose absolute
    amount lies from ``least`` up to, but not including, ``below``."""

    value: str
    words: str = ""
    least: float = 0.0
    below: float = float("inf")


# Seven lists, each read from the top; the first rule that holds gives the value.
VENDORS = [Rule("Nimbus AI", "nimbus ai"), Rule("Parsec Labs", "parsec labs"), Rule("Orbital Compute", "orbital compute"),
           Rule("Quillwork", "quillwork")]
CATEGORIES = [Rule("assistant", "nimbus"), Rule("model access", "parsec"), Rule("compute", "orbital"), Rule("writing", "quillwork"),
              Rule("hosting", "cloud|hosting"), Rule("software", "desk|labs")]
FAMILIES = [Rule("chat and agents", "nimbus|quillwork"), Rule("infrastructure", "orbital|cloud|hosting"), Rule("research", "labs")]
SPEND_TYPES = [Rule("card check", below=0.005), Rule("seats", "nimbus ai"), Rule("metered use", "orbital|parsec"), Rule("subscription", "quillwork|desk"),
               Rule("purchase")]
CONFIDENCES = [Rule("certain", "nimbus ai|parsec labs|orbital compute|quillwork"), Rule("likely", "\\bai\\b|compute"), Rule("weak", "cloud|labs")]
EVIDENCES = [Rule("vendor name", "nimbus ai|parsec labs|orbital compute|quillwork"), Rule("product word", "\\bai\\b|compute|cloud|labs"),
             Rule("amount only", below=0.005)]
SUBSCRIPTION_KINDS = [Rule("none", below=0.005), Rule("monthly", "nimbus|quillwork|desk", below=200), Rule("yearly", "nimbus|quillwork|desk"),
                      Rule("usage based", "orbital|parsec|cloud|hosting")]
RULE_LISTS = {"vendor": VENDORS, "category": CATEGORIES, "family": FAMILIES, "spend_type": SPEND_TYPES, "confidence": CONFIDENCES,
              "evidence": EVIDENCES, "subscription_kind": SUBSCRIPTION_KINDS}

# The vendor whose seats are charged by the roster, and the spend type of payments for them.
SEAT_VENDOR, SEAT_SPEND_TYPE = "Nimbus AI", "seats"
# Monthly charge in CHF per seat tier; any other tier costs as much as standard.
SEAT_CHARGES = {"premium": 125.0, "standard": 25.0}
# Day of the month a seat charge is dated, and from which the current month is charged.
SEAT_CHARGE_DAY = 16


def first_match(description: Column, amount: Column, rules: Sequence[Rule]) -> Column:
    """Value of the first rule that holds, else NULL. A NULL description has no words."""
    text, size = F.lower(F.coalesce(description, F.lit(""))), F.abs(F.coalesce(amount, F.lit(0.0)))
    return F.coalesce(*[F.when(text.rlike(r.words) & (size >= r.least) & (size < r.below), F.lit(r.value)) for r in rules])


def classify_spend(spend: DataFrame, amount: str = "total_amount", rule_lists: dict[str, Sequence[Rule]] = RULE_LISTS) -> DataFrame:
    """Adds one column per rule list, each independent of the others; a vendor marks AI spend."""
    found = spend.withColumns({name: first_match(F.col("description"), F.col(amount), rules) for name, rules in rule_lists.items()})
    return found.withColumn("is_ai_spend", F.col("vendor").isNotNull())


def seat_payer(classified: DataFrame) -> DataFrame:
    """One row: the cardholder with the most payments for seats (ties to the first by name)."""
    paid = classified.filter((F.col("vendor") == SEAT_VENDOR) & F.col("payer").isNotNull())
    return paid.groupBy("payer").count().orderBy(F.desc("count"), "payer").limit(1).select("payer")


def seat_charges(history: DataFrame, snapshots: DataFrame, classified: DataFrame, payer: DataFrame, as_of: str) -> DataFrame:
    """One inferred charge per active seat and month, dated the 16th.

    Months run from the payer's first payment for seats up to this month when ``as_of`` is on or
    after the 16th or this month has a roster export, else up to last month. A seat version covers
    its months from start to end; of several in a month the one that starts last is charged.
    """
    this_month, day = F.trunc(F.lit(as_of).cast("date"), "month"), F.dayofmonth(F.lit(as_of).cast("date"))
    paid = classified.filter((F.col("vendor") == SEAT_VENDOR) & (F.col("spend_type") == SEAT_SPEND_TYPE)).join(F.broadcast(payer), "payer", "left_semi")
    exported = snapshots.agg(F.trunc(F.max("snapshot_date"), "month").alias("exported"))
    due = F.when((day >= SEAT_CHARGE_DAY) | (F.col("exported") >= this_month), this_month).otherwise(F.add_months(this_month, -1))
    span = paid.agg(F.min("transaction_month").alias("first_month")).crossJoin(exported).select("first_month", due.alias("last_month"))
    every = F.sequence("first_month", "last_month", F.expr("interval 1 month"))
    months = span.filter("first_month <= last_month").select(F.explode(every).alias("month")).withColumn("month_end", F.last_day("month"))
    seats = history.filter("member_status = 'active' and is_present").select("user_email", "valid_from", "valid_to", "seat_tier")
    charged = versions_by_period(seats, months, ("valid_from", "valid_to"), ("month", "month_end"), ["user_email"])
    tier = F.when(F.col("seat_tier") == "premium", "premium").otherwise("standard")
    return charged.select("user_email", "month", F.date_add("month", SEAT_CHARGE_DAY - 1).alias("charged_on"), tier.alias("seat_tier"),
                          F.when(tier == "premium", SEAT_CHARGES["premium"]).otherwise(SEAT_CHARGES["standard"]).alias("charge_chf"))


def spend_report(classified: DataFrame, charges: DataFrame, payer: DataFrame) -> DataFrame:
    """AI spend from the bank without the payer's seat payments, plus one row per inferred seat charge.

    Every row weighs 1; ``row_id`` is a hash of its origin and key.
    """
    seats = classified.filter(F.col("vendor") == SEAT_VENDOR).join(F.broadcast(payer), "payer", "left_semi").select("transaction_leg_key")
    booked = (classified.filter("is_ai_spend").join(seats, "transaction_leg_key", "left_anti").select(
        F.lit("bank").alias("origin"), F.col("transaction_leg_key").alias("origin_key"), F.col("transaction_date").alias("spent_on"),
        "vendor", "spend_type", F.col("payer").alias("person"), "amount_chf"))
    inferred = charges.select(
        F.lit("seat roster").alias("origin"), F.concat_ws("/", "user_email", "month").alias("origin_key"), F.col("charged_on").alias("spent_on"),
        F.lit(SEAT_VENDOR).alias("vendor"), F.lit(SEAT_SPEND_TYPE).alias("spend_type"), F.col("user_email").alias("person"),
        F.col("charge_chf").alias("amount_chf"))
    return booked.unionByName(inferred).select(F.sha2(F.concat_ws("|", "origin", "origin_key"), 256).alias("row_id"), "*", F.lit(1.0).alias("weight"))
