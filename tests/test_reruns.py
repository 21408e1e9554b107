"""Loads that keep state: second runs, partial loads, new columns and drift."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.dates import parse_instant
from ledgerflow.functions.text import display_name_from_email
from ledgerflow.plans import crm
from ledgerflow.sources.tables import Tables


def test_times_need_a_date_and_a_sane_number(spark):
    texts = ["12:30:00", "123456789012345678", "99999999999999999999999", "", "soon", "0", "2025-3-1", "2025-03-01T10:00:00+02:00", " 1735689600000 "]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant(F.col("t"))).collect()]
    assert got[:5] == [None] * 5
    assert [t and t.isoformat() for t in spark.createDataFrame([(t,) for t in texts[5:]], "t string")
            .select(F.to_date(parse_instant(F.col("t")))).toPandas().iloc[:, 0]] == ["1970-01-01", "2025-03-01", "2025-03-01", "2025-01-01"]


def test_long_names_stay_whole(spark):
    word = "a" * 1_100_000
    df = spark.createDataFrame([(f"{word}@x.test",)], "e string")
    assert df.select(F.length(display_name_from_email(F.col("e")))).first()[0] == len(word)


def test_clean_deals_and_items_by_hand(spark):
    at = dt.datetime(2026, 1, 1)
    deal = json.dumps({"dealstage": " won", "closedate": "2026-02-03T10:00:00Z", "cloud_license_start_date": "2026-3-1", "deal_currency_code": " ", "amount": "12.5"})
    item = json.dumps({"hs_sku": " cld ", "hs_line_item_currency_code": "", "quantity": "3", "price": "many", "amount": "7"})
    live = spark.createDataFrame([("deals", "1", deal, at, at), ("line_items", "2", item, at, at), ("deals", "3", "{}", at, None)],
                                 "object_type string, object_id string, properties_json string, created_at timestamp, updated_at timestamp")
    deals = {r.deal_id: r for r in crm.clean_deals(live).collect()}
    assert tuple(deals["1"])[1:6] == (" won", dt.date(2026, 2, 3), dt.date(2026, 3, 1), " ", 12.5)
    assert tuple(deals["3"])[1:6] == (None,) * 5
    assert tuple(crm.clean_line_items(live).first())[:6] == ("2", " cld ", None, 3.0, None, 7.0)
