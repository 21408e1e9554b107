"""Column expressions on small hand-built rows, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions.dates import monday_of, parse_instant, parse_ymd_date, term_months
from ledgerflow.functions.money import decimal_text, number_text
from ledgerflow.functions.text import display_name_from_email, normalise_email


def test_parse_instant_forms(spark):
    rows = [("1748293080152",), ("2026-07-03T14:13:59+02:00",), ("2025-12-25 11:56:22",),
            ("2024-10-18T08:44:21.145Z",), ("",), ("not a time",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_instant(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2025, 5, 26, 20, 58, 0, 152000)
    assert got[1] == dt.datetime(2026, 7, 3, 12, 13, 59)
    assert got[2] == dt.datetime(2025, 12, 25, 11, 56, 22)
    assert got[3] == dt.datetime(2024, 10, 18, 8, 44, 21, 145000)
    assert got[4:] == [None, None, None]


def test_parse_ymd_date_is_strict(spark):
    rows = [("2025-3-1",), ("2025-03-01",), ("2026-08-31T00:00:00.000Z",), ("2025-02-30",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_ymd_date(F.col("t"))).collect()]
    assert got == [dt.date(2025, 3, 1), dt.date(2025, 3, 1), None, None, None, None]


def test_term_months_counts_boundaries(spark):
    rows = [(dt.date(2025, 1, 15), dt.date(2026, 1, 15)), (dt.date(2025, 1, 31), dt.date(2025, 2, 1)),
            (dt.date(2025, 1, 15), dt.date(2026, 1, 14))]
    df = spark.createDataFrame(rows, "s date, e date")
    assert [r[0] for r in df.select(term_months(F.col("s"), F.col("e"))).collect()] == [13, 1, 12]


def test_numbers_and_decimals(spark):
    rows = [("12.5",), ("1,200.00",), ("n/a",), ("",), (" -3 ",), ("NaN",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(number_text(F.col("t")).alias("d"),
                                                        decimal_text(F.col("t")).alias("x"))
    got = [(r.d, None if r.x is None else float(r.x)) for r in df.collect()]
    assert got == [(12.5, 12.5), (None, None), (None, None), (None, None), (-3.0, -3.0), (None, None), (None, None)]


def test_email_and_display_name(spark):
    df = spark.createDataFrame([("  Anna-Lena.MULLER@example.test",), ("   ",)], "e string")
    out = df.select(normalise_email(F.col("e")).alias("e")).select(
        "e", display_name_from_email(F.col("e")).alias("n")).collect()
    assert out[0].e == "anna-lena.muller@example.test" and out[0].n == "Anna-lena Muller"
    assert out[1].e is None


def test_monday_of(spark):
    df = spark.createDataFrame([(dt.date(2026, 12, 31),), (dt.date(2026, 12, 28),), (dt.date(2027, 1, 3),)], "d date")
    assert [r[0] for r in df.select(monday_of(F.col("d"))).collect()] == [dt.date(2026, 12, 28)] * 3
