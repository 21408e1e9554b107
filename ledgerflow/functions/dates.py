"""Date and time expressions: instant parsing, calendar parts and month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last millisecond of the year 9999, and the pattern of a date written as year-month-day digits, month and day with one or two digits.
LAST_MILLIS = 253_402_300_799_999
YMD_DIGITS = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_instant(col: Column) -> Column:
    """Parse landed time text to a UTC timestamp.

    All-digit text is epoch milliseconds up to the year 9999; text that begins with a date is ISO-8601,
    converted from its zone or offset, or read as UTC (the session zone) without one. Anything else,
    such as a time of day alone, gives NULL.
    """
    text = F.trim(col)
    millis = text.try_cast("bigint")
    return (F.when(text.rlike(r"^[0-9]+$"), F.when(millis <= LAST_MILLIS, F.timestamp_millis(F.least(millis, F.lit(LAST_MILLIS)))))
            .when(text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), text.try_cast("timestamp")))


def parse_ymd_date(col: Column) -> Column:
    """Date from text holding exactly ``yyyy-m-d`` digits (one or two digit month and day).

    Any other text, including a time suffix, and impossible dates give NULL.
    """
    return F.when(col.rlike(YMD_DIGITS), F.try_to_date(col, "yyyy-M-d"))


def local_date(ts: Column, zone: str = "Europe/Zurich") -> Column:
    """Calendar date of a UTC instant in the given zone."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def first_of_month(d: Column) -> Column:
    return F.trunc(d, "month")


def monday_of(d: Column) -> Column:
    """The Monday on or before a date (ISO week start)."""
    return F.date_trunc("week", d).cast("date")


def months_between_boundaries(start: Column, end: Column) -> Column:
    """Number of month boundaries crossed from start to end: 12 x year difference + month difference."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def term_months(start: Column, end: Column) -> Column:
    """Whole months of a contract term, both ends counted.

    Month boundaries crossed, minus one when the end's day of month is before the start's, plus one.
    """
    adjust = F.when(F.dayofmonth(end) < F.dayofmonth(start), 1).otherwise(0)
    return (months_between_boundaries(start, end) - adjust + 1).cast("int")
