"""Money and number forms of landed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. Grouping commas, currency signs, words and NaN/Infinity do not qualify.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number_text(col: Column) -> Column:
    """Double value of text that is a plain number, else NULL (empty and junk included)."""
    return F.when(col.rlike(PLAIN_NUMBER), col.try_cast("double"))


def decimal_text(col: Column, precision: int = 38, scale: int = 9) -> Column:
    """Exact decimal value of plain-number text, else NULL."""
    return F.when(col.rlike(PLAIN_NUMBER), col.try_cast(f"decimal({precision},{scale})"))


def round_half_away(col: Column, scale: int = 2) -> Column:
    """Round half away from zero on the decimal form of the value, returned as double.

    Rounding the shortest decimal text of a double (what ``round`` does) keeps 1.005 -> 1.01.
    """
    return F.round(col, scale)
