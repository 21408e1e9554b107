"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters removed by a full trim: space, tab, newline, carriage return,
# vertical tab, form feed.
WHITESPACE = " \t\n\r\u000b\f"


def strip_all(col: Column) -> Column:
    """Trim every kind of leading and trailing whitespace, not only spaces."""
    return F.btrim(col, F.lit(WHITESPACE))


def blank_to_null(col: Column) -> Column:
    """Empty (after a full trim) text becomes NULL; other text is kept as is."""
    return F.when(strip_all(col) != "", col)


def normalise_email(col: Column) -> Column:
    """Lower-cased, trimmed email; empty gives NULL."""
    e = F.lower(strip_all(col))
    return F.when(e != "", e)


def display_name_from_email(email: Column) -> Column:
    """Display name from an address: the local part, dots as spaces, each word capitalised.

    Words split on single spaces; each word gets its first letter upper-cased and the rest
    lower-cased (``anna-lena.muller`` -> ``Anna-lena Muller``).
    """
    local = F.regexp_replace(F.substring_index(email, "@", 1), r"\.", " ")
    words = F.split(local, " ")
    cap = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substr(w, F.lit(2)))))
    return F.array_join(cap, " ")


def format_general(col: Column, digits: int = 6) -> Column:
    """Number as text with ``digits`` significant digits and no trailing zeros (``18.0`` -> ``18``).

    Plain notation for magnitudes from 1e-4 up to 10 ** digits; scientific notation outside.
    """
    text = F.format_string(f"%.{digits}g", col)
    mantissa = F.regexp_extract(text, r"^([^e]*)", 1)
    exponent = F.regexp_extract(text, r"(e.*)$", 1)
    trimmed = F.when(mantissa.contains("."), F.regexp_replace(F.regexp_replace(mantissa, "0+$", ""), r"\.$", "")).otherwise(mantissa)
    return F.when(col.isNotNull(), F.concat(trimmed, exponent))
