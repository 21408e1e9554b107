"""Column expressions shared by the plans. Every function returns a ``Column`` and stays JVM-side."""

from ledgerflow.functions.dates import (first_of_month, local_date, monday_of, months_between_boundaries,
                                        parse_instant, parse_ymd_date, term_months)
from ledgerflow.functions.money import decimal_text, number_text, round_half_away
from ledgerflow.functions.text import blank_to_null, display_name_from_email, normalise_email, strip_all
from ledgerflow.functions.hashing import row_hash, sha256_hex_of

__all__ = [
    "first_of_month", "local_date", "monday_of", "months_between_boundaries", "parse_instant",
    "parse_ymd_date", "term_months", "decimal_text", "number_text", "round_half_away", "blank_to_null",
    "display_name_from_email", "normalise_email", "strip_all", "row_hash", "sha256_hex_of",
]
