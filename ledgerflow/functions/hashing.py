"""Hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex_of(*parts: Column, sep: str = "|") -> Column:
    """Lower-case hex SHA-256 of the parts joined by ``sep``; a NULL part gives a NULL key."""
    return F.sha2(F.concat(*[p if i == 0 else F.concat(F.lit(sep), p) for i, p in enumerate(parts)]), 256)


def row_hash(*cols: str) -> Column:
    """SHA-256 of a JSON serialisation of the named columns that keeps NULL fields.

    Rows equal in every column share the hash; NULL and empty text, or different case, differ.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.sha2(payload, 256)
