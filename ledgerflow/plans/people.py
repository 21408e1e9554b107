"""Email aliases and canonical identities across systems; redaction of logged request parameters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import normalise_email
from ledgerflow.operators.relational import latest_by

# Request parameter names whose values are masked in logs (compared ignoring case).
SECRET_PARAMS = ("authorization", "hapikey", "access_token", "token")
MASK = "***"


def email_aliases(seed: DataFrame) -> DataFrame:
    """Trimmed, lower-cased aliases per system with a ``system|email`` key and the canonical email.

    One row per alias; an alias listed twice keeps its greatest (canonical email, person).
    """
    rows = seed.select(F.lower(F.trim("system")).alias("system"), normalise_email(F.col("alias_email")).alias("alias_email"),
                       normalise_email(F.col("canonical_email")).alias("canonical_email"), "person")
    rows = rows.filter(F.col("system").isNotNull() & F.col("alias_email").isNotNull())
    rows = latest_by(rows, ["system", "alias_email"], [F.col("canonical_email"), F.col("person")])
    return rows.withColumn("alias_key", F.concat_ws("|", "system", "alias_email"))


def resolve_alias(df: DataFrame, email_col: str, aliases: DataFrame, system: str) -> DataFrame:
    """Replace ``email_col`` by the canonical email of its alias in ``system``, else the normalised original."""
    a = (aliases.filter(F.col("system") == system)
         .select(F.col("alias_email").alias("__alias"), F.col("canonical_email").alias("__canon")))
    e = normalise_email(F.col(email_col))
    out = df.withColumn("__e", e).join(a, F.col("__e") == F.col("__alias"), "left")
    return out.withColumn(email_col, F.coalesce(F.col("__canon"), F.col("__e"))).drop("__e", "__alias", "__canon")


def redact_params(df: DataFrame, col: str, keys: Sequence[str] = SECRET_PARAMS) -> DataFrame:
    """Mask the values of secret parameter names in a ``map<string,string>`` column, ignoring key case."""
    lowered = [k.lower() for k in keys]
    return df.withColumn(col, F.transform_values(
        col, lambda k, v: F.when(F.lower(k).isin(*lowered), F.lit(MASK)).otherwise(v)))
