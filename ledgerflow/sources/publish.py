"""Publishing results as fully replaced tables or views."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result as a session view."""
    df.createOrReplaceTempView(name)
    return df


def publish_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Write a result as a fully replaced Parquet table and return it as read back.

    Readers of the returned frame see the written table, so later plans reuse it instead of
    recomputing the lineage. ``name`` also registers it as a temp view.
    """
    df.write.mode("overwrite").parquet(path)
    out = df.sparkSession.read.parquet(path)
    if name:
        out.createOrReplaceTempView(name)
    return out
