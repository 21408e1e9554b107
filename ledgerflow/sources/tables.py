"""Reading the landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import prepare_session


def as_instants(df: DataFrame) -> DataFrame:
    """Read zone-less stored times as UTC instants (``timestamp``), leaving other columns alone."""
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select([F.col(f"`{f.name}`").cast("timestamp").alias(f.name)
                      if isinstance(f.dataType, T.TimestampNTZType) else F.col(f"`{f.name}`")
                      for f in df.schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, ``<tables_dir>/<name>.parquet``, with times as UTC instants.

    The projection is lazy: Catalyst prunes unused columns and pushes filters into the scan.
    """
    prepare_session(spark)
    return as_instants(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


def record_table(spark: SparkSession, tables_dir: str, table: str, export: str) -> DataFrame:
    """One export of a table that lands several: the rows whose struct column ``export`` is set, unfolded."""
    rows = read_table(spark, tables_dir, table).filter(F.col(export).isNotNull())
    return as_instants(rows.select(f"{export}.*"))


class Tables:
    """Named access to the landed tables of one folder: ``Tables(spark, path).erp_products``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
