"""Date-partitioned snapshot tables: replace only the batch's partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_snapshot(df: DataFrame, path: str, partition_col: str, sort_by: Sequence[str] = ()) -> None:
    """Write ``df`` under ``partition_col=<value>`` folders, replacing only the partitions it holds.

    Dynamic partition overwrite keeps every other partition untouched, so a rerun of one week is
    idempotent and history is never rebuilt. Rows are sorted within each file by ``sort_by`` so
    Parquet min/max statistics prune reads on those columns.
    """
    out = df.repartition(partition_col, *sort_by[:1])
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col).parquet(path))
