"""Landing a table as a folder of files a file stream can pick up in order."""

from __future__ import annotations

from pyspark.sql import DataFrame


def land_as_files(df: DataFrame, path: str, order_col: str, files: int) -> str:
    """Write ``df`` as ``files`` Parquet files range-partitioned by ``order_col``.

    A file stream reading one file per trigger then sees the rows roughly in ``order_col`` order,
    with later files holding later rows; correctness never depends on that order.
    """
    df.repartitionByRange(files, order_col).write.mode("errorifexists").parquet(path)
    return path
