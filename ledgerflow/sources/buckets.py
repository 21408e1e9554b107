"""Tables kept in buckets by key, where a merge rewrites only the buckets that its rows fall into.

Data lies under ``data/v=<version>/bucket=<n>``. A small versioned list tells which version holds each
bucket; writing the next list is what makes a merge visible, so a merge that fails halfway changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.versions import read_latest, versions, write_new_version

BUCKETS = 64


def _held(spark: SparkSession, root: str) -> tuple[dict[int, int], int | None]:
    """Version of each bucket, and the number of buckets; at most that many rows."""
    listed = read_latest(spark, f"{root}/buckets")
    rows = listed.collect() if listed is not None else []
    return {r["bucket"]: r["version"] for r in rows}, rows[0]["buckets"] if rows else None


def _read(spark: SparkSession, root: str, held: dict[int, int]) -> DataFrame | None:
    paths = [f"{root}/data/v={version}/bucket={bucket}" for bucket, version in sorted(held.items())]
    return spark.read.option("basePath", f"{root}/data").parquet(*paths).drop("v", "bucket") if paths else None


def read_buckets(spark: SparkSession, root: str) -> DataFrame | None:
    """The whole table, or None when nothing was merged yet."""
    return _read(spark, root, _held(spark, root)[0])


def merge_buckets(root: str, rows: DataFrame, keys: Sequence[str], merge: Callable[[DataFrame | None, DataFrame], DataFrame],
                  buckets: int = BUCKETS) -> DataFrame:
    """Merge rows into the table and return all of it; ``merge`` gets the touched buckets and the rows.

    A merge must only look at keys that ``rows`` hold. The number of buckets is fixed by the first merge.
    """
    spark = rows.sparkSession
    held, number = _held(spark, root)
    number = number or buckets
    bucket = F.pmod(F.xxhash64(*keys), F.lit(number)).cast("int")
    touched = {r[0] for r in rows.select(bucket).distinct().collect()}
    if not touched:
        return _read(spark, root, held) if held else rows
    merged = merge(_read(spark, root, {b: v for b, v in held.items() if b in touched}), rows)
    known = versions(spark, f"{root}/data", complete_only=False)
    version = known[-1] + 1 if known else 0
    merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{root}/data/v={version}")
    held |= dict.fromkeys(touched, version)
    write_new_version(spark.createDataFrame([(b, v, number) for b, v in held.items()], "bucket int, version int, buckets int").coalesce(1), f"{root}/buckets")
    return _read(spark, root, held)
