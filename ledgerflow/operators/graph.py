"""Weighted walks over an edge table (bills of materials), level by level."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import shared_dir


def walk_weighted(starts: DataFrame, edges: DataFrame, max_depth: int = 15) -> DataFrame:
    """Multiply weights along every path from each root, up to ``max_depth`` levels.

    ``starts``: ``root, node, qty`` -- the level-1 reach of each root (``qty`` may be NULL).
    ``edges``: ``parent, child, weight`` -- a node expands into its children (``weight`` may be NULL).

    Returns one row per ``(root, node, depth)`` reached: ``qty`` is the sum of path products,
    ``has_null`` tells whether any path product was NULL, ``paths`` counts paths.

    Each level is aggregated per ``(root, node)`` before it expands, so shared sub-assemblies do
    not multiply rows: the sums equal the per-path sums because multiplication distributes over
    addition. The depth cap is the only cycle guard. Each level is checkpointed to the shared
    checkpoint folder, which cuts the lineage and lets the loop stop on an empty frontier.
    """
    shared_dir(starts.sparkSession)
    edges = edges.select("parent", "child", "weight").persist(StorageLevel.MEMORY_AND_DISK)
    frontier = (starts.groupBy("root", "node")
                      .agg(F.sum("qty").alias("qty"), F.bool_or(F.col("qty").isNull()).alias("has_null"),
                           F.count(F.lit(1)).alias("paths"))
                      .withColumn("depth", F.lit(1))
                      .checkpoint(eager=True))
    levels = [frontier]
    for depth in range(2, max_depth + 1):
        if frontier.isEmpty():
            break
        step = frontier.join(edges, frontier.node == edges.parent, "inner")
        frontier = (step.groupBy("root", F.col("child").alias("node"))
                        .agg(F.sum(F.col("qty") * F.col("weight")).alias("qty"),
                             F.bool_or(F.col("has_null") | F.col("weight").isNull()).alias("has_null"),
                             F.sum("paths").alias("paths"))
                        .withColumn("depth", F.lit(depth))
                        .checkpoint(eager=True))
        levels.append(frontier)
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    edges.unpersist()
    return out


def total_reach(levels: DataFrame) -> DataFrame:
    """Collapse per-level reach to one row per ``(root, node)``.

    ``qty`` sums all levels (NULL when any path was NULL), ``depth_max`` is the deepest level,
    ``paths`` sums the path counts.
    """
    return (levels.groupBy("root", "node")
                  .agg(F.when(~F.bool_or("has_null"), F.sum("qty")).alias("qty"),
                       F.max("depth").alias("depth_max"), F.sum("paths").alias("paths")))
