"""SimHash fingerprints and their near copies through vantage-point trees.

A fingerprint sums up a text in 64 bits; texts that share most of their word shingles differ in a
few bits. Distinct fingerprints are dealt to shards by their Hamming distance to vantage points:
each level of the tree has one vantage point and a radius. By the triangle inequality two
fingerprints within ``max_bits`` have nearly equal distances to any vantage point, so only those
just inside a radius also visit the outer branch, and every close pair meets in some shard. Shards
that stay large are split on by vantage points of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components, local_labels
from ledgerflow.session import new_work_dir

SEED = 42
# Fingerprints wanted in one shard; comparing them takes a few milliseconds.
SHARD_ROWS = 2_000
# Larger shards are split again, by the best of a few vantage points among their own fingerprints.
CROWD_ROWS = 8 * SHARD_ROWS
VANTAGE_CHOICES = 4
# A vantage point splits a shard if no branch has more than the first share of it, and both together
# have at most the second, as rows near the radius visit both.
LARGEST_BRANCH, BOTH_BRANCHES = 0.8, 1.25
# Shingles whose bits are counted at once, which bounds memory for very long texts.
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of UTF-8 text: a bit is set where over half the shingle hashes have it.

    A-Z are lower-cased, words end at ASCII white space, and shingles are joined by one space. A
    shorter text is one shingle; a null text or one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    count, total = np.zeros(64, np.int64), 0
    while hashes := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, _CHUNK)]:
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        count += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(count * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``docs``; ``bits`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "doc_id bigint, bits bigint"))


def close_links(prints: DataFrame, max_bits: int, work_dir: str, shard_rows: int = SHARD_ROWS,
                crowd_rows: int = CROWD_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints (``bits``) within ``max_bits``.

    Pairs are found exactly. Within a shard each connected group is returned as a star, so the
    output grows with the rows and not with the pairs.
    """
    n = prints.count()
    # A level leaves about 0.6 of the rows in each branch, the boundary's visitors included.
    levels = max(0, ceil(log(max(n, 1) / shard_rows) / log(1 / 0.6)))
    vantage = np.random.default_rng(SEED).integers(0, 1 << 64, levels, np.uint64, endpoint=False).view(np.int64).tolist()
    radii = []
    if levels:
        radii = [r + 1 for r in prints.select([F.percentile_approx(F.bit_count(F.col("bits").bitwiseXOR(F.lit(v))), 0.5)
                                               .alias(f"r{i}") for i, v in enumerate(vantage)]).first()]

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bits = frame["bits"].to_numpy()
            shard = np.zeros(len(bits), np.int64)
            for v, radius in zip(vantage, radii):
                distance = np.bitwise_count(bits.view(np.uint64) ^ np.array(v, np.int64).view(np.uint64)).astype(np.int64)
                outer = distance >= radius
                visits = ~outer & (distance >= radius - max_bits)
                shard = np.concatenate([shard * 2 + outer, shard[visits] * 2 + 1])
                bits = np.concatenate([bits, bits[visits]])
            yield pd.DataFrame({"shard": shard, "bits": bits})

    prints.select("bits").mapInPandas(deal, "shard bigint, bits bigint").write.parquet(f"{work_dir}/shards")
    fitting, tight = split_crowds(prints.sparkSession.read.parquet(f"{work_dir}/shards"), max_bits, crowd_rows, work_dir)

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        bits = np.sort(frame["bits"].to_numpy())
        left, right = [], []
        for at in range(0, len(bits), 512):
            rows = bits[at:at + 512].view(np.uint64)
            i, j = np.nonzero(np.bitwise_count(rows[:, None] ^ bits[None, at:].view(np.uint64)) <= max_bits)
            ahead = j > i
            left.append(i[ahead] + at)
            right.append(j[ahead] + at)
        label = local_labels(len(bits), np.concatenate(left), np.concatenate(right))
        linked = np.flatnonzero(label != np.arange(len(bits)))
        return pd.DataFrame({"a": bits[linked], "b": bits[label[linked]]})

    return (fitting.groupBy("shard").applyInPandas(search, "a bigint, b bigint")
            .union(_crowd_links(tight.select("bits").distinct(), max_bits)))


def split_crowds(dealt: DataFrame, max_bits: int, crowd_rows: int, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(shard, bits)`` of shards with at most ``crowd_rows`` rows, and of those that no vantage point splits.

    A large shard mostly holds several crowds of near copies far from each other. A fingerprint of the
    shard then has one of them close by and the others far away, with few rows near a radius between.
    What cannot be split is one crowd around one text. Every pass writes what it has split.
    """
    spark = dealt.sparkSession
    fitting, tight = [], []
    for level in range(1 << 10):
        own = [F.min_by("bits", F.xxhash64("bits", F.lit(i))) for i in range(VANTAGE_CHOICES)]
        dealt.groupBy("shard").agg(F.count("*").alias("n"), F.array(*own).alias("vantage")).filter(F.col("n") > crowd_rows).write.parquet(f"{work_dir}/large={level}")
        large = spark.read.parquet(f"{work_dir}/large={level}")
        if large.isEmpty():
            fitting.append(dealt)
            break
        fitting.append(dealt.join(large, "shard", "left_anti"))
        crowd = dealt.join(large, "shard")
        distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("v")))
        at = (crowd.select("shard", "n", "bits", F.explode("vantage").alias("v")).groupBy("shard", "n", "v", distance.alias("distance")).count())
        # At most 65 distances for each vantage point.
        nearer = Window.partitionBy("shard", "v").orderBy("distance")
        inner = F.sum("count").over(nearer.rangeBetween(Window.unboundedPreceding, -1))
        apart = F.sum("count").over(nearer.rangeBetween(Window.unboundedPreceding, -max_bits - 1))
        sizes = at.select("shard", "n", "v", F.col("distance").alias("radius"), F.coalesce(inner, F.lit(0)).alias("inner"),
                          (F.col("n") - F.coalesce(apart, F.lit(0))).alias("outer"))
        useful = (F.greatest("inner", "outer") <= LARGEST_BRANCH * F.col("n")) & (F.col("inner") + F.col("outer") <= BOTH_BRANCHES * F.col("n"))
        best = F.min(F.struct(F.greatest("inner", "outer").alias("largest"), "v", "radius")).alias("best")
        sizes.filter(useful).groupBy("shard").agg(best).select("shard", "best.v", "best.radius").write.parquet(f"{work_dir}/radius={level}")
        chosen = spark.read.parquet(f"{work_dir}/radius={level}")
        tight.append(crowd.join(chosen, "shard", "left_anti").select("shard", "bits"))
        branches = F.array_compact(F.array(F.when(distance < F.col("radius"), 0), F.when(distance >= F.col("radius") - max_bits, 1)))
        # Should two new shards get the same number, their rows are compared too, which does no harm.
        (crowd.join(chosen, "shard").select("shard", "bits", F.explode(branches).alias("branch"))
         .select(F.xxhash64("shard", "branch").alias("shard"), "bits").write.parquet(f"{work_dir}/split={level}"))
        dealt = spark.read.parquet(f"{work_dir}/split={level}")
    return reduce(DataFrame.union, fitting), reduce(DataFrame.union, tight, dealt.limit(0))


def _crowd_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links within a crowd that cannot be split: fingerprints that share a value reached by changing half the bits each.

    Two fingerprints within ``2k`` bits both reach some value by changing at most ``k`` bits, and
    those that share one are within ``2k``. A fingerprint has 65 such values for ``k = 1``, however
    many near copies surround it. An odd ``max_bits`` is checked on each link's own distance.
    """
    reached = F.array(F.col("bits"))
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), i.cast("int")))
    for _ in range(ceil(max_bits / 2)):
        reached = F.array_union(reached, F.flatten(F.transform(reached, lambda v: F.transform(flips, lambda m: v.bitwiseXOR(m)))))
    meets = prints.select("bits", F.explode(reached).alias("value"))
    if max_bits % 2 == 0:
        least = meets.groupBy("value").agg(F.min("bits").alias("b"), F.count("*").alias("n")).filter("n > 1").select("value", "b")
        return meets.join(least, "value").filter(F.col("bits") != F.col("b")).select(F.col("bits").alias("a"), "b").distinct()
    groups = meets.groupBy("value").agg(F.collect_list("bits").alias("group")).filter(F.size("group") > 1)
    pairs = groups.select(F.explode("group").alias("a"), "group").select("a", F.explode("group").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return pairs.filter((F.col("a") > F.col("b")) & near).distinct()


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``(doc_id, bits)`` of every row, and ``(bits, first_id, component)`` of every distinct fingerprint."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(f"{work}/prints")
    prints = spark.read.parquet(f"{work}/prints")
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    first.write.parquet(f"{work}/distinct")
    first = spark.read.parquet(f"{work}/distinct")
    groups = connected_components(close_links(first, max_bits, work), f"{work}/groups")
    return prints, first.join(groups, first["bits"] == groups["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links reach. Equal texts have equal
    fingerprints and are compared once. Texts without words share fingerprint 0. Rows with a null
    ``doc_id`` are linked too but name no group unless no other row does. An empty table gives an
    empty result.
    """
    prints, named = _grouped(docs, shingle_words, max_bits)
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(least, "component").select("bits", "component_id")
    return prints.join(by_print, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near copies: the one with the smallest ``doc_id``, nulls last.

    Rows are told apart by id and fingerprint together, and rows that share both are copies. So texts
    without an id, or with the id of another text, are kept like any other.
    """
    _, named = _grouped(docs, shingle_words, max_bits)
    choice = F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "bits")
    kept = named.groupBy("component").agg(F.min(choice).alias("kept")).select("kept.first_id", F.col("kept.bits").alias("first_bits"))

    @F.pandas_udf("bigint")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"), bits(F.col("text").cast("binary")).alias("bits"))
    chosen = F.col("id").eqNullSafe(F.col("first_id")) & F.col("bits").eqNullSafe(F.col("first_bits"))
    return rows.join(kept, chosen, "left_semi").dropDuplicates(["id", "bits"]).select("row.*")
