"""How document filters act together: what each removes in every order they could run in.

Spark reduces the documents to counts of failure masks, one mask per set of failed filters. For each
part of the table the masks become a decision diagram weighted by these counts: one level for each
filter, with a branch for documents that pass it and one for those that fail. Swapping two neighbouring
levels gives the next order, and walking the branch of documents that pass everything reads off what
each step removes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# White space that ends a word, and the same characters for trimming.
_SPACE, _SPACES = r"[\x20\x09-\x0D]+", " \t\n\u000b\f\r"
# The filters by letter: too short, repetitive, shouting, table or code signs, copy of another document.
FILTERS = "ABCDE"
FEWEST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 100, 80, 10
Weight = tuple[int, int, int]
NOTHING: Weight = (0, 0, 0)


class Node:
    """A test of one filter: the diagrams of documents that pass and fail it (None: there are none).

    ``weight`` counts the documents that reach it: all, good ones and toxic ones.
    """

    __slots__ = ("passed", "failed", "weight")

    def __init__(self, passed, failed):
        self.passed, self.failed = passed, failed
        self.weight = tuple(a + b for a, b in zip(weight_of(passed), weight_of(failed)))


def weight_of(branch: Node | Weight | None) -> Weight:
    return NOTHING if branch is None else branch.weight if isinstance(branch, Node) else branch


class FailureDiagram:
    """Count-weighted decision diagram of failure masks; equal parts of it are stored once."""

    def __init__(self, filters: str, counts: dict[int, Weight]):
        """``counts`` maps masks to weights; bit ``i`` of a mask is set where filter ``i`` fails."""
        self.order = list(filters)
        self.levels: list[dict[tuple[int, int], Node]] = [{} for _ in filters]
        self.leaves = {w: w for w in counts.values()}
        self.root = self._build(0, counts)

    def _build(self, level: int, counts: dict[int, Weight]):
        if not counts:
            return None
        if level == len(self.order):
            return self.leaves[counts[0]]
        passed = {mask >> 1: w for mask, w in counts.items() if not mask & 1}
        failed = {mask >> 1: w for mask, w in counts.items() if mask & 1}
        return self._node(level, self._build(level + 1, passed), self._build(level + 1, failed))

    def _node(self, level: int, passed, failed) -> Node | None:
        if passed is None and failed is None:
            return None
        key = (id(passed), id(failed))
        if key not in self.levels[level]:
            self.levels[level][key] = Node(passed, failed)
        return self.levels[level][key]

    def swap(self, level: int) -> None:
        """Exchange the filters of two neighbouring levels.

        Nodes of the upper level are changed in place: each still stands for the same documents, so
        nothing above them changes, and neither does anything below the two levels.
        """
        upper, self.levels[level], self.levels[level + 1] = self.levels[level], {}, {}
        for node in upper.values():
            (pass_pass, pass_fail), (fail_pass, fail_fail) = ((b.passed, b.failed) if b else (None, None) for b in (node.passed, node.failed))
            node.passed = self._node(level + 1, pass_pass, fail_pass)
            node.failed = self._node(level + 1, pass_fail, fail_fail)
            self.levels[level][id(node.passed), id(node.failed)] = node
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, Weight, Weight]]:
        """For each filter in order: its name, what is left after it and what it removes."""
        node = self.root
        for name in self.order:
            passed, failed = (node.passed, node.failed) if node else (None, None)
            yield name, weight_of(passed), weight_of(failed)
            node = passed


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places to swap, one after another, that lead through every order of ``n`` things."""
    if n < 2:
        return
    places, inner = range(n - 1), neighbour_swaps(n - 1)
    forward = False
    while True:
        yield from places if forward else reversed(places)
        step = next(inner, None)
        if step is None:
            return
        yield step + (not forward)
        forward = not forward


def audit_part(filters: str, counts: dict[int, Weight]) -> pd.DataFrame:
    """One row for each order of the filters and step in it."""
    diagram, rows = FailureDiagram(filters, counts), []
    for at in (None, *neighbour_swaps(len(filters))):
        if at is not None:
            diagram.swap(at)
        order = "".join(diagram.order)
        rows += [(order, step, name, left[0], *gone) for step, (name, left, gone) in enumerate(diagram.steps(), 1)]
    found = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "good_lost", "toxic_lost"])
    by_filter = found.groupby("filter")["removed"]
    # First in an order a filter removes all that fail it; last, only what nothing else removes.
    found["redundant"] = by_filter.transform("max") - found["removed"]
    found["unique_fails"], found["shapley"] = by_filter.transform("min"), by_filter.transform("sum")
    return found


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask, documents, good, toxic)``: how many documents of each language fail which filters.

    Works on whole texts, a null one counting as empty; a null ``lang`` gives the part ``''``. Of rows with
    the same text in the whole table, one passes the copy filter: that with the smallest ``doc_id``, null
    ids last. A document is good or toxic if any of its labels says so; labels may be missing or null.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim("text", F.lit(_SPACES))
    read = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    read = read.select("id", "part", "text", F.when(trimmed != "", F.split(trimmed, _SPACE)).otherwise(F.array().cast("array<string>")).alias("words"))
    failed = [
        F.size("words") < FEWEST_WORDS,
        100 * F.size(F.array_distinct("words")) < LEAST_DISTINCT_PERCENT * F.size("words"),
        100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > MOST_CAPITALS_PERCENT * F.length("text"),
        F.col("text").rlike(r"[#$%&*|]"),
    ]
    judged = read.select("id", "part", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), _mask(failed).alias("mask"))
    known = labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(
        *[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    judged = judged.join(known, "id", "left").fillna(False, ["good", "toxic"])
    # Copies are counted before they meet, so a text that fills a third of the table is a few rows here.
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id")
    copies = judged.groupBy("digest", "mask", "part", "good", "toxic").agg(F.min(first).alias("first"), F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy("first", "part", "good", "toxic"))
    copies = copies.withColumn("passes", (place == 1).cast("int"))
    copy = 1 << len(failed)
    split = copies.select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("mask"), F.col("passes").cast("bigint").alias("n")),
        F.struct((F.col("mask") + copy).alias("mask"), (F.col("n") - F.col("passes")).alias("n"))))).filter("n > 0")
    return split.groupBy("part", "mask").agg(F.sum("n").alias("documents"), *[
        F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")])


def _mask(failed: Sequence[Column]) -> Column:
    return sum((f.cast("int") * (1 << i) for i, f in enumerate(failed)), F.lit(0))


def filter_interactions(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at its step in every order, for each part of ``failure_masks``.

    ``kept`` are left after the step and ``removed`` go there, ``good_lost`` and ``toxic_lost`` among them;
    ``redundant`` fail the filter but went earlier; ``unique_fails`` fail no other filter; ``shapley`` sums
    the filter's removals over all orders. Orders grow with the factorial of the number of filters. An
    empty table has no parts and gives no rows.
    """

    def audit(frame: pd.DataFrame) -> pd.DataFrame:
        counts = {int(r.mask): (int(r.documents), int(r.good), int(r.toxic)) for r in frame.itertuples()}
        found = audit_part(filters, counts)
        found.insert(0, "part", frame["part"].iloc[0])
        return found[columns]

    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in columns[3:])
    return masks.groupBy("part").applyInPandas(audit, schema)
