"""Toxicity by the nearest labelled examples.

Terms are all words of the labelled examples, and marks: word beginnings that toxic examples use far
more often than clean ones, once or several times, as a beginning that is harmless once may mark a
toxic text when it comes back. Marks weigh most, and the other words find like texts where there are
none. A text becomes a TF-IDF vector over them, its nearest labelled examples by exact cosine vote
with their similarity, and the share of toxic votes is turned into a probability by how examples
with such a share were labelled. The examples lie in an inverted index cut into blocks; the largest
weight of each term in a block bounds every score there, so most blocks are never opened.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import InitVar, dataclass, field
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import new_work_dir

# Lengths of word beginnings, and how often a stem must occur to count as each of its terms.
BEGINNINGS = range(3, 9)
OCCURRENCES = (1, 2, 4)
# Bounds of the fitted classifier: labelled examples of each class, characters of one example, and marks.
EXAMPLES_PER_CLASS = 3_000
EXAMPLE_CHARACTERS = 1 << 20
MAX_MARKS = 1024
# Weight of a word that is no mark.
WORD_WEIGHT = 0.05
NEIGHBOURS = 15
BLOCK = 512
# A term in more than one of this many examples is frequent.
FREQUENT = 16
# Texts scored at once.
_BATCH = 64
# Words whose marks a worker remembers before it starts afresh.
_REMEMBERED_WORDS = 200_000
_NONE: list[str] = []


_WORDS = re.compile(r"[^\W\d_]+")


def stems(word: str) -> list[str]:
    """The beginnings of a word, and the word itself marked by a blank."""
    return [word[:n] for n in BEGINNINGS if n <= len(word)] + [word + " "]


def stem_counts(text: str) -> Counter[str]:
    """Occurrences of each stem in a whole text."""
    counts: Counter[str] = Counter()
    for word, n in Counter(_WORDS.findall(text.lower())).items():
        for stem in stems(word):
            counts[stem] += n
    return counts


@dataclass
class NearestExamples:
    """Exact top-k cosine search over sparse example vectors of unit length.

    ``vectors`` holds, per example, its terms and weights. ``cell`` marks where each term's
    postings of each block begin; ``block_max`` holds each term's largest weight in each block.
    Terms of more than one example in ``FREQUENT`` have a weight for every example in ``dense`` instead,
    at ``row``, so that many texts at once can be scored by them.
    """

    n_terms: int
    vectors: InitVar[list[tuple[np.ndarray, np.ndarray]]]
    postings: np.ndarray = field(init=False)
    weights: np.ndarray = field(init=False)
    cell: np.ndarray = field(init=False)
    block_max: np.ndarray = field(init=False)
    dense: np.ndarray = field(init=False)
    row: np.ndarray = field(init=False)

    def __post_init__(self, vectors: list[tuple[np.ndarray, np.ndarray]]):
        blocks = -(-len(vectors) // BLOCK) or 1
        example = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        terms = np.concatenate([t for t, _ in vectors] or [np.empty(0, np.int64)]).astype(np.int64)
        weights = np.concatenate([w for _, w in vectors] or [np.empty(0)]).astype(np.float32)
        frequent = np.flatnonzero(np.bincount(terms, minlength=self.n_terms) * FREQUENT > len(vectors))
        self.row = np.full(self.n_terms, -1, np.int32)
        self.row[frequent] = np.arange(len(frequent))
        rare = self.row[terms] < 0
        self.dense = np.zeros((len(frequent), blocks * BLOCK))
        self.dense[self.row[terms[~rare]], example[~rare]] = weights[~rare]
        example, terms, weights = example[rare], terms[rare], weights[rare]
        place = terms * blocks + example // BLOCK
        order = np.argsort(place, kind="stable")
        self.postings, self.weights = example[order], weights[order]
        self.cell = np.searchsorted(place[order], np.arange(self.n_terms * blocks + 1)).astype(np.int32)
        self.block_max = np.zeros(self.n_terms * blocks, np.float32)
        np.maximum.at(self.block_max, place, weights)
        self.block_max = self.block_max.reshape(self.n_terms, blocks)

    def frequent_scores(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the frequent terms add to the cosine of each vector with each example."""
        weights = np.zeros((len(vectors), len(self.dense)))
        for i, (terms, w) in enumerate(vectors):
            row = self.row[terms]
            weights[i, row[row >= 0]] = w[row >= 0]
        return weights @ self.dense

    def _open(self, blocks: np.ndarray, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray) -> None:
        """Add the postings of ``terms`` in ``blocks`` to ``scores``."""
        cells = (terms[:, None] * self.block_max.shape[1] + blocks).ravel()
        first = self.cell[cells].astype(np.int64)
        sizes = self.cell[cells + 1] - first
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores += np.bincount(self.postings[at], np.repeat(np.repeat(weights, len(blocks)), sizes) * self.weights[at], len(scores))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1,
               frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest examples and their cosines, best first, ties to the lower index.

        Examples without a common term never count; ``skip`` leaves out one example. ``frequent`` is
        the vector's row of ``frequent_scores``, if known; it is overwritten.
        """
        scores = self.frequent_scores([(terms, weights)])[0] if frequent is None else frequent
        if skip >= 0:
            scores[skip] = -np.inf
        rare = self.row[terms] < 0
        terms, weights = terms[rare], weights[rare]
        by_block = scores.reshape(-1, BLOCK)
        bound = by_block.max(axis=1) + weights @ self.block_max[terms]
        best = int(np.argmax(bound))
        self._open(np.array([best]), terms, weights, scores)
        # The slack covers rounding: bounds and scores add the same terms in another order.
        bar = np.partition(by_block[best], -k)[-k] - 1e-9
        reached = bound >= bar
        by_block[~reached] = 0
        reached[best] = False
        if reached.any():
            self._open(np.flatnonzero(reached), terms, weights, scores)
        found = np.flatnonzero(scores >= max(np.partition(scores, -k)[-k], 1e-12))
        found = found[np.lexsort((found, -scores[found]))[:k]]
        return found, scores[found]


class TermCounts(NamedTuple):
    """Occurrences in one text: of marks by their index, and of all words by their hash."""

    marks: dict[int, int]
    words: np.ndarray
    counts: np.ndarray


@dataclass
class Vocabulary:
    """Marks, then the sorted word hashes of all examples, and the weight of each."""

    marks: list[tuple[str, int]]
    words: np.ndarray
    idf: np.ndarray

    def vector(self, text: TermCounts) -> tuple[np.ndarray, np.ndarray]:
        """Terms and TF-IDF weights of a text, of unit length; words that no example has are left out."""
        at = np.searchsorted(self.words, text.words)
        known = at < len(self.words)
        known[known] = self.words[at[known]] == text.words[known]
        terms = np.concatenate([np.fromiter(text.marks, np.int64, len(text.marks)), at[known] + len(self.marks)])
        counts = np.concatenate([np.fromiter(text.marks.values(), np.int64, len(text.marks)), text.counts[known]])
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / np.sqrt(weights @ weights) if len(terms) else weights


@dataclass
class ToxicityModel:
    """Labelled examples, their terms, and the map from toxic vote share to probability."""

    vocabulary: Vocabulary
    example_ids: np.ndarray
    labels: np.ndarray
    index: NearestExamples
    vote_steps: np.ndarray
    vote_values: np.ndarray
    without_terms: float

    def votes(self, vectors: list[tuple[np.ndarray, np.ndarray]], own: bool = False) -> Iterator[tuple[float | None, np.ndarray, np.ndarray]]:
        """Per vector the toxic share of the similarity-weighted votes, the voters and their cosines.

        ``own`` says that the vectors are the examples, which do not vote on themselves.
        """
        for at in range(0, len(vectors), _BATCH):
            batch = vectors[at:at + _BATCH]
            for i, (vector, frequent) in enumerate(zip(batch, self.index.frequent_scores(batch)), at):
                found, cosines = self.index.search(*vector, NEIGHBOURS, i if own else -1, frequent)
                total = cosines.sum()
                yield (float(cosines @ self.labels[found] / total) if total > 0 else None), found, cosines

    def probability(self, share: float | None) -> float:
        return self.without_terms if share is None else float(np.interp(share, self.vote_steps, self.vote_values))


class TermCounter:
    """Counts marks and words in whole texts; remembers which marks begin each word seen."""

    def __init__(self, marks: list[tuple[str, int]]):
        self.levels: dict[str, list[tuple[int, int]]] = {}
        for i, (stem, least) in enumerate(marks):
            self.levels.setdefault(stem, []).append((least, i))
        self.relevant: dict[str, list[str]] = {}

    def __call__(self, text: str | None) -> TermCounts:
        if len(self.relevant) > _REMEMBERED_WORDS:
            self.relevant.clear()
        words = Counter(_WORDS.findall((text or "").lower()))
        counts: Counter[str] = Counter()
        for word, n in words.items():
            found = self.relevant.get(word)
            if found is None:
                found = self.relevant[word] = [s for s in stems(word) if s in self.levels] or _NONE
            for stem in found:
                counts[stem] += n
        return TermCounts({i: n for stem, n in counts.items() for least, i in self.levels[stem] if n >= least},
                          np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)),
                          np.fromiter(words.values(), np.int64, len(words)))


def monotone_map(shares: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Increasing map from vote share to label rate: neighbours out of order are pooled.

    Each pool starts with half a toxic and half a clean example, so no rate is exactly 0 or 1.
    """
    pools: list[list[float]] = []  # weight of toxic, of all, and weighted share
    for s in np.unique(shares):
        at = shares == s
        pools.append([float(weights[at] @ labels[at]), float(weights[at].sum()), float(s * weights[at].sum())])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        return np.array([0.0, 1.0]), np.array([0.25, 0.75])
    return np.array([p[2] / p[1] for p in pools]), np.array([(p[0] + 0.5) / (p[1] + 1) for p in pools])


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column, examples_per_class: int = EXAMPLES_PER_CLASS,
        max_marks: int = MAX_MARKS) -> ToxicityModel:
    """Fit on a bounded sample: at most ``examples_per_class`` labelled rows of each class.

    A text of more than ``EXAMPLE_CHARACTERS`` is no example.

    ``labels(doc_id, toxic)`` may repeat or miss documents; a document labelled both ways counts as
    toxic, null labels are ignored. ``learn_from`` is a condition on ``doc_id``. The sample takes the
    rows with the smallest hashes of ``doc_id``, so it is the same in every run.
    """
    spark = docs.sparkSession
    known = (labels.filter(learn_from & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic")))
    totals = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    picked = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples_per_class) for y in (0, 1)]
    work = new_work_dir(spark, "toxicity")
    # At most two classes of examples_per_class ids, so they fit in every task.
    (docs.select(F.col("doc_id").cast("bigint"), "text").filter(F.length("text") <= EXAMPLE_CHARACTERS)
     .join(F.broadcast(picked[0].union(picked[1])), "doc_id").write.parquet(f"{work}/examples"))
    examples = spark.read.parquet(f"{work}/examples").repartition(8)

    def document_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                seen[toxic].update((stem, least) for stem, n in stem_counts(text).items() for least in OCCURRENCES if n >= least)
        for toxic in (0, 1):
            yield pd.DataFrame({"stem": [s for s, _ in seen[toxic]], "least": [n for _, n in seen[toxic]],
                                "toxic": toxic, "docs": list(seen[toxic].values())})

    sizes = {r[0]: r[1] for r in examples.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    counted = (examples.mapInPandas(document_counts, "stem string, least int, toxic int, docs bigint").groupBy("stem", "least")
               .agg(F.sum(F.col("docs") * F.col("toxic")).alias("t"), F.sum(F.col("docs") * (1 - F.col("toxic"))).alias("c"))
               .filter("t >= 4"))
    rate, expected = F.col("t") / max(n_toxic, 1), n_toxic / max(n_toxic + n_clean, 1)
    # Likelihood ratio of the term's toxic share against the sample's; over 25 is beyond chance
    # even among hundreds of thousands of terms.
    share = F.col("t") / (F.col("t") + F.col("c"))
    surprise = 2 * (F.col("t") * F.log(share / expected) + F.when(F.col("c") > 0, F.col("c") * F.log((1 - share) / (1 - expected))).otherwise(0))
    chosen = (counted.filter((surprise > 25) & (rate > 4 * F.col("c") / max(n_clean, 1)))
              .orderBy(surprise.desc(), "stem", "least").limit(max_marks).collect()) if n_toxic and n_clean else []
    marks = [(r["stem"], r["least"]) for r in chosen]
    idf = np.array([np.log((1 + n_toxic + n_clean) / (1 + r["t"] + r["c"])) + 1 for r in chosen])

    def term_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = TermCounter(marks)
        for frame in frames:
            found = [count(t) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"],
                                "marks": [list(c.marks) for c in found], "mark_counts": [list(c.marks.values()) for c in found],
                                "words": [c.words.tobytes() for c in found], "word_counts": [c.counts.astype(np.int32).tobytes() for c in found]})

    # Bounded by the sample: its texts are neither more nor longer than the parameters allow.
    rows = examples.mapInPandas(term_counts, "doc_id bigint, toxic int, marks array<int>, mark_counts array<int>, "
                                             "words binary, word_counts binary").collect()
    weight = {y: totals[y] / max(sizes.get(y, 0), 1) for y in totals}
    return _assemble(marks, idf, rows, weight)


def _assemble(marks: list[tuple[str, int]], mark_idf: np.ndarray, rows: list, class_weight: dict[int, float]) -> ToxicityModel:
    """Index all examples and calibrate by letting the others vote on each."""
    texts = [TermCounts(dict(zip(r["marks"], r["mark_counts"])), np.frombuffer(r["words"], np.uint64), np.frombuffer(r["word_counts"], np.int32))
             for r in rows]
    words, found_in = np.unique(np.concatenate([t.words for t in texts] or [np.empty(0, np.uint64)]), return_counts=True)
    idf = np.concatenate([mark_idf, WORD_WEIGHT * (np.log((1 + len(rows)) / (1 + found_in)) + 1)])
    vocabulary = Vocabulary(marks, words, idf)
    # Examples with the same main term stand together, which keeps the bounds of a block tight.
    held = [(r, *vocabulary.vector(t)) for r, t in zip(rows, texts)]
    held.sort(key=lambda x: (int(x[1][np.argmax(x[2])]) if len(x[1]) else -1, x[0]["doc_id"]))
    labels = np.array([r["toxic"] for r, *_ in held], float)
    toxic = sum(class_weight[1] for r in rows if r["toxic"] and not r["marks"])
    clean = sum(class_weight[0] for r in rows if not r["toxic"] and not r["marks"])
    model = ToxicityModel(vocabulary, np.array([r["doc_id"] for r, *_ in held], np.int64), labels,
                          NearestExamples(len(idf), [v for _, *v in held]),
                          np.array([0.0, 1.0]), np.array([0.0, 1.0]), (toxic + 0.5) / (toxic + clean + 1))
    shares = [share for share, *_ in model.votes([v for _, *v in held], own=True)]
    voted = np.array([s is not None for s in shares], bool)
    weights = np.array([class_weight[int(y)] for y in labels])
    model.vote_steps, model.vote_values = monotone_map(np.array([s for s in shares if s is not None], float),
                                                       labels[voted], weights[voted])
    return model


@lru_cache(1)
def _term_counter(marks: tuple[tuple[str, int], ...]) -> TermCounter:
    """One counter per worker and model, so that words are remembered from batch to batch."""
    return TermCounter(list(marks))


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Struct ``(score, evidence)`` of a text column.

    ``score`` is the probability that the whole text is toxic. ``evidence`` lists the three nearest
    examples with cosine and label. A null or empty text, or one that shares no word with an
    example, gets the rate of toxic examples without marks and no evidence.
    """
    shared = spark.sparkContext.broadcast(model)  # bounded by the fit's parameters

    @F.pandas_udf("score double, evidence array<struct<doc_id: bigint, cosine: double, toxic: int>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        m, scores, evidence = shared.value, [], []
        count = _term_counter(tuple(m.vocabulary.marks))
        for share, found, cosines in m.votes([m.vocabulary.vector(count(text)) for text in texts]):
            scores.append(m.probability(share))
            evidence.append([{"doc_id": int(m.example_ids[i]), "cosine": float(c), "toxic": int(m.labels[i])}
                             for i, c in zip(found[:3], cosines[:3])])
        return pd.DataFrame({"score": scores, "evidence": evidence})

    return judge(text)
