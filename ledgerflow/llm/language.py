"""Language identification by compression.

Text compresses best with a dictionary of its own language. Each language gets a Zstandard dictionary
of raw content, made of whole labelled documents up to a bounded size; a whole text takes the language
whose dictionary makes it smallest, and is rejected where the runner-up comes too close.
"""

from __future__ import annotations

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
# Bounds of the fitted classifier: documents sampled per language, and bytes of each dictionary.
DOCUMENTS_PER_LANGUAGE = 1_000
DICTIONARY_BYTES = 200 * 1024
# Share of a dictionary that one document may fill, so that no long text makes up a language.
DOCUMENT_SHARE = 1 / 8
# A text is rejected when its second-best size is less than this share above the best.
NARROW_MARGIN = 0.005
# Margin at which the score is one half.
_HALF_SCORE_MARGIN = 0.02
_LETTER = regex.compile(r"\p{L}")


def fit(docs: DataFrame, learn_from: Column, documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
        dictionary_bytes: int = DICTIONARY_BYTES, document_share: float = DOCUMENT_SHARE) -> dict[str, bytes]:
    """Dictionary content per value of ``lang``, from documents where ``learn_from`` holds.

    Considers the ``documents_per_language`` documents of each language with the smallest hashes of
    ``doc_id``, so every run picks the same ones, and takes them whole and each text once until
    ``dictionary_bytes`` are full. Documents above ``document_share`` of that size come after all others.
    Rows with a null ``lang``, without a letter or above ``dictionary_bytes`` teach nothing; a language
    without other rows is not learned.
    """
    size = F.octet_length("text")
    usable = docs.filter(learn_from & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (size < dictionary_bytes))
    order = Window.partitionBy("lang").orderBy(size > dictionary_bytes * document_share, F.xxhash64("doc_id"), "doc_id")
    picked = usable.select("doc_id", "lang", F.row_number().over(order).alias("place")).filter(F.col("place") <= documents_per_language)
    # At most documents_per_language ids a language, so they fit in every task.
    picked = picked.groupBy("doc_id", "lang").agg(F.min("place").alias("place"))
    texts = usable.select("doc_id", "lang", "text").join(F.broadcast(picked), ["doc_id", "lang"]).groupBy("lang", "text").agg(F.min("place").alias("place"))
    filled = F.sum(size + 1).over(Window.partitionBy("lang").orderBy("place", "text").rowsBetween(Window.unboundedPreceding, 0))
    rows = texts.withColumn("filled", filled).filter(F.col("filled") <= dictionary_bytes).select("lang", "place", "text").collect()
    content: dict[str, bytes] = {}
    for row in sorted(rows):
        content[row["lang"]] = content.get(row["lang"], b"") + row["text"].lower().encode() + b"\n"
    return content


class LanguageSizes:
    """Compressed size of a text with each language's dictionary."""

    def __init__(self, content: dict[str, bytes]):
        self.languages, self.compressors = sorted(content), []
        for name in self.languages:
            raw = zstandard.ZstdCompressionDict(content[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            # Short matches and a thorough search, as most texts are short.
            settings = zstandard.ZstdCompressionParameters.from_level(
                5, min_match=4, source_size=4096, dict_size=len(content[name]), write_content_size=False)
            raw.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=raw, compression_params=settings))

    def best(self, text: str | None) -> tuple[str, float]:
        """Language of the smallest size (ties: first by name) and the runner-up's relative excess."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        whole = text.lower().encode()
        sizes = sorted((len(c.compress(whole)), name) for c, name in zip(self.compressors, self.languages))
        return sizes[0][1], (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0


def language(spark: SparkSession, content: dict[str, bytes], text: Column, narrow_margin: float = NARROW_MARGIN) -> Column:
    """Struct ``(lang_pred, score, accepted)`` of a text column, from whole texts.

    A null text or one without letters is ``und`` with score 0. ``score`` grows from 0 to 1 with the
    margin over the second-best language; ``accepted`` is false for ``und`` and for narrow margins.
    """
    shared = spark.sparkContext.broadcast(content)  # bounded: one dictionary per language

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        sizes = LanguageSizes(shared.value)
        found = [sizes.best(t) for t in texts]
        return pd.DataFrame({"lang_pred": [name for name, _ in found],
                             "score": [m / (m + _HALF_SCORE_MARGIN) for _, m in found],
                             "accepted": [name != UNDETERMINED and m >= narrow_margin for name, m in found]})

    return identify(text)
