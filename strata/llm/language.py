"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and every run of other characters than letters becomes
one space.  All n-grams of one to three characters are hashed into a fixed
number of buckets.  The model is one matrix of log-probabilities (buckets by
languages), small whatever the corpus size, and is broadcast.  Documents are
scored in batches by gathering the rows of their n-grams and summing them per
document; no dense document-by-bucket matrix is ever made.

The posterior only compares the learned languages: over a whole text it is near
1 for one of them whatever the text is.  Whether a text is in that language at
all shows in the mean log-probability of its n-grams, see ``least_log_probs``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read
from strata.operators.evaluation import exact_percentiles
from strata.operators.ordering import global_position
from strata.session import materialize

BUCKET_BITS = 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"
#: The lowest share of the labelled documents, whose mean log-probability is the
#: end of the usual range, and how many times that range below the median is allowed.
RARE = 0.001
REACH = 1.5
_PIECE = 1 << 20  # characters hashed at a time
_SLAB = 1 << 21  # n-grams scored at a time
_SPACE = 32
_IS_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all n-grams of ``text``, piece by piece."""
    text = text.lower()
    before = np.zeros(0, np.uint64)  # the last characters of the piece before, for n-grams across the cut
    for start in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[start:start + _PIECE].encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(_IS_LETTER[np.minimum(codes, 0xFFFF)], codes, _SPACE).astype(np.uint64)
        codes = np.concatenate([before, codes])
        blank = codes == _SPACE
        codes = codes[~(blank & np.append(False, blank[:-1]))]
        grams = np.zeros(len(codes), np.uint64)
        for order in ORDERS:
            if len(codes) < order:
                break
            grams = grams[:len(codes) - order + 1] * np.uint64(1_000_003) + codes[order - 1:]
            mixed = (grams + np.uint64(order)) * np.uint64(0x9E3779B97F4A7C15)
            known = max(len(before) - order + 1, 0)  # n-grams that end in the piece before
            yield (mixed[known:] >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        before = codes[-(ORDERS[-1] - 1):]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram counts of a task's labelled texts by language and filled bucket."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch["lang"], batch["text"]):
            own = counts.setdefault(language, np.zeros(1 << BUCKET_BITS, np.int64))
            for buckets in gram_buckets(text):
                own += np.bincount(buckets, minlength=len(own))
    for language, own in counts.items():
        filled = np.flatnonzero(own)
        yield pd.DataFrame({"lang": language, "bucket": filled, "n": own[filled]})


def learnable(docs: DataFrame) -> tuple[list[str], DataFrame]:
    """The languages of ``docs`` (``text, lang``) in order, and ``lang, text`` of all labelled documents with a text."""
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    return sorted(r["lang"] for r in labelled.select("lang").distinct().collect()), labelled


def count_grams(languages: list[str], labelled: DataFrame) -> np.ndarray:
    """N-grams of the ``labelled`` documents by bucket and language, each count one too high (add-one smoothing)."""
    counts = np.ones((1 << BUCKET_BITS, len(languages)))
    if languages:
        found = labelled.mapInPandas(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        column = F.array_position(F.lit(languages), F.col("lang")) - 1
        at, columns, n = (c.to_numpy() for c in found.select("bucket", column, "n").toArrow().columns)
        counts[at, columns] += n
    return counts


def fit(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Fit the model on all labelled rows of ``docs`` (``text, lang``).
    Returns the languages in order and the matrix of log-probabilities."""
    languages, labelled = learnable(docs)
    counts = count_grams(languages, labelled)
    return languages, np.log(counts / counts.sum(0))


def least_log_probs(languages: list[str], labelled: DataFrame, counts: np.ndarray) -> dict[str, float]:
    """Per language the least ``mean_log_prob`` of a text that can be in it.

    Every document that the ``counts`` were made from is scored by the counts
    of all others, so a language known from a few texts only has a wide range.
    The range reaches below a language's median by ``REACH`` times the distance
    that only the share ``RARE`` of all documents exceeds.
    """
    if not languages:
        return {}
    model = labelled.sparkSession.sparkContext.broadcast(counts)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = model.value.sum(0)
        for batch in batches:
            means = []
            for language, text in zip(batch["lang"], batch["text"]):
                own, column = np.zeros(1 << BUCKET_BITS, np.int64), languages.index(language)
                for buckets in gram_buckets(text):
                    own += np.bincount(buckets, minlength=len(own))
                at = np.flatnonzero(own)
                others = np.log((model.value[at, column] - own[at]) / (sums[column] - own.sum()))
                means.append(own[at] @ others / max(own.sum(), 1))
            yield pd.DataFrame({"lang": batch["lang"], "mean": means})

    lettered = labelled.where(F.col("text").rlike(r"\p{L}"))
    means = materialize(lettered.mapInPandas(score, "lang string, mean double"))
    medians = {r["lang"]: r["value"] for r in exact_percentiles(means, "mean", [50], group="lang").collect()}
    if not medians:
        return {}
    median = F.create_map(*[F.lit(x) for pair in medians.items() for x in pair])
    below = means.select((median[F.col("lang")] - F.col("mean")).alias("below"), F.monotonically_increasing_id().alias("tie"))
    last = math.ceil((1 - RARE) * (means.count() - 1))
    reach = REACH * global_position(below, ["below", "tie"], "place").where(F.col("place") == last).first()["below"]
    return {language: value - reach for language, value in medians.items()}


def _scorer(model, languages: list[str]):
    def total_log_prob(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Sum of the n-grams' matrix rows per text, and the number of n-grams."""
        total, size = np.zeros((len(texts), len(languages))), np.zeros(len(texts))
        grams, owners, held = [], [], 0

        def flush() -> None:
            starts = np.cumsum([0, *map(len, grams[:-1])])
            np.add.at(total, owners, np.add.reduceat(model.value[np.concatenate(grams)], starts))

        for row, text in enumerate(texts):
            for buckets in filter(len, gram_buckets(text or "")):
                grams.append(buckets)
                owners.append(row)
                held += len(buckets)
                size[row] += len(buckets)
                if held > _SLAB:
                    flush()
                    grams, owners, held = [], [], 0
        if grams:
            flush()
        return total, size

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            total, size = total_log_prob(texts)
            odds = np.exp(total - total.max(1, keepdims=True))
            yield pd.DataFrame({"lang": np.array(languages, object)[odds.argmax(1)],
                                "score": odds.max(1) / odds.sum(1),
                                "mean": total.max(1) / np.maximum(size, 1)})

    return score


def predict(docs: DataFrame, languages: list[str], log_prob: np.ndarray) -> DataFrame:
    """Add ``lang_pred``, ``score`` (posterior under equal priors) and
    ``mean_log_prob`` (of an n-gram in that language) to ``docs``, replacing
    columns of these names.

    Whole texts are scored.  Texts that are null or hold no letter, and all
    texts when no language was learned, get ``und`` with score 0 and no
    ``mean_log_prob``; equal posteriors go to the first language in order.
    """
    if not languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0),
                                 "mean_log_prob": F.lit(None).cast("double")})
    model = docs.sparkSession.sparkContext.broadcast(log_prob)
    best = F.pandas_udf(_scorer(model, languages), "lang string, score double, mean double")("text")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.withColumn("_best", best)
                .withColumns({"lang_pred": F.when(letters, F.col("_best.lang")).otherwise(UNKNOWN),
                              "score": F.when(letters, F.col("_best.score")).otherwise(0.0),
                              "mean_log_prob": F.when(letters, F.col("_best.mean"))}).drop("_best"))


def held_out() -> Column:
    """True for the third of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    languages, log_prob = fit(docs.where(~held_out()))
    marked = docs.select("doc_id", "text", held_out().alias("held_out"))
    return predict(marked, languages, log_prob).drop("text")
