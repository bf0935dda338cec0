"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before kept and returns those it
keeps, in the same columns; the last returns the mix.  ``run`` writes every
stage as Parquet under the session's work folder and reads it again, so a lost
executor costs a stage at most.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, language, lines, mixing, simhash
from strata.llm.common import WORD, read
from strata.session import new_run_dir

#: Least posterior of the best language.
LEAST_SCORE = 0.5
#: Columns that the stages work on.
KNOWN = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_other_columns(stage: Callable) -> Callable:
    """Let documents have more columns than ``KNOWN``, whatever their names.
    They come back as they were; only what the mix adds replaces columns of the same name."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        aside = {c: f"_other_{k}" for k, c in enumerate(docs.columns) if c not in KNOWN}
        out = stage(spark, docs.withColumnsRenamed(aside), data_dir)
        new = [hidden for name, hidden in aside.items() if name in out.columns]
        return out.drop(*new).withColumnsRenamed({hidden: name for name, hidden in aside.items()})

    return run


@keeps_other_columns
def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in one of the labelled languages.  Goes: a document
    without text or letters, with no language more likely than not, or far less
    like its language than the labelled documents are."""
    languages, labelled = language.learnable(docs)
    counts = language.count_grams(languages, labelled)
    least = {language.UNKNOWN: 0.0} | language.least_log_probs(languages, labelled, counts)
    least = F.create_map(*[F.lit(x) for pair in least.items() for x in pair])
    known = language.predict(docs, languages, np.log(counts / counts.sum(0)))
    return known.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)
                       & (F.col("mean_log_prob") >= least[F.col("lang_pred")])).select(docs.columns)


@keeps_other_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of repeated lines; a document of which no word is left goes."""
    out = lines.remove_repeated_lines(docs)
    return (out.where((F.col("removed_lines") == 0) | F.col("text").rlike(WORD))
               .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_key`` that also tells documents apart whose ``doc_id`` is null or repeated."""
    return docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text")))


@keeps_other_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates, once if its row is repeated."""
    docs = keyed(docs)
    groups = simhash.near_duplicates(docs.select(F.col("_key").alias("doc_id"), "text"), shingle=3, radius=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return docs.join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


@keeps_other_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    docs = keyed(docs)
    found = decontamination.find_contamination(docs.select(F.col("_key").alias("doc_id"), "text"),
                                               read(spark, data_dir, "benchmark"))
    return docs.join(found.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti").drop("_key")


@keeps_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: a row for every use of a document, with its output
    ``shard``, its ``position`` there and the ``words`` taken, to which the
    text is cut."""
    docs = keyed(docs)
    plan = mixing.mix(docs.select(F.col("_key").alias("doc_id"), "source", "text")).where("shard is not null")
    used = docs.join(
        plan.select(F.col("doc_id").alias("_key"), "size", "shard", "position", "words"), "_key")
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.col("words").cast("int")), " ")
    return used.withColumn("text", F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("text"))).drop("size", "_key")


STAGES = [
    ("language", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
