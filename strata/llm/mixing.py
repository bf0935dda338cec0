"""Mixing sources to target weights.

The mix takes from every source a stretch of words that comes to its target: the
source's documents in a random order, repeated from the start when the target
exceeds the source, and cut at the target inside the last document.  Each
stretch is divided into blocks, and a splitting tree deals all blocks to the
output shards: at every node the blocks, in random order, are parted in
proportion to the shards below, so the number that each source sends left is a
multivariate-hypergeometric draw and no block is lost or doubled.  Shards then
hold disjoint blocks in the mix's proportions and are shuffled locally.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import WORD, read, uniform
from strata.operators.ordering import global_position
from strata.session import materialize

WEIGHTS = (5, 2, 1)
REPEATS = 3
SHARDS = 64
BLOCK_WORDS = 100_000
_RUN_ROWS = 5_000  # documents ordered together


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Words to take from each source: ``source, source_no, source_size, rows, target``.

    ``weights`` repeat over the sources in code-point order, null last.  All
    words are shared by weight; a source above ``repeats`` times its size is
    held there and its excess shared again, until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    numbered = global_position(sources, [F.col("source").isNull(), F.col("source")], "source_no")
    weight = F.element_at(F.lit(list(weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    numbered = materialize(numbered.withColumn("weight", weight).withColumn("most", repeats * F.col("source_size")))
    level, held = 0.0, -1
    while True:  # the words per unit of weight only rise, so sources that are held stay held
        full = F.col("weight") * level > F.col("most")
        row = numbered.agg(F.sum("source_size").alias("words"), F.count_if(full).alias("held"),
                           F.sum(F.when(full, F.col("most"))).alias("given"),
                           F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if row["held"] == held or not row["open"]:
            break
        held = row["held"]
        level = (row["words"] - (row["given"] or 0)) / row["open"]
    target = F.least(F.col("weight") * F.lit(float(level)), F.col("most").cast("double"))
    return numbered.select("source", "source_no", "source_size", "rows", target.alias("target"))


def leaf_sizes(blocks: int, shards: int) -> list[int]:
    """Blocks per shard: every node parts its blocks in proportion to the shards on either side."""
    if shards == 1:
        return [blocks]
    left = shards // 2
    sent = blocks * left // shards
    return leaf_sizes(sent, left) + leaf_sizes(blocks - sent, shards - left)


def deal_blocks(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add ``shard`` to ``blocks`` (``source_no, block``) by the splitting tree.

    One random order of all blocks serves every node: a node's blocks are a
    range of it, and the split is a cut of the range.
    """
    ranked = global_position(blocks, [F.xxhash64(F.lit(seed), "source_no", "block"), "source_no", "block"], "place")
    ends = list(accumulate(leaf_sizes(ranked.count(), shards)))
    return ranked.select("source_no", "block",
                         F.size(F.filter(F.lit(ends), lambda end: end <= F.col("place"))).alias("shard"))


def _places(sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``at``, the words before each document in its source's random order.

    A source's order is cut into runs of about 5,000 documents, which are
    summed apart; the sums of the runs before give the offsets.  So a source
    with most of the documents spreads over many tasks.
    """
    draw = uniform(F.lit(seed), "doc_id")
    runs = F.ceil(F.col("rows") / _RUN_ROWS)
    drawn = sizes.withColumn("draw", draw).withColumn("run", F.floor(F.col("draw") * runs))
    before = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (drawn.groupBy("source_no", "run").agg(F.sum("size").alias("words"))
                    .select("source_no", "run", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")))
    order = Window.partitionBy("source_no", "run").orderBy("draw", "doc_id", "size")
    inside = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (drawn.withColumn("row", F.row_number().over(order)).withColumn("inside", inside)
                 .join(offsets, ["source_no", "run"]).withColumn("at", F.col("offset") + F.col("inside"))
                 .drop("draw", "inside", "offset"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS, shards: int = SHARDS,
        block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """Plan a mix of ``docs`` (``doc_id, source, text``).

    Returns a row for every time that a document is used, and one with null
    ``shard`` for each that is not: ``doc_id, source_no, run, row`` (which name
    the input row), ``size``, ``source_size``, ``target``, ``words`` (taken from its start
    this time), ``shard`` and ``position`` (order within the shard).  Sizes
    count words; null texts have none and are never taken.  The same rows and
    seed give the same mix; other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = materialize(docs.select("doc_id", "source", size.alias("size")))
    targets = materialize(source_targets(sizes, weights, repeats))
    known = (sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
                  .drop("source", "_source"))
    goal = F.round("target").cast("long")
    blocks = targets.where(goal > 0).select("source_no", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((goal - 1) / block_words))).alias("block"))
    dealt = deal_blocks(blocks, shards, seed)
    # how often the document starts before its source's target is reached
    uses = F.when((F.col("size") > 0) & (goal > F.col("at")),
                  F.floor((goal - F.col("at") - 1) / F.col("source_size")) + 1).otherwise(0)
    used = (_places(known, seed).withColumn("use", F.explode_outer(
                F.when(uses > 0, F.sequence(F.lit(0).cast("long"), uses - 1))))
            .withColumn("start", F.col("use") * F.col("source_size") + F.col("at"))
            .withColumn("block", F.floor(F.col("start") / block_words)))
    words = F.when(F.col("use").isNull(), 0).otherwise(F.least(F.col("size"), goal - F.col("start")))
    return used.join(dealt, ["source_no", "block"], "left").select(
        "doc_id", "source_no", "run", "row", "size", "source_size", "target", words.alias("words"), "shard",
        F.when(F.col("shard").isNotNull(), F.xxhash64(F.lit(seed), "doc_id", "use", "row")).alias("position"))


def taken_words(plan: DataFrame) -> DataFrame:
    """Words that a mix takes from each document, repeats counted."""
    return (plan.groupBy("source_no", "run", "row", "doc_id", "size", "source_size", "target")
                .agg(F.sum("words").alias("taken")).select("doc_id", "size", "source_size", "target", "taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` to weights 5, 2, 1 takes from each."""
    return taken_words(mix(read(spark, data_dir, "documents")))
