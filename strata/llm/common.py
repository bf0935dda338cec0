"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialize
from strata.sources.tables import table_path

#: Words are runs of characters other than space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def uniform(*cols: str | Column) -> Column:
    """A reproducible number in [0, 1) drawn from the values of ``cols``."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row however
    often ``body`` or the lambdas inside it use it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with their component.

    ``edges`` has the columns ``a`` and ``b``.  Returns ``node, root``, where
    ``root`` is the least node of the component; nodes without an edge to
    another node are absent.

    Alternates two contractions until the edges are stars: every node hangs
    its greater neighbours on its least neighbour, then its lesser ones.  A
    round costs two aggregations and two joins, all combinable or splittable
    at hub nodes, and ends in a checkpoint; the number of rounds grows with
    the logarithm of the component size.
    """
    stars = materialize(edges.where("a <> b")
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return (stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
                         .union(stars.select("b", "b")).distinct())
        state = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = (both.join(least, "a").where("b > a")
                     .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        stars = materialize(small.select("e.a", "e.b").where("a <> b").distinct())
