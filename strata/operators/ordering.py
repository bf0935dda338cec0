"""Global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
These helpers give the same answers with range partitioning: rows are split
into ordered buckets, each bucket is numbered (or filled) locally, and a small
table with one row per bucket carries offsets (or the last value) from
earlier buckets into later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import materialize, shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_position(df: DataFrame, order_by: Sequence[str | Column],
                    out: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based place of each row in ``order_by`` order.

    The order must be total (end it with a unique column).  One range
    shuffle sorts the rows into ordered partitions, which are written once;
    each partition numbers its rows locally, and per-partition counts give
    the offsets.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    keys = _as_cols(order_by)
    # materialised so that the counts and the numbering see one partitioning
    ranged = materialize(df.repartitionByRange(n, *keys)
                           .sortWithinPartitions(*keys)
                           .withColumn("_mid", F.monotonically_increasing_id())
                           .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: small by construction
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(out, (F.col("_off") + local).cast("long"))
                  .drop("_mid", "_pid", "_off"))


def fill_forward(df: DataFrame, order_col: str, value: str, out: str,
                 num_buckets: int | None = None) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row in
    ``order_col`` order (``order_col`` numeric and unique).

    Rows go to ordered buckets cut at approximate quantiles of
    ``order_col``; a window fills within each bucket, and each bucket's last
    value is carried into the buckets after it.
    """
    n = num_buckets or shuffle_partitions(df.sparkSession)
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(df.approxQuantile(order_col, probs, 0.001))) if n > 1 else []
    if bounds:
        edges = F.array(*[F.lit(b) for b in bounds])
        bucket = F.size(F.filter(edges, lambda b: b <= F.col(order_col)))
    else:
        bucket = F.lit(0)
    b = df.withColumn("_bucket", bucket).repartition(n, "_bucket")
    within = (Window.partitionBy("_bucket").orderBy(order_col)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn("_local", F.last(value, ignorenulls=True).over(within))
    last_per_bucket = b.groupBy("_bucket").agg(
        F.max_by(F.when(F.col(value).isNotNull(), F.col(value)),
                 F.when(F.col(value).isNotNull(), F.col(order_col))).alias("_last"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # one row per bucket: small by construction
    carry = last_per_bucket.select(
        "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (b.join(F.broadcast(carry), "_bucket", "left")
             .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
             .drop("_bucket", "_local", "_carry"))


def dense_ids(df: DataFrame, id_col: str, out: str = "idx") -> DataFrame:
    """Number the distinct values of ``id_col`` 0..n-1 in ascending order."""
    return global_position(df.select(id_col).distinct(), [id_col], out)


def max_before(df: DataFrame, order_col: str, value: str, out: str,
               num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows that come strictly
    before each row in ``order_col`` order (``order_col`` unique), or NULL
    for the first row.

    Rows are range-partitioned on ``order_col`` and written once; a window
    takes the running maximum inside each partition, and a table with one
    row per partition carries the maximum of all earlier partitions.
    """
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = materialize(df.repartitionByRange(n, order_col)
                           .withColumn("_pid", F.spark_partition_id()))
    local = (Window.partitionBy("_pid").orderBy(order_col)
                   .rowsBetween(Window.unboundedPreceding, -1))
    per_part = ranged.groupBy("_pid").agg(F.max(value).alias("_pmax"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: small by construction
    carry = per_part.select("_pid", F.max("_pmax").over(earlier).alias("_carry"))
    return (ranged.withColumn("_local", F.max(value).over(local))
                  .join(F.broadcast(carry), "_pid", "left")
                  .withColumn(out, F.greatest("_local", "_carry"))
                  .drop("_pid", "_local", "_carry"))


def encode(df: DataFrame, dictionary: DataFrame, id_col: str, out: str = "idx") -> DataFrame:
    """Add the dense index of ``id_col`` from a dictionary made by
    :func:`dense_ids` (``id_col, idx``); ids missing from it get NULL."""
    return df.join(dictionary.select(id_col, F.col("idx").alias(out)), id_col, "left")


def decode(df: DataFrame, dictionary: DataFrame, idx_col: str, id_col: str) -> DataFrame:
    """Replace the dense index ``idx_col`` by the original id."""
    d = dictionary.select(F.col("idx").alias(idx_col), id_col)
    return df.join(d, idx_col, "left").drop(idx_col)
