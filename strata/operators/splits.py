"""Exact-size data splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.numeric import seeded_hash_key
from strata.operators.ordering import global_position


def temporal_split(valid: DataFrame, base_parts: int = 8, incr_parts: int = 1,
                   parts: int = 10) -> DataFrame:
    """Order by ``ts`` then ``line_no`` and cut by position: the first
    ``floor(n*base_parts/parts)`` rows are 'base', the next
    ``floor(n*incr_parts/parts)`` 'incremental', the rest 'test'.  Adds
    ``pos`` and ``slice``; equal times keep ``line_no`` order."""
    positioned = global_position(valid, ["ts", "line_no"], "pos")
    n = positioned.count()
    nb = n * base_parts // parts
    ni = n * incr_parts // parts
    return positioned.withColumn(
        "slice", F.when(F.col("pos") < nb, F.lit("base"))
                  .when(F.col("pos") < nb + ni, F.lit("incremental"))
                  .otherwise(F.lit("test")))


def holdout_split(ratings: DataFrame, seed: int = 42, val_parts: int = 1,
                  parts: int = 10, seq_col: str = "seq") -> DataFrame:
    """Seeded hash split with exactly ``floor(n*val_parts/parts)`` validation
    rows: the rows first in order of ``md5('<seed>:<seq>')``.  Adds
    ``is_validation``."""
    keyed = ratings.withColumn("_hkey", seeded_hash_key(seed, F.col(seq_col)))
    positioned = global_position(keyed, ["_hkey", seq_col], "_hpos")
    n = positioned.count()
    n_val = n * val_parts // parts
    return (positioned.withColumn("is_validation", F.col("_hpos") < n_val)
                      .drop("_hkey", "_hpos"))
