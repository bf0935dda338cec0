"""Error measures and update gates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.numeric import is_finite
from strata.operators.ordering import global_position


def rmse_column(pred: Column, actual: Column) -> Column:
    """Aggregate: root mean squared error, ``+inf`` on no rows and NaN when
    any prediction is not finite."""
    n = F.count(F.lit(1))
    bad = F.sum(F.when(~is_finite(pred), 1).otherwise(0))
    mse = F.avg(F.pow(pred - actual, 2))
    return (F.when(n == 0, F.lit(float("inf")))
             .when(bad > 0, F.lit(float("nan")))
             .otherwise(F.sqrt(mse)))


def rmse(df: DataFrame, pred: str = "prediction", actual: str = "rating") -> float:
    row = df.agg(rmse_column(F.col(pred), F.col(actual)).alias("rmse")).first()
    return float(row["rmse"]) if row["rmse"] is not None else float("inf")


def gate(before: float, after: float, eps: float = 0.001) -> dict:
    """Update gate: valid when both are finite and ``after <= before - eps``."""
    import math
    ok = math.isfinite(before) and math.isfinite(after) and after <= before - eps
    return {"rmse_before": before, "rmse_after": after,
            "rmse_drop": before - after, "valid": bool(ok)}


def exact_percentiles(values: DataFrame, col: str, pcts: list[int],
                      group: str | None = None) -> DataFrame:
    """Exact percentiles with linear interpolation between neighbours (the
    value at position ``p/100*(n-1)`` in ascending order), per ``group`` if
    given: ``[group,] pct, value``.

    The values are range-sorted across partitions and numbered (see
    :func:`global_position`); only the two rows around each wanted position
    are picked out by a join, so no group is ever gathered in one task.
    """
    keys = [group] if group else []
    # a unique tie-breaker lets the range partitioner split a value shared by
    # many rows; the value at each position does not depend on it
    pos = global_position(values.select(*keys, F.col(col).cast("double").alias("_v"),
                                        F.monotonically_increasing_id().alias("_tie")),
                          keys + ["_v", "_tie"], "_pos")
    stats = pos.groupBy(*keys).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    pct_arr = F.array(*[F.lit(int(p)) for p in pcts])
    targets = (stats.select(*keys, "_start", "_n", F.explode(pct_arr).alias("pct"))
                    .withColumn("_t", F.col("_start") + F.col("pct") / F.lit(100.0) * (F.col("_n") - 1))
                    .withColumn("_lo", F.floor("_t").cast("long"))
                    .withColumn("_hi", F.ceil("_t").cast("long")))
    lo = pos.select(F.col("_pos").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = pos.select(F.col("_pos").alias("_hi"), F.col("_v").alias("_vhi"))
    out = targets.join(lo, "_lo").join(hi, "_hi")
    value = F.col("_vlo") + (F.col("_t") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))
    return out.select(*keys, F.col("pct").cast("int").alias("pct"), value.alias("value"))
