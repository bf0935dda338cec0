"""Closed-form bias models.

* Sequential shrinkage: item biases first, then user biases on what the
  item biases leave, each shrunk towards 0 by a constant added to the count.
* Damped biases: users and items independently, scaled and shrunk; their
  sums and counts merge across batches, so they can be kept as stream state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.numeric import clip_keep_nan


def global_mean(ratings: DataFrame, col: str = "r") -> float:
    return ratings.agg(F.avg(col)).first()[0]


def shrinkage_biases(ratings: DataFrame, mu: float, shrink_item: float = 25.0,
                     shrink_user: float = 10.0, user: str = "user_id",
                     item: str = "item_id", r: str = "r") -> tuple[DataFrame, DataFrame]:
    """``(items, users)`` as ``id, n, bias``:
    ``b_i = sum(r - mu)/(shrink_item + n_i)``, then
    ``b_u = sum(r - mu - b_i)/(shrink_user + n_u)``."""
    items = (ratings.groupBy(F.col(item).alias("id"))
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.sum(F.col(r) - F.lit(mu)).alias("_s"))
                    .select("id", "n", (F.col("_s") / (F.lit(shrink_item) + F.col("n"))).alias("bias")))
    resid = ratings.join(items.select(F.col("id").alias(item), F.col("bias").alias("_bi")), item)
    users = (resid.groupBy(F.col(user).alias("id"))
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum(F.col(r) - F.lit(mu) - F.col("_bi")).alias("_s"))
                  .select("id", "n", (F.col("_s") / (F.lit(shrink_user) + F.col("n"))).alias("bias")))
    return items, users


def bias_predictions(pairs: DataFrame, mu: float, items: DataFrame, users: DataFrame,
                     scale: float = 10.0, lo: float = 10.0, hi: float = 100.0,
                     user: str = "user_id", item: str = "item_id") -> DataFrame:
    """Add ``prediction = clip(scale*(mu + b_u + b_i), lo, hi)``; an unseen
    side adds 0 while the known side's bias still counts."""
    p = (pairs.join(users.select(F.col("id").alias(user), F.col("bias").alias("_bu")), user, "left")
              .join(items.select(F.col("id").alias(item), F.col("bias").alias("_bi")), item, "left"))
    raw = F.lit(scale) * (F.lit(mu) + F.coalesce("_bu", F.lit(0.0)) + F.coalesce("_bi", F.lit(0.0)))
    return p.withColumn("prediction", clip_keep_nan(raw, lo, hi)).drop("_bu", "_bi")


def residual_sums(rows: DataFrame, mu: float, key: str, r: str = "rating") -> DataFrame:
    """``id, n, resid_sum`` of ``r - mu`` per ``key``."""
    return (rows.groupBy(F.col(key).alias("id"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.col(r) - F.lit(mu)).alias("resid_sum")))


def damp(sums: DataFrame, scale: float, shrink: float) -> DataFrame:
    """``bias = scale * resid_sum / (n + shrink)`` on a residual-sum table."""
    return sums.withColumn("bias", F.lit(scale) * F.col("resid_sum") / (F.col("n") + F.lit(shrink)))


USER_DAMPING = (0.87, 60.0)   # (scale, shrink) of user biases
MOVIE_DAMPING = (0.95, 5.0)   # (scale, shrink) of movie biases


def damped_biases(rows: DataFrame, mu: float, user_damping=USER_DAMPING,
                  movie_damping=MOVIE_DAMPING) -> DataFrame:
    """``side, id, n, resid_sum, bias`` for users and movies, independently.
    ``rows``: ``user_id, movie_id, rating``."""
    u = damp(residual_sums(rows, mu, "user_id"), *user_damping).withColumn("side", F.lit("user"))
    m = damp(residual_sums(rows, mu, "movie_id"), *movie_damping).withColumn("side", F.lit("movie"))
    return u.unionByName(m).select("side", "id", "n", "resid_sum", "bias")
