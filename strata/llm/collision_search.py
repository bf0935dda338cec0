"""Approximate nearest neighbours by inner product with collision counting.

Vectors are scaled into the unit ball and lifted onto the unit sphere by one
more component, where a greater inner product with a query is a smaller
distance.  Every shard projects its vectors on ``PROJECTIONS`` random lines and
sorts each projection.  A query opens a window around its own place on every
line and counts in how many windows a vector lies.  The windows widen with the
search radius, and a wider window contains the narrower one, so only its new
ends are read.  Vectors with enough collisions are verified against the
original vectors, all of them, and a search ends when its k-th distance lies
within the radius.

At that radius a vector as near as the k-th lies in each window with
probability ``erf(WINDOW / sqrt 2)``; the threshold is ``CAUTION`` standard
deviations below the expected count, so about 2 % of the true neighbours are missed.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import read
from strata.session import materialize

PROJECTIONS = 96
WINDOW = 1.2  # half the width of a window, as a multiple of the radius
CAUTION = 2.0
FIRST_RADIUS, GROWTH = 0.25, 1.25
SHARD_ROWS = 8_192
BLOCK_QUERIES = 8_192
_SEED = 11


def least_collisions() -> int:
    near = math.erf(WINDOW / math.sqrt(2))
    return max(1, math.floor(PROJECTIONS * near - CAUTION * math.sqrt(PROJECTIONS * near * (1 - near))))


class Shard:
    """Sorted projections of some vectors, none longer than ``longest``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        inside = vectors / longest
        lift = np.sqrt(np.maximum(0.0, 1.0 - (inside * inside).sum(1)))
        self.lines = np.random.default_rng(_SEED).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
        places = (inside @ self.lines[:-1] + lift[:, None] * self.lines[-1]).T
        order = np.argsort(places, axis=1)
        # all lines one after the other, each in a range of its own, so that one search finds all windows
        self.range = 2 * np.linalg.norm(self.lines, axis=0).max() + 1
        self.shift = np.arange(PROJECTIONS) * self.range
        self.places = (np.take_along_axis(places, order, 1) + self.shift[:, None]).ravel()
        self.rows = order.ravel()
        self.starts = np.arange(PROJECTIONS) * len(ids)

    def _windows(self, centre: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        if radius > 2:  # the whole sphere
            return self.starts, self.starts + len(self.ids)
        reach = min(WINDOW * radius, self.range / 2)
        low = np.searchsorted(self.places, centre - reach)
        high = np.searchsorted(self.places, centre + reach, "right")
        return np.maximum(low, self.starts), np.minimum(high, self.starts + len(self.ids))

    def search(self, query: np.ndarray, own: int, k: int, least: float | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` vectors found, without the id
        ``own``; vectors that score below ``least`` needn't be found."""
        norm, needed = np.sqrt((query * query).sum()), least_collisions()
        centre = query / norm @ self.lines[:-1] + self.shift
        distance = lambda score: math.sqrt(max(0.0, 2.0 - 2.0 * score / (norm * self.longest)))
        radius = FIRST_RADIUS if least is None else distance(least) * (1 + 1e-9)
        counts = np.zeros(len(self.ids), np.int64)
        checked = self.ids == own
        best_ids, best = np.empty(0, np.int64), np.empty(0)
        low = high = None
        while True:
            new_low, new_high = self._windows(centre, radius)
            # read the new ends of the windows or, if that is less, all that still lies outside
            ends = [(new_low, new_high)] if low is None else [(new_low, low), (high, new_high)]
            rest = [(self.starts, new_low), (new_high, self.starts + len(self.ids))]
            size = lambda parts: sum(int((b - a).sum()) for a, b in parts)
            if size(rest) < size(ends):
                ends, step = rest, -1
                counts[:] = PROJECTIONS
            else:
                step = 1
            read = [self.rows[a:b] for begins, stops in ends for a, b in zip(begins.tolist(), stops.tolist())]
            counts += step * np.bincount(np.concatenate(read), minlength=len(counts))
            low, high = new_low, new_high
            fresh = np.flatnonzero((counts >= needed) & ~checked)
            checked[fresh] = True
            best = np.append(best, np.einsum("ij,j->i", self.vectors[fresh], query))
            best_ids = np.append(best_ids, self.ids[fresh])
            order = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[order], best_ids[order]
            if least is not None or radius > 2 or (len(best) == k and distance(best[-1]) <= radius):
                return best_ids, best
            # all that is nearer than the k-th so far shows at its distance
            radius = min(radius * GROWTH, distance(best[-1]) * (1 + 1e-9)) if len(best) == k else radius * GROWTH


def _search_shard(k: int, longest: float):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(vectors) and len(queries):
            shard = Shard(vectors["vec_id"].to_numpy(), np.stack(vectors["vector"].to_list()), longest)
            for own, query, least in zip(queries["query_id"], queries["vector"], queries["least"]):
                ids, scores = shard.search(query, own, k, None if pd.isna(least) else least)
                parts.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores}))
        return pd.concat(parts)

    return search


def search_nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """Nearly all of the ``k`` rows of ``vectors`` with the greatest inner product for every row of ``queries``.

    Both have ``vec_id`` and ``vector`` (numbers).  Returns ``query_id, rank,
    vec_id, score``, with the inner product in double precision; ties go to the
    smaller id.  All candidates come back where there are no more than ``k``.
    Rows with the query's own id are no candidates.  Rows with a null id take
    no part, nor do vectors that are null, zero or hold null or non-finite
    components, and vectors are only compared with those of the same length.
    Of queries that repeat an id, the one with the least vector counts.

    Each query first searches the shard of its own id; its k-th score there
    sets the radius in all others.
    """
    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
        return (df.where("vec_id is not null").select("vec_id", F.when(finite, F.col("vector").cast("array<double>")).alias("vector"))
                  .withColumns({"norm": norm, "width": F.size("vector")}).where("norm > 0"))

    vectors = materialize(usable(vectors))
    queries = materialize(usable(queries).groupBy(F.col("vec_id").alias("query_id"))
                          .agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector")))
    rows, longest = vectors.agg(F.count(F.lit(1)), F.max("norm")).first()
    shards, blocks = -(-rows // SHARD_ROWS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["width", "shard", "block"]
    stored = (vectors.drop("norm").withColumn("shard", deal("vec_id", shards))
                     .withColumn("block", every(blocks)).groupBy(*keys))
    asked = queries.withColumn("block", deal("query_id", blocks)).withColumn("home", deal("query_id", shards))

    def search(part: DataFrame) -> DataFrame:
        return materialize(stored.cogroup(part.groupBy(*keys)).applyInPandas(
            _search_shard(k, longest), "query_id long, vec_id long, score double"))

    found = search(asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("double")))
    if shards > 1:
        least = found.groupBy("query_id").agg(F.when(F.count("score") == k, F.min("score")).alias("least"))
        others = asked.join(least, "query_id", "left").withColumn("shard", every(shards)).where("shard <> home")
        found = found.union(search(others))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def approximate_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest rows found in ``embeddings`` for every row whose id is divisible by 20."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return search_nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)
