"""Exact nearest neighbours by inner product with a KD-tree per shard.

Vectors are dealt into shards by a hash of their id.  A task builds the KD-tree
of its shard (median splits on the widest dimension, tight bounding boxes) and
searches it for a block of queries, best box first: the greatest inner product
that a box allows is ``sum(max(q * low, q * high))``, and a search stops when no
box left can reach the k-th score so far.  Each query first searches one shard,
its home, and takes the k-th score from there into all the others.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import read
from strata.session import materialize

SHARD_ROWS = 16_384
BLOCK_QUERIES = 8_192
LEAF_ROWS = 256
SCALE = 1024


@dataclass
class Node:
    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray | None  # of a leaf
    left: "Node | None" = None
    right: "Node | None" = None

    def bound(self, query: np.ndarray) -> int:
        """The greatest inner product of ``query`` with any vector in the box."""
        return int(np.maximum(query * self.low, query * self.high).sum())


def build_tree(vectors: np.ndarray) -> Node:
    def node(rows: np.ndarray) -> Node:
        inside = vectors[rows]
        low, high = inside.min(0), inside.max(0)
        spread = high - low
        if len(rows) <= LEAF_ROWS or not spread.any():
            return Node(low, high, rows)
        half = len(rows) // 2
        order = np.argpartition(inside[:, spread.argmax()], half)
        return Node(low, high, None, node(rows[order[:half]]), node(rows[order[half:]]))

    return node(np.arange(len(vectors)))


def search_tree(root: Node, vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int,
                least: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best ``k`` rows that reach ``least``, without the row ``own``."""
    best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
    heap, count = [(-root.bound(query), 0, root)], 0
    while heap:
        bound, _, node = heapq.heappop(heap)
        if least is not None and -bound < least:
            break
        if node.rows is None:
            for child in (node.left, node.right):
                count += 1
                heapq.heappush(heap, (-child.bound(query), count, child))
            continue
        scores, found = vectors[node.rows] @ query, ids[node.rows]
        keep = found != own
        if least is not None:
            keep &= scores >= least
        best, best_ids = np.append(best, scores[keep]), np.append(best_ids, found[keep])
        order = np.lexsort((best_ids, -best))[:k]
        best, best_ids = best[order], best_ids[order]
        if len(best) == k:
            least = int(best[-1])
    return best_ids, best


def _search_shard(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(vectors) and len(queries):
            matrix, ids = np.stack(vectors["vector"].to_list()), vectors["vec_id"].to_numpy()
            tree = build_tree(matrix)
            for own, query, least in zip(queries["query_id"], queries["vector"], queries["least"]):
                found, scores = search_tree(tree, matrix, ids, query, own, k, None if pd.isna(least) else int(least))
                parts.append(pd.DataFrame({"query_id": own, "vec_id": found, "score": scores}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return search


def fixed_point(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component, so that scores are exact; null
    for vectors that are null or hold null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the greatest inner product for every row of ``queries``.

    Both have ``vec_id`` and ``vector`` (integers).  Returns ``query_id,
    rank, vec_id, score``; ties go to the smaller id.  Rows with the query's
    own id are no candidates, rows with a null id or vector take no part, and
    vectors are only compared with those of the same length.  Of queries that
    repeat an id, the one with the least vector counts.
    """
    size = F.size("vector").alias("width")
    vectors = materialize(vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector", size))
    queries = materialize(queries.where("vec_id is not null").groupBy(F.col("vec_id").alias("query_id"))
                          .agg(F.min("vector").alias("vector")).where("vector is not null")
                          .select("query_id", "vector", size))
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["width", "shard", "block"]
    stored = vectors.withColumn("shard", deal("vec_id", shards)).withColumn("block", every(blocks)).groupBy(*keys)
    asked = queries.withColumn("block", deal("query_id", blocks)).withColumn("home", deal("query_id", shards))
    schema = "query_id long, vec_id long, score long"

    def search(part: DataFrame) -> DataFrame:
        return materialize(stored.cogroup(part.groupBy(*keys)).applyInPandas(_search_shard(k), schema))

    found = search(asked.withColumn("shard", F.col("home")).withColumn("least", F.lit(None).cast("long")))
    if shards > 1:
        least = found.groupBy("query_id").agg(F.when(F.count("score") == k, F.min("score")).alias("least"))
        others = asked.join(least, "query_id", "left").withColumn("shard", every(shards)).where("shard <> home")
        found = found.union(search(others))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows of ``embeddings`` for every row whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("vector"))
    return nearest(vectors.where("vec_id % 100 = 0"), vectors, k=10)
