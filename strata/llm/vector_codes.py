"""Short codes for vectors: product quantisation trained by Lloyd rounds over cover trees.

Vectors become integers and are cut into equal parts.  Each part position has a
codebook, and a vector's code names the nearest entry of every codebook.

The rows of a task are packed into blocks.  A block holds a cover tree for each
part position: a node covers its points within half the radius of its parent,
and its points lie side by side, so cumulative sums give the sum of any
subtree.  A round sends the codebooks through the trees.  By the triangle
inequality an entry can't be nearest to any point of a node when its distance
from the node's centre exceeds the least one by more than twice the radius.  A
node with one entry left is assigned as a whole; only the points of ambiguous
leaves are compared one by one.  All distances that decide are integers, so the
result is that of the plain Lloyd algorithm.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read
from strata.session import materialize

BLOCK_ROWS = 8192
LEAF_ROWS = 16
LARGEST = 1 << 28  # of an integer component, so that squared distances fit 64 bits
_PAIRS = 1 << 17  # points compared with a codebook at a time


@dataclass
class CoverTree:
    """``points`` in tree order; node ``i`` covers those from ``start[i]`` to
    ``end[i]``, all within ``radius[i]`` of the first of them, and its
    children are ``children[i]`` nodes from ``child[i]`` on."""

    rows: np.ndarray  # places of the points before they were put in order
    points: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray


def build_cover_tree(points: np.ndarray) -> CoverTree:
    rows, exact = np.arange(len(points)), points.astype(np.float64)
    start, end, radius, child, children = [0], [len(points)], [], [], []
    at = 0
    while at < len(start):
        a, b = start[at], end[at]
        mine = rows[a:b]
        away = np.sqrt(((exact[mine] - exact[mine[0]]) ** 2).sum(1))
        radius.append(away.max())
        child.append(len(start))
        if b - a > LEAF_ROWS and radius[-1] > 0:
            order = []
            while len(mine):  # the first uncovered point is the next centre
                near = away <= radius[-1] / 2
                order.append(mine[near])
                mine = mine[~near]
                if len(mine):
                    away = np.sqrt(((exact[mine] - exact[mine[0]]) ** 2).sum(1))
            cuts = a + np.cumsum([0, *map(len, order)])
            rows[a:b] = np.concatenate(order)
            start += cuts[:-1].tolist()
            end += cuts[1:].tolist()
        children.append(len(start) - child[-1])
        at += 1
    return CoverTree(rows, points[rows].astype(np.int32), *map(np.array, (start, end, radius, child, children)))


def _spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def nearest_entries(tree: CoverTree, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nodes that go to one entry as a whole with that entry, and single points with theirs."""
    nodes, entries, singles, own = [], [], [], []
    front, alive = np.zeros(1, np.int64), np.ones((1, len(codebook)), bool)
    centres, goals = tree.points[tree.start].astype(np.float64), codebook.astype(np.float64)
    while len(front):
        away = np.where(alive, np.sqrt(((centres[front][:, None] - goals) ** 2).sum(2)), np.inf)
        least, radius = away.min(1), tree.radius[front]
        alive = away <= (least + 2 * radius + 1e-9 * (1 + least + radius))[:, None]  # the last term covers rounding
        sure = alive.sum(1) == 1
        nodes.append(front[sure])
        entries.append(away[sure].argmin(1))
        leaf = ~sure & (tree.children[front] == 0)
        points = _spread(tree.start[front[leaf]], tree.end[front[leaf]])
        singles.append(points)
        for part in np.array_split(points, len(points) // _PAIRS + 1):
            own.append(((tree.points[part].astype(np.int64)[:, None] - codebook) ** 2).sum(2).argmin(1))
        open_ = ~sure & ~leaf
        parents = front[open_]
        alive = np.repeat(alive[open_], tree.children[parents], axis=0)
        front = _spread(tree.child[parents], tree.child[parents] + tree.children[parents])
    return tuple(np.concatenate(part) for part in (nodes, entries, singles, own))


def _plant(parts: int):
    """Pack rows into blocks with a cover tree per part position."""

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(rows: pd.DataFrame) -> pd.DataFrame:
            whole = np.stack(rows["vector"].to_list()).astype(np.int64)
            trees = [build_cover_tree(part) for part in np.split(whole, parts, axis=1)]
            others = {c: [rows[c].to_list()] for c in rows.columns if c != "vector"}
            return pd.DataFrame(others | {"trees": [pickle.dumps([vars(t) for t in trees])]})

        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            while len(held) >= BLOCK_ROWS:
                yield block(held.iloc[:BLOCK_ROWS])
                held = held.iloc[BLOCK_ROWS:]
        if held is not None and len(held):
            yield block(held)

    return plant


def _trees(data: bytes) -> list[CoverTree]:
    return [CoverTree(**tree) for tree in pickle.loads(data)]


def _add_up(codebooks: np.ndarray):
    """Sum and number of the points nearest to each entry, over a task's blocks."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for data in batch["trees"]:
                for part, tree in enumerate(_trees(data)):
                    nodes, entries, singles, own = nearest_entries(tree, codebooks[part])
                    upto = np.concatenate([np.zeros((1, tree.points.shape[1]), np.int64), tree.points.cumsum(0, dtype=np.int64)])
                    np.add.at(sums[part], entries, upto[tree.end[nodes]] - upto[tree.start[nodes]])
                    np.add.at(counts[part], entries, tree.end[nodes] - tree.start[nodes])
                    np.add.at(sums[part], own, tree.points[singles].astype(np.int64))
                    np.add.at(counts[part], own, 1)
        part, entry, place = (a.ravel() for a in np.indices(codebooks.shape))
        yield pd.DataFrame({"part": part, "entry": entry, "place": place, "total": sums.ravel(), "n": counts[part, entry]})

    return add


def _encode(codebooks: np.ndarray, others: list[str]):
    """Code and squared error of every row of the blocks."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                trees = _trees(row["trees"])
                codes, errors = np.empty((len(trees[0].rows), len(trees)), np.uint8), np.zeros(len(trees[0].rows), np.int64)
                for part, tree in enumerate(trees):
                    nodes, entries, singles, own = nearest_entries(tree, codebooks[part])
                    found = np.empty(len(tree.rows), np.int64)
                    found[_spread(tree.start[nodes], tree.end[nodes])] = np.repeat(entries, tree.end[nodes] - tree.start[nodes])
                    found[singles] = own
                    codes[tree.rows, part] = found
                    errors[tree.rows] += ((tree.points - codebooks[part][found]) ** 2).sum(1)
                yield pd.DataFrame({c: row[c] for c in others} | {"code": [c.tobytes().hex() for c in codes], "error": errors})

    return encode


@dataclass
class VectorCodes:
    """``codes``: the carried columns, ``code`` (two hex digits a part) and
    ``error`` (squared distance).  ``codebooks``: integers by part, entry and place."""

    codes: DataFrame
    codebooks: np.ndarray


def integers(vector, scale: int):
    """``floor(scale * x)`` of every component; null for vectors that are null or hold null or non-finite ones."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def compress_vectors(vectors: DataFrame, carry: tuple[str, ...] = (), parts: int = 8, entries: int = 16,
                     rounds: int = 6, scale: int = 4096) -> VectorCodes:
    """Train codebooks on ``vectors`` (``vec_id, vector``) and encode every row.

    Components become ``floor(scale * x)``.  The codebooks start from the
    ``entries`` rows of least ``vec_id`` (fewer, if there are fewer rows).  A
    round replaces each entry by ``floor(sum / count)`` of the parts nearest to
    it, ties going to the lower entry; entries without a part stay.  ``codes``
    has ``vec_id`` and the columns named by ``carry``.

    Vectors that are null or hold null or non-finite components are left out,
    as are those of another length than most (of the longest such length, if
    several are as frequent).  Rows that repeat an id count each.  An empty table
    gives empty codes and codebooks.  Raises ``ValueError`` if the length can't
    be cut into ``parts``, or a component exceeds ``LARGEST`` as an integer.
    """
    names = ["vec_id", *carry]
    types = {c: vectors.schema[c].dataType.simpleString() for c in names}
    rows = (vectors.select(*names, integers(F.col("vector"), scale).alias("vector")).where("size(vector) > 0"))
    widths = rows.groupBy(F.size("vector").alias("width")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.array_max(F.transform("vector", F.abs))).alias("most")).collect()
    if not widths:
        return VectorCodes(rows.select(*names, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")),
                           np.empty((parts, 0, 0), np.int64))
    usual = max(widths, key=lambda r: (r["n"], r["width"]))
    if usual["width"] % parts or usual["most"] > LARGEST:
        raise ValueError(f"vectors of length {usual['width']} with components up to {usual['most']} can't be cut into {parts} parts")
    rows = rows.where(F.size("vector") == usual["width"])
    first = [r["vector"] for r in rows.orderBy("vec_id", "vector").limit(entries).collect()]
    codebooks = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    # ids travel as text, which keeps null and large ones exact in Python tasks
    lists = [f"`{c}` array<string>" for c in names]
    blocks = materialize(rows.select(*[F.col(c).cast("string") for c in names], "vector")
                             .mapInPandas(_plant(parts), ", ".join([*lists, "trees binary"])))
    for _ in range(rounds):
        sums = (blocks.select("trees").mapInPandas(_add_up(codebooks), "part int, entry int, place int, total long, n long")
                      .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
        for r in sums.where("n > 0").collect():  # as many rows as the codebooks have components
            codebooks[r["part"], r["entry"], r["place"]] = r["total"] // r["n"]
    codes = materialize(blocks.mapInPandas(_encode(codebooks, names), ", ".join(
        [*[f"`{c}` string" for c in names], "code string", "error long"])))
    return VectorCodes(codes.select(*[F.col(c).cast(types[c]).alias(c) for c in names], "code", "error"), codebooks)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings`` with their errors, the error of each label, and a digest of the codebooks."""
    rows = read(spark, data_dir, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    coded = compress_vectors(rows, carry=("label",))
    by_label = coded.codes.groupBy(F.col("label").alias("other")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, coded.codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.codes.join(by_label, F.col("label").eqNullSafe(F.col("other"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
