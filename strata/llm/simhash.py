"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint holds, for every bit, the majority over the hashes of
its word shingles.  Two fingerprints are linked when they differ in at most
``radius`` bits.  Links are found through ``2^(radius+1) - 1`` tables, each
keyed by the fingerprint under one bit mask.  The masks come from a linear
code: bit ``i`` carries a non-zero vector ``c(i)`` of ``radius + 1`` bits, and
mask ``v`` keeps the bits with odd ``c(i) & v``.  At most ``radius`` differing
bits leave some ``v`` that is orthogonal to all their vectors, so that mask
keeps none of them and the pair shares a key there: no link can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import connected_components, read
from strata.session import materialize

BITS = 64
SEED = 42
#: Distinct fingerprints of one key that are compared directly; larger keys take the neighbourhood join.
DIRECT = 2000
_PIECE = 100_000  # shingles hashed at a time


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the lower-cased text as a signed 64-bit integer; 0 if it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, _PIECE):
        part = words[start:start + _PIECE + shingle - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if total > 1 else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``radius`` bits agree on one at least."""
    vectors = (1 << (radius + 1)) - 1
    kept = [[i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2] for v in range(1, vectors + 1)]
    return [int(np.array(sum(1 << i for i in bits), np.uint64).view(np.int64)) for bits in kept]


def _local_stars(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect fingerprints within ``radius`` bits; one edge to the component's first member each."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    label = np.arange(len(prints))
    while True:
        least = np.where(near, label, len(prints)).min(1)
        if (least == label).all():
            moved = label != np.arange(len(prints))
            return prints[moved], prints[label[moved]]
        label = least


def _link_buckets(radius: int, direct: int):
    """Link the fingerprints of each ``(mask, key)`` run of sorted rows.  At
    most ``direct`` members are held; members of larger runs come out marked
    ``crowded``, linked to themselves."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, overfull = None, None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            held = None
            mask, key, prints = (rows[c].to_numpy() for c in ("mask", "key", "print"))
            cuts = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(rows))
            a, b, crowded = [], [], []
            for at in np.flatnonzero((ends - starts > 1) | (ends == len(rows)) | (starts == 0)):
                start, end = starts[at], ends[at]
                run, members = (mask[start], key[start]), prints[start:end]
                if run == overfull or len(members) > direct:
                    overfull = run
                    crowded.append(members)
                elif end == len(rows):
                    held = rows.iloc[start:]  # the run may go on in the next batch
                elif len(members) > 1:
                    x, y = _local_stars(members, radius)
                    a.append(x), b.append(y)
            yield _edges(a, b, crowded)
        if held is not None and len(held) > 1:
            x, y = _local_stars(held["print"].to_numpy(), radius)
            yield _edges([x], [y], [])

    return link


def _edges(a: list, b: list, crowded: list) -> pd.DataFrame:
    join = lambda parts: np.concatenate([*parts, np.empty(0, np.int64)])
    one, two, own = join(a), join(b), join(crowded)
    return pd.DataFrame({"a": np.append(one, own), "b": np.append(two, own),
                         "crowded": np.append(np.zeros(len(one), bool), np.ones(len(own), bool))})


def _neighbourhood_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links among ``prints`` without comparing pairs: two values within
    ``radius`` bits meet in a value at most ``radius // 2`` bits from one and
    the rest from the other.  All that meet there are within reach of the
    least close one, so each links to that."""
    def around(bits: int) -> DataFrame:
        flips = [sum(1 << i for i in c) for n in range(bits + 1) for c in combinations(range(BITS), n)]
        signed = np.array(flips, np.uint64).view(np.int64).tolist()
        return (prints.select("print", F.explode(F.lit(signed)).alias("flip"))
                      .select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("meet")))

    close = around(radius // 2).groupBy("meet").agg(F.min("print").alias("b"))
    return around(radius - radius // 2).join(close, "meet").select(F.col("print").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, direct: int = DIRECT) -> DataFrame:
    """Fingerprint ``docs`` (``doc_id, text``) and group near duplicates.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the least ``doc_id`` reachable over links.
    Texts that are null or hold no word have fingerprint zero and link like
    any other; shorter texts than a shingle hash as a whole; rows that repeat
    a ``doc_id`` are grouped each by its own text; a null ``doc_id`` counts
    only when its component has no other.  Other columns are ignored.

    Copies share a fingerprint and are folded before the search, so a group
    of copies costs one entry however large it is.
    """
    simhash = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle)).astype("int64"), "long")
    prints = materialize(docs.select("doc_id", simhash("text").alias("print")))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("key"))
                      for i, m in enumerate(covering_masks(radius))])
    keyed = distinct.select("print", F.explode(masks).alias("at")).select("at.mask", "at.key", "print")
    found = materialize(keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")
                             .mapInPandas(_link_buckets(radius, direct), "a long, b long, crowded boolean"))
    links = found.where("not crowded").select("a", "b")
    crowded = found.where("crowded").select(F.col("a").alias("print")).distinct()
    if not crowded.isEmpty():
        links = links.union(_neighbourhood_links(crowded, radius))
    roots = connected_components(links)
    member = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    least = member.groupBy("root").agg(F.min("first").alias("component_id"))
    component = member.join(least, "root").select("print", "component_id")
    return prints.join(component, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, at most three differing bits."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle=3, radius=3)
