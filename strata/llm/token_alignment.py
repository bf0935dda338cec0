"""Alignment of two tokenizers' tokens over a corpus, with corpus-wide pair counts.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the two are linked, and these places cut a document into groups of tokens
that cover the same text.  How often two ids are linked in the whole corpus
says how good a link is, so counts of all documents must flow back into each.

That is done by external counting.  Tasks write the links of a few thousand
documents as compressed runs, sorted by pair and cut into radix partitions by
the second tokenizer's id.  A heap merges the pairs of many runs and counts
them.  Pairs are in order of the second id, so its most frequent partner is
known once its pairs are counted; the counts then stream through the runs
again and add up per document.  A task never holds more than one run's links
and the pairs of one partition, and frequent ids spread over slices of runs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import merge
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read
from strata.llm.tokenizers import ByteLevelTokenizer, PieceTokenizer
from strata.session import materialize

RADIX_BITS = 3  # partitions by the low bits of the second tokenizer's id
RUN_LINKS = 4_000_000  # links after which a run is written
RUN_DOCS = 1 << 16  # documents of a run at most, so that 16 bits number them
SLICE_RUNS = 64  # runs that one task merges, about
_BATCH_CHARS = 4_000_000  # encoded at a time; a longer text goes alone
_ID_BITS = 21


@dataclass
class Aligned:
    """Tokens of some texts: per text the number of tokens of both sides, of
    groups, and the written groups; per link the text's place and both ids."""

    first: np.ndarray
    second: np.ndarray
    groups: np.ndarray
    written: list[str]
    link_text: np.ndarray
    link_first: np.ndarray
    link_second: np.ndarray


class Aligner:
    """Aligns texts in one process."""

    def __init__(self, first, second):
        self.sides = first, second
        self.pieces = [side.open() for side in self.sides]
        self.lengths = [np.array([len(p) for p in pieces]) for pieces in self.pieces]
        # every id as it is written inside a list, and at its end
        self.words = [f"{i}{end}" for pieces, last in zip(self.pieces, "|;") for i in range(len(pieces)) for end in (",", last)]

    def _encode(self, texts: list[str | None]) -> list[list[list[int]]]:
        """Ids by both sides; none for texts whose tokens don't give back a space and the text."""
        filled = [t or "" for t in texts]
        both = [side.encode(filled) for side in self.sides]
        for k, text in enumerate(filled):
            if text:
                whole = (" " + text).encode("utf-8", "surrogatepass")
                if all(b"".join(map(p.__getitem__, ids[k])) == whole for p, ids in zip(self.pieces, both)):
                    continue
            both[0][k] = both[1][k] = []
        return both

    def align(self, texts: list[str | None]) -> Aligned:
        both = self._encode(texts)
        sizes = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in both]
        flat = [np.fromiter(chain.from_iterable(ids), np.int64, n.sum()) for ids, n in zip(both, sizes)]
        # both sides have the same bytes in every text, so places count through all texts
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, flat)]
        marks = np.zeros((2, max((e[-1] for e in ends if len(e)), default=0) + 1), bool)
        for mark, end in zip(marks, ends):
            mark[end] = True
        closes = [marks[1][ends[0]], marks[0][ends[1]]]
        text_of = np.repeat(np.arange(len(texts)), sizes[0])[closes[0]]
        # the groups of a text are written side by side: tokens of one side shift by those of the other before them
        upto = [np.append(0, np.flatnonzero(c) + 1) for c in closes]
        group = [np.cumsum(c) - c for c in closes]
        order = np.empty(len(flat[0]) + len(flat[1]), np.int64)
        order[np.arange(len(flat[0])) + upto[1][group[0]]] = 2 * flat[0] + closes[0]
        order[np.arange(len(flat[1])) + upto[0][group[1] + 1]] = 2 * (flat[1] + len(self.pieces[0])) + closes[1]
        cuts = np.append(0, np.cumsum(sizes[0] + sizes[1]))
        written = ["".join(map(self.words.__getitem__, order[a:b].tolist()))[:-1] for a, b in zip(cuts, cuts[1:])]
        return Aligned(*sizes, np.bincount(text_of, minlength=len(texts)), written,
                       text_of, flat[0][closes[0]], flat[1][closes[1]])


def _pack(*arrays: np.ndarray) -> bytes:
    head = np.array([len(a) for a in arrays], np.int64)
    return zstandard.compress(b"".join(a.tobytes() for a in (head, *arrays)), 1)


def _unpack(data: bytes, *types: type) -> list[np.ndarray]:
    raw, at, out = zstandard.decompress(data), 8 * len(types), []
    for n, kind in zip(np.frombuffer(raw, np.int64, len(types)), types):
        out.append(np.frombuffer(raw, kind, n, at))
        at += out[-1].nbytes
    return out


def _runs(links: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[tuple[int, bytes, bytes]]:
    """Links (document, first id, second id) as sorted runs: per radix
    partition its pairs with their links, and their documents."""
    docs, first, second = (np.concatenate(parts) for parts in zip(*links))
    radix = (second & ((1 << RADIX_BITS) - 1)).astype(np.int64)
    pair = (second << _ID_BITS) | first
    for r in range(1 << RADIX_BITS):
        mine = radix == r
        records = np.sort((pair[mine] << 16) | docs[mine])
        if len(records):
            starts = np.flatnonzero(np.append(True, records[1:] != records[:-1]))
            repeats, records = np.diff(np.append(starts, len(records))), records[starts]
            pairs = records >> 16
            opens = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            held = np.diff(np.append(opens, len(pairs)))
            yield (r, _pack(np.diff(pairs[opens], prepend=0), np.add.reduceat(repeats, opens)),
                   _pack(held.astype(np.uint16) - np.uint16(1), (records & 0xFFFF).astype(np.uint16), repeats.astype(np.uint32)))


def _tokenize(first, second, keep_groups: bool):
    """Align the documents of a task: a row per document, and rows that hold runs of links."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner, task = Aligner(first, second), TaskContext.get().partitionId()
        links, held, run, docs = [], 0, 0, 0

        def spill() -> pd.DataFrame:
            parts = [(f"{task}-{run}", *row) for row in _runs(links)]
            return pd.DataFrame(parts, columns=["run", "radix", "pairs", "docs"])

        for batch in batches:
            ends = np.cumsum(batch["text"].str.len().fillna(0)) // _BATCH_CHARS
            for _, part in batch.groupby(ends.to_numpy()):
                for at in range(0, len(part), RUN_DOCS):
                    some = part.iloc[at:at + RUN_DOCS]
                    if links and (held > RUN_LINKS or docs + len(some) > RUN_DOCS):
                        yield spill()
                        links, held, run, docs = [], 0, run + 1, 0
                    found = aligner.align(some["text"].to_list())
                    yield pd.DataFrame({
                        "run": f"{task}-{run}", "doc": np.arange(docs, docs + len(some)), "doc_id": some["doc_id"].to_numpy(),
                        "n_a": found.first, "n_b": found.second, "n_groups": found.groups,
                        "groups_sha256": [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in found.written],
                        "groups": found.written if keep_groups else None})
                    links.append((found.link_text + docs, found.link_first, found.link_second))
                    held, docs = held + len(found.link_text), docs + len(some)
        if links:
            yield spill()

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = ("doc", "n_a", "n_b", "n_groups", "radix")
        kinds = {c: "Int64" if c in numbers else object for c in
                 ("run", "doc", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "groups", "radix", "pairs", "docs")}
        for part in rows(batches):
            yield part.reindex(columns=list(kinds)).astype(kinds)

    return whole


def _count_pairs(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge the sorted pairs of all runs and add up their links."""
    def pairs(data: bytes) -> Iterator[tuple[int, int]]:
        steps, links = _unpack(data, np.int64, np.int64)
        return zip(np.cumsum(steps).tolist(), links.tolist())

    merged = groupby(merge(*map(pairs, runs["pairs"])), key=itemgetter(0))
    counted = [(pair, sum(n for _, n in same)) for pair, same in merged]
    return pd.DataFrame(counted, columns=["pair", "n"]).assign(radix=runs["radix"].iloc[0], slice=runs["slice"].iloc[0])


def _give_back(runs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """What the counts of their pairs add up to in the documents of each run."""
    counts = counts.sort_values("pair")
    known, total, best = (counts[c].to_numpy() for c in ("pair", "n", "best"))
    out = [pd.DataFrame({"run": [], "doc": [], "n_best": [], "count_sum": []})]
    for run, pairs, docs in zip(runs["run"], runs["pairs"], runs["docs"]):
        at = np.searchsorted(known, np.cumsum(_unpack(pairs, np.int64, np.int64)[0]))
        held, doc, repeats = _unpack(docs, np.uint16, np.uint16, np.uint32)
        at = np.repeat(at, held.astype(np.int64) + 1)
        sums = np.zeros((2, int(doc.max()) + 1), np.int64)
        np.add.at(sums[0], doc, repeats * best[at])
        np.add.at(sums[1], doc, repeats * total[at])
        filled = np.flatnonzero(sums[1])
        out.append(pd.DataFrame({"run": run, "doc": filled, "n_best": sums[0][filled], "count_sum": sums[1][filled]}))
    return pd.concat(out).astype({"run": object})


@dataclass
class Alignment:
    """``documents``: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256`` (and ``groups``).  ``pairs``: ``a, b, links, best``, every
    linked pair of ids with its count and whether none of ``b`` has a higher one."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(docs: DataFrame, first, second, keep_groups: bool = False) -> Alignment:
    """Align the tokens of two tokenizers in every text of ``docs`` (``doc_id, text``).

    Groups are written as ids, ``a1,a2|b1;a3|b2,b3``; ``groups`` holds them if
    ``keep_groups`` is set, ``groups_sha256`` their hash.  Texts that are null or
    empty, or whose tokens don't give back a space and the text byte by byte,
    have no tokens: zeros and an empty string.  Rows that repeat an id or a text
    count each; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ("run string, doc long, doc_id string, n_a long, n_b long, n_groups long, groups_sha256 string, "
              "groups string, radix long, pairs binary, docs binary")
    rows = materialize(docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(_tokenize(first, second, keep_groups), schema))
    runs = rows.where("radix is not null").select("run", "radix", "pairs", "docs")
    slices = -(-runs.select("run").distinct().count() // SLICE_RUNS) or 1
    runs = runs.withColumn("slice", F.pmod(F.xxhash64("run"), F.lit(slices)))
    counted = materialize(runs.select("radix", "slice", "pairs").groupBy("radix", "slice").applyInPandas(
        _count_pairs, "radix long, slice long, pair long, n long"))
    totals = counted.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.shiftright("pair", _ID_BITS))
    most = totals.groupBy("b").agg(F.max("n").alias("most"))
    totals = materialize(totals.join(most, "b").select("pair", "b", "n", (F.col("n") == F.col("most")).alias("best")))
    parts = counted.select("radix", "slice", "pair").join(totals, "pair").select(
        "radix", "slice", "pair", "n", F.col("best").cast("long").alias("best"))
    sums = (runs.groupBy("radix", "slice").cogroup(parts.groupBy("radix", "slice"))
                .applyInPandas(_give_back, "run string, doc long, n_best long, count_sum long")
                .groupBy("run", "doc").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    zero = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    documents = rows.where("radix is null").join(sums, ["run", "doc"], "left").select(
        F.col("doc_id").cast(kind).alias("doc_id"), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), zero("n_best"), zero("count_sum"),
        "groups_sha256", *(["groups"] if keep_groups else []))
    pairs = totals.select(F.col("pair").bitwiseAND((1 << _ID_BITS) - 1).alias("a"), "b", F.col("n").alias("links"), "best")
    return Alignment(documents, pairs)


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each of ``documents``; ``tokenizers`` is the folder
    of their files, by default that named by ``TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read(spark, data_dir, "documents"),
                            ByteLevelTokenizer(os.path.join(folder, "byte_bpe_50k.json")),
                            PieceTokenizer(os.path.join(folder, "piece_bpe_32k.model"))).documents
