"""Benchmark passages in training text, found by spaced-seed hashing.

A seed mask names the token positions of a window that count; the others may
differ.  Every window of every document and of every benchmark item is hashed
under all masks, equal hashes are joined, and each hit is verified: around it,
document and item must agree in most of a longer stretch.  The three masks
together hit every stretch of 15 tokens with up to three substitutions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import let, read
from strata.session import materialize

MASKS = ((0, 1, 2, 5, 6, 8), (0, 1, 3, 8, 9, 10), (0, 1, 2, 4, 6, 7))
STRETCH = 15  # tokens that a reported overlap spans at least
AGREE = 12  # of them that are equal
ALONE = 5  # items under so many tokens say nothing inside a longer text and count as a whole text only
PIECE = 2048  # tokens of a document that are compared at a time
BROADCAST_ROWS = 200_000  # of seeds or hits, a few numbers each
BROADCAST_CHARS = 20_000_000  # of benchmark items


def tokens(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def hashed_tokens(text: Column) -> Column:
    return F.transform(tokens(text), lambda token: F.xxhash64(token))


def seeds(hashed: DataFrame, key: str, short: list[int]) -> DataFrame:
    """Hashes of all windows of ``hashed`` (``key, t``: token hashes): ``key, seed, at``.

    Windows count under all masks, and whole at the lengths of ``short``.  They
    are cut and hashed in generated code, without an array of windows.
    """
    last = F.size("t") - min([mask[-1] + 1 for mask in MASKS] + short)
    windows = hashed.select(key, "t", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    under = [F.xxhash64(F.lit(i), *[F.get("t", F.col("at") + p) for p in mask]) for i, mask in enumerate(MASKS)]
    for n in short:
        fits = F.size("t") == n if n < ALONE else F.col("at") + n <= F.size("t")
        under.append(F.when(fits, F.xxhash64(F.lit(-n), *[F.get("t", F.col("at") + p) for p in range(n)])))
    return windows.select(key, "at", F.explode(F.array(*under)).alias("seed")).where("seed is not null")


def _small(df: DataFrame, measure: str = "count(1)", most: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a materialised table if it measures ``most`` at most; else leave the join to the planner."""
    return F.broadcast(df) if (df.agg(F.expr(measure)).first()[0] or 0) <= most else df


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of ``docs`` (``doc_id, text``) with ``benchmark`` (``item_id, text``).

    Returns a row per document and item that share a stretch of 15 tokens of
    which at least 12 are equal, place by place: ``doc_id, item_id``,
    ``doc_token`` (where the item would start in the document; negative if
    its beginning is missing) and ``equal_tokens``, for the best alignment.
    Items under 15 tokens are found where they occur whole and unchanged; those
    under 5 only in a text that holds nothing else.  Texts without a token and
    null texts are never reported; repeated rows and ids give one row per
    distinct pair; other columns are ignored.
    """
    items = materialize(benchmark.where("text is not null").select("item_id", hashed_tokens(F.col("text")).alias("item"))
                        .where("size(item) > 0").distinct())
    sizes = items.where(F.size("item") < STRETCH).select(F.size("item").alias("n")).distinct()
    short = sorted(r["n"] for r in sizes.collect())  # 14 lengths at most
    whole = F.size("item") < STRETCH
    known = seeds(items.where(~whole).select("item_id", F.col("item").alias("t")), "item_id", []).withColumnRenamed("at", "item_at")
    for n in short:
        own = items.where(F.size("item") == n)
        known = known.unionByName(own.select("item_id", F.lit(0).alias("item_at"), F.xxhash64(
            F.lit(-n), *[F.get("item", F.lit(p)) for p in range(n)]).alias("seed")))
    known = materialize(known.distinct())
    texts = docs.select("doc_id", hashed_tokens(F.col("text")).alias("t"))
    begin = F.greatest(F.col("doc_token"), F.lit(0))
    hits = materialize(seeds(texts, "doc_id", short).join(_small(known), "seed")
                       .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("doc_token")).distinct()
                       .withColumn("piece", F.floor(begin / PIECE).cast("int")))
    # a long text is cut once, into pieces that reach as far as the longest item
    reach = PIECE + (items.agg(F.max(F.size("item"))).first()[0] or 0)
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size("t") - 1) / PIECE).cast("int")), lambda k: F.slice("t", k * PIECE + 1, reach))
    found_in = _small(materialize(hits.select("doc_id").distinct()))
    cut = (docs.select("doc_id", "text").join(found_in, "doc_id").select("doc_id", hashed_tokens(F.col("text")).alias("t"))
               .where("size(t) > 0").select("doc_id", F.posexplode(pieces).alias("piece", "tokens")))
    beside = (cut.join(_small(hits), ["doc_id", "piece"]).join(_small(items, "sum(size(item))", BROADCAST_CHARS // 8), "item_id")
                 .select("doc_id", "item_id", "doc_token", "item",
                         F.slice("tokens", begin - F.col("piece") * PIECE + 1, F.size("item")).alias("part")))
    skipped = F.greatest(-F.col("doc_token"), F.lit(0))
    equal = F.zip_with("part", F.slice("item", skipped + 1, F.size("item")),
                       lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda s, x: s + x)
    checked = let(equal, lambda flags: let(total(flags), lambda n: F.struct(
        n.alias("equal_tokens"),
        F.when(whole, n == F.size("item")).otherwise(
            (n >= AGREE) & F.exists(F.transform(flags, lambda _, i: total(F.slice(flags, i + 1, STRETCH))),
                                    lambda near: near >= AGREE)).alias("same"))))
    verified = beside.select("doc_id", "item_id", "doc_token", checked.alias("c")).select(
        "doc_id", "item_id", "doc_token", "c.*")
    best = F.max_by(F.struct("doc_token", "equal_tokens"), F.struct("equal_tokens", -F.col("doc_token"))).alias("b")
    return verified.where("same").groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "b.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of ``benchmark``, with the items they hold."""
    return find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
