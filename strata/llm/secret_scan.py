"""Secret scan over versioned texts with an incremental blob ledger.

Every version of a file is addressed by the digest of its content.  A ledger
table keeps one row per blob and rule version that was ever scanned, with the
spans found.  A scan reads the ledger, looks only at pairs it does not hold,
appends them and joins the findings back to every path with that content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read
from strata.session import new_run_dir
from strata.sources.fs import path_exists


@dataclass(frozen=True)
class Rule:
    """All leftmost, non-overlapping matches of ``pattern`` whose ``group``
    has at least ``least`` characters.  Raise ``version`` on every change."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    Rule("assign", r"""(?:(?i)(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # only runs of 16 digits can pass, and looking for those skips the short runs in ordinary words
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)

LEDGER_SCHEMA = "blob_id string, kind string, version int, spans array<struct<start:long,end:long>>"


def find_spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in code points) of the rule's matches in ``text``."""
    lengths = lambda strings: F.transform(strings, lambda s: F.char_length(s).cast("long"))
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(lengths(F.split(text, rule.pattern, -1)).alias("gap"),
                          lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
                          lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("kept"))
    none = F.array().cast("array<struct<start:long,end:long>>")

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.coalesce(piece["size"], F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"),
                        F.when(piece["kept"] >= rule.least, F.concat(state["spans"], found))
                         .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), step,
                        lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan ``versions`` (``text`` and any columns that name the path) and
    return them with ``spans`` (``kind, start, end``, by start, then in rule
    order) and ``blob_id`` in place of ``text``; columns of these names are replaced.

    ``ledger`` is a Parquet folder that this function creates or extends.  A
    null text counts as empty.  Repeated rows and equal contents share one
    scan and all get its findings.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    named = versions.withColumn("text", text).drop("spans").withColumn("blob_id", F.sha2("text", 256))
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    blobs = named.select("blob_id", "text")
    if path_exists(spark, ledger):
        seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).groupBy("blob_id").agg(
            F.collect_set(F.struct("kind", "version")).alias("seen"))
        blobs = (blobs.join(seen, "blob_id", "left")
                      .withColumn("new", F.array_except(wanted, F.coalesce("seen", F.array().cast(
                          "array<struct<kind:string,version:int>>")))).drop("seen").where(F.size("new") > 0))
    else:
        blobs = blobs.withColumn("new", wanted)
    blobs = blobs.dropDuplicates(["blob_id"])
    results = F.array(*[F.when(F.array_contains(F.col("new.kind"), r.kind), F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), find_spans(F.col("text"), r).alias("spans")))
        for r in rules])
    (blobs.select("blob_id", F.explode(results).alias("r")).where("r is not null").select("blob_id", "r.*")
          .write.mode("append").parquet(ledger))

    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    current = F.lit(False)
    for r in rules:
        current = current | ((F.col("kind") == r.kind) & (F.col("version") == r.version))
    findings = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(current & (F.size("spans") > 0))
                     .groupBy("blob_id").agg(F.array_sort(F.flatten(F.collect_set(F.transform(
                         "spans", lambda s: F.struct(s["start"].alias("start"), order[F.col("kind")].alias("rule"),
                                                     s["end"].alias("end"), F.col("kind").alias("kind")))))).alias("spans")))
    return named.drop("text").join(findings, "blob_id", "left").withColumn("spans", F.coalesce(
        F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))),
        F.array().cast("array<struct<kind:string,start:long,end:long>>")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with a digest of their places.

    The scan starts a new ledger under the session's work folder.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = scan(docs, new_run_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(places, 256).alias("base_sha256"),
                        places.alias("spans"), "blob_id")
