"""Grouped text files: a header ``USER|COUNT`` starts a group and each
following line belongs to the last header's user.

Graded files carry ``ITEM SCORE`` lines; request files carry one ``ITEM`` per
line.  A line's group is found with a distributed forward fill over
``line_no``, so a group may span any number of file splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import split_blanks, strip_line
from strata.operators.ordering import fill_forward, global_position

_UINT = "^[0-9]+$"
_HEADER = "^[0-9]+\\|[0-9]+$"
_SCORE = "^[0-9]+(\\.[0-9]+)?$"


def classify_grouped_lines(lines: DataFrame, with_score: bool) -> DataFrame:
    """Every line with ``kind`` ('header', 'data', 'blank' or 'bad') and its
    parsed fields."""
    s = F.col("_s")
    head = F.split(s, "\\|")
    tok = split_blanks(s)
    is_header = s.rlike(_HEADER)
    h_user = F.try_element_at(head, F.lit(1)).try_cast("long")
    h_count = F.try_element_at(head, F.lit(2)).try_cast("long")
    if with_score:
        ok = ((F.size(tok) == 2) & F.try_element_at(tok, F.lit(1)).rlike(_UINT)
              & F.try_element_at(tok, F.lit(2)).rlike(_SCORE))
        item = F.try_element_at(tok, F.lit(1)).try_cast("long")
        score = F.try_element_at(tok, F.lit(2)).try_cast("double")
    else:
        ok = s.rlike(_UINT)
        item = s.try_cast("long")
        score = F.lit(None).cast("double")
    c = lines.withColumn("_s", strip_line(F.col("line")))
    c = c.select(
        "line_no", "line",
        F.when(s == "", "blank")
         .when(is_header & h_user.isNotNull() & h_count.isNotNull(), "header")
         .when(ok & item.isNotNull() & score.isNotNull() if with_score else ok & item.isNotNull(),
               "data")
         .otherwise("bad").alias("kind"),
        F.when(is_header, h_user).alias("header_user"),
        F.when(is_header, h_count).alias("header_count"),
        item.alias("item_id"), score.alias("score"))
    return c.withColumn("item_id", F.when(F.col("kind") == "data", F.col("item_id"))) \
            .withColumn("score", F.when(F.col("kind") == "data", F.col("score")))


def assign_groups(classified: DataFrame) -> DataFrame:
    """Give each line its group: ``group_seq`` (0-based rank of the header),
    ``user_id`` and ``declared_count``.  Data lines before the first header
    become kind 'orphan'."""
    headers = global_position(
        classified.filter(F.col("kind") == "header"), ["line_no"], "group_seq")
    headers = headers.withColumn(
        "_hdr", F.struct(F.col("group_seq"), F.col("header_user").alias("user"),
                         F.col("header_count").alias("count"))).drop("group_seq")
    others = classified.filter(F.col("kind") != "header").withColumn(
        "_hdr", F.lit(None).cast(headers.schema["_hdr"].dataType))
    filled = fill_forward(headers.unionByName(others), "line_no", "_hdr", "_grp")
    kind = F.when((F.col("kind") == "data") & F.col("_grp").isNull(), "orphan") \
            .otherwise(F.col("kind"))
    return filled.select(
        "line_no", "line", kind.alias("kind"),
        F.col("_grp.group_seq").alias("group_seq"),
        F.col("_grp.user").alias("user_id"),
        F.col("_grp.count").alias("declared_count"),
        "item_id", "score")


def grouped_quarantine(grouped: DataFrame) -> DataFrame:
    """Malformed lines and data lines before the first header."""
    return (grouped.filter(F.col("kind").isin("bad", "orphan"))
                   .select("line_no", "line",
                           F.when(F.col("kind") == "bad", "malformed line")
                            .otherwise("line before the first header").alias("reason")))


def graded_ratings(grouped: DataFrame) -> DataFrame:
    """One rating per accepted data line: ``seq, line_no, user_id, item_id,
    score``; ``seq`` is the 0-based rank by ``line_no``."""
    data = grouped.filter(F.col("kind") == "data").select(
        "line_no", "user_id", "item_id", "score")
    return global_position(data, ["line_no"], "seq").select(
        "seq", "line_no", "user_id", "item_id", "score")


def request_pairs(grouped: DataFrame) -> DataFrame:
    """One pair per accepted request line: ``seq, group_seq, user_id,
    item_id, declared_count, line_no``; ``seq`` is the 0-based rank by
    ``line_no``."""
    data = grouped.filter(F.col("kind") == "data").select(
        "line_no", "group_seq", "user_id", "item_id", "declared_count")
    return global_position(data, ["line_no"], "seq").select(
        "seq", "group_seq", "user_id", "item_id", "declared_count", "line_no")


def read_graded_lines(lines: DataFrame) -> DataFrame:
    return assign_groups(classify_grouped_lines(lines, with_score=True))


def read_request_lines(lines: DataFrame) -> DataFrame:
    return assign_groups(classify_grouped_lines(lines, with_score=False))


def count_mismatches(grouped: DataFrame, file_label: str) -> DataFrame:
    """Headers whose declared count differs from the accepted data lines up
    to the next header, plus one row (group_seq -1) counting orphan lines."""
    hdr = grouped.filter(F.col("kind") == "header").select(
        "group_seq", "user_id", "declared_count")
    actual = (grouped.filter(F.col("kind") == "data").groupBy("group_seq")
                     .agg(F.count(F.lit(1)).alias("actual_count")))
    per_group = (hdr.join(actual, "group_seq", "left")
                    .withColumn("actual_count", F.coalesce("actual_count", F.lit(0)))
                    .filter(F.col("declared_count") != F.col("actual_count")))
    orphans = (grouped.filter(F.col("kind") == "orphan")
                      .agg(F.count(F.lit(1)).alias("actual_count"))
                      .filter(F.col("actual_count") > 0)
                      .select(F.lit(-1).cast("long").alias("group_seq"),
                              F.lit(None).cast("long").alias("user_id"),
                              F.lit(None).cast("long").alias("declared_count"),
                              "actual_count"))
    return (per_group.unionByName(orphans)
                     .select(F.lit(file_label).alias("file"), "group_seq", "user_id",
                             "declared_count", F.col("actual_count").cast("long")))
