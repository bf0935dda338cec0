"""The rating export: validation, quarantine and the clean rating table.

A valid rating has a movie, a rating and a time, and the rating lies on the
half-star grid 0.5 .. 5.0.  Re-deliveries and late rows stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ordering import global_position

# the half-star grid of valid ratings: 0.5, 1.0, ..., 5.0
STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def rating_problem(df: DataFrame) -> Column:
    """Why a row is invalid, or NULL for a valid row."""
    return (F.when(df.movie_id.isNull(), F.lit("null movie_id"))
             .when(df.rating.isNull(), F.lit("null rating"))
             .when(df.ts.isNull(), F.lit("null ts"))
             .when(~df.rating.isin(STAR_VALUES), F.lit("rating off the half-star grid")))


def is_valid_rating(df: DataFrame) -> Column:
    return (df.movie_id.isNotNull() & df.rating.isNotNull() & df.ts.isNotNull()
            & df.rating.isin(STAR_VALUES))


def valid_ratings(raw: DataFrame) -> DataFrame:
    """Valid rows as ``line_no, user_id, movie_id, rating double, ts long``
    (epoch seconds)."""
    return (raw.filter(is_valid_rating(raw))
               .select("line_no", "user_id", "movie_id",
                       F.col("rating").cast("double").alias("rating"), "ts"))


def clean_rating_table(raw: DataFrame) -> DataFrame:
    """Valid rows in the published layout, ``ts`` as a UTC timestamp."""
    return valid_ratings(raw).withColumn("ts", F.timestamp_seconds("ts"))


def quarantined_ratings(raw: DataFrame) -> DataFrame:
    """Invalid rows with their ``line_no`` and a reason."""
    reason = rating_problem(raw)
    return (raw.withColumn("reason", reason).filter(F.col("reason").isNotNull())
               .select("line_no", "user_id", "movie_id", "rating", "ts", "reason"))


def ingest_ratings(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean table and the quarantine under ``out_dir``; return
    the clean table as written."""
    spark = raw.sparkSession
    clean_rating_table(raw).write.mode("error").parquet(f"{out_dir}/clean")
    quarantined_ratings(raw).write.mode("error").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/clean")


# column layout of a ratings CSV export: userId, movieId, rating, timestamp
CSV_SCHEMA = "userId long, movieId long, rating float, timestamp long"


def read_ratings_csv(spark, path: str) -> DataFrame:
    """A ratings CSV export (header ``userId,movieId,rating,timestamp``) as
    the rating table ``line_no, user_id, movie_id, rating, ts``, with the
    declared schema (never inferred).  ``line_no`` is the row's place in
    file order: file name, then byte offset within the file."""
    raw = (spark.read.schema(CSV_SCHEMA).option("header", True).option("mode", "PERMISSIVE")
                .csv(path)
                .withColumn("_file", F.col("_metadata.file_path"))
                .withColumn("_start", F.col("_metadata.file_block_start"))
                .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = global_position(raw, ["_file", "_start", "_mid"], "line_no")
    return ordered.select("line_no", F.col("userId").alias("user_id"),
                          F.col("movieId").alias("movie_id"), "rating",
                          F.col("timestamp").alias("ts"))
