"""Typed access to the input tables of a data folder (one Parquet file or
folder per table, named ``<table>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("ts", T.LongType()),
])

LINKS_SCHEMA = T.StructType([
    T.StructField("src_id", T.LongType()),
    T.StructField("dst_id", T.LongType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

USER_VECTORS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("factors", T.ArrayType(T.FloatType())),
])

MOVIE_VECTORS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("factors", T.ArrayType(T.FloatType())),
])

MODEL_HEADER_SCHEMA = T.StructType([
    T.StructField("model_version", T.IntegerType()),
    T.StructField("latent_dim", T.IntegerType()),
    T.StructField("global_mean", T.DoubleType()),
    T.StructField("trainer", T.StringType()),
    T.StructField("format_version", T.IntegerType()),
    T.StructField("batch_size", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

SITE_SEEDS_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("node_id", T.LongType()),
])

SCHEMAS = {
    "movie_ratings": RATINGS_SCHEMA,
    "web_links": LINKS_SCHEMA,
    "site_seeds": SITE_SEEDS_SCHEMA,
    "link_lines": TEXT_LINES_SCHEMA,
    "train_lines": TEXT_LINES_SCHEMA,
    "request_lines": TEXT_LINES_SCHEMA,
    "user_vectors": USER_VECTORS_SCHEMA,
    "movie_vectors": MOVIE_VECTORS_SCHEMA,
    "model_header": MODEL_HEADER_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
