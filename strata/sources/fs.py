"""Small file-system checks through the Hadoop FileSystem of the session,
so that they work on any cluster storage, and write-once committed tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


MARKER = "_COMMITTED"


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a committed table (see :func:`commit_table`)."""
    return path_exists(spark, f"{path}/{MARKER}/_SUCCESS")


def committed_path(spark: SparkSession, path: str) -> str:
    """The folder holding the committed data of ``path``."""
    if not is_committed(spark, path):
        raise FileNotFoundError(f"nothing committed at {path}")
    attempt = spark.read.json(f"{path}/{MARKER}").first()["attempt"]
    return f"{path}/{attempt}"


def commit_table(df: DataFrame, path: str) -> str:
    """Write ``df`` once under ``path``: the data go to a fresh attempt
    folder, then a marker naming that attempt is written; a table is
    committed exactly when its marker exists.  Nothing is overwritten or
    removed, so an interrupted attempt only leaves an unreferenced folder,
    and committing an already committed path is a no-op."""
    spark = df.sparkSession
    if is_committed(spark, path):
        return committed_path(spark, path)
    attempt = f"attempt-{uuid.uuid4().hex}"
    df.write.mode("error").parquet(f"{path}/{attempt}")
    spark.createDataFrame([(attempt,)], "attempt string").coalesce(1).write.mode("error").json(
        f"{path}/{MARKER}")
    return f"{path}/{attempt}"


def read_committed(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(committed_path(spark, path))
