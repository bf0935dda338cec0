"""Small result records: one-row DataFrames built from scalars that jobs have
already aggregated on the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TYPES = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "boolean": T.BooleanType(), "string": T.StringType()}


def records(spark: SparkSession, columns: Sequence[tuple[str, str]],
            rows: Sequence[Sequence]) -> DataFrame:
    """A DataFrame of ``rows`` with the named, typed ``columns``."""
    schema = T.StructType([T.StructField(n, _TYPES[t]) for n, t in columns])
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def one_row(spark: SparkSession, columns: Sequence[tuple[str, str]], values: Sequence) -> DataFrame:
    return records(spark, columns, [values])
