"""Raw text exports as line tables ``line_no, line``.

Text scans expose no row index, so a line's place is rebuilt from where it
was read: the file, the byte offset of the split within the file, and the
row's rank inside its split (``monotonically_increasing_id`` grows within a
partition).  Sorting on those restores file order across any number of
splits, and a global numbering turns it into ``line_no``.  The parsers of
:mod:`strata.sources.link_text` and :mod:`strata.sources.grouped_text`
take the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.ordering import global_position


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text file(s) at ``path`` with its 0-based place in
    file order (files in path order).  Lines keep a trailing carriage
    return, which the parsers drop; the LF itself is the separator."""
    raw = (spark.read.option("lineSep", "\n").text(path)
                .select(F.col("value").alias("line"),
                        F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_start"),
                        F.monotonically_increasing_id().alias("_mid")))
    return (global_position(raw, ["_file", "_start", "_mid"], "line_no")
            .select("line_no", "line"))
