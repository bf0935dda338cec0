"""Shared folders and lineage cuts.

Iterative jobs (PageRank rounds, factor updates, SGD epochs) cut their
lineage with reliable checkpoints or written tables. Both live in the shared
folder named by ``spark.checkpoint.dir``; on a cluster that must be a
distributed file system path.  Only a local-mode session without the setting
gets a private folder, so that tests and single-machine runs work as is.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "strata.work.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, setting it from
    ``spark.checkpoint.dir`` when the context has none yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative jobs need a shared folder")


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables (quarantine, ranks, model
    versions).  ``strata.work.dir`` overrides the default, which sits next
    to the checkpoints."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/strata-tables"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into reliable checkpoint files and return a
    DataFrame that reads them, dropping the lineage behind it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in a new folder of ``job`` and read it back.

    For loops that join their own last result: a checkpoint keeps the size
    estimate of the plan behind it, which such joins square in every round; a
    table has its true size."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
