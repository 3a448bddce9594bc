"""Where jobs write intermediate and result tables.

Intermediate tables go under the shared folder named by
``spark.checkpoint.dir``: on a cluster it must be reachable from every
executor, so a machine-local temporary folder is never used. Writing a table
and reading it back cuts lineage, so a lost executor recomputes from the
written files instead of from the raw inputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured folder with the SparkContext for ``DataFrame.checkpoint``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's table."""
    return f"{checkpoint_root(spark)}/bookrank/{name}-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder and read it back (cuts lineage)."""
    return write_parquet(df, scratch_path(df.sparkSession, name))


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``DataFrame.checkpoint`` into the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
