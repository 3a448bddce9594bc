"""Stream sources and the per-batch sink shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bookrank.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A table's Parquet files read as a stream.

    Takes ``<name>*.parquet`` in ``folder``, each a single file or a folder of part files;
    files that arrive later join later micro-batches.
    """
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{folder}/{name}*.parquet"))


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Idempotent per-batch write: a replayed batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def read_sink(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All batches written to ``sink`` (with ``batch_id``), or an empty table."""
    try:
        return spark.read.parquet(sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # no folder before the first batch
            raise
        return spark.createDataFrame([], schema + ", batch_id int")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has processed everything, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
