"""Current rating per (reader, ISBN) maintained from the change feed as a stream.

State per pair is the change with the greatest ``(changed_at, update_id)``
seen so far, kept by a streaming ``max`` aggregation in the state store. The
maximum is idempotent, so a redelivered change cannot alter it, an older
change arriving late cannot replace a newer one, and a delete keeps its
place so that older upserts cannot revive the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookrank.sources.storage import scratch_path, write_parquet
from bookrank.streaming.common import read_sink, run_until_caught_up, table_stream, write_batch

_SINK_SCHEMA = ("user_id bigint, isbn string, latest struct<changed_at: timestamp, update_id: bigint, "
                "op: string, book_rating: int>")


def latest_change_stream(updates: DataFrame) -> DataFrame:
    return updates.groupBy("user_id", "isbn").agg(
        F.max(F.struct("changed_at", "update_id", "op", "book_rating")).alias("latest"))


def start(spark: SparkSession, source_dir: str, checkpoint: str, sink: str, available_now: bool = True):
    """Start the query; each micro-batch appends the pairs whose state changed."""
    agg = latest_change_stream(table_stream(spark, source_dir, "rating_updates"))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch(df, sink, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_state(spark: SparkSession, sink: str) -> DataFrame:
    """Pairs whose winning change is an upsert: ``(user_id, isbn, book_rating, changed_at)``."""
    log = read_sink(spark, sink, _SINK_SCHEMA)
    newest = log.groupBy("user_id", "isbn").agg(F.max_by("latest", "batch_id").alias("latest"))
    return (newest.where(F.col("latest.op") == "upsert")
            .select("user_id", "isbn", F.col("latest.book_rating").alias("book_rating"),
                    F.col("latest.changed_at").alias("changed_at")))


def streaming_rating_state(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stream over the change feed until caught up, write the state table and return it."""
    root = work_dir or scratch_path(spark, "rating_state")
    run_until_caught_up(start(spark, data_dir, f"{root}/checkpoint", f"{root}/sink"))
    return write_parquet(current_state(spark, f"{root}/sink"), f"{root}/state")


STREAMING_RATING_STATE_SQL = """
SELECT user_id, isbn, book_rating, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, isbn ORDER BY changed_at DESC, update_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM rating_updates)) WHERE rn = 1 AND op = 'upsert'
"""
