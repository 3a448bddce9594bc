"""Rating changes per day of event time, dropping changes that arrive too late.

A change is too late when its ``changed_at`` is more than the allowed delay
(2 days) earlier than the greatest ``changed_at`` among changes received
before it. The stream records each micro-batch of changes once, whatever the
order in which files arrive; redelivered changes and lateness are settled over
all recorded changes in order of arrival time, by a distributed running
maximum. So the counts do not depend on how the feed is cut into files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookrank.operators.ranking import running_max_before
from bookrank.sources.storage import scratch_path
from bookrank.streaming.common import read_sink, run_until_caught_up, table_stream, write_batch

ALLOWED_DELAY = dt.timedelta(days=2)
_LOG_SCHEMA = "update_id bigint, op string, changed_at timestamp, received_at timestamp"


def classify_batch(batch: DataFrame, prior_max, delay: dt.timedelta = ALLOWED_DELAY) -> DataFrame:
    """Adds ``late`` to each change of one micro-batch, given the greatest earlier event time."""
    ordered = running_max_before(batch, ["received_at", "update_id"], "changed_at", "_prev")
    prev = F.greatest(F.col("_prev"), F.lit(prior_max).cast("timestamp")) if prior_max else F.col("_prev")
    late = F.coalesce(F.col("changed_at") < prev - F.expr(f"INTERVAL {int(delay.total_seconds())} SECONDS"),
                      F.lit(False))
    return ordered.withColumn("late", late).drop("_prev")


def daily_counts(classified: DataFrame) -> DataFrame:
    kept = ~F.col("late")
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86400).cast("int"))
    return (classified.groupBy(utc_day.alias("day"))
            .agg(F.count_if(kept).alias("n_changes"),
                 F.count_if(kept & (F.col("op") == "upsert")).alias("n_upserts"),
                 F.count_if(kept & (F.col("op") == "delete")).alias("n_deletes"),
                 F.count_if(F.col("late")).alias("n_dropped_late")))


def start(spark: SparkSession, source_dir: str, checkpoint: str, sink: str, available_now: bool = True):
    """Start the query; each micro-batch records its changes in a folder of its own."""
    changes = table_stream(spark, source_dir, "rating_updates").select("update_id", "op", "changed_at", "received_at")
    writer = (changes.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch(df, sink, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_counts(spark: SparkSession, sink: str, delay: dt.timedelta = ALLOWED_DELAY) -> DataFrame:
    changes = read_sink(spark, sink, _LOG_SCHEMA).drop("batch_id").dropDuplicates(["update_id"])
    return daily_counts(classify_batch(changes, None, delay))


def streaming_daily_rating_changes(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the change feed until caught up; return kept and dropped changes per event day."""
    root = work_dir or scratch_path(spark, "daily_changes_stream")
    run_until_caught_up(start(spark, data_dir, f"{root}/checkpoint", f"{root}/sink"))
    return current_counts(spark, f"{root}/sink")


STREAMING_DAILY_RATING_CHANGES_SQL = """
WITH u AS (SELECT DISTINCT * FROM rating_updates),
o AS (SELECT *, max(changed_at) OVER (ORDER BY received_at, update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM u),
c AS (SELECT *, coalesce(changed_at < prev - INTERVAL 2 DAY, false) AS late FROM o)
SELECT CAST(changed_at AS DATE) AS day,
       count(*) FILTER (WHERE NOT late) AS n_changes,
       count(*) FILTER (WHERE NOT late AND op = 'upsert') AS n_upserts,
       count(*) FILTER (WHERE NOT late AND op = 'delete') AS n_deletes,
       count(*) FILTER (WHERE late) AS n_dropped_late
FROM c GROUP BY 1
"""
