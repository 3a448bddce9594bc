"""Popular, well-rated titles kept current while ratings arrive as a stream.

Each rating is joined to the (static) reader and catalog tables as it
arrives; a streaming aggregation keeps per-title running counts and sums in
the state store. Each micro-batch writes the titles it changed; the current
ranking reads the newest row per title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookrank.operators.ranking import top_n
from bookrank.sources.storage import scratch_path
from bookrank.sources.tables import read_table
from bookrank.streaming.common import read_sink, run_until_caught_up, table_stream, write_batch

_SINK_SCHEMA = "book_title string, num_ratings bigint, rating_sum bigint"


def start(spark: SparkSession, source_dir: str, dims_dir: str, checkpoint: str, sink: str,
          available_now: bool = True):
    readers = read_table(spark, dims_dir, "readers").select("user_id")
    books = read_table(spark, dims_dir, "books").select("isbn", "book_title")
    ratings = table_stream(spark, source_dir, "ratings")
    agg = (ratings.join(readers, "user_id").join(books, "isbn")
           .groupBy("book_title")
           .agg(F.count("book_rating").alias("num_ratings"), F.sum("book_rating").alias("rating_sum")))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: write_batch(df, sink, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_ranking(spark: SparkSession, sink: str, min_count: int = 201, n: int = 20) -> DataFrame:
    log = read_sink(spark, sink, _SINK_SCHEMA)
    newest = log.groupBy("book_title").agg(
        F.max_by(F.struct("num_ratings", "rating_sum"), "batch_id").alias("s"))
    stats = newest.select("book_title", F.col("s.num_ratings").alias("num_ratings"),
                          (F.col("s.rating_sum") / F.col("s.num_ratings")).alias("avg_rating"))
    ranked = top_n(stats.where(F.col("num_ratings") >= min_count),
                   [F.col("avg_rating").desc(), F.col("book_title").asc()], n)
    return ranked.select("rank", "book_title", "num_ratings", "avg_rating")


def streaming_popular_books(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            min_count: int = 201, n: int = 20) -> DataFrame:
    """Stream all ratings until caught up; return the top ``n`` titles with more than 200 ratings."""
    root = work_dir or scratch_path(spark, "popular_books_stream")
    run_until_caught_up(start(spark, data_dir, data_dir, f"{root}/checkpoint", f"{root}/sink"))
    return current_ranking(spark, f"{root}/sink", min_count, n)


STREAMING_POPULAR_BOOKS_SQL = """
SELECT row_number() OVER (ORDER BY avg_rating DESC, book_title)::INTEGER AS rank, * FROM (
  SELECT b.book_title, count(r.book_rating) AS num_ratings, avg(r.book_rating) AS avg_rating
  FROM ratings r JOIN readers u ON r.user_id = u.user_id JOIN books b ON r.isbn = b.isbn
  GROUP BY 1 HAVING count(r.book_rating) > 200 ORDER BY avg_rating DESC, book_title LIMIT 20)
"""
