"""Ratings over time, from the ratings table and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookrank.operators.cleaning import repair_shifted_books
from bookrank.operators.ranking import group_positions
from bookrank.operators.updates import KEY, base_ratings
from bookrank.plans.common import table
from bookrank.plans.sql_snippets import REPAIRED_BOOKS
from bookrank.sources.storage import scratch_path, write_parquet


def rating_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """From when to when each rating stood, written as a table.

    A rating from the ratings table has no start; the present one has no end. Changes are
    ordered by their event time, so late and repeated deliveries make no difference.
    """
    base = base_ratings(table(spark, data_dir, "ratings")).select(
        *KEY, "book_rating", F.lit("upsert").alias("op"), F.lit(None).cast("bigint").alias("update_id"),
        F.lit(None).cast("timestamp").alias("changed_at"))
    # Copies of a redelivered change belong to one pair and are equal in these columns.
    changes = (table(spark, data_dir, "rating_updates").select(*KEY, "book_rating", "op", "update_id", "changed_at")
               .repartition(*KEY).dropDuplicates([*KEY, "update_id"]))
    in_time = Window.partitionBy(*KEY).orderBy(F.col("changed_at").asc_nulls_first(), "update_id")
    periods = (base.unionByName(changes).withColumn("valid_to", F.lead("changed_at").over(in_time))
               .where((F.col("op") == "upsert") & ~F.coalesce(F.col("changed_at") == F.col("valid_to"), F.lit(False)))
               .withColumn("period", F.row_number().over(in_time)))
    return write_parquet(periods.select(*KEY, "period", "book_rating", "update_id", F.col("changed_at").alias("valid_from"), "valid_to"),
                         output_dir or scratch_path(spark, "rating_history"))


RATING_HISTORY_SQL = """
WITH e AS (SELECT user_id, isbn, max(book_rating) AS book_rating, 'upsert' AS op, NULL::BIGINT AS update_id, NULL::TIMESTAMP AS changed_at
           FROM ratings GROUP BY 1, 2
           UNION ALL SELECT DISTINCT user_id, isbn, book_rating, op, update_id, changed_at::TIMESTAMP FROM rating_updates),
p AS (SELECT *, lead(changed_at) OVER (PARTITION BY user_id, isbn ORDER BY changed_at NULLS FIRST, update_id) AS valid_to FROM e)
SELECT user_id, isbn, row_number() OVER (PARTITION BY user_id, isbn ORDER BY changed_at NULLS FIRST, update_id) AS period,
       book_rating, update_id, changed_at AS valid_from, valid_to
FROM p WHERE op = 'upsert' AND (changed_at IS NULL OR valid_to IS NULL OR changed_at <> valid_to)
"""


def monthly_title_chart(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` titles that most readers rated in each month of the change feed, with their place in the month before.

    Months are UTC calendar months of the event time. A reader counts once per title and month.
    """
    books = repair_shifted_books(table(spark, data_dir, "books")).select("isbn", "book_title")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86400).cast("int"))
    rated = (table(spark, data_dir, "rating_updates").where("op = 'upsert'").join(books, "isbn")
             .select(F.trunc(day, "month").alias("month"), "book_title", "user_id").distinct()
             .groupBy("month", "book_title").agg(F.count(F.lit(1)).alias("n_readers")))
    places = group_positions(rated, ["month"], [F.col("n_readers").desc(), F.col("book_title")], pos_col="rank", size_col=None)
    places = places.withColumn("rank", F.col("rank").cast("int"))
    before = places.select(F.add_months("month", 1).alias("month"), "book_title", F.col("rank").alias("previous_rank"))
    return (places.where(F.col("rank") <= n).join(before, ["month", "book_title"], "left")
            .select("month", "rank", "book_title", "n_readers", "previous_rank"))


MONTHLY_TITLE_CHART_SQL = """
WITH c AS (SELECT date_trunc('month', changed_at::TIMESTAMP)::DATE AS month, book_title, count(DISTINCT user_id) AS n_readers
           FROM rating_updates u JOIN (""" + REPAIRED_BOOKS + """) b ON b.isbn = u.isbn WHERE op = 'upsert' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n_readers DESC, book_title) AS rank FROM c)
SELECT r.month, r.rank, r.book_title, r.n_readers, p.rank AS previous_rank
FROM r LEFT JOIN r p ON p.book_title = r.book_title AND p.month + INTERVAL 1 MONTH = r.month WHERE r.rank <= 10
"""
