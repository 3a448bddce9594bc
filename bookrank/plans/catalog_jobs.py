"""Titles, works and ISBNs: what the catalog knows beyond single editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookrank.functions import isbn as codes
from bookrank.functions.text import comparable_text
from bookrank.operators.cleaning import repair_shifted_books
from bookrank.plans.common import core_tables, table
from bookrank.plans.sql_snippets import REPAIRED_BOOKS
from bookrank.sources.storage import scratch_path, write_parquet


def title_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One card per title: author, cover image, number of editions and how its ratings are spread.

    Author and cover come from the lowest ISBN (that has a cover). Ratings are totalled per
    ISBN first, so only one row per book meets the catalog. Titles without ratings get zeros.
    """
    t = core_tables(spark, data_dir)
    stars = range(11)
    # Dealt out by book first: a task then holds totals of its own books only, not of most books.
    per_isbn = (t["ratings"].join(t["readers"].select("user_id"), "user_id").select("isbn", "book_rating").repartition("isbn").groupBy("isbn")
                .agg(F.count("book_rating").alias("num"), F.sum("book_rating").alias("total"),
                     *[F.count_if(F.col("book_rating") == k).alias(f"n{k}") for k in stars]))
    # In a shifted row every field sits one column to the left.
    cover = F.when(F.col("repaired"), F.col("image_url_m")).otherwise(F.col("image_url_l"))
    books = repair_shifted_books(t["books"]).withColumn("cover", cover)
    sums = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return (books.join(per_isbn, "isbn", "left").groupBy("book_title")
            .agg(F.min(F.struct("isbn", "book_author")).alias("first"),
                 F.min(F.when(F.col("cover").isNotNull(), F.struct("isbn", "cover"))).alias("pictured"),
                 F.count(F.lit(1)).alias("n_editions"), sums("num").alias("num_ratings"), F.sum("total").alias("total"),
                 F.array(*[sums(f"n{k}") for k in stars]).alias("rating_counts"))
            .select("book_title", "first.isbn", "first.book_author", F.col("pictured.cover").alias("cover_url"), "n_editions",
                    "num_ratings", F.when(F.col("num_ratings") > 0, F.col("total") / F.col("num_ratings")).alias("avg_rating"),
                    "rating_counts"))


TITLE_CARDS_SQL = """
WITH b AS (SELECT r.isbn, r.book_title, r.book_author, CASE WHEN r.repaired THEN o.image_url_m ELSE o.image_url_l END AS cover
           FROM (""" + REPAIRED_BOOKS + """) r JOIN books o ON o.isbn = r.isbn),
e AS (SELECT book_title, min(isbn) AS isbn, arg_min(cover, isbn) FILTER (cover IS NOT NULL) AS cover_url, count(*) AS n_editions FROM b GROUP BY 1),
r AS (SELECT b.book_title, count(book_rating) AS num, avg(book_rating) AS mean, """ + ", ".join(
    f"count(*) FILTER (book_rating = {k}) AS n{k}" for k in range(11)) + """
      FROM ratings JOIN readers USING (user_id) JOIN b ON b.isbn = ratings.isbn GROUP BY 1)
SELECT e.book_title, e.isbn, b.book_author, e.cover_url, e.n_editions, coalesce(num, 0) AS num_ratings, mean AS avg_rating,
       [""" + ", ".join(f"coalesce(n{k}, 0)" for k in range(11)) + """] AS rating_counts
FROM e JOIN b ON b.isbn = e.isbn LEFT JOIN r ON r.book_title = e.book_title
"""


def link_editions_to_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edition with its work: editions whose title and author differ only in case and white space.

    A work is named by its lowest ISBN. A missing author equals only a missing author.
    """
    books = (repair_shifted_books(table(spark, data_dir, "books")).select("isbn", "book_title", "book_author")
             .withColumns({"_title": comparable_text("book_title"),
                           "_author": F.coalesce(F.concat(F.lit("by "), comparable_text("book_author")), F.lit(""))}))
    works = books.groupBy("_title", "_author").agg(F.min(F.struct("isbn", "book_title", "book_author")).alias("work"),
                                                   F.count(F.lit(1)).alias("n_editions"))
    return (books.select("isbn", "_title", "_author").join(works, ["_title", "_author"])
            .select("isbn", F.col("work.isbn").alias("work_id"), "work.book_title", "work.book_author", "n_editions"))


_PLAIN = "lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"
LINK_EDITIONS_TO_WORKS_SQL = ("SELECT isbn, min(isbn) OVER w AS work_id, first_value(book_title) OVER w AS book_title, "
                              "first_value(book_author) OVER w AS book_author, count(*) OVER w AS n_editions "
                              "FROM (" + REPAIRED_BOOKS + ") WINDOW w AS (PARTITION BY " + _PLAIN.format(c="book_title") + ", "
                              + _PLAIN.format(c="book_author") + " ORDER BY isbn ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)")


def recover_orphan_ratings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ratings whose ISBN is not in the catalog, matched to the book that the ISBN names when written differently.

    ``status`` tells recovered ratings, books that the catalog lacks and mistyped ISBNs apart.
    All ratings are written to ``output_dir``, recovered ones under the ISBN of their book; there,
    ``stored_isbn`` and ``status`` are null for ratings that needed no search.
    """
    ratings, books = (table(spark, data_dir, name) for name in ("ratings", "books"))
    code = codes.compact_isbn("isbn")
    known = (books.select("isbn", codes.same_book_key(code).alias("key")).where("key IS NOT NULL")
             .groupBy("key").agg(F.min("isbn").alias("matched_isbn")))
    # Each unknown ISBN is looked up once, however many ratings carry it.
    unknown = (ratings.select("isbn").distinct().join(books.select("isbn"), "isbn", "left_anti")
               .select("isbn", code.alias("code")).withColumn("key", codes.same_book_key(F.col("code"))))
    valid = codes.is_isbn10(F.col("code")) | codes.is_isbn13(F.col("code"))
    found = unknown.join(known, "key", "left").select("isbn", "matched_isbn", F.when(F.col("matched_isbn").isNotNull(), "recovered")
                                                     .when(valid, "missing_book").otherwise("invalid_isbn").alias("status"))
    written = write_parquet(
        ratings.join(found, "isbn", "left").select(
            "user_id", F.coalesce("matched_isbn", "isbn").alias("isbn"), "book_rating",
            F.when(F.col("status").isNotNull(), F.col("isbn")).alias("stored_isbn"), "status"),
        output_dir or scratch_path(spark, "recovered_ratings"))
    return written.where("status IS NOT NULL").select(
        "user_id", F.col("stored_isbn").alias("isbn"), "book_rating",
        F.when(F.col("status") == "recovered", F.col("isbn")).alias("matched_isbn"), "status")
