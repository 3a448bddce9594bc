"""Catalog and reader cleaning jobs, and the two cleaned interaction tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookrank.functions import text as tx
from bookrank.operators import cleaning as cl
from bookrank.operators.profiling import iqr_fences, missing_values
from bookrank.plans.common import CURRENT_YEAR, SEED, cleaned, core_tables, table
from bookrank.plans.sql_snippets import (COUNTRY_APP, COUNTRY_SCRIPT, NORM, PARSE_INT,
                                         REPAIRED_BOOKS, SCRIPT_YEAR)
from bookrank.operators.cleaning import join_interactions
from bookrank.sources.storage import scratch_path, write_parquet

log = logging.getLogger(__name__)


def normalize_book_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, author and publisher in batch form: spaces to '_', stripped, lower case."""
    books = table(spark, data_dir, "books")
    return cl.normalize_book_text(books).select("isbn", "book_title", "book_author", "publisher")


NORMALIZE_BOOK_TEXT_SQL = ("SELECT isbn, " + NORM.format(c="book_title") + " AS book_title, "
                           + NORM.format(c="book_author") + " AS book_author, "
                           + NORM.format(c="publisher") + " AS publisher FROM books")


def reader_country_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country as the stripped last comma field; placeholders become 'other'."""
    return table(spark, data_dir, "readers").select("user_id", tx.country_script("location").alias("country"))


READER_COUNTRY_SCRIPT_SQL = "SELECT user_id, " + COUNTRY_SCRIPT.format(c="location") + " AS country FROM readers"


def reader_country_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country as the text after the last ', '; exact '' or 'n/a' become 'other'."""
    return table(spark, data_dir, "readers").select("user_id", tx.country_app("location").alias("country"))


READER_COUNTRY_APP_SQL = "SELECT user_id, " + COUNTRY_APP.format(c="location") + " AS country FROM readers"


def repair_shifted_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows with shifted exports repaired, flagged by ``repaired``."""
    books = table(spark, data_dir, "books")
    return cl.repair_shifted_books(books).select(
        "isbn", "book_title", "book_author", "year_of_publication", "publisher", "repaired")


REPAIR_SHIFTED_BOOKS_SQL = REPAIRED_BOOKS


def clean_publication_year(spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Year text as an integer in ``[1000, current_year]``, else null."""
    books = table(spark, data_dir, "books")
    return books.select("isbn", tx.script_year("year_of_publication", current_year).alias("year_of_publication"))


CLEAN_PUBLICATION_YEAR_SQL = ("SELECT isbn, " + SCRIPT_YEAR.format(c="year_of_publication")
                              + " AS year_of_publication FROM books")


def invalid_year_rows(spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Catalog rows whose year is unusable, with the reason."""
    books = table(spark, data_dir, "books")
    reason = tx.year_problem("year_of_publication", current_year)
    return (books.select("isbn", "year_of_publication", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


INVALID_YEAR_ROWS_SQL = ("SELECT isbn, year_of_publication, reason FROM (SELECT isbn, year_of_publication, "
                         "CASE WHEN y IS NULL THEN 'not_a_number' WHEN y < 1000 THEN 'too_old' "
                         "WHEN y > 2025 THEN 'in_future' END AS reason FROM (SELECT *, "
                         + PARSE_INT.format(c="year_of_publication") + " AS y FROM books)) WHERE reason IS NOT NULL")


def clean_reader_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages outside ``[10, 90]`` nulled; every reader kept."""
    return table(spark, data_dir, "readers").select("user_id", tx.limit_range("age", 10, 90).alias("age"))


CLEAN_READER_AGE_SQL = "SELECT user_id, CASE WHEN age BETWEEN 10 AND 90 THEN age END AS age FROM readers"


def impute_reader_age(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Missing (or implausible) reader ages filled with a seeded whole number near the median."""
    return cl.impute_reader_age(table(spark, data_dir, "readers"), seed)


def age_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers whose raw age lies strictly outside the 1.5 IQR fences."""
    readers = table(spark, data_dir, "readers")
    _, _, lo, hi = iqr_fences(readers, "age")
    if lo is None:
        return readers.where(F.lit(False)).select(
            "user_id", "age", F.lit(None).cast("double").alias("lower_fence"),
            F.lit(None).cast("double").alias("upper_fence"))
    return (readers.where((F.col("age") < lo) | (F.col("age") > hi))
            .select("user_id", "age", F.lit(lo).alias("lower_fence"), F.lit(hi).alias("upper_fence")))


AGE_OUTLIERS_SQL = """
WITH f AS (SELECT quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.75) AS q3 FROM readers)
SELECT user_id, age, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM readers, f WHERE age < q1 - 1.5 * (q3 - q1) OR age > q3 + 1.5 * (q3 - q1)
"""


def fill_book_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null author and publisher replaced by fixed placeholders."""
    return cl.fill_book_placeholders(table(spark, data_dir, "books")).select("isbn", "book_author", "publisher")


FILL_BOOK_PLACEHOLDERS_SQL = ("SELECT isbn, coalesce(book_author, 'Unknown Author') AS book_author, "
                              "coalesce(publisher, 'Unknown Publisher') AS publisher FROM books")


def first_edition_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalog row per stored title: the edition with the smallest ISBN.

    ``min_by`` is an ordinary aggregate with partial aggregation, so a title
    with very many editions costs no more than a count.
    """
    books = table(spark, data_dir, "books")
    first = F.min_by(F.struct("isbn", "book_author", "year_of_publication", "publisher"), F.col("isbn"))
    return (books.groupBy("book_title")
            .agg(first.alias("f"), F.count(F.lit(1)).alias("n_editions"))
            .select("book_title", "f.isbn", "f.book_author", "f.year_of_publication", "f.publisher",
                    "n_editions"))


FIRST_EDITION_PER_TITLE_SQL = """
SELECT book_title, isbn, book_author, year_of_publication, publisher, n_editions FROM (
  SELECT *, row_number() OVER (PARTITION BY book_title ORDER BY isbn) AS rn,
         count(*) OVER (PARTITION BY book_title) AS n_editions FROM books) WHERE rn = 1
"""


def orphan_ratings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rating rows dropped by the joins (unknown ISBN and/or reader), written as a quarantine table."""
    t = core_tables(spark, data_dir)
    orphans = cl.orphan_ratings(t["ratings"], t["readers"], t["books"])
    return write_parquet(orphans, output_dir or scratch_path(spark, "orphan_ratings"))


ORPHAN_RATINGS_SQL = """
SELECT r.user_id, r.isbn, r.book_rating,
       CASE WHEN u.user_id IS NULL AND b.isbn IS NULL THEN 'unknown_both'
            WHEN b.isbn IS NULL THEN 'unknown_isbn' ELSE 'unknown_user' END AS reason
FROM ratings r
LEFT JOIN (SELECT DISTINCT user_id FROM readers) u ON r.user_id = u.user_id
LEFT JOIN (SELECT DISTINCT isbn FROM books) b ON r.isbn = b.isbn
WHERE u.user_id IS NULL OR b.isbn IS NULL
"""


def _clean_and_write(spark: SparkSession, data_dir: str, preset: str, output_dir: str | None,
                     report: bool) -> DataFrame:
    t = core_tables(spark, data_dir)  # required columns are checked before the join
    out = cleaned(spark, data_dir, preset)
    written = write_parquet(out, output_dir or scratch_path(spark, f"clean_interactions_{preset}"))
    if report:
        from bookrank.plans.profile_jobs import merged_column_stats
        stats = merged_column_stats(spark, data_dir)
        before = ({c: n for c, (n, _) in stats[1].items()} if stats is not None else
                  join_interactions(t["ratings"], t["readers"], t["books"]))
        null_report(before, written, preset)
    return written


def null_report(before: DataFrame | dict[str, int], after: DataFrame, preset: str) -> dict[str, tuple[int, int]]:
    """Null counts per column before (raw merged rows) and after cleaning, logged and returned.

    ``before`` is the raw merged table or its null counts per column (as
    computed without the wide join by the merged-table profile). One
    single-pass aggregation per table; one row per column reaches the driver.
    """
    counts_before = (before if isinstance(before, dict) else
                     {r["column_name"]: r["nulls"] for r in missing_values({"m": before}).collect()})
    counts_after = {r["column_name"]: r["nulls"] for r in missing_values({"m": after}).collect()}
    result = {c: (counts_before.get(c, 0), counts_after[c]) for c in counts_after}
    for column, (b, a) in sorted(result.items()):
        log.info("clean_interactions_%s null count %s: %d before, %d after", preset, column, b, a)
    return result


def clean_interactions_script(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                              report: bool = True) -> DataFrame:
    """Merged rows cleaned by the batch rules, written as a table.

    With ``report`` the null counts per column before and after cleaning are
    logged (see :func:`null_report`).
    """
    return _clean_and_write(spark, data_dir, "script", output_dir, report)


def clean_interactions_app(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           report: bool = False) -> DataFrame:
    """Merged rows cleaned by the interactive rules (shifted rows repaired), written as a table.

    Required columns are checked before the join. ``report`` logs null counts
    before and after cleaning, as the batch job does by default.
    """
    return _clean_and_write(spark, data_dir, "app", output_dir, report)
