"""Shared inputs of the jobs: typed tables and the cleaned interaction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookrank.operators.cleaning import clean_interactions, join_interactions
from bookrank.sources.tables import load_dataset, read_table

CURRENT_YEAR = 2025
SEED = 42


def core_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """readers, books and ratings, checked for required columns."""
    return load_dataset(spark, data_dir)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw merged rows: ratings joined to readers and books, no cleaning."""
    t = core_tables(spark, data_dir)
    return join_interactions(t["ratings"], t["readers"], t["books"])


def cleaned(spark: SparkSession, data_dir: str, preset: str,
            current_year: int = CURRENT_YEAR, seed: int = SEED) -> DataFrame:
    """The merged table cleaned by one rule set (``script`` or ``app``)."""
    t = core_tables(spark, data_dir)
    return clean_interactions(t["ratings"], t["readers"], t["books"], preset, current_year, seed)


def interaction_rows(spark: SparkSession, data_dir: str, preset: str) -> DataFrame:
    """``(user_id, isbn, book_rating, book_title, book_author)`` of merged rows.

    Only the columns recommenders need: titles (and authors) in the preset's
    form, without the age statistics that full cleaning computes.
    """
    from pyspark.sql import functions as F

    from bookrank.operators.cleaning import UNKNOWN_AUTHOR, normalize_book_text, repair_shifted_books

    t = core_tables(spark, data_dir)
    books = t["books"].select("isbn", "book_title", "book_author", "year_of_publication")
    if preset == "script":
        books = normalize_book_text(books, ("book_title", "book_author"))
    elif preset == "app":
        books = repair_shifted_books(books.withColumns({"publisher": F.lit(None).cast("string")}))
    else:
        raise ValueError(f"unknown preset {preset!r}")
    books = books.select("isbn", "book_title",
                         F.coalesce("book_author", F.lit(UNKNOWN_AUTHOR)).alias("book_author"))
    return (t["ratings"].join(t["readers"].select("user_id"), "user_id").join(books, "isbn")
            .select("user_id", "isbn", "book_rating", "book_title", "book_author"))
