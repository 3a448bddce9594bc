"""Loading raw tables, catalog export ingestion and the rating change-feed merge.

Jobs that write take an output folder; without one they write below the
session's shared checkpoint folder. Each result is a pure function of its
inputs and is written with ``overwrite``, so rerunning after a stop leaves
the same table and never applies a change twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookrank.operators.cleaning import join_interactions
from bookrank.operators.updates import apply_changes
from bookrank.sources import catalog_export as cx
from bookrank.sources.storage import scratch_path, write_parquet
from bookrank.sources.tables import REQUIRED_COLUMNS, SCHEMAS, check_required_columns, read_csv_text, read_table, table_path

CORE = ("readers", "books", "ratings")


def load_rating_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read readers, books and ratings with explicit schemas, check them, write typed copies.

    Required columns are checked on the stored schemas before anything is
    written. Returns rows written and columns per table.
    """
    stored = {n: spark.read.parquet(table_path(data_dir, n)) for n in CORE}
    check_required_columns(stored)
    out = output_dir or scratch_path(spark, "typed_tables")
    rows = []
    for name in CORE:
        written = write_parquet(read_table(spark, data_dir, name), f"{out}/{name}")
        rows.append((name, written.count(), len(written.columns)))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns int")


def import_csv_dataset(spark: SparkSession, csv_dir: str, output_dir: str | None = None) -> DataFrame:
    """The merged rating table from CSV files, written as a new table.

    Reads ``readers``, ``ratings`` and ``books`` below ``csv_dir``. A missing
    required column stops the job before the join. Ratings of unknown readers or
    books are left out, repeated ones stay.
    """
    tables = {name: read_csv_text(spark, f"{csv_dir.rstrip('/')}/{name}") for name in CORE}
    check_required_columns(tables)
    typed = {name: table.select(*[
        (F.col(f.name).try_cast(f.dataType) if f.name in table.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in SCHEMAS[name].fields]) for name, table in tables.items()}
    merged = join_interactions(typed["ratings"], typed["readers"], typed["books"])
    columns = [f.name for name in ("readers", "ratings", "books") for f in SCHEMAS[name].fields]
    return write_parquet(merged.select(*dict.fromkeys(columns[:3] + ["isbn", "book_rating"] + columns[3:])),
                         output_dir or scratch_path(spark, "merged_from_csv"))


def parse_catalog_export(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Book records parsed from raw export lines; malformed lines are written to a quarantine table."""
    lines = read_table(spark, data_dir, "books_csv_lines")
    records, quarantine = cx.parse_export_lines(lines)
    write_parquet(quarantine, quarantine_dir or scratch_path(spark, "catalog_quarantine"))
    return records


def upsert_catalog_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The books table with the export merged in by ISBN (latest line wins), written as a new table."""
    records, _ = cx.parse_export_lines(read_table(spark, data_dir, "books_csv_lines"))
    merged = cx.upsert_books(read_table(spark, data_dir, "books"), records)
    return write_parquet(merged, output_dir or scratch_path(spark, "books_upserted"))


def apply_rating_updates(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ratings with the change feed applied (latest change per pair wins), written as a new table."""
    ratings = read_table(spark, data_dir, "ratings")
    updates = read_table(spark, data_dir, "rating_updates")
    return write_parquet(apply_changes(ratings, updates), output_dir or scratch_path(spark, "ratings_updated"))


APPLY_RATING_UPDATES_SQL = """
WITH base AS (SELECT user_id, isbn, max(book_rating) AS book_rating FROM ratings GROUP BY 1, 2),
u AS (SELECT DISTINCT * FROM rating_updates),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, isbn ORDER BY changed_at DESC, update_id DESC) AS rn FROM u) WHERE rn = 1)
SELECT b.user_id, b.isbn, b.book_rating FROM base b
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.user_id = b.user_id AND w.isbn = b.isbn)
UNION ALL SELECT user_id, isbn, book_rating FROM w WHERE op = 'upsert'
"""
