"""Typed access to the raw tables of the ratings workload.

Every table is read with an explicit schema so that ISBNs stay text (leading
zeros and the check letter ``X`` survive) and types never depend on inference.
Tables are stored as ``<folder>/<name>.parquet``; any Hadoop-compatible URI
works as the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("age", T.DoubleType()),
])

BOOKS_SCHEMA = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("book_title", T.StringType()),
    T.StructField("book_author", T.StringType()),
    T.StructField("year_of_publication", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("image_url_s", T.StringType()),
    T.StructField("image_url_m", T.StringType()),
    T.StructField("image_url_l", T.StringType()),
])

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("book_rating", T.IntegerType()),
])

RATING_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("book_rating", T.IntegerType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "readers": READERS_SCHEMA,
    "books": BOOKS_SCHEMA,
    "ratings": RATINGS_SCHEMA,
    "rating_updates": RATING_UPDATES_SCHEMA,
    "books_csv_lines": CSV_LINES_SCHEMA,
}

# Columns without which no job can run, per core table.
REQUIRED_COLUMNS = {
    "readers": ("user_id",),
    "books": ("isbn", "book_title"),
    "ratings": ("user_id", "isbn", "book_rating"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, typed: bool = True) -> DataFrame:
    """Read one table; with ``typed`` the known schema is enforced."""
    reader = spark.read
    if typed and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def check_required_columns(tables: dict[str, DataFrame]) -> None:
    """Raise ``ValueError`` naming every required column that is missing."""
    missing = []
    for name, cols in REQUIRED_COLUMNS.items():
        if name not in tables:
            missing.append(f"{name} (table)")
            continue
        present = set(tables[name].columns)
        missing.extend(f"{name}.{c}" for c in cols if c not in present)
    if missing:
        raise ValueError("missing required columns: " + ", ".join(missing))


def load_dataset(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three core tables, checked for their required columns.

    The check runs on the stored schemas before any typed projection, so a
    table without a required column fails here instead of deep inside a job.
    """
    raw = {name: spark.read.parquet(table_path(folder, name)) for name in REQUIRED_COLUMNS}
    check_required_columns(raw)
    return {name: read_table(spark, folder, name) for name in REQUIRED_COLUMNS}


CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n", "mode": "PERMISSIVE"}
# Texts that stand for a missing value where nothing else is in the field.
MISSING_VALUES = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")


def read_csv_text(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = MISSING_VALUES) -> DataFrame:
    """Headered CSV files as text columns, kept exactly as stored; fields that are just a missing value become null.

    Quoted fields may hold line breaks, so a file is read by one task: large tables
    should come as many files. Header names are normalised (trimmed, lower case, ``-`` to ``_``).
    """
    from pyspark.sql import functions as F

    from bookrank.operators.cleaning import normalize_column_names

    raw = normalize_column_names(spark.read.options(**CSV_OPTIONS).csv(path))
    return raw.select(*[F.when(~F.col(c).isin(*null_tokens), F.col(c)).alias(c) for c in raw.columns])


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   null_tokens: tuple[str, ...] = ("", "NA", "n/a", "null")) -> DataFrame:
    """Headered CSV scan: everything read as text, then missing tokens nulled and cast.

    Quotes inside quoted fields are doubled, as spreadsheet exports write them.
    Header names are normalised (trimmed, lower case, ``-`` to ``_``) before
    they are matched to ``schema``.
    """
    from pyspark.sql import functions as F

    from bookrank.operators.cleaning import normalize_column_names

    raw = normalize_column_names(spark.read.options(**CSV_OPTIONS).csv(path))
    lowered = {t.lower() for t in null_tokens}
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            text = F.col(field.name)
            cleaned = F.when(F.lower(F.trim(text)).isin(*lowered), F.lit(None)).otherwise(text)
            if isinstance(field.dataType, T.StringType):
                cols.append(cleaned.alias(field.name))
            else:
                # Through double so that '1999.0' becomes 1999; NaN is not a value.
                as_double = F.trim(cleaned).try_cast("double")
                as_double = F.when(F.isnan(as_double), F.lit(None)).otherwise(as_double)
                cols.append(as_double.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
