"""Joining and cleaning the three raw tables into one interaction table.

Two rule sets exist. ``script`` is the batch analysis: text normalised to
lower-case underscore form, country placeholders mapped to ``other``, years
limited to ``[1000, current_year]``. ``app`` is the interactive view: titles
kept as stored, shifted catalog rows repaired, exact placeholders only.
Both limit ages to ``[10, 90]`` and fill missing ages with a seeded draw per
reader.

Catalog and reader columns are cleaned on their own (small) tables before the
join, so per-row work on the large rating table is only the join itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookrank.functions import text as tx
from bookrank.functions.keys import seeded_uniform_int

UNKNOWN_AUTHOR = "Unknown Author"
UNKNOWN_PUBLISHER = "Unknown Publisher"
MERGED_COLUMNS = ["user_id", "isbn", "book_rating", "book_title", "book_author",
                  "publisher", "year_of_publication", "age", "country"]
PRESETS = ("script", "app")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Column names trimmed, lower-cased and with ``-`` turned into ``_`` (``Book-Title`` -> ``book_title``)."""
    return df.toDF(*[c.strip().lower().replace("-", "_") for c in df.columns])


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop the named columns that exist; absent names are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def join_interactions(ratings: DataFrame, readers: DataFrame, books: DataFrame) -> DataFrame:
    """Ratings with their reader and book columns: two inner equi-joins.

    Ratings whose user or ISBN is unknown vanish; repeated ratings stay.
    Catalyst prunes the columns a caller does not use down to the scans, and
    AQE picks broadcast or sort-merge per join from runtime sizes and splits
    partitions skewed by very active readers or very popular books.
    """
    return ratings.join(readers, "user_id").join(books, "isbn")


def orphan_ratings(ratings: DataFrame, readers: DataFrame, books: DataFrame) -> DataFrame:
    """Rating rows the inner joins drop, with the reason.

    Two left-anti style lookups written as left joins against distinct keys,
    so each rating keeps its multiplicity.
    """
    known_users = readers.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    known_isbns = books.select("isbn").distinct().withColumn("_isbn_known", F.lit(True))
    flagged = (ratings.join(known_users, "user_id", "left")
               .join(known_isbns, "isbn", "left"))
    user_missing = F.col("_user_known").isNull()
    isbn_missing = F.col("_isbn_known").isNull()
    reason = (F.when(user_missing & isbn_missing, F.lit("unknown_both"))
              .when(isbn_missing, F.lit("unknown_isbn"))
              .when(user_missing, F.lit("unknown_user")))
    return (flagged.where(user_missing | isbn_missing)
            .select("user_id", "isbn", "book_rating", reason.alias("reason")))


def repair_shifted_books(books: DataFrame) -> DataFrame:
    """Undo exports that shifted the author into the title by one column.

    A row is shifted when its year is not all ASCII digits. The title then
    holds ``title;author``, the author column the year and the year column the
    publisher. Adds ``repaired``; applying it twice changes nothing more.
    """
    shifted = ~tx.is_all_digits("year_of_publication") | F.col("year_of_publication").isNull()
    return books.withColumns({
        "book_title": F.when(shifted, tx.text_before_last("book_title", ";")).otherwise(F.col("book_title")),
        "book_author": F.when(shifted, tx.text_after_last("book_title", ";")).otherwise(F.col("book_author")),
        "year_of_publication": F.when(shifted, F.col("book_author")).otherwise(F.col("year_of_publication")),
        "publisher": F.when(shifted, F.col("year_of_publication")).otherwise(F.col("publisher")),
        "repaired": F.coalesce(shifted, F.lit(False)),
    })


def fill_book_placeholders(books: DataFrame, author: str = UNKNOWN_AUTHOR,
                           publisher: str = UNKNOWN_PUBLISHER) -> DataFrame:
    """Null author and publisher become fixed placeholders; empty text is kept."""
    return books.fillna({"book_author": author, "publisher": publisher})


def normalize_book_text(books: DataFrame,
                        cols: tuple[str, ...] = ("book_title", "book_author", "publisher")) -> DataFrame:
    """Apply :func:`bookrank.functions.text.normalize_text` to the text columns."""
    return books.withColumns({c: tx.normalize_text(c) for c in cols if c in books.columns})


def clean_books(books: DataFrame, preset: str, current_year: int = 2025) -> DataFrame:
    """Catalog columns cleaned by one rule set (see module docstring)."""
    if preset == "script":
        cleaned = fill_book_placeholders(normalize_book_text(books))
        year = tx.script_year("year_of_publication", current_year)
    elif preset == "app":
        cleaned = fill_book_placeholders(repair_shifted_books(books))
        year = tx.parse_int_text("year_of_publication")
    else:
        raise ValueError(f"unknown preset {preset!r}; expected one of {PRESETS}")
    return cleaned.select("isbn", "book_title", "book_author", "publisher",
                          year.alias("year_of_publication"))


def clean_readers(readers: DataFrame, preset: str) -> DataFrame:
    """Reader columns: derived country and ages limited to ``[10, 90]``."""
    country = tx.country_script("location") if preset == "script" else tx.country_app("location")
    return readers.select("user_id", tx.limit_range("age", 10, 90).alias("age"),
                          country.alias("country"))


def rating_weights(ratings: DataFrame, readers: DataFrame, books: DataFrame) -> DataFrame:
    """``(user_id, n_rows)``: merged rows per reader, without building the merged table.

    Ratings of known books are counted per reader (partial aggregation, so a
    bulk account is one row per partition) and then matched to readers.
    Reader attributes at rating grain are reader rows weighted by ``n_rows``.
    """
    # Inner joins on the key columns: a repeated catalog key repeats merged rows, so it counts twice here too.
    counted = (ratings.select("user_id", "isbn").join(books.select("isbn"), "isbn")
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows")))
    return counted.join(readers.select("user_id").distinct(), "user_id")


def weighted_band_statistics(df: DataFrame, col: str, weight: str) -> tuple[float | None, float | None]:
    """Exact median and sample standard deviation of ``col`` with rows repeated ``weight`` times."""
    c, w = F.col(col), F.col(weight)
    x = df.where(c.isNotNull())
    row = x.agg(F.percentile(c, 0.5, w).alias("m"), F.sum(w).alias("n"), F.sum(w * c).alias("s1"),
                F.sum(w * c * c).alias("s2")).first()
    if row["m"] is None or not row["n"] or row["n"] < 2:
        return row["m"], None
    var = (row["s2"] - row["s1"] * row["s1"] / row["n"]) / (row["n"] - 1)
    return row["m"], max(var, 0.0) ** 0.5


def band_statistics(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    """Exact median and sample standard deviation of the non-null values.

    ``percentile`` keeps a value-to-count map per partial aggregate, so its
    memory is bounded by the number of distinct values (ages: at most 81 after
    limiting), not by the number of rows. One row returns to the driver.
    """
    row = df.agg(F.percentile(col, 0.5).alias("m"), F.stddev_samp(col).alias("s")).first()
    return row["m"], row["s"]


def impute_random_band(df: DataFrame, col: str, key_cols: list[str], seed: int,
                       median: float | None, sd: float | None) -> DataFrame:
    """Fill nulls of ``col`` with whole numbers in ``[int(m - s), int(m + s)]``.

    The number depends only on ``seed`` and the key columns, so all rows of a
    key get the same value and reruns repeat it. With no known value (or a
    single one, where the sample deviation is undefined) nulls stay null.
    """
    if median is None or sd is None:
        return df
    lo, hi = int(median - sd), int(median + sd)
    draw = seeded_uniform_int(seed, F.lit(lo), F.lit(hi), *key_cols).cast("double")
    return df.withColumn(col, F.coalesce(F.col(col), draw))


def clean_interactions(ratings: DataFrame, readers: DataFrame, books: DataFrame,
                       preset: str = "app", current_year: int = 2025, seed: int = 42) -> DataFrame:
    """The merged, cleaned rating table (one row per joined rating row).

    Age statistics are taken over merged rows (rating grain) after limiting;
    the draw for a missing age is keyed by ``user_id``.
    """
    cleaned_readers = clean_readers(readers, preset)
    merged = join_interactions(ratings.select("user_id", "isbn", "book_rating"), cleaned_readers,
                               clean_books(books, preset, current_year))
    # Rating-grain age statistics from reader rows weighted by their merged-row counts.
    weighted = cleaned_readers.join(rating_weights(ratings, readers, books), "user_id")
    median, sd = weighted_band_statistics(weighted, "age", "n_rows")
    merged = impute_random_band(merged, "age", ["user_id"], seed, median, sd)
    return merged.select(*MERGED_COLUMNS)


def impute_reader_age(readers: DataFrame, seed: int = 42) -> DataFrame:
    """Reader-grain ages: limited to ``[10, 90]``, then nulls filled by the seeded band."""
    limited = readers.select("user_id", tx.limit_range("age", 10, 90).alias("age"))
    median, sd = band_statistics(limited, "age")
    filled = impute_random_band(limited.withColumn("_was_null", F.col("age").isNull()),
                                "age", ["user_id"], seed, median, sd)
    return filled.select("user_id", "age", (F.col("_was_null") & F.col("age").isNotNull()).alias("imputed"))
