"""Profiles of the raw tables and of the merged rating rows.

Distributions count rating rows (the merged table's grain), so a reader or
book weighs as much as it is rated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bookrank.functions import text as tx
from bookrank.operators import profiling as pf
from bookrank.operators.ranking import group_positions, top_n
from bookrank.plans.common import CURRENT_YEAR, cleaned, core_tables, merged_rows, table
from bookrank.plans.sql_snippets import (APP_ROWS, COUNTRY_SCRIPT, MERGED, NORM, PARSE_INT, SCRIPT_ROWS,
                                         SCRIPT_YEAR)
from bookrank.sources.storage import materialize

ALL_TABLES = ("readers", "books", "ratings", "rating_updates", "books_csv_lines")
CORE = ("readers", "books", "ratings")


def _tables(spark, data_dir, names):
    return {n: table(spark, data_dir, n) for n in names}


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of every input table."""
    return pf.table_overview(_tables(spark, data_dir, ALL_TABLES))


TABLE_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS n_columns FROM {t}" for t in ALL_TABLES)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type and non-null count of each column of the core tables."""
    return pf.column_info(_tables(spark, data_dir, CORE))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """True nulls and null share per column of the core tables."""
    return pf.missing_values(_tables(spark, data_dir, CORE))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per column of the core tables."""
    return pf.distinct_values(_tables(spark, data_dir, CORE))


def approx_distinct_values(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog distinct estimates per column, exact for small columns."""
    return pf.approx_distinct_values(_tables(spark, data_dir, CORE), lg_k=lg_k)


_COLS = {
    "readers": ["user_id", "location", "age"],
    "books": ["isbn", "book_title", "book_author", "year_of_publication", "publisher",
              "image_url_s", "image_url_m", "image_url_l"],
    "ratings": ["user_id", "isbn", "book_rating"],
}
MISSING_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct FROM {t}"
    for t, cols in _COLS.items() for c in cols)
DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM {t}"
    for t, cols in _COLS.items() for c in cols)
_TYPES = {"user_id": "bigint", "age": "double", "book_rating": "int"}
COLUMN_INFO_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1}::INTEGER AS position, "
    f"'{_TYPES.get(c, 'string')}' AS data_type, count({c}) AS non_null FROM {t}"
    for t, cols in _COLS.items() for i, c in enumerate(cols))

_KEYS = {"readers": "user_id", "books": "isbn", "ratings": "user_id,isbn", "rating_updates": "update_id"}


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows per table over all columns and over the natural key."""
    frames = []
    for name, key in _KEYS.items():
        df = table(spark, data_dir, name)
        all_cols = pf.duplicate_count(df).withColumnRenamed("duplicates", "duplicates_all")
        by_key = pf.duplicate_count(df, key.split(",")).withColumnRenamed("duplicates", "duplicates_key")
        frames.append(all_cols.join(by_key).select(F.lit(name).alias("table_name"),
                                                   F.lit(key).alias("key_columns"),
                                                   "duplicates_all", "duplicates_key"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_columns, "
    f"(SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {t} GROUP BY ALL_COLS))::BIGINT AS duplicates_all, "
    f"(SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM {t} GROUP BY {k}))::BIGINT AS duplicates_key"
    .replace("ALL_COLS", {"readers": "user_id, location, age",
                          "books": ", ".join(_COLS["books"]),
                          "ratings": "user_id, isbn, book_rating",
                          "rating_updates": "update_id, user_id, isbn, book_rating, op, changed_at, received_at"}[t])
    for t, k in _KEYS.items())


MERGED_COLUMNS = ["user_id", "location", "age", "isbn", "book_rating", "book_title", "book_author",
                  "year_of_publication", "publisher", "image_url_s", "image_url_m", "image_url_l"]


def _unique_key(df: DataFrame, key: str) -> bool:
    return df.groupBy(key).count().where(F.col("count") > 1).limit(1).count() == 0


def merged_column_stats(spark: SparkSession, data_dir: str) -> tuple[int, dict, int] | None:
    """``(n_rows, {column: (nulls, distinct)}, duplicate_rows)`` of the raw merged rows, or ``None``.

    With readers and books unique by key, a merged row is its rating row plus
    columns that depend only on the reader or the book. So the figures never
    need the wide join: rating columns are counted on the matched rating
    rows, reader and book columns on the (small) dimension rows weighted by
    how many matched ratings each has, and duplicate merged rows are
    duplicate matched rating rows. Returns ``None`` when a key repeats.
    """
    t = core_tables(spark, data_dir)
    ratings, readers, books = t["ratings"], t["readers"], t["books"]
    if not (_unique_key(readers, "user_id") and _unique_key(books, "isbn")):
        return None
    matched = (ratings.join(readers.select("user_id"), "user_id", "left_semi")
               .join(books.select("isbn"), "isbn", "left_semi")).cache()
    n_rows = matched.count()
    per_user = matched.groupBy("user_id").agg(F.count(F.lit(1)).alias("_w"))
    per_isbn = matched.groupBy("isbn").agg(F.count(F.lit(1)).alias("_w"))
    sides = [(matched.withColumn("_w", F.lit(1)), ["user_id", "isbn", "book_rating"]),
             (readers.join(per_user, "user_id"), ["location", "age"]),
             (books.join(per_isbn, "isbn"), ["book_title", "book_author", "year_of_publication", "publisher",
                                              "image_url_s", "image_url_m", "image_url_l"])]
    stats = {}
    for df, cols in sides:
        row = df.agg(*[F.sum(F.when(F.col(c).isNull(), F.col("_w")).otherwise(0)).alias(f"n_{c}") for c in cols],
                     *[F.count_distinct(c).alias(f"d_{c}") for c in cols]).first()
        stats.update({c: (row[f"n_{c}"] or 0, row[f"d_{c}"]) for c in cols})
    dups = pf.duplicate_count(matched.select("user_id", "isbn", "book_rating")).first()["duplicates"]
    matched.unpersist()
    return n_rows, stats, dups


def merged_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw merged rows: type, nulls, null share, distinct values; plus duplicates.

    Computed from :func:`merged_column_stats` (no wide join) when readers and
    books are unique by key; otherwise profiled on the materialised join.
    """
    computed = merged_column_stats(spark, data_dir)
    if computed is None:
        return _profile_wide(merged_rows(spark, data_dir).select(*MERGED_COLUMNS))
    n_rows, stats, dups = computed
    t = core_tables(spark, data_dir)
    types = {f.name: f.dataType.simpleString()
             for name in ("readers", "books", "ratings") for f in t[name].schema.fields}
    rows = [(c, types[c], n_rows, n_rows - stats[c][0], stats[c][0],
             100.0 * stats[c][0] / n_rows if n_rows else None, stats[c][1], dups) for c in MERGED_COLUMNS]
    return spark.createDataFrame(rows, "column_name string, data_type string, n_rows bigint, non_null bigint, "
                                       "nulls bigint, null_pct double, distinct_values bigint, duplicate_rows bigint")


def _profile_wide(merged: DataFrame) -> DataFrame:
    """The same profile computed on the materialised merged rows."""
    spark = merged.sparkSession
    merged = merged.cache()
    n_rows = merged.count()
    nulls = {r["column_name"]: r["nulls"] for r in pf.missing_values({"m": merged}).collect()}
    distinct = {r["column_name"]: r["n_distinct"] for r in pf.distinct_values({"m": merged}).collect()}
    dups = pf.duplicate_count(merged).first()["duplicates"]
    types = {f.name: f.dataType.simpleString() for f in merged.schema.fields}
    merged.unpersist()
    rows = [(c, types[c], n_rows, n_rows - nulls[c], nulls[c], 100.0 * nulls[c] / n_rows if n_rows else None,
             distinct[c], dups) for c in merged.columns]
    return spark.createDataFrame(rows, "column_name string, data_type string, n_rows bigint, non_null bigint, "
                                       "nulls bigint, null_pct double, distinct_values bigint, duplicate_rows bigint")


MERGED_TABLE_PROFILE_SQL = "WITH m AS (" + MERGED + ")\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_TYPES.get(c, 'string')}' AS data_type, count(*) AS n_rows, "
    f"count({c}) AS non_null, count(*) - count({c}) AS nulls, 100.0 * (count(*) - count({c})) / count(*) AS null_pct, "
    f"count(DISTINCT {c}) AS distinct_values, "
    f"(SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM m GROUP BY ALL)) AS duplicate_rows FROM m"
    for c in MERGED_COLUMNS).replace("GROUP BY ALL", "GROUP BY " + ", ".join(MERGED_COLUMNS))


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged rating rows and explicit (non-zero) ratings per reader."""
    m = merged_rows(spark, data_dir)
    return m.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("book_rating").isNotNull() & (F.col("book_rating") != 0)).alias("n_explicit"))


RATINGS_PER_USER_SQL = ("SELECT user_id, count(*) AS n_rows, count(*) FILTER (WHERE book_rating <> 0) AS n_explicit "
                        "FROM (" + MERGED + ") GROUP BY user_id")


def _weighted_ages(spark, data_dir):
    """``(age, n_rows)``: merged rows per reader age (rating grain, no wide join), written once for all figures."""
    from bookrank.operators.cleaning import rating_weights
    t = core_tables(spark, data_dir)
    weighted = t["readers"].select("user_id", "age").join(rating_weights(t["ratings"], t["readers"], t["books"]), "user_id")
    return materialize(weighted.groupBy("age").agg(F.sum("n_rows").alias("n_rows")), "age-counts")


def _ages(spark, data_dir):
    return merged_rows(spark, data_dir).select("age")


def age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age statistics over rating rows, raw and limited to ``[10, 90]``."""
    ages = _weighted_ages(spark, data_dir)
    raw = pf.weighted_summary(ages, "age", "n_rows").select(F.lit("raw").alias("stage"), "*")
    limited = pf.weighted_summary(ages.select(tx.limit_range("age").alias("age"), "n_rows"), "age", "n_rows").select(
        F.lit("limited").alias("stage"), "*")
    return raw.unionByName(limited)


AGE_SUMMARY_SQL = """
WITH m AS (""" + MERGED + """),
s AS (SELECT 'raw' AS stage, age FROM m UNION ALL
      SELECT 'limited', CASE WHEN age BETWEEN 10 AND 90 THEN age END FROM m)
SELECT stage, count(age) AS n, min(age) AS min, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
       quantile_cont(age, 0.75) AS q3, max(age) AS max, avg(age) AS mean, stddev_samp(age) AS sd
FROM s GROUP BY stage
"""


def age_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of rating-row ages, raw and limited."""
    ages = _weighted_ages(spark, data_dir)
    raw = pf.weighted_box_stats(ages, "age", "n_rows").select(F.lit("raw").alias("stage"), "*")
    limited = pf.weighted_box_stats(ages.select(tx.limit_range("age").alias("age"), "n_rows"), "age",
                                    "n_rows").select(F.lit("limited").alias("stage"), "*")
    return raw.unionByName(limited)


AGE_BOX_STATS_SQL = """
WITH m AS (""" + MERGED + """),
s AS (SELECT 'raw' AS stage, age FROM m UNION ALL
      SELECT 'limited', CASE WHEN age BETWEEN 10 AND 90 THEN age END FROM m),
q AS (SELECT stage, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q3
      FROM s GROUP BY stage)
SELECT q.stage, q1, median, q3,
       min(age) FILTER (WHERE age >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(age) FILTER (WHERE age <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE age < q1 - 1.5 * (q3 - q1) OR age > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM s JOIN q USING (stage) GROUP BY q.stage, q1, median, q3
"""


def age_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per limited reader age."""
    ages = _weighted_ages(spark, data_dir).select(tx.limit_range("age").alias("age"), "n_rows")
    return (ages.where(F.col("age").isNotNull()).groupBy("age")
            .agg(F.sum("n_rows").cast("bigint").alias("n_rows")))


AGE_VALUE_COUNTS_SQL = ("SELECT age, count(*) AS n_rows FROM (SELECT CASE WHEN age BETWEEN 10 AND 90 THEN age END AS age "
                        "FROM (" + MERGED + ")) WHERE age IS NOT NULL GROUP BY age")


def approx_age_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of rating-row ages from one ``percentile_approx`` sketch (rank error ~1/accuracy)."""
    ages = _ages(spark, data_dir)
    qs = [0.25, 0.5, 0.75]
    est = ages.agg(F.percentile_approx("age", qs, accuracy).alias("q"))
    return est.select(F.posexplode("q").alias("i", "age_est")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("p"),
        F.col("age_est").cast("double"))


def year_value_counts(spark: SparkSession, data_dir: str, min_rows: int = 101,
                      current_year: int = CURRENT_YEAR) -> DataFrame:
    """Batch-rule publication years held by more than 100 rating rows (from per-book totals)."""
    from bookrank.operators.popularity import group_totals
    books = core_tables(spark, data_dir)["books"].select(
        "isbn", tx.script_year("year_of_publication", current_year).alias("year_of_publication"))
    stats = group_totals(_book_totals(spark, data_dir), books, ["year_of_publication"])
    return (stats.where(F.col("year_of_publication").isNotNull() & (F.col("n_rows") >= min_rows))
            .select("year_of_publication", F.col("n_rows").cast("bigint").alias("n_rows")))


YEAR_VALUE_COUNTS_SQL = ("SELECT year_of_publication, count(*) AS n_rows FROM (SELECT "
                         + SCRIPT_YEAR.format(c="year_of_publication") + " AS year_of_publication FROM ("
                         + MERGED + ")) WHERE year_of_publication IS NOT NULL GROUP BY 1 HAVING count(*) > 100")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit ratings 1..10 over rating rows, with their share in percent."""
    m = merged_rows(spark, data_dir).where(F.col("book_rating").isNotNull() & (F.col("book_rating") != 0))
    counts = m.groupBy("book_rating").agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("book_rating", "n_rows", (F.lit(100.0) * F.col("n_rows") / total).alias("pct"))


RATING_DISTRIBUTION_SQL = ("SELECT book_rating, count(*) AS n_rows, 100.0 * count(*) / sum(count(*)) OVER () AS pct "
                           "FROM (" + MERGED + ") WHERE book_rating <> 0 GROUP BY book_rating")


def cleaning_counts(spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR,
                    popular_min: int = 200) -> DataFrame:
    """Rows touched by placeholder countries, missing ages and years; popular-title count.

    Reader flags are counted on reader rows weighted by their merged rows and
    book flags on per-book totals, so the merged table is never built.
    """
    from bookrank.operators.cleaning import rating_weights
    from bookrank.operators.popularity import group_totals
    t = core_tables(spark, data_dir)
    readers = (t["readers"].select("user_id", (tx.country_script("location") == "other").alias("other_country"),
                                   tx.limit_range("age").isNull().alias("null_age"))
               .join(rating_weights(t["ratings"], t["readers"], t["books"]), "user_id"))
    reader_counts = readers.agg(
        F.coalesce(F.sum(F.when(F.col("other_country"), F.col("n_rows"))), F.lit(0)).cast("bigint").alias("other_country_rows"),
        F.coalesce(F.sum(F.when(F.col("null_age"), F.col("n_rows"))), F.lit(0)).cast("bigint").alias("null_age_rows"))
    books = t["books"].select("isbn", tx.script_year("year_of_publication", current_year).isNull().alias("null_year"),
                              tx.normalize_text("book_title").alias("title"))
    totals = _book_totals(spark, data_dir).join(books, "isbn")
    year_counts = totals.agg(F.coalesce(F.sum(F.when(F.col("null_year"), F.col("n_rows"))), F.lit(0))
                             .cast("bigint").alias("null_year_rows"))
    popular = (totals.groupBy("title").agg(F.sum("num_ratings").alias("n"))
               .agg(F.count_if(F.col("n") >= popular_min).alias("popular_titles")))
    return (reader_counts.join(year_counts).join(popular)
            .select("other_country_rows", "null_age_rows", "null_year_rows", "popular_titles"))


CLEANING_COUNTS_SQL = """
WITH m AS (SELECT *, """ + COUNTRY_SCRIPT.format(c="location") + """ AS country,
                  """ + SCRIPT_YEAR.format(c="year_of_publication") + """ AS y,
                  """ + NORM.format(c="book_title") + """ AS title FROM (""" + MERGED + """))
SELECT (SELECT count(*) FROM m WHERE country = 'other') AS other_country_rows,
       (SELECT count(*) FROM m WHERE NOT coalesce(age BETWEEN 10 AND 90, false)) AS null_age_rows,
       (SELECT count(*) FROM m WHERE y IS NULL) AS null_year_rows,
       (SELECT count(*) FROM (SELECT title FROM m GROUP BY title HAVING count(book_rating) >= 200)) AS popular_titles
"""


def _script_rows(spark, data_dir):
    return cleaned(spark, data_dir, "script")


def _top_book_column(spark, data_dir, col: str, n: int) -> DataFrame:
    from bookrank.operators.popularity import group_totals
    stats = group_totals(_book_totals(spark, data_dir), _script_books(spark, data_dir), [col])
    ranked = top_n(stats.select(col, F.col("n_rows").cast("bigint").alias("n_rows")),
                   [F.col("n_rows").desc(), F.col(col).asc()], n)
    return ranked.select("rank", col, "n_rows")


def top_authors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The authors (batch text form) with the most rating rows."""
    return _top_book_column(spark, data_dir, "book_author", n)


TOP_AUTHORS_SQL = ("SELECT row_number() OVER (ORDER BY count(*) DESC, book_author)::INTEGER AS rank, book_author, "
                   "count(*) AS n_rows FROM (" + SCRIPT_ROWS + ") GROUP BY book_author "
                   "ORDER BY n_rows DESC, book_author LIMIT 10")


def top_publishers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The publishers (batch text form) with the most rating rows."""
    return _top_book_column(spark, data_dir, "publisher", n)


TOP_PUBLISHERS_SQL = ("SELECT row_number() OVER (ORDER BY count(*) DESC, publisher)::INTEGER AS rank, publisher, "
                      "count(*) AS n_rows FROM (" + SCRIPT_ROWS + ") GROUP BY publisher "
                      "ORDER BY n_rows DESC, publisher LIMIT 10")


def top_countries_share(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The countries with the most rating rows, each as a percentage of those top ``n``.

    Countries are reader attributes, so reader rows weighted by their merged
    rows give the rating-grain counts without the merged table.
    """
    from bookrank.operators.cleaning import rating_weights
    t = core_tables(spark, data_dir)
    weighted = (t["readers"].select("user_id", tx.country_script("location").alias("country"))
                .join(rating_weights(t["ratings"], t["readers"], t["books"]), "user_id"))
    counts = weighted.groupBy("country").agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
    top = top_n(counts, [F.col("n_rows").desc(), F.col("country").asc()], n)
    return top.select("rank", "country", "n_rows",
                      (F.lit(100.0) * F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy())).alias("share_pct"))


TOP_COUNTRIES_SHARE_SQL = ("SELECT *, 100.0 * n_rows / sum(n_rows) OVER () AS share_pct FROM ("
                           "SELECT row_number() OVER (ORDER BY count(*) DESC, country)::INTEGER AS rank, country, "
                           "count(*) AS n_rows FROM (" + SCRIPT_ROWS + ") GROUP BY country "
                           "ORDER BY n_rows DESC, country LIMIT 5)")


def _script_books(spark, data_dir, current_year: int = CURRENT_YEAR):
    from bookrank.operators.cleaning import clean_books
    return clean_books(core_tables(spark, data_dir)["books"], "script", current_year)


def _book_totals(spark, data_dir):
    from bookrank.operators.popularity import per_book_totals
    t = core_tables(spark, data_dir)
    return per_book_totals(t["ratings"], t["readers"])


def title_author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per (title, author), batch text form, from per-book totals."""
    from bookrank.operators.popularity import group_totals
    stats = group_totals(_book_totals(spark, data_dir), _script_books(spark, data_dir), ["book_title", "book_author"])
    return stats.select("book_title", "book_author", F.col("num_ratings").cast("bigint").alias("num_ratings"),
                        "avg_rating")


TITLE_AUTHOR_STATS_SQL = ("SELECT book_title, book_author, count(book_rating) AS num_ratings, "
                          "avg(book_rating) AS avg_rating FROM (" + SCRIPT_ROWS + ") GROUP BY 1, 2")


def most_rated_title_author(spark: SparkSession, data_dir: str, min_count: int = 50, n: int = 10) -> DataFrame:
    """The (title, author) pairs with the most ratings among those with at least ``min_count``."""
    stats = title_author_stats(spark, data_dir).where(F.col("num_ratings") >= min_count)
    ranked = top_n(stats, [F.col("num_ratings").desc(), "book_title", "book_author"], n)
    return ranked.select("rank", "book_title", "book_author", "num_ratings", "avg_rating",
                         F.concat_ws(" — ", "book_title", "book_author").alias("label"))


MOST_RATED_TITLE_AUTHOR_SQL = ("SELECT row_number() OVER (ORDER BY num_ratings DESC, book_title, book_author)::INTEGER AS rank, "
                               "book_title, book_author, num_ratings, avg_rating, book_title || ' — ' || book_author AS label "
                               "FROM (" + TITLE_AUTHOR_STATS_SQL + ") WHERE num_ratings >= 50 "
                               "ORDER BY num_ratings DESC, book_title, book_author LIMIT 10")


def title_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every app-cleaned rating row with its title's rating count and mean.

    The per-title aggregate is computed once and joined back, rather than as
    a window over each title's rows: a very popular title then never has to
    fit in one task, and AQE can split the join if one title dominates.
    """
    m = cleaned(spark, data_dir, "app").select("user_id", "isbn", "book_title", "book_rating")
    stats = m.groupBy("book_title").agg(F.count("book_rating").alias("title_num_ratings"),
                                        F.avg("book_rating").alias("title_avg_rating"))
    return m.join(stats, "book_title").select("user_id", "isbn", "book_title", "book_rating",
                                              "title_num_ratings", "title_avg_rating")


TITLE_GROUP_STATS_SQL = ("SELECT user_id, isbn, book_title, book_rating, "
                         "count(book_rating) OVER (PARTITION BY book_title) AS title_num_ratings, "
                         "avg(book_rating) OVER (PARTITION BY book_title) AS title_avg_rating FROM (" + APP_ROWS + ")")


def _app_years(spark, data_dir, after: int = 1800):
    m = cleaned(spark, data_dir, "app")
    return m.select(F.col("year_of_publication").cast("double").alias("y")).where(F.col("y") > after)


def year_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of app-cleaned publication years after 1800 (rating grain)."""
    return pf.histogram(_app_years(spark, data_dir), "y", bins)


YEAR_HISTOGRAM_SQL = """
WITH v AS (SELECT year_of_publication::DOUBLE AS y FROM (""" + APP_ROWS.replace(
    "b.year_of_publication", PARSE_INT.format(c="b.year_of_publication") + " AS year_of_publication") + """) WHERE year_of_publication > 1800),
s AS (SELECT min(y) AS lo, max(y) AS hi, (max(y) - min(y)) / 50 AS w FROM v),
b AS (SELECT CASE WHEN w = 0 THEN 0 ELSE len(list_filter(range(1, 50), lambda i: lo + i * w <= y)) END::INTEGER AS bin,
      count(*) AS n FROM v, s GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper, coalesce(n, 0) AS n_rows
FROM range(50) g(bin) CROSS JOIN s LEFT JOIN b ON b.bin = g.bin
"""


def year_density(spark: SparkSession, data_dir: str, points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian KDE of the same years, on the histogram's count scale."""
    return pf.kernel_density(_app_years(spark, data_dir), "y", points, bins)


YEAR_DENSITY_SQL = """
WITH v AS (SELECT year_of_publication::DOUBLE AS y FROM (""" + APP_ROWS.replace(
    "b.year_of_publication", PARSE_INT.format(c="b.year_of_publication") + " AS year_of_publication") + """)
           WHERE year_of_publication > 1800),
s AS (SELECT count(*) AS n, min(y) AS lo, max(y) AS hi, stddev_samp(y) AS sd FROM v),
h AS (SELECT *, sd * pow(n, -0.2) AS bw FROM s WHERE sd > 0),
g AS (SELECT t.i AS point, lo + t.i * (hi - lo) / 199 AS x FROM h, range(200) t(i))
SELECT g.point::INTEGER AS point, g.x,
       sum(exp(-0.5 * pow((g.x - v.y) / h.bw, 2))) * ((h.hi - h.lo) / 50) / (h.bw * sqrt(2 * pi())) AS density
FROM g CROSS JOIN v CROSS JOIN h GROUP BY g.point, g.x, h.hi, h.lo, h.bw
"""


def table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the books, ratings and readers tables and of their join, in a fixed order."""
    tables = core_tables(spark, data_dir)
    by_rating = ["user_id", "isbn", F.col("book_rating").asc_nulls_last()]
    shown = {"books": (tables["books"], ["isbn"]), "readers": (tables["readers"], ["user_id"]),
             "ratings": (tables["ratings"], by_rating), "merged": (merged_rows(spark, data_dir), by_rating)}
    parts = [top_n(df, order, n, "row_no").withColumn("table_name", F.lit(name)) for name, (df, order) in shown.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.select("table_name", "row_no", "user_id", "isbn", "book_rating", "location", "age", "book_title", "book_author",
                       "year_of_publication", "publisher", "image_url_s", "image_url_m", "image_url_l")


def rating_changes_by_reader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers by number of rating changes and deletes in the change feed; redelivered changes count once."""
    changes = table(spark, data_dir, "rating_updates").select("update_id", "user_id", "op").dropDuplicates(["update_id"])
    counts = changes.groupBy("user_id").agg(F.count("*").alias("n_changes"), F.count_if(F.col("op") == "delete").alias("n_deletes"))
    order = [F.col("n_changes").desc(), F.col("n_deletes").desc(), F.col("user_id").asc()]
    ranked = group_positions(counts, [], order, pos_col="rank", size_col=None)
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), "user_id", "n_changes", "n_deletes")
