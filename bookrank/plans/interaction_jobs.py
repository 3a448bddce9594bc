"""Interaction tables behind the recommenders: cores, strengths, encodings, splits."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookrank.operators import interactions as ia
from bookrank.plans.common import SEED, interaction_rows
from bookrank.plans.sql_snippets import APP_ROWS, SCRIPT_ROWS
from bookrank.sources.storage import materialize

# Batch-rule core: users with more than 200 merged rows, then titles with more than 50 of their rows.
SCRIPT_MIN_USER_ROWS = 201
SCRIPT_MIN_TITLE_ROWS = 51
# Interactive-rule core: more than 200 non-null ratings, then at least 50 among those users.
APP_MIN_USER_RATINGS = 201
APP_MIN_TITLE_RATINGS = 50
# Users modelled by the interactive SVD: at least 50 distinct titles.
APP_MIN_DISTINCT_TITLES = 50


def script_core_rows(spark: SparkSession, data_dir: str, min_user: int = SCRIPT_MIN_USER_ROWS,
                     min_title: int = SCRIPT_MIN_TITLE_ROWS) -> DataFrame:
    rows = interaction_rows(spark, data_dir, "script")
    # Persisted: the jobs built on the core read it several times (cells, norms, catalogs, histories).
    return materialize(ia.active_core(rows, "user_id", "book_title", min_user, min_title), "shared-rows")


def app_core_rows(spark: SparkSession, data_dir: str, min_user: int = APP_MIN_USER_RATINGS,
                  min_title: int = APP_MIN_TITLE_RATINGS) -> DataFrame:
    rows = interaction_rows(spark, data_dir, "app")
    return materialize(ia.active_core(rows, "user_id", "book_title", min_user, min_title, F.col("book_rating")), "shared-rows")


def active_core(spark: SparkSession, data_dir: str, min_user: int = SCRIPT_MIN_USER_ROWS,
                min_title: int = SCRIPT_MIN_TITLE_ROWS) -> DataFrame:
    """(reader, title) cells of the batch-rule active core with row count and mean rating."""
    core = script_core_rows(spark, data_dir, min_user, min_title)
    return core.groupBy("user_id", "book_title").agg(F.count(F.lit(1)).alias("n_rows"),
                                                     F.avg("book_rating").alias("avg_rating"))


SCRIPT_CORE_SQL = ("WITH s AS (" + SCRIPT_ROWS + "), "
                   "u AS (SELECT * FROM s WHERE user_id IN (SELECT user_id FROM s GROUP BY 1 HAVING count(*) > 200)), "
                   "c AS (SELECT * FROM u WHERE book_title IN (SELECT book_title FROM u GROUP BY 1 HAVING count(*) > 50)) ")
ACTIVE_CORE_SQL = SCRIPT_CORE_SQL + ("SELECT user_id, book_title, count(*) AS n_rows, avg(book_rating) AS avg_rating "
                                     "FROM c GROUP BY 1, 2")

APP_CORE_SQL = ("WITH s AS (" + APP_ROWS + "), "
                "u AS (SELECT * FROM s WHERE user_id IN (SELECT user_id FROM s GROUP BY 1 HAVING count(book_rating) > 200)), "
                "c AS (SELECT * FROM u WHERE book_title IN (SELECT book_title FROM u GROUP BY 1 HAVING count(book_rating) >= 50)), "
                "cells AS (SELECT book_title, user_id, avg(book_rating) AS value FROM c GROUP BY 1, 2) ")


def users_with_distinct_titles(spark: SparkSession, data_dir: str,
                               min_titles: int = APP_MIN_DISTINCT_TITLES) -> DataFrame:
    """Readers with at least ``min_titles`` distinct titles (interactive rules)."""
    rows = interaction_rows(spark, data_dir, "app")
    return ia.users_with_distinct_items(rows, "user_id", "book_title", min_titles)


USERS_WITH_DISTINCT_TITLES_SQL = ("SELECT user_id, count(DISTINCT book_title) AS n_titles FROM (" + APP_ROWS + ") "
                                  "GROUP BY 1 HAVING count(DISTINCT book_title) >= 50")


def interaction_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """log2(1 + sum) and log2(1 + mean) of each reader's ratings of each title."""
    rows = interaction_rows(spark, data_dir, "app")
    return ia.interaction_strength(rows, "user_id", "book_title")


INTERACTION_STRENGTH_SQL = ("SELECT user_id, book_title, log2(1 + coalesce(sum(book_rating), 0)) AS strength_sum, "
                            "log2(1 + avg(book_rating)) AS strength_mean FROM (" + APP_ROWS + ") GROUP BY 1, 2")


def rating_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero (title, reader) mean-rating cells of the interactive active core."""
    return ia.rating_cells(app_core_rows(spark, data_dir), "book_title", "user_id").select(
        "book_title", "user_id", "value")


RATING_MATRIX_CELLS_SQL = APP_CORE_SQL + "SELECT * FROM cells WHERE value <> 0"


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles, readers and non-zero cells of the interactive active-core matrix."""
    core = app_core_rows(spark, data_dir)
    cells = ia.rating_cells(core, "book_title", "user_id")
    dims = core.agg(F.count_distinct("book_title").alias("n_titles"), F.count_distinct("user_id").alias("n_users"))
    return dims.join(cells.agg(F.count(F.lit(1)).alias("n_nonzero"))).select("n_titles", "n_users", "n_nonzero")


MATRIX_SHAPE_SQL = APP_CORE_SQL + ("SELECT (SELECT count(DISTINCT book_title) FROM c) AS n_titles, "
                                   "(SELECT count(DISTINCT user_id) FROM c) AS n_users, "
                                   "(SELECT count(*) FROM cells WHERE value <> 0) AS n_nonzero")


def encode_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids 0..n-1 for all titles (interactive rules) in sorted order."""
    rows = interaction_rows(spark, data_dir, "app")
    return ia.encode_labels(rows, "book_title", "title_id")


ENCODE_TITLES_SQL = ("SELECT book_title, (row_number() OVER (ORDER BY book_title) - 1)::INTEGER AS title_id "
                     "FROM (SELECT DISTINCT book_title FROM (" + APP_ROWS + "))")


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct titles each reader has a merged row for."""
    return interaction_rows(spark, data_dir, "app").select("user_id", "book_title").distinct()


USER_HISTORY_SQL = "SELECT DISTINCT user_id, book_title FROM (" + APP_ROWS + ")"


def modelled_rows(spark: SparkSession, data_dir: str, min_titles: int = APP_MIN_DISTINCT_TITLES) -> DataFrame:
    """Interactive-rule rows of the users with at least ``min_titles`` distinct titles."""
    rows = interaction_rows(spark, data_dir, "app")
    users = ia.users_with_distinct_items(rows, "user_id", "book_title", min_titles).select("user_id")
    # Persisted: the SVD jobs read these rows for the strengths and again for the seen titles.
    return materialize(rows.join(users, "user_id", "left_semi"), "shared-rows")


def unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per modelled reader, every title of the modelled readers' catalog they have not rated."""
    rows = modelled_rows(spark, data_dir)
    catalog = rows.select("book_title").distinct()
    return ia.unseen_items(rows.select("user_id").distinct(), catalog, rows, "user_id", "book_title")


UNSEEN_ITEMS_SQL = ("WITH s AS (" + APP_ROWS + "), "
                    "m AS (SELECT * FROM s WHERE user_id IN (SELECT user_id FROM s GROUP BY 1 HAVING count(DISTINCT book_title) >= 50)) "
                    "SELECT u.user_id, t.book_title FROM (SELECT DISTINCT user_id FROM m) u, (SELECT DISTINCT book_title FROM m) t "
                    "WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.user_id = u.user_id AND m.book_title = t.book_title)")


def strength_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(user_id, book_title, strength)`` of the modelled readers, strength = log2(1 + sum)."""
    rows = modelled_rows(spark, data_dir)
    return (ia.interaction_strength(rows, "user_id", "book_title")
            .select("user_id", "book_title", F.col("strength_sum").alias("strength")))


def recommendation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(kind, key)``: every reader and title that the factor model can be asked about."""
    rows = modelled_rows(spark, data_dir)
    kinds = [rows.select(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("key"))
             for kind, column in (("reader", "user_id"), ("title", "book_title"))]
    return kinds[0].unionByName(kinds[1]).where("key IS NOT NULL").distinct()


def model_lookup_keys(spark: SparkSession, data_dir: str, min_count: int = 201) -> DataFrame:
    """``(model, lookup_key)``: every title or reader that a recommender has an answer for.

    Title similarity answers for the titles of the interactive core, the factor model
    for readers with enough titles, content similarity for titles with ``min_count`` ratings.
    """
    rows = interaction_rows(spark, data_dir, "app")
    core = ia.active_core(rows, "user_id", "book_title", APP_MIN_USER_RATINGS, APP_MIN_TITLE_RATINGS, F.col("book_rating"))
    readers = ia.users_with_distinct_items(rows, "user_id", "book_title", APP_MIN_DISTINCT_TITLES)
    rated = rows.groupBy("book_title").agg(F.count("book_rating").alias("n")).where(F.col("n") >= min_count)
    keys = {"item_similarity": core.select("book_title").distinct(), "svd": readers.select(F.col("user_id").cast("string")),
            "content": rated.select("book_title")}
    return functools.reduce(DataFrame.union, [k.select(F.lit(m).alias("model"), F.col(k.columns[0]).alias("lookup_key"))
                                              for m, k in keys.items()])


MODEL_LOOKUP_KEYS_SQL = APP_CORE_SQL + (
    "SELECT DISTINCT 'item_similarity' AS model, book_title AS lookup_key FROM c "
    "UNION ALL SELECT 'svd', user_id::VARCHAR FROM s GROUP BY user_id HAVING count(DISTINCT book_title) >= 50 "
    "UNION ALL SELECT 'content', book_title FROM s GROUP BY book_title HAVING count(book_rating) > 200")


def stratified_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Modelled readers' (reader, title) pairs, about 20% of each reader's held out as test."""
    return ia.stratified_split(strength_pairs(spark, data_dir), "user_id", "book_title", test_fraction, seed).select(
        "user_id", "book_title", "strength", "is_test")
