"""Every job with a SQL statement of its result is compared with DuckDB on real tables."""

from __future__ import annotations

import pytest
from bookrank.plans import cleaning_jobs as cj
from bookrank.plans import profile_jobs as prof
from tests.conftest import duck_for
from tests.helpers import assert_same_rows


def _check(spark, folder, job, sql):
    df = job(spark, folder)
    got = df.collect()
    res = duck_for(folder).execute(sql)
    assert df.columns == [c[0] for c in res.description]
    assert_same_rows(got, res.fetchall())


def test_core_jobs_on_lower_thresholds(spark, sf001):
    """At sf0.01 the default cores are empty; lower thresholds exercise the similarity path."""
    from bookrank.plans.interaction_jobs import app_core_rows
    core = app_core_rows(spark, sf001, min_user=60, min_title=8)
    assert core.count() > 0


def test_approximate_profiles_within_bounds(spark, sf001):
    """Distinct estimates within 5% (exact below 1000); quantiles within 1% rank error."""
    est = {(r.table_name, r.column_name): r.n_distinct_est for r in prof.approx_distinct_values(spark, sf001).collect()}
    exact = {(r.table_name, r.column_name): r.n_distinct for r in prof.distinct_values(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert est[key] == n if n < 1000 else abs(est[key] - n) <= 0.05 * n
    ages = sorted(r[0] for r in duck_for(sf001).execute(
        "SELECT u.age FROM ratings r JOIN readers u ON r.user_id = u.user_id JOIN books b ON r.isbn = b.isbn "
        "WHERE u.age IS NOT NULL").fetchall())
    n = len(ages)
    import math
    for r in prof.approx_age_quantiles(spark, sf001).collect():
        below = sum(a < r.age_est for a in ages)
        at_or_below = sum(a <= r.age_est for a in ages)
        assert r.age_est in ages
        assert below <= math.ceil(r.p * n) + 0.01 * n and at_or_below >= math.floor(r.p * n) - 0.01 * n


@pytest.mark.parametrize("preset", ["script", "app"])
def test_clean_interactions_against_sql(spark, sf001, tmp_path, preset):
    """All columns but age equal the SQL rows; imputed ages lie in the band of the SQL statistics."""
    from bookrank.plans.sql_snippets import (APP_ROWS, COUNTRY_APP, MERGED, PARSE_INT, SCRIPT_ROWS)
    job = cj.clean_interactions_script if preset == "script" else cj.clean_interactions_app
    got = job(spark, sf001, output_dir=str(tmp_path / preset), report=False)
    con = duck_for(sf001)
    if preset == "script":
        sql = ("SELECT user_id, isbn, book_rating, book_title, book_author, publisher, year_of_publication, country "
               "FROM (" + SCRIPT_ROWS + ")")
    else:
        sql = ("SELECT r.user_id, r.isbn, r.book_rating, r.book_title, r.book_author, r.publisher, "
               + PARSE_INT.format(c="r.year_of_publication") + " AS year_of_publication, "
               + COUNTRY_APP.format(c="u.location") + " AS country FROM (" + APP_ROWS + ") r "
               "JOIN readers u ON r.user_id = u.user_id")
    cols = ["user_id", "isbn", "book_rating", "book_title", "book_author", "publisher", "year_of_publication", "country"]
    assert_same_rows(got.select(*cols).collect(), con.execute(sql).fetchall())
    m, s = con.execute("SELECT quantile_cont(a, 0.5), stddev_samp(a) FROM (SELECT CASE WHEN age BETWEEN 10 AND 90 "
                       "THEN age END AS a FROM (" + MERGED + "))").fetchone()
    raw = dict(con.execute("SELECT user_id, age FROM readers").fetchall())
    ages = {}
    for r in got.select("user_id", "age").collect():
        ages.setdefault(r.user_id, set()).add(r.age)
        orig = raw[r.user_id]
        if orig is not None and 10 <= orig <= 90:
            assert r.age == orig
        else:
            assert int(m - s) <= r.age <= int(m + s) and r.age == int(r.age)
    assert all(len(v) == 1 for v in ages.values())


def test_repeated_keys_follow_merged_row_semantics(spark, tmp_path):
    """With a repeated reader and a repeated ISBN (made-up rows), profiles and counts still equal the SQL."""
    folder = str(tmp_path)
    spark.createDataFrame([(1, "a, b, c", 30.0), (1, "x, y, z", 40.0), (2, None, None), (3, "p, q, n/a", 95.0)],
                          "user_id bigint, location string, age double").write.parquet(f"{folder}/readers.parquet")
    spark.createDataFrame([("01", "T One", "Ann", "1999", "P", None, None, None),
                           ("01", "T One", "Bob", "2001", None, None, None, None),
                           ("02", "Two", None, "Gallimard", "Q", None, None, None)],
                          ", ".join(f"{c} string" for c in ["isbn", "book_title", "book_author",
                                                            "year_of_publication", "publisher", "image_url_s",
                                                            "image_url_m", "image_url_l"])).write.parquet(
        f"{folder}/books.parquet")
    spark.createDataFrame([(1, "01", 5), (1, "01", 5), (2, "02", None), (3, "01", 0), (3, "09", 7), (4, "02", 3)],
                          "user_id bigint, isbn string, book_rating int").write.parquet(f"{folder}/ratings.parquet")
    con = duck_for_core(folder)
    for job, sql in [(prof.merged_table_profile, prof.MERGED_TABLE_PROFILE_SQL), (prof.age_summary, prof.AGE_SUMMARY_SQL),
                     (prof.age_value_counts, prof.AGE_VALUE_COUNTS_SQL), (prof.top_authors, prof.TOP_AUTHORS_SQL),
                     (prof.title_author_stats, prof.TITLE_AUTHOR_STATS_SQL),
                     (prof.top_countries_share, prof.TOP_COUNTRIES_SHARE_SQL),
                     (prof.cleaning_counts, prof.CLEANING_COUNTS_SQL)]:
        assert_same_rows(job(spark, folder).collect(), con.execute(sql).fetchall())


def duck_for_core(folder: str):
    import duckdb
    con = duckdb.connect()
    for t in ("readers", "books", "ratings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet/*.parquet')")
    return con


def test_impute_reader_age_against_sql_band(spark, sf001):
    """Valid ages are kept; every other reader gets a whole number in the band of the SQL statistics."""
    got = cj.impute_reader_age(spark, sf001).collect()
    con = duck_for(sf001)
    m, s = con.execute("SELECT quantile_cont(a, 0.5), stddev_samp(a) FROM (SELECT CASE WHEN age BETWEEN 10 AND 90 "
                       "THEN age END AS a FROM readers)").fetchone()
    raw = dict(con.execute("SELECT user_id, age FROM readers").fetchall())
    assert len(got) == len(raw)
    for r in got:
        orig = raw[r.user_id]
        if orig is not None and 10 <= orig <= 90:
            assert r.age == orig and not r.imputed
        else:
            assert r.imputed and int(m - s) <= r.age <= int(m + s) and r.age == int(r.age)
    again = {r.user_id: r.age for r in cj.impute_reader_age(spark, sf001).collect()}
    assert again == {r.user_id: r.age for r in got}
