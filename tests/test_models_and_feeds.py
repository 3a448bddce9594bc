"""Truncated SVD against NumPy, catalog export parsing, change feeds and streaming restarts."""

from __future__ import annotations

import csv
import math
import datetime as dt
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from bookrank.operators import similarity
from bookrank.sources.tables import RATING_UPDATES_SCHEMA
from tests.helpers import assert_same_rows


def _matrix(spark, seed=0, users=40, items=25, density=0.3):
    rng = np.random.default_rng(seed)
    a = np.where(rng.random((users, items)) < density, rng.integers(1, 11, (users, items)), 0).astype(float)
    a[0, :] = 0.0  # a user whose cells are all zero still belongs to the matrix
    a[1, :] = np.where(a[1, :] > 0, a[1, :], 0.0)
    a[:, 3] = 0.0  # and an item nobody rated with a non-zero value
    a[5, 3] = 0.0
    rows = [(u, f"t{i:03d}", float(a[u, i])) for u in range(users) for i in range(items) if a[u, i] or i % 7 == 0]
    return a, spark.createDataFrame(rows, "user_id bigint, book_title string, strength double")


@pytest.mark.parametrize("block_items,block_users", [(4, 3), (1000, 1000)])
def test_best_items_by_profile_match_brute_force(spark, block_items, block_users):
    rng = np.random.default_rng(3)
    items, users = (np.where(rng.random((n, 12)) < 0.3, rng.integers(1, 4, (n, 12)), 0) for n in (30, 9))
    seen = {(u, i) for u in range(9) for i in range(30) if rng.random() < 0.2}
    axis = lambda a: (1 << 62) + a  # too large for a double
    table = lambda m, name: spark.createDataFrame([(i, axis(a), float(m[i, a])) for i, a in np.argwhere(m).tolist()], f"{name} bigint, axis bigint, value double")
    got = similarity.best_unseen_by_profile(table(users, "user_id"), table(items, "item_id"),
                                            spark.createDataFrame(sorted(seen), "user_id bigint, item_id bigint"), 5, block_items, block_users)
    best = {u: sorted((-r.score, r.item_id) for r in got.collect() if r.user_id == u)[:5] for u in range(9)}
    score = users @ items.T
    assert best == {u: sorted((-float(score[u, i]), i) for i in range(30) if score[u, i] and (u, i) not in seen)[:5] for u in range(9)}


@pytest.mark.parametrize("whole_entries", [0, 1000])
def test_best_items_for_likes_match_brute_force(spark, whole_entries):
    rng = np.random.default_rng(4)
    vectors = np.where(rng.random((200, 12)) < 0.2, rng.integers(1, 4, (200, 12)), 0)
    likes = np.where(rng.random((9, 200)) < 0.05, rng.integers(1, 3, (9, 200)), 0)
    seen = {(u, i) for u in range(9) for i in range(200) if rng.random() < 0.2}
    table = lambda m, names: spark.createDataFrame([(i, a, float(m[i, a])) for i, a in np.argwhere(m).tolist()], names)
    got = similarity.best_unseen_for_likes(table(likes, "user_id bigint, item_id int, weight double"), table(vectors, "item_id int, axis bigint, value double"),
                                           spark.createDataFrame(sorted(seen), "user_id bigint, item_id int"), 5, whole_entries).collect()
    best = {u: sorted((-r.score, r.item_id) for r in got if r.user_id == u)[:5] for u in range(9)}
    score = likes @ vectors @ vectors.T
    assert best == {u: sorted((-float(score[u, i]), i) for i in range(200) if score[u, i] and not likes[u, i] and (u, i) not in seen)[:5] for u in range(9)}


def test_an_item_scores_as_the_best_of_its_parts(spark):
    vectors = spark.createDataFrame([(1, 10, 1, 1.0), (1, 11, 1, 2.0), (1, 11, 2, 2.0), (2, 12, 1, 3.0), (3, 13, 2, 9.0)],
                                    "item_id int, part bigint, axis bigint, value double")
    profiles = spark.createDataFrame([(7, 1, 1.0)], "user_id bigint, axis bigint, value double")
    seen = spark.createDataFrame([], "user_id bigint, item_id int")
    got = similarity.best_unseen_by_profile(profiles, vectors, seen, 5).collect()
    assert sorted(map(tuple, got)) == [(7, 1, 2.0), (7, 2, 3.0)]


@pytest.mark.parametrize("block_items", [7, 1000])
def test_pairs_by_blocks_equal_joined_pairs(spark, block_items):
    rng = np.random.default_rng(5)
    cells = spark.createDataFrame([(f"t{i:02d}", u, float(rng.integers(1, 5))) for i in range(30) for u in range(12) if rng.random() < 0.2],
                                  "book_title string, user_id bigint, value double")
    every = cells.select("book_title").distinct()
    found = [{(r.item_a, r.item_b): round(r.similarity, 9) for r in pairs.collect()} for pairs in (
        similarity.cosine_pairs_by_blocks(cells, "book_title", "user_id", block_items=block_items),
        similarity.cosine_pairs(cells, "book_title", "user_id", left_items=every, right_items=every))]
    assert found[0] == found[1] and len(found[0]) > 100


# Made-up export lines: quoting, doubled quotes, blanks, repeated header, short and glued rows.
EXPORT = [
    ("f1.csv", 1, "ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher,Image-URL-S,Image-URL-M,Image-URL-L"),
    ("f1.csv", 2, '0001,"Tea, ""Green"" Edition",Ann Lee,2001,Pub,s,m,l'),
    ("f1.csv", 3, ""),
    ("f1.csv", 4, "0002, Spaced ,NA,n/a,null,,m,l"),
    ("f1.csv", 5, "isbn,book_title,book_author,year_of_publication,publisher,image_url_s,image_url_m,image_url_l"),
    ("f1.csv", 6, "0003,Short,Row"),
    ("f1.csv", 7, "0004,A,B,1999,P,s,m,l,0005,C,D,2000,Q,s,m,l"),
    ("f1.csv", 8, "0001,Tea Corrected,Ann Lee,2002,Pub,s,m,l"),
    ("f2.csv", 1, "book_author,isbn,book_title,year_of_publication,publisher,image_url_s,image_url_m,image_url_l"),
    ("f2.csv", 2, "Zed,000x,Lower X,1990,P2,s,m,l"),
]


def _ts(day, sec=0):
    return dt.datetime(2026, 1, day) + dt.timedelta(seconds=sec)


# Made-up change feed: an upsert then a newer delete, a late older upsert, a redelivered copy.
FEED = [
    (1, 10, "i1", 5, "upsert", _ts(1), _ts(1, 5)),
    (2, 10, "i1", None, "delete", _ts(2), _ts(2, 5)),
    (3, 10, "i1", 9, "upsert", _ts(1, 60), _ts(9)),
    (4, 11, "i2", 7, "upsert", _ts(3), _ts(3, 1)),
    (4, 11, "i2", 7, "upsert", _ts(3), _ts(3, 1)),
    (5, 12, "i3", 2, "upsert", _ts(4), _ts(4, 2)),
]


def test_streaming_state_survives_restart(spark, tmp_path):
    from bookrank.streaming import rating_state
    src = tmp_path / "src"
    src.mkdir()
    spark.createDataFrame(FEED[:3], RATING_UPDATES_SCHEMA).coalesce(1).write.parquet(str(src / "part1"))
    os.rename(next((src / "part1").glob("*.parquet")), src / "rating_updates-1.parquet")
    root = str(tmp_path / "run")
    rating_state.run_until_caught_up(rating_state.start(spark, str(src), f"{root}/ckpt", f"{root}/sink"))
    assert rating_state.current_state(spark, f"{root}/sink").count() == 0  # the newest change of i1 is a delete
    spark.createDataFrame(FEED[3:], RATING_UPDATES_SCHEMA).coalesce(1).write.parquet(str(src / "part2"))
    os.rename(next((src / "part2").glob("*.parquet")), src / "rating_updates-2.parquet")
    rating_state.run_until_caught_up(rating_state.start(spark, str(src), f"{root}/ckpt", f"{root}/sink"))
    got = sorted((r.user_id, r.isbn, r.book_rating) for r in rating_state.current_state(spark, f"{root}/sink").collect())
    assert got == [(11, "i2", 7), (12, "i3", 2)]


def test_daily_changes_watermark_brute_force(spark, tmp_path):
    from bookrank.streaming import daily_changes
    rnd = random.Random(11)
    feed, t = [], dt.datetime(2026, 3, 1)
    for i in range(300):
        t += dt.timedelta(minutes=rnd.randint(1, 90))
        lag = dt.timedelta(days=rnd.choice([0, 0, 0, 1, 3, 5])) + dt.timedelta(minutes=rnd.randint(0, 30))
        feed.append((i, rnd.randint(1, 5), "x", 1, rnd.choice(["upsert", "delete"]), t - lag, t))
    feed += feed[:5]  # redelivered copies
    df = spark.createDataFrame(feed, RATING_UPDATES_SCHEMA)
    got = {r.day: tuple(r)[1:] for r in daily_changes.daily_counts(daily_changes.classify_batch(
        df.dropDuplicates(["update_id"]), None)).collect()}
    seen, best, want = set(), None, {}
    for row in sorted(set(feed), key=lambda r: (r[6], r[0])):
        late = best is not None and row[5] < best - dt.timedelta(days=2)
        best = row[5] if best is None else max(best, row[5])
        c = want.setdefault(row[5].date(), [0, 0, 0, 0])
        if late:
            c[3] += 1
        else:
            c[0] += 1
            c[1 if row[4] == "upsert" else 2] += 1
    assert got == {d: tuple(v) for d, v in want.items()}


def test_read_csv_table_dirty_fields(spark, tmp_path):
    from bookrank.sources.tables import BOOKS_SCHEMA, RATINGS_SCHEMA, read_csv_table
    # Made-up export file with doubled quotes, missing-value tokens and ISBNs with leading zeros.
    (tmp_path / "books").mkdir()
    (tmp_path / "books" / "Books.csv").write_text(
        "ISBN,Book-Title,Book-Author,Year-Of-Publication,Publisher,Image-URL-S,Image-URL-M,Image-URL-L\n"
        '0000000017,"a ""b"", c",n/a,1999,NA,s,m,l\n'
        "000000001X,Plain,,0,P,s,m,\n", encoding="utf-8")
    books = read_csv_table(spark, str(tmp_path / "books"), BOOKS_SCHEMA)
    rows = {r.isbn: r for r in books.collect()}
    assert set(rows) == {"0000000017", "000000001X"}
    assert rows["0000000017"].book_title == 'a "b", c'
    assert rows["0000000017"].book_author is None and rows["0000000017"].publisher is None
    assert rows["000000001X"].book_author is None and rows["000000001X"].image_url_l is None
    (tmp_path / "ratings").mkdir()
    (tmp_path / "ratings" / "Ratings.csv").write_text(
        "User-ID,ISBN,Book-Rating\n7,0000000017,8\n8,000000001X,7.0\n9,x,bad\n", encoding="utf-8")
    ratings = sorted(tuple(r) for r in read_csv_table(spark, str(tmp_path / "ratings"), RATINGS_SCHEMA).collect())
    assert ratings == [(7, "0000000017", 8), (8, "000000001X", 7), (9, "x", None)]


def test_load_dataset_checks_required_columns(spark, tmp_path):
    from bookrank.sources.tables import load_dataset
    spark.createDataFrame([(1, "x")], "user_id bigint, location string").write.parquet(str(tmp_path / "readers.parquet"))
    spark.createDataFrame([("1", "T")], "isbn string, book_title string").write.parquet(str(tmp_path / "books.parquet"))
    spark.createDataFrame([(1, "1")], "user_id bigint, isbn string").write.parquet(str(tmp_path / "ratings.parquet"))
    with pytest.raises(ValueError, match="ratings.book_rating"):
        load_dataset(spark, str(tmp_path))


def _write_part(spark, rows, schema, folder, name):
    tmp = folder / f"_{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp))
    os.rename(next(tmp.glob("*.parquet")), folder / f"{name}.parquet")


def test_streaming_popular_books_restart(spark, tmp_path):
    from bookrank.streaming import popular_books
    from bookrank.sources.tables import BOOKS_SCHEMA, RATINGS_SCHEMA, READERS_SCHEMA
    dims, src = tmp_path / "dims", tmp_path / "src"
    dims.mkdir()
    src.mkdir()
    # Made-up readers, books and two deliveries of ratings (one unknown reader, one unknown book).
    _write_part(spark, [(1, "x", 30.0), (2, "y", 40.0)], READERS_SCHEMA, dims, "readers")
    _write_part(spark, [("a", "A", None, "1999", None, None, None, None),
                        ("b", "B", None, "2000", None, None, None, None)], BOOKS_SCHEMA, dims, "books")
    first = [(1, "a", 4), (2, "a", 6), (1, "b", 9), (9, "a", 1)]
    second = [(2, "b", 3), (1, "a", None), (2, "z", 5), (2, "a", 8)]
    _write_part(spark, first, RATINGS_SCHEMA, src, "ratings-1")
    root = str(tmp_path / "run")
    popular_books.run_until_caught_up(popular_books.start(spark, str(src), str(dims), f"{root}/ck", f"{root}/sink"))
    _write_part(spark, second, RATINGS_SCHEMA, src, "ratings-2")
    popular_books.run_until_caught_up(popular_books.start(spark, str(src), str(dims), f"{root}/ck", f"{root}/sink"))
    got = [(r.rank, r.book_title, r.num_ratings, r.avg_rating)
           for r in popular_books.current_ranking(spark, f"{root}/sink", min_count=1, n=5).orderBy("rank").collect()]
    assert got == [(1, "A", 3, 6.0), (2, "B", 2, 6.0)]


def test_streaming_daily_changes_carry_watermark_across_batches(spark, tmp_path):
    from bookrank.streaming import daily_changes
    src = tmp_path / "src"
    src.mkdir()
    # Made-up feed: the second delivery holds a change 3 days older than the newest seen before it.
    first = [(1, 1, "i", 5, "upsert", _ts(10), _ts(10, 1)), (2, 1, "j", None, "delete", _ts(11), _ts(11, 1))]
    second = [(3, 2, "k", 4, "upsert", _ts(8), _ts(12)), (4, 2, "k", 6, "upsert", _ts(10, 30), _ts(12, 5)),
              (2, 1, "j", None, "delete", _ts(11), _ts(11, 1))]
    _write_part(spark, first, RATING_UPDATES_SCHEMA, src, "rating_updates-1")
    root = str(tmp_path / "run")
    daily_changes.run_until_caught_up(daily_changes.start(spark, str(src), f"{root}/ck", f"{root}/sink"))
    _write_part(spark, second, RATING_UPDATES_SCHEMA, src, "rating_updates-2")
    daily_changes.run_until_caught_up(daily_changes.start(spark, str(src), f"{root}/ck", f"{root}/sink"))
    got = {r.day.day: (r.n_changes, r.n_upserts, r.n_deletes, r.n_dropped_late)
           for r in daily_changes.current_counts(spark, f"{root}/sink").collect()}
    assert got == {8: (0, 0, 0, 1), 10: (2, 2, 0, 0), 11: (1, 0, 1, 0)}


def test_streams_do_not_depend_on_how_tables_are_cut_into_files(spark, sf0001, tmp_path):
    """One file, a folder of part files and shuffled files in a folder give the same results, also after a restart."""
    from bookrank.sources.tables import read_table
    from bookrank.streaming import daily_changes, popular_books, rating_state
    jobs = (rating_state.streaming_rating_state, daily_changes.streaming_daily_rating_changes,
            lambda s, d: popular_books.streaming_popular_books(s, d, min_count=5))
    parts = tmp_path / "parts"
    for name in ("readers", "books", "ratings", "rating_updates"):
        read_table(spark, sf0001, name).orderBy(F.rand(3)).repartition(4).write.parquet(f"{parts}/{name}.parquet")
    for job in jobs:
        whole = sorted(map(str, job(spark, sf0001).collect()))
        assert whole and whole == sorted(map(str, job(spark, str(parts)).collect()))


def test_core_rows_follow_replaced_tables(spark, tmp_path):
    from bookrank.plans import interaction_jobs as ij
    # Made-up ratings: every reader rates every title once.
    def write(n_users):
        spark.range(n_users).selectExpr("id AS user_id", "'x, y, z' AS location", "30D AS age").write.mode("overwrite").parquet(f"{tmp_path}/readers.parquet")
        books = spark.range(4).selectExpr("cast(id AS string) AS isbn", "concat('t', id) AS book_title", "'a' AS book_author",
                                          "'2000' AS year_of_publication", "'p' AS publisher", "'' AS image_url_s", "'' AS image_url_m", "'' AS image_url_l")
        books.write.mode("overwrite").parquet(f"{tmp_path}/books.parquet")
        (spark.range(n_users * 4).selectExpr("id % 4 AS b", "cast(id / 4 AS bigint) AS user_id")
         .selectExpr("user_id", "cast(b AS string) AS isbn", "5 AS book_rating").write.mode("overwrite").parquet(f"{tmp_path}/ratings.parquet"))
    for n_users in (3, 7):
        write(n_users)
        assert ij.app_core_rows(spark, str(tmp_path), min_user=0, min_title=0).count() == 4 * n_users


def test_cosine_candidates_of_many_blocks_hold_the_nearest_items(spark):
    draw = np.random.default_rng(5)
    # Reader 0 rated every title; other ratings are drawn for the test.
    matrix = np.where(draw.random((30, 40)) < 0.2, draw.integers(1, 11, (30, 40)), 0)
    matrix[0] = 3
    cells = spark.createDataFrame([(f"t{i:02}", int(u), float(matrix[u, i])) for u, i in zip(*np.nonzero(matrix))],
                                  "title string, reader bigint, value double")
    found = similarity.cosine_candidates(cells, "title", "reader", 4, block_items=15, block_users=7)
    assert found.count() <= 40 * 4 * 3
    unit = matrix / np.linalg.norm(matrix, axis=0)
    cosine = unit.T @ unit
    want = [(f"t{i:02}", rank, f"t{j:02}", cosine[i, j]) for i in range(40)
            for rank, j in enumerate(sorted(set(range(40)) - {i}, key=lambda j: (-round(cosine[i, j], 9), j))[:4], 1)]
    assert_same_rows(similarity.nearest_neighbors(found, 4).select("item", "rank", "neighbor", "similarity").collect(), want)


def test_age_figures_start_from_one_row_per_age(spark, sf0001):
    from bookrank.plans.profile_jobs import _weighted_ages

    ages = [r.age for r in _weighted_ages(spark, sf0001).collect()]
    assert len(ages) == len(set(ages))


def test_title_cards_add_up_a_books_ratings_in_one_task(spark, sf0001):
    from bookrank.plans.catalog_jobs import title_cards

    assert "RepartitionByExpression" in title_cards(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
