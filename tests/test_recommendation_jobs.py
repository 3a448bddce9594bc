"""Recommenders, predictions and imports against plain Python over the smallest tables."""

from __future__ import annotations

import csv
import hashlib
import math
import os
import re
import shutil
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from bookrank.operators import similarity
from bookrank.plans import ingest_jobs


def merged(folder):
    """(reader, title, rating, isbn, author) of ratings with a known reader and book, shifted catalog rows repaired."""
    rows = duckdb.sql(f"""SELECT r.user_id, b.book_title, r.book_rating, r.isbn, b.book_author, b.year_of_publication FROM '{folder}/ratings.parquet' r
        JOIN '{folder}/readers.parquet' u USING (user_id) JOIN '{folder}/books.parquet' b ON b.isbn = r.isbn""").fetchall()
    repair = lambda title, year: title if re.fullmatch("[0-9]+", year) or ";" not in title else title.rsplit(";", 1)[0]
    return [(u, repair(t, y), r, i, a) for u, t, r, i, a, y in rows]


@pytest.fixture(scope="module")
def active(sf0001):
    rows = merged(sf0001)
    titles = defaultdict(set)
    for u, t, *_ in rows:
        titles[u].add(t)
    found = [r for r in rows if len(titles[r[0]]) >= 50]
    assert len({r[0] for r in found}) >= 5
    return found


def cells(rows):
    ratings = defaultdict(list)
    for u, t, r, *_ in rows:
        if r is not None:
            ratings[u, t].append(r)
    return {k: sum(v) / len(v) for k, v in ratings.items() if sum(v)}


def ranked(scores, n):
    return sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:n]


def assert_lists(got, want):
    found = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.user_id, r.rank)):
        found[r.user_id].append((r.book_title, r.score))
    assert set(found) == {u for u, titles in want.items() if titles}
    for u, titles in found.items():
        assert [t for t, _ in titles] == [t for t, _ in want[u]]
        assert np.allclose([s for _, s in titles], [s for _, s in want[u]])


def unit(counts, rarity):
    w = {t: n * rarity[t] for t, n in counts.items() if t in rarity}
    norm = math.sqrt(sum(x * x for x in w.values()))
    return {t: x / norm for t, x in w.items()}


def product(x, y):
    return sum(w * y[t] for t, w in x.items() if t in y)


def close_titles(titles, alike, liked, seen, n):
    scores = {t: sum(alike(t, p) for p in liked) / len(liked) for t in titles if t not in seen} if liked else {}
    return ranked({t: s for t, s in scores.items() if s > 0}, n)


def train_tops(train):
    """Readers, titles and, per recommender, each reader's ten best titles outside ``train`` (strength by reader and title)."""
    readers, titles = sorted({u for u, _ in train}), sorted({t for _, t in train})
    a = np.array([[train.get((u, t), 0.0) for t in titles] for u in readers])
    known = np.array([[(u, t) in train for t in titles] for u in readers])
    unit_columns = a / np.maximum(np.linalg.norm(a, axis=0), 1e-300)
    u_, s_, v_ = np.linalg.svd(a, full_matrices=False)
    k = min(15, min(a.shape) - 1)
    scores = {"popularity": np.tile(known.sum(axis=0), (len(readers), 1)), "item_cosine": known @ (unit_columns.T @ unit_columns),
              "svd": (u_[:, :k] * s_[:k]) @ v_[:k]}
    return readers, titles, {
        name: [[t for t, _ in ranked({t: s for t, s, seen in zip(titles, row, mask) if not seen}, 10)] for row, mask in zip(score, known)]
        for name, score in scores.items()}


def rating_sums(rows):
    total = defaultdict(int)
    for u, t, r, *_ in rows:
        total[u, t] += r or 0
    return total


def popularity(folder):
    """(number, sum) of ratings per title, the greatest where a reader rated a book more than once."""
    best = {}
    for u, t, r, isbn, _ in merged(folder):
        old = best.get((u, isbn), (t, None))[1]
        best[u, isbn] = (t, r if old is None else old if r is None else max(r, old))
    found = defaultdict(lambda: (0, 0))
    for t, r in best.values():
        if r is not None:
            found[t] = (found[t][0] + 1, found[t][1] + r)
    return found


def test_csv_texts_stay_as_they_are(spark, tmp_path):
    # Made-up titles with everything that CSV files may hold.
    titles = [" outer ", 'say "yes", or no', "two\nlines", "cr\r\nlf", "back\\slash\\", 'end\\"', "N/A", " NA ", "none", "None", "", "é;|\t", "#x", "'"]
    tables = {
        "readers": [("User-ID", "Location", "Age"), *[(i, "a, b, c", "" if i else "34.0") for i in range(3)]],
        "ratings": [("User-ID", "ISBN", "Book-Rating"), *[(0, f"{i:010d}", 5) for i in range(len(titles))], (0, "0000000000", 5), (9, "0000000001", 1), (1, "x", 2)],
        "books": [("ISBN", "Book-Title", "Book-Author", "Year-Of-Publication"), *[(f"{i:010d}", t, "null", "0") for i, t in enumerate(titles)]],
    }
    for name, rows in tables.items():
        (tmp_path / name).mkdir()
        with open(tmp_path / name / "part.csv", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator="\n").writerows(rows)
    got = ingest_jobs.import_csv_dataset(spark, str(tmp_path), str(tmp_path / "out")).collect()
    missing = {"N/A", "None", ""}
    assert sorted((r.isbn, r.book_title or "") for r in got) == sorted(
        (f"{i:010d}", "" if t in missing else t) for i, t in [*enumerate(titles), (0, titles[0])])
    assert {(r.user_id, r.age, r.book_rating, r.book_author) for r in got} == {(0, 34.0, 5, None)}
    (tmp_path / "books" / "part.csv").write_text("ISBN,Title\n1,a\n")
    with pytest.raises(ValueError, match="books.book_title"):
        ingest_jobs.import_csv_dataset(spark, str(tmp_path))


def test_first_rows_of_tables(spark, sf0001):
    from bookrank.plans import profile_jobs

    rows = profile_jobs.table_preview(spark, sf0001).collect()
    con = duckdb.connect()
    order = {"books": "isbn", "readers": "user_id", "ratings": "user_id, isbn, book_rating NULLS LAST"}
    for name, keys in order.items():
        want = con.sql(f"SELECT * FROM '{sf0001}/{name}.parquet' ORDER BY {keys} LIMIT 5")
        got = sorted((r for r in rows if r.table_name == name), key=lambda r: r.row_no)
        assert [tuple(r[c] for c in want.columns) for r in got] == want.fetchall()
    changes = profile_jobs.rating_changes_by_reader(spark, sf0001).collect()
    assert sum(r.n_changes for r in changes) == con.sql(f"SELECT count(DISTINCT update_id) FROM '{sf0001}/rating_updates.parquet'").fetchall()[0][0]
    assert [r.rank for r in sorted(changes, key=lambda r: (-r.n_changes, -r.n_deletes, r.user_id))] == list(range(1, len(changes) + 1))


@pytest.fixture
def no_pair_table(monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("builds a table of all pairs")
    monkeypatch.setattr(similarity, "cosine_pairs", refuse)


def test_the_best_texts_cover_the_best_titles(spark):
    texts = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("b",), ("c",)], "book_title string")
    assert [similarity.members_to_search(texts, "book_title", n) for n in (1, 2, 9)] == [4, 6, 7]
