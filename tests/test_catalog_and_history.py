"""Recovered ISBNs and free places in ranked lists, on small made-up tables."""

from __future__ import annotations

from bookrank.plans import catalog_jobs


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_isbns_written_differently_find_their_book(spark, tmp_path):
    folder = str(tmp_path)
    books = ["0306406152", "9780140449136", "080442957X", "odd 1", " -"]
    write(spark, folder, "books", [(b, "T") for b in books], "isbn string, book_title string")
    want = {
        "0-306-40615-2": ("0306406152", "recovered"),
        "978-0-306-40615-7": ("0306406152", "recovered"),
        " 0140449132 ": ("9780140449136", "recovered"),
        "080442957x": ("080442957X", "recovered"),
        "ODD1": (None, "invalid_isbn"),
        "odd\t1": ("odd 1", "recovered"),
        "0306406153": (None, "invalid_isbn"),
        "978-0306406158": (None, "invalid_isbn"),
        "9791090636071": (None, "missing_book"),
        "0-19-852663-6": (None, "missing_book"),
        "--": (None, "invalid_isbn"),
        "": (None, "invalid_isbn"),
    }
    rows = [(1, i, 5) for i in want] + [(2, "0-306-40615-2", None), (2, "0-306-40615-2", None), (3, "0306406152", 7)]
    write(spark, folder, "ratings", rows, "user_id bigint, isbn string, book_rating int")
    got = catalog_jobs.recover_orphan_ratings(spark, folder, f"{folder}/out").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((u, i, r, *want[i])) for u, i, r in rows if i in want)
    written = spark.read.parquet(f"{folder}/out").collect()
    assert sorted((r.user_id, r.isbn) for r in written) == sorted((u, want.get(i, (None,))[0] or i) for u, i, _ in rows)
