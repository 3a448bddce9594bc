"""Operators on small hand-built tables: hand-computed values, brute force and properties."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookrank.functions import text as tx
from bookrank.operators import cleaning as cl
from bookrank.operators import interactions as ia
from bookrank.operators import profiling as pf
from bookrank.operators import similarity as sim
from bookrank.operators.ranking import dense_index, group_positions, running_max_before

# Eight made-up rating rows: three users, titles A, B, C and an all-zero title Z.
ROWS = [(1, "a1", "A", 8), (1, "a2", "A", 4), (2, "a1", "A", 8), (1, "b1", "B", 3),
        (2, "b1", "B", 4), (2, "c1", "C", 3), (3, "c1", "C", 4), (3, "z1", "Z", 0)]
SCHEMA = "user_id bigint, isbn string, book_title string, book_rating int"


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_cells_cosine_and_neighbors(rows):
    cells = ia.rating_cells(rows, "book_title", "user_id")
    vec = {(r.book_title, r.user_id): r.value for r in cells.collect()}
    assert vec == {("A", 1): 6.0, ("A", 2): 8.0, ("B", 1): 3.0, ("B", 2): 4.0, ("C", 2): 3.0, ("C", 3): 4.0}
    pairs = {(r.item_a, r.item_b): round(r.similarity, 6)
             for r in sim.cosine_pairs(cells, "book_title", "user_id").collect()}
    assert pairs == {("A", "B"): 1.0, ("A", "C"): 0.48, ("B", "C"): 0.48}
    top = sim.nearest_neighbors(sim.both_directions(sim.cosine_pairs(cells, "book_title", "user_id")), 5)
    got = [(r.neighbor, r.rank) for r in top.where("item = 'B'").orderBy("rank").collect()]
    assert got == [("A", 1), ("C", 2)]
    titles = rows.select("book_title").distinct()
    padded = sim.nearest_neighbors(sim.pad_with_first(
        sim.both_directions(sim.cosine_pairs(cells, "book_title", "user_id")), titles, "book_title", 3), 3)
    got = [(r.neighbor, round(1 - r.similarity, 6)) for r in padded.where("item = 'B'").orderBy("rank").collect()]
    assert got == [("A", 0.0), ("C", 0.52), ("Z", 1.0)]


def test_interaction_strength(rows):
    got = ia.interaction_strength(rows, "user_id", "book_title").where("user_id = 1 AND book_title = 'A'").first()
    assert round(got.strength_mean, 6) == 2.807355 and round(got.strength_sum, 6) == 3.700440


def test_summary_and_fences(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    s = pf.numeric_summary(df, "v").first()
    assert (s.q1, s.median, s.q3, round(s.sd, 6)) == (1.75, 3.0, 5.5, 4.031129)
    b = pf.box_stats(df, "v").first()
    assert b.n_outliers == 0 and (b.lower_whisker, b.upper_whisker) == (1.0, 10.0)


def test_histogram_and_density_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.normal(1990, 15, 500))
    df = spark.createDataFrame([(float(v),) for v in vals], "y double")
    hist = sorted(pf.histogram(df, "y", 50).collect())
    counts, _ = np.histogram(vals, bins=50, range=(vals.min(), vals.max()))
    assert [r.n_rows for r in hist] == counts.tolist()
    dens = sorted(pf.kernel_density(df, "y", 200, 50).collect())
    h = vals.std(ddof=1) * len(vals) ** (-1 / 5)
    grid = np.linspace(vals.min(), vals.max(), 200)
    ref = np.exp(-0.5 * ((grid[:, None] - vals[None, :]) / h) ** 2).sum(1) / (len(vals) * h * math.sqrt(2 * math.pi))
    ref *= len(vals) * (vals.max() - vals.min()) / 50
    assert np.allclose([r.density for r in dens], ref, rtol=1e-9)


def test_text_rules(spark):
    # Made-up catalog and reader values covering the cleaning edge cases.
    df = spark.createDataFrame(
        [(" The Hobbit", "x, y, n/a", 9.0, "0"), ("T", "x, y,", 10.0, "999"), ("ÉMILE Zola", None, 90.0, "1000"),
         ("a\tb ", "London", 91.0, "2050"), ("x", "a,b, N/A ", None, "Gallimard")],
        "title string, loc string, age double, year string")
    got = df.select(tx.normalize_text("title").alias("n"), tx.country_script("loc").alias("cs"),
                    tx.country_app("loc").alias("ca"), tx.limit_range("age").alias("age"),
                    tx.script_year("year").alias("y")).collect()
    assert [r.n for r in got] == ["_the_hobbit", "t", "émile_zola", "a\tb_", "x"]
    assert [r.cs for r in got] == ["other", "other", "other", "London", "N/A"]
    assert [r.ca for r in got] == ["other", "y,", None, "London", "N/A "]
    assert [r.age for r in got] == [None, 10.0, 90.0, None, None]
    assert [r.y for r in got] == [None, None, 1000, None, None]


def test_repair_shifted_rows_is_idempotent(spark):
    # Made-up shifted export row and a clean one.
    books = spark.createDataFrame([("1", "T;Ann", "2003", "Gallimard", "img"), ("2", "Plain", "Bo", "1999", "P")],
                                  "isbn string, book_title string, book_author string, "
                                  "year_of_publication string, publisher string")
    once = cl.repair_shifted_books(books)
    r = once.where("isbn = '1'").first()
    assert (r.book_title, r.book_author, r.year_of_publication, r.publisher, r.repaired) == \
        ("T", "Ann", "2003", "Gallimard", True)
    twice = cl.repair_shifted_books(once.drop("repaired")).drop("repaired")
    assert sorted(twice.collect()) == sorted(once.drop("repaired").collect())


def test_impute_band_keyed_by_user(spark):
    df = spark.createDataFrame([(1, 20.0), (2, 30.0), (3, 40.0), (4, None), (4, None), (5, None)],
                               "user_id bigint, age double")
    m, s = cl.band_statistics(df, "age")
    out = cl.impute_random_band(df, "age", ["user_id"], 42, m, s).collect()
    filled = {(r.user_id, r.age) for r in out if r.user_id in (4, 5)}
    assert len({u for u, _ in filled}) == 2 and len(filled) == 2  # one value per user
    assert all(int(m - s) <= a <= int(m + s) for _, a in filled)
    none_known = spark.createDataFrame([(1, None)], "user_id bigint, age double")
    assert cl.impute_random_band(none_known, "age", ["user_id"], 42, *cl.band_statistics(none_known, "age")).first().age is None


def test_group_positions_with_hot_group(spark):
    rnd = random.Random(7)
    data = [(1 if rnd.random() < 0.4 else rnd.randint(2, 30), rnd.random()) for _ in range(3000)]
    df = spark.createDataFrame(data, "g int, v double").repartition(5)
    got = {(r.g, r.v): (r.pos, r.group_size) for r in group_positions(df, ["g"], ["v"], num_partitions=6).collect()}
    for g in {g for g, _ in data}:
        vs = sorted(v for gg, v in data if gg == g)
        for i, v in enumerate(vs):
            assert got[(g, v)] == (i + 1, len(vs))
    idx = dense_index(df.select("v"), ["v"]).collect()
    assert sorted(r.idx for r in idx) == list(range(3000))


def test_running_max_before(spark):
    rnd = random.Random(1)
    data = [(i, rnd.randint(0, 1000)) for i in range(500)]
    df = spark.createDataFrame(data, "t int, v int").repartition(3)
    got = {r.t: r.m for r in running_max_before(df, ["t"], "v", "m", num_partitions=4).collect()}
    best = None
    for t, v in data:
        assert got[t] == best
        best = v if best is None else max(best, v)


def test_stratified_split_counts_and_stability(spark):
    rnd = random.Random(2)
    pairs = sorted({(rnd.randint(1, 40), f"t{rnd.randint(1, 60)}") for _ in range(900)})
    df = spark.createDataFrame([(u, t, 1.0) for u, t in pairs], "user_id bigint, book_title string, strength double")
    a = ia.stratified_split(df, "user_id", "book_title", 0.2, 42)
    b = ia.stratified_split(df.repartition(7), "user_id", "book_title", 0.2, 42)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert len(rows) == len(pairs)
    for u in {u for u, _ in pairs}:
        n = sum(1 for r in rows if r.user_id == u)
        t = sum(1 for r in rows if r.user_id == u and r.is_test)
        assert t == min(n - 1, math.floor(0.2 * n + 0.5))


def test_approximate_neighbors_exact_scores_and_recall(spark):
    rnd = random.Random(5)
    cells = sorted({(f"t{rnd.randint(1, 40):02d}", rnd.randint(1, 150)) for _ in range(2500)})
    df = spark.createDataFrame([(t, u, float(rnd.randint(1, 10))) for t, u in cells],
                               "book_title string, user_id bigint, value double")
    exact = {(r.item, r.neighbor): r.similarity for r in sim.nearest_neighbors(
        sim.both_directions(sim.cosine_pairs(df, "book_title", "user_id")), 5).collect()}
    all_pairs = {(r.item, r.neighbor): r.similarity for r in
                 sim.both_directions(sim.cosine_pairs(df, "book_title", "user_id")).collect()}
    approx = sim.approximate_neighbors(df, "book_title", "user_id", 5).collect()
    for r in approx:
        assert r.item != r.neighbor and math.isclose(r.similarity, all_pairs[(r.item, r.neighbor)], rel_tol=1e-9)
    assert sum((r.item, r.neighbor) in exact for r in approx) >= 0.9 * len(exact)


def test_clean_interactions_null_report(spark, sf0001, tmp_path):
    from bookrank.plans import cleaning_jobs as cj
    out = cj.clean_interactions_script(spark, sf0001, output_dir=str(tmp_path / "clean"))
    t = cj.core_tables(spark, sf0001)
    report = cj.null_report(cl.join_interactions(t["ratings"], t["readers"], t["books"]), out, "script")
    assert report["book_author"][1] == 0 and report["country"][1] == 0
    assert report["year_of_publication"][1] >= report["year_of_publication"][0]


def test_small_table_helpers(spark):
    from bookrank.operators.ranking import list_keys, preview
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, None), (1, "a")], "a int, b string")
    named = cl.normalize_column_names(df.toDF(" Book-ID", "Book-Title"))
    assert named.columns == ["book_id", "book_title"]
    assert cl.drop_columns(named, ["book_title", "image_url_s"]).columns == ["book_id"]
    assert [r.book_id for r in preview(named, ["book_id"], 2).collect()] == [1, 1]
    assert [r.book_title for r in list_keys(named, "book_title").collect()] == ["a", "c"]
    assert [r.book_title for r in list_keys(named, "book_title", 1).collect()] == ["a"]


def test_histogram_puts_values_on_edges_in_the_upper_bin(spark):
    """1950 to 2060 in 50 bins of 2.2 years: 1983 is the lower edge of bin 15."""
    df = spark.createDataFrame([(1950.0,), (1983.0,), (2005.0,), (2049.0,), (2060.0,)], "y double")
    assert {r.bin for r in pf.histogram(df, "y", 50).collect() if r.n_rows} == {0, 15, 25, 45, 49}


def test_year_texts_at_the_edges(spark):
    from bookrank.functions import text as tx

    texts = ["99999999999", "1999\n", "0000000001999", "00", "1999", "2026", "x", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", tx.year_problem("t").alias("p"), tx.is_all_digits("t").alias("d")).orderBy("i").collect()
    assert [r.p for r in rows] == ["in_future", None, None, "too_old", None, "in_future", "not_a_number", "not_a_number"]
    assert [r.d for r in rows] == [True, False, True, True, True, True, False, None]


def test_unseen_items_are_listed_after_the_last_join(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, None)], "user_id bigint, book_title string")
    unseen = ia.unseen_items(rows.select("user_id"), rows.select("book_title"), rows, "user_id", "book_title")
    assert sorted(map(tuple, unseen.collect())) == [(1, "c"), (2, "a"), (2, "b"), (3, "a"), (3, "b"), (3, "c")]
    plan = unseen._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Join")


def test_approximate_neighbors_need_no_table_of_pairs(spark, monkeypatch):
    def no_pairs(*args, **kwargs):
        raise AssertionError("all pairs were built")

    monkeypatch.setattr(sim, "cosine_pairs", no_pairs)
    cells = spark.createDataFrame([("a", 1, 2.0), ("b", 1, 2.0), ("c", 1, 1.0), ("c", 2, 5.0)], "book_title string, user_id bigint, value double")
    found = sim.approximate_neighbors(cells, "book_title", "user_id", 1, sample_fraction=1.0).collect()
    assert {(r["item"], r["neighbor"]) for r in found} == {("a", "b"), ("b", "a"), ("c", "a")}


def test_neighbors_of_some_items_are_searched_among_all(spark):
    cells = spark.createDataFrame([("a", "x", 1.0), ("b", "x", 1.0), ("b", "y", 1.0), ("c", "y", 1.0)], "doc string, term string, value double")
    asked = spark.createDataFrame([("b",), ("unknown",)], "doc string")
    near = sim.cosine_candidates(cells, "doc", "term", 5, asked=asked).collect()
    assert sorted((r["item"], r["neighbor"], round(r["similarity"], 9)) for r in near) == [("b", "a", 0.707106781), ("b", "c", 0.707106781)]


def test_histogram_and_density_read_the_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(value):
        read.add(1)
        return value

    years = spark.createDataFrame([(1990.0,), (1990.0,), (2000.0,), (2001.0,)], "y double")
    counted = years.select(F.udf(seen, "double").asNondeterministic()("y").alias("y"))
    assert sum(r.n_rows for r in pf.histogram(counted, "y", 5).collect()) == 4
    assert read.value == 4
    assert len(pf.kernel_density(counted, "y", 7, 5).collect()) == 7
    assert read.value == 8
