"""Operators over whole tables against plain Python, on made-up rows and on a small documents table."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from bookrank.llm import language_model, line_dedup, mixing, near_dedup, packing, substring_dedup, topk
from bookrank.llm.text import Scratch
from tests.llm.rows import documents

PASSAGE = " ".join(f"w{i}" for i in range(60))
# Made-up texts: empty ones, exact and near copies, shared lines and passages, a very long one.
TEXTS = [
    None, "", " \n ", "one", "One", "two words", PASSAGE, PASSAGE, PASSAGE.upper(), PASSAGE + " end", "x " + PASSAGE,
    "head " * 3 + PASSAGE + " " + PASSAGE, "é\x1cü Straße, don't! 123 ... a.b İstanbul, DİYARBAKIR", "\x01 odd", "z" * 30_000, "a b " * 9_000,
    *[f"Shared Line\nown {i}\n shared line\t" for i in range(12)],
]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [documents(spark, TEXTS), spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))]


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def key(line):
    return re.sub("[A-Z]", lambda m: m.group().lower(), line.strip(" \t\n\r\x0b\x0c"))


@pytest.mark.parametrize("index_bytes", [line_dedup.INDEX_BYTES, 0])
def test_common_lines_go(tables, index_bytes):
    for docs in tables:
        texts = texts_of(docs)
        seen = Counter(k for t in texts.values() for k in {key(x) for x in t.split("\n")} if k)
        for r in line_dedup.drop_common_lines(docs, index_bytes=index_bytes).collect():
            lines = texts[r.doc_id].split("\n")
            kept = [x for x in lines if seen[key(x)] < 10]
            assert (r.kept_text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_perfect_hash_gives_each_key_a_slot():
    keys = np.unique(np.random.default_rng(5).integers(0, 2**63, 20_000, dtype=np.uint64))
    index = line_dedup.PerfectHash(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))


def test_near_duplicates_equal_all_pairs(tables):
    for docs in tables:
        sets = {}
        for i, t in texts_of(docs).items():
            w = key(t).encode().split()
            sets[i] = {tuple(w[k:k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
        group = {i: i for i in sets}
        ids = sorted(sets)
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b]) if a < b else 0
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    low, high = sorted((group[a], group[b]))
                    group = {i: low if g == high else g for i, g in group.items()}
        got = {r[0]: tuple(r)[1:] for r in near_dedup.near_duplicate_groups(docs, shingle_words=4).collect()}
        assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_repeated_passages_equal_plain_search(tables):
    for docs in tables:
        seen, want = set(), {}
        for i, t in sorted(texts_of(docs).items()):
            w, gone = re.findall(r"[^\x20\x09-\x0D]+", t), set()
            for s in range(len(w) - 19):
                window = tuple(w[s:s + 20])
                if window in seen:
                    gone.update(range(s, s + 20))
                seen.add(window)
            want[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
        assert {r[0]: tuple(r)[1:] for r in substring_dedup.drop_repeated_passages(docs).collect()} == want


def test_repeated_rows_keep_the_first_passage(spark):
    other, third = (" ".join(f"{c}{i}" for i in range(30)) for c in "vu")
    rows = [(1, PASSAGE), (1, PASSAGE), (2, "x " + PASSAGE), (3, other), (3, "y z " + other), (None, third), (None, third), (4, third)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {}
    for r in substring_dedup.drop_repeated_passages(docs).collect():
        got.setdefault(r.doc_id, []).append(r.kept_text)
    assert (got[1], got[2], got[None], got[4]) == ([PASSAGE] * 2, ["x"], [third] * 2, [""])
    # One of two texts with the same id stays whole, the other loses what they share.
    assert sorted(got[3]) in (sorted([other, "y z"]), ["", "y z " + other])


def test_packed_sequences_hold_every_token_once(tables):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(packing.default_tokenizer())
    for docs in tables:
        want = {i: [*model.encode(t, add_special_tokens=False).ids, packing.END_ID] for i, t in texts_of(docs).items()}
        rows = packing.pack_pieces(packing.token_pieces(docs, packing.default_tokenizer())).collect()
        got, ends = defaultdict(list), defaultdict(int)
        for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
            got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
            assert r.offset == ends[r.sequence_id]
            ends[r.sequence_id] += r.length
        total = sum(map(len, want.values()))
        assert dict(got) == want and max(ends.values()) <= 4096 and len(ends) <= 1.05 * total / 4096 + 2


def test_mix_meets_targets(spark):
    sizes = {"a": 400, "b": 40, None: 60, "c": 0}
    texts, sources = zip(*[(("w " * 10) if s != "c" else "", s) for s, n in sizes.items() for _ in range(max(n, 10))], strict=True)
    docs = documents(spark, texts, sources)
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken, target = Counter(), {}
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    # 5,000 words by weights 1, 2, 3 (c) and 1 (none): b is capped at 1,200, the others share the rest.
    assert {s: round(t) for s, t in target.items()} == {"a": 2000, "b": 1200, "c": 0, None: 1800}
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    assert sorted(rows) == sorted(mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect())


def test_top_k_equals_sorting_all_products(spark):
    draws = np.random.default_rng(2).normal(0, 0.3, (300, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(draws)] + [(400, None), (401, [None] * 8), (402, [float("nan")] * 8), (403, [0.5])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    whole = np.zeros((301, 8), np.int64)
    whole[:300], whole[300, 0] = np.floor(draws.astype(np.float32).astype(float) * 1024), 512
    ids = [*range(300), 403]
    want = set()
    for q in range(0, 300, 50):
        score = whole @ whole[q]
        best = sorted((i for i in range(301) if i != q), key=lambda i: (-score[i], ids[i]))[:10]
        want |= {(q, k + 1, ids[i], int(score[i])) for k, i in enumerate(best)}
    found = topk.search(vectors.where("vec_id % 50 = 0 AND vec_id < 300"), vectors)
    assert {tuple(r) for r in found.collect()} == want


def test_perplexity_filter_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    trusted = labels.where("quality = 1 AND toxic = 0 AND doc_id % 2 = 0").select("doc_id")
    rows = language_model.score_quality(docs, trusted).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    kept = {q: [r.kept for r in rows if r.quality == q] for q in (0, 1)}
    assert sum(kept[1]) >= 0.95 * len(kept[1]) and sum(kept[0]) <= 0.35 * len(kept[0])


def test_kneser_ney_sums_to_one(spark, tables):
    scratch = Scratch(spark, "test-model")
    model = language_model.SentEntries(
        language_model.kneser_ney(language_model.count_grams(tables[1]), scratch).select("key", "bits").toArrow())
    for context in (b"\n\n\n\n", b"the ", b" th\xff", b"\x00\x01\x02\x03"):
        p = 2.0 ** -model.losses((int.from_bytes(context) << 8) + np.arange(256))
        assert np.isclose(p.sum(), 1, atol=1e-4) and (p > 0).all()


def test_losses_do_not_depend_on_what_executors_hold(tables):
    for docs in tables:
        docs = docs.select("doc_id", "text").union(docs.select("doc_id", "text").where("doc_id < 9"))
        whole, joined = (sorted(language_model.log_losses(docs, docs.where("doc_id % 3 > 0"), sent_entries=n).collect())
                         for n in (language_model.SENT_ENTRIES, 200))
        assert [r[:2] for r in whole] == [r[:2] for r in joined]
        assert np.allclose([r.log_loss for r in whole], [r.log_loss for r in joined], atol=1e-5)


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert line_dedup.drop_common_lines(empty).count() == 0
    assert near_dedup.near_duplicate_groups(empty).count() == 0
    assert substring_dedup.drop_repeated_passages(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert packing.pack_pieces(packing.token_pieces(empty, packing.default_tokenizer())).count() == 0
    assert language_model.score_quality(empty, empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert topk.search(vectors, vectors).count() == 0


def test_missing_and_repeated_ids_have_defined_results(spark):
    text = " ".join(f"t{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, text), (3, "alone"), (None, text), (None, "Common\nown"), *[(i, "common\nown %d" % i) for i in range(4, 14)]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    groups = near_dedup.near_duplicate_groups(docs)
    assert groups.count() == len(rows)
    found = sorted((r.doc_id, r.component_id, r.kept) for r in groups.where("doc_id < 4").collect())
    assert found == [(1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    assert [r.kept for r in groups.where("doc_id IS NULL").collect()] == [True, True]
    for index_bytes in (line_dedup.INDEX_BYTES, 0):
        kept = line_dedup.drop_common_lines(docs, index_bytes=index_bytes).where("doc_id IS NULL").collect()
        assert sorted(r.kept_text for r in kept) == ["own", text]


def test_copies_far_from_the_centre_of_their_group_are_linked(spark):
    """Made-up variants of one text, some alike only among themselves, against all pairs."""
    rng = np.random.default_rng(3)
    base = [f"b{i}" for i in range(120)]
    texts = []
    for i in range(150):
        words = list(base)
        for at in rng.choice(120, rng.integers(0, 12), replace=False):
            words[at] = f"x{i % 9}" if i % 3 else f"y{i}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k:k + 5]) for k in range(116)} for w in (t.split() for t in texts)]
    component = list(range(150))

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for a in range(150):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == {i: root(i) for i in range(150)} and 1 < len(set(got.values())) < 150
