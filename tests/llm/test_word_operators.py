"""Periodic runs and spelling variants against plain Python, toxicity on held-out labels; all texts are made up."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from bookrank.llm import periodic_runs, spelling, toxicity
from bookrank.llm.hashing import mix
from bookrank.llm.periodic_runs import RunRule
from bookrank.llm.suffix_tree import SuffixTree
from tests.llm.rows import documents


def all_runs(x, rule):
    found = set()
    for period in range(1, len(x) // rule.min_repeats + 1):
        same = [x[i] == x[i + period] for i in range(len(x) - period)]
        i = 0
        while i < len(same):
            j = i
            while j < len(same) and same[j]:
                j += 1
            length = j - i + period
            smaller = any(all(x[k] == x[k + p] for k in range(i, i + length - p)) for p in range(1, period))
            if j > i and rule.holds(length, period) and not smaller:
                found.add((i, length, period))
            i = j + 1
    return found


def test_common_extensions():
    rng = np.random.default_rng(1)
    for size in (1, 2, 9, 60):
        x = rng.integers(0, 2, size).tolist()
        tree = SuffixTree(x)
        for i in range(size):
            for j in range(size):
                same = 0
                while max(i, j) + same < size and x[i + same] == x[j + same]:
                    same += 1
                assert tree.extension(i, j) == same


@pytest.mark.parametrize("rule", [RunRule(), RunRule(3, 2), RunRule(10, 3)])
def test_runs_equal_search_of_every_period(rule):
    rng = np.random.default_rng(2)
    for _ in range(300):
        rows = []
        for _ in range(rng.integers(1, 4)):
            loop = rng.integers(0, 4, rng.integers(1, 7)).tolist()
            rows.append(rng.integers(0, 3, rng.integers(0, 30)).tolist() + loop * int(rng.integers(0, 7)) + [9] + loop[:2])
        words = mix(np.array([w + 1 for x in rows for w in x], np.uint64))
        found = list(periodic_runs.group_runs(words, np.cumsum([0, *map(len, rows)]), rule))
        assert sorted(found) == sorted((r, run) for r, x in enumerate(rows) for run in all_runs(x, rule))


def test_run_report_of_odd_rows(spark):
    texts = [None, "", "no repeats", "a b " * 4 + "end", "x " * 9_000, "go\tgo\ngo go go", "go\tgo\ngo go go go", "a b a b a b a b c c c c c c"]
    docs = documents(spark, texts).unionByName(documents(spark, texts).where("doc_id = 3"))
    rows = sorted(periodic_runs.find_periodic_runs(docs).collect())
    assert [([tuple(x) for x in r.runs], r.collapsed) for r in rows] == [
        ([], ""), ([], ""), ([], "no repeats"), ([(0, 8, 2)], "a b end"), ([(0, 8, 2)], "a b end"),
        ([(0, 9_000, 1)], "x"), ([], "go go go go go"), ([(0, 6, 1)], "go"), ([(0, 8, 2), (8, 6, 1)], "a b c")]
    report = {r.doc_id: r for r in periodic_runs.periodic_run_report(docs).collect()}
    assert (report[7].n_runs, report[7].start, report[7].length, report[7].period, report[7].exponent_milli) == (2, 0, 8, 2, 4000)
    assert (report[0].n_runs, report[0].start, report[0].exponent_milli) == (0, None, None)
    assert periodic_runs.periodic_run_report(documents(spark, [])).count() == 0


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def test_spelling_variants_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    parts = ["ba", "an", "na", "éa", "a", "ti", "on"]
    words = {"".join(rng.choice(parts, rng.integers(2, 6))) for _ in range(900)}
    texts = [None, "", "1 2", *[" ".join([w.upper() if "é" not in w else w] * int(rng.integers(1, 9))) + ", x" for w in sorted(words)],
             "Kitten " * 20 + "kittan " * 8 + "kittam " * 3]
    counts = Counter(w.lower() for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {w: min(near[w], key=lambda b: (-counts[b], b)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    rows = spelling.spelling_variants(documents(spark, texts)).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()], key=str)
    assert len(form) > 20 and any(root(w) != form[w] for w in form)
    assert spelling.spelling_variants(documents(spark, [None])).count() == 0


@pytest.mark.parametrize("counts", [{}, defaultdict(lambda: 1, {"an": 9, "ana": 7, "anan": 6, "^b": 5, "^ba": 5, "nan": 5})])
def test_neighbours_share_a_rare_gram(counts):
    grams = spelling.GramDictionary(dict(counts), 8)
    for word in ("banana", "ananas", "aaaaa", "abcdefgh"):
        for at in range(len(word)):
            for other in (word[:at] + word[at + 1:], word[:at] + "x" + word[at + 1:]):
                if len(other) >= 5 and other != word:
                    room = min(len(word), len(other))
                    a, b = grams.rarest(word, room), grams.rarest(other, room)
                    assert any(g == h and abs(i - j) <= 1 for g, i in a for h, j in b), (word, other)


def test_automaton_accepts_one_edit_of_words_only():
    match = toxicity.TermAutomaton(["scoundrel$", "vile$", "rottenx"]).match
    assert match("scoundrel") == (0, "scoundrel$") and match("vile") == (0, "vile$") and match("rottenxyz") == (0, "rottenx")
    for word in ("scondrel", "scoundrrel", "scoumdrel", "coundrel", "scoundre", "ascoundrel"):
        assert match(word) == (1, "scoundrel$"), word
    for word in ("scoundrels", "scondrl", "vila", "rotenxyz", "", "scoun"):
        assert match(word) == ((1, "scoundrel$") if word == "scoundrels" else None), word


def test_quotations_and_misspellings_weigh_less():
    model = toxicity.ToxicityModel(0.1, ["scoundrel$"], {("scoundrel$", 0): 0.95, ("scoundrel$", 1): 0.6})
    score = model.scanner().score
    assert score("You are a scoundrel") > score("you are a scoundrrel!") > 0.5
    for quoted in ('He wrote "you scoundrel" on the wall', "they called him a scoundrel"):
        assert 0.02 < score(quoted) < 0.5
    assert score("") == score("a fine day") < 0.05


def test_toxicity_of_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    report = toxicity.toxicity_report(docs, labels)
    rows = report.join(labels, "doc_id").where("held_out AND toxic IS NOT NULL").collect()
    caught = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert sum(caught) >= 0.9 * len(caught) and sum(clean) <= 0.05 * len(clean)


def test_toxicity_without_labels(spark):
    docs = documents(spark, [None, "", "text"])
    labels = spark.createDataFrame([(1, 1, None)], "doc_id bigint, quality int, toxic int")
    rows = toxicity.toxicity_report(docs, labels).collect()
    assert len(rows) == 3 and all(0 <= r.score < 0.5 and r.predicted == 0 for r in rows)
    assert toxicity.toxicity_report(documents(spark, []), labels).count() == 0
