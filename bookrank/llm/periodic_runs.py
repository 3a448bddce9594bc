"""Words that repeat with a short period, such as stuck phrases and looping generated text.

A run is a longest stretch of words in which words ``period`` apart are equal.
Every run has a root that is the longest Lyndon word from its place on, under one
of two orders of the words. So each place gives two candidate periods, which are
extended to both sides by longest common extensions: those of the text to the
right, those of the reversed text to the left, each read from a suffix tree.

Trees are built only for stretches that can hold a run. In a long enough run,
every window of a few words also stands one period earlier; a stretch of such
windows bounds the periods it has room for, and windows last seen further back are
dropped until nothing changes. No run is lost by that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookrank.llm.hashing import constants, frees_memory, mix, text_groups
from bookrank.llm.suffix_tree import SuffixTree
from bookrank.llm.text import whole_text

Run = tuple[int, int, int]  # start, length, period


@dataclass(frozen=True)
class RunRule:
    """Runs count from ``min_length`` words and ``min_repeats`` periods on."""

    min_length: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2 or self.min_length < 3:
            raise ValueError("a run has at least two periods and three words")

    def holds(self, length: int, period: int) -> bool:
        return length >= max(self.min_length, self.min_repeats * period)

    def window(self) -> int:
        """Words that every run, whatever its period, has beyond its first period."""
        return min(max(self.min_length, self.min_repeats * q) - q
                   for q in range(1, self.min_length // self.min_repeats + 2))


def lyndon_ends(tree: SuffixTree, x: list[int], ascending: bool) -> list[int]:
    """For every place, where the longest Lyndon word that starts there ends."""
    n = len(x)
    ends = [n] * n
    for i in range(n - 2, -1, -1):
        j = i + 1
        while j < n:
            same = tree.extension(i, j)
            if j + same == n or (x[i + same] < x[j + same]) != ascending:
                break
            j = ends[j]
        ends[i] = j
    return ends


def runs_of(x: list[int], rule: RunRule = RunRule()) -> set[Run]:
    """All runs of a sequence that satisfy the rule."""
    n = len(x)
    forward, backward = SuffixTree(x), SuffixTree(x[::-1])
    found = set()
    for ascending in (True, False):
        for i, j in enumerate(lyndon_ends(forward, x, ascending)):
            right = forward.extension(i, j) if j < n else 0
            left = backward.extension(n - i, n - j) if i else 0
            if rule.holds(left + j - i + right, j - i):
                found.add((i - left, left + j - i + right, j - i))
    return found


def _stretches(live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of every stretch of true values."""
    edge = np.diff(np.concatenate([[0], live.view(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1


def group_runs(words: np.ndarray, first: np.ndarray, rule: RunRule) -> Iterator[tuple[int, Run]]:
    """``(row, run)`` for rows of word hashes; row ``r`` holds ``words[first[r]:first[r + 1]]``."""
    k = rule.window()
    n = len(words) - k + 1
    if n < 1:
        return
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    windows = row[:n].astype(np.uint64) * constants(1, 17)[0]
    for at, factor in enumerate(constants(k, 19)):
        windows += words[at:at + n] * factor
    windows = mix(windows)
    order = np.argsort(windows, kind="stable")
    again = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    back = np.full(n, len(words))
    back[order[again + 1]] = order[again + 1] - order[again]
    back[row[:n] != row[k - 1:]] = len(words)  # a window must not reach into the next row

    live = back < len(words)
    while True:
        begin, end = _stretches(live)
        longest = (end - begin + k) // (rule.min_repeats - 1)
        keep = live.copy()
        keep[live] = back[live] <= np.repeat(longest, end - begin + 1)
        if keep.sum() == live.sum():
            break
        live = keep
    for a, b, reach in zip(begin.tolist(), end.tolist(), longest.tolist(), strict=True):
        r = int(row[a])
        low = max(a - reach, int(first[r]))
        _, x = np.unique(words[low:b + k], return_inverse=True)
        for start, length, period in runs_of(x.tolist(), rule):
            # Runs of another stretch may be cut off here; they belong to that one.
            if a <= low + start + period <= b:
                yield r, (low + start - int(first[r]), length, period)


def collapse(text: bytes, runs: list[Run]) -> bytes:
    """The words of a text, joined by one space, with one period left of every run."""
    words = text.split()  # of bytes: at ASCII white space only
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def find_periodic_runs(docs: DataFrame, rule: RunRule = RunRule(), text: str = "text",
                       id_column: str = "doc_id") -> DataFrame:
    """``(id, runs, collapsed)``, one row per input row.

    ``runs``: every run as ``(start, length, period)`` in words from 0, by start, then
    period. ``collapsed``: the words joined by one space, without those that a run
    repeats after its first period. Null and empty texts have no runs and an empty
    ``collapsed``. Repeated rows and null ids give rows of their own; other columns are
    not read. A text is worked on whole, in one task.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("body")):
                words, first = group.words()
                runs = [[] for _ in range(len(group.rows) - 1)]
                for row, found in group_runs(words, first, rule):
                    runs[row].append(found)
                data, at = group.bytes.tobytes(), group.rows.tolist()
                texts = [collapse(data[a:b], found) for a, b, found in zip(at[:-1], at[1:], runs, strict=True)]
                listed = [[dict(zip(("start", "length", "period"), r)) for r in sorted(found, key=lambda r: (r[0], r[2]))]
                          for found in runs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(group.first_row, len(runs)), pa.array(listed, run_type),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    body = docs.select(F.col(id_column).alias("id"), whole_text(text).alias("body"))
    schema = f"id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return body.mapInArrow(frees_memory(run), schema).withColumnRenamed("id", id_column)


def periodic_run_report(docs: DataFrame, rule: RunRule = RunRule(), text: str = "text",
                        id_column: str = "doc_id") -> DataFrame:
    """Number of runs of every text, its longest run (ties: first start, then shortest period) and digests."""
    found = find_periodic_runs(docs, rule, text, id_column)
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string"))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    length, period = F.col("best.length"), -F.col("best.period")
    return found.select("*", best.alias("best")).select(
        id_column, F.size("runs").cast("bigint").alias("n_runs"), (-F.col("best.start")).alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
