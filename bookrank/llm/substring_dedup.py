"""Removal of long passages that occur earlier in the corpus.

The corpus is read as a de Bruijn graph: short runs of words are its edges, and
a document is a path. Every window of 20 words is filed under one of its edges,
the one with the smallest hash, so equal windows always meet under the same
edge. Neighbouring windows under one edge form a segment. Where all documents
that pass an edge go on alike, the path does not branch and one comparison
settles the whole segment; most edges occur once and need none. Only where
paths branch are single windows compared, and there only one segment of each
kind. The coordinates (document, word) of the segments say which occurrence is
the first and which words of the others go.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookrank.llm.hashing import constants, mix, span_hashes, text_groups
from bookrank.llm.text import Scratch, whole_text

WINDOW_WORDS, EDGE_WORDS = 20, 6
PLACES = "array<struct<start:int,windows:int>>"


def _smallest_edges(words: np.ndarray, window: int, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """For every place: the smallest edge hash in the window that starts there, and where that edge stands (the leftmost)."""
    factors = constants(edge, 23)
    low = np.zeros(len(words) - edge + 1, np.uint64)
    for k in range(edge):
        low += words[k:k + len(low)] * factors[k]
    low, place = mix(low), np.arange(len(low))
    width, left = 1, window - edge + 1
    while width < left:
        step = min(width, left - width)
        a, b = slice(0, len(low) - step), slice(step, None)
        right = low[b] < low[a]
        low, place = np.where(right, low[b], low[a]), np.where(right, place[b], place[a])
        width += step
    return low, place


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that start at ``begin`` and hold ``size`` numbers."""
    return np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _segments(body: DataFrame, window: int, edge: int) -> DataFrame:
    """``(edge, content, id, key, start, windows)``: neighbouring windows filed under the same occurrence of an edge."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("body")):
                words, first = group.words()
                starts = np.maximum(np.diff(first) - window + 1, 0)
                if not starts.sum():
                    continue
                low, place = _smallest_edges(words, window, edge)
                at = _ranges(first[:-1], starts)
                row = np.repeat(np.arange(len(starts)), starts)
                new = np.flatnonzero(np.diff(place[at], prepend=-1) | np.diff(row, prepend=-1))
                size = np.diff(new, append=len(at))
                begin, row = at[new], row[new]
                content = span_hashes(words, begin, begin + size + window - 1)
                of_row = pa.array(row + group.first_row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(low[begin].view(np.int64)), pa.array(content.view(np.int64)),
                     batch.column("id").take(of_row), batch.column("key").take(of_row),
                     pa.array((begin - first[row]).astype(np.int32)), pa.array(size.astype(np.int32))],
                    ["edge", "content", "id", "key", "start", "windows"])

    return body.mapInArrow(run, "edge bigint, content bigint, id bigint, key bigint, start int, windows int")


def _places(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and number of windows of the segments of each row."""
    flat, ends = column.flatten(), np.cumsum([0, *(x or 0 for x in pc.list_value_length(column).to_pylist())])
    start, windows = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        yield start[a:b], windows[a:b]


def _single_windows(texts: DataFrame, window: int) -> DataFrame:
    """``(content, id, key, start)`` of every window in the given ``places`` of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = list(_places(batch.column("places")))
            for group in text_groups(batch.column("body")):
                words, first = group.words()
                own = places[group.first_row:group.first_row + len(first) - 1]
                start = [_ranges(s, n) for s, n in own]
                row = np.repeat(np.arange(len(own)), [len(s) for s in start])
                start = np.concatenate(start)
                content = span_hashes(words, first[row] + start, first[row] + start + window)
                of_row = pa.array(row + group.first_row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(content.view(np.int64)), batch.column("id").take(of_row), batch.column("key").take(of_row),
                     pa.array(start.astype(np.int32))], ["content", "id", "key", "start"])

    return texts.mapInArrow(run, "content bigint, id bigint, key bigint, start int")


def _without_passages(texts: DataFrame, window: int) -> DataFrame:
    """Words outside the windows in ``places``, joined by single spaces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, (start, windows) in zip(batch.column("body"), _places(batch.column("places")), strict=True):
                words = text.as_buffer().to_pybytes().split()
                n_words.append(len(words))
                if len(start):
                    cover = np.zeros(len(words) + 1, np.int64)
                    np.add.at(cover, start, 1)
                    np.add.at(cover, start + windows + window - 1, -1)
                    keep = np.cumsum(cover[:-1]) == 0
                    words = list(compress(words, keep.tolist()))
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["id", "kept_text", "n_words", "n_removed"])

    return texts.mapInArrow(run, "id bigint, kept_text string, n_words bigint, n_removed bigint")


def _with_places(body: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Texts with the places listed for their id and key; repeated rows all get the same."""
    same = body["id"].eqNullSafe(places["id"]) & (body["key"] == places["key"])
    return body.join(places, same, how).select(body["id"], body["key"], body["body"], places["places"])


def drop_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS, edge_words: int = EDGE_WORDS,
                           text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Texts without the words of windows that start earlier in the corpus too.

    Earlier: in a document of smaller id, or before in the same one. Windows are
    judged on the input, not on what is left of it. Returns ``(id, kept_text,
    n_words, n_removed)``, one row per input row, words joined by one space.
    Rows that repeat both id and text are one document, and each of them gets
    its result. Different texts of one id are documents of their own, in the
    order of a hash of the text. A null id comes before all others. Null texts
    and texts shorter than a window lose nothing. Ids must be integers. Other
    columns are not read; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    body = docs.select(F.col(id_column).cast("bigint").alias("id"), whole_text(text).alias("body"))
    body = body.withColumn("key", F.xxhash64("body"))
    # Both windows below use the partitioning by edge.
    segments = _segments(body, window_words, edge_words).repartition("edge")
    alike = Window.partitionBy("edge", "content").orderBy("id", "key", "start")
    passing = Window.partitionBy("edge")
    # Repeated rows tie for a rank, so none of them counts as later than the others.
    repeated = segments.select(
        "id", "key", "start", "windows", (F.rank().over(alike) > 1).alias("again"),
        (F.min("content").over(passing) != F.max("content").over(passing)).alias("branches"),
    ).where("again OR branches")
    repeated = scratch.save(repeated)

    listed = lambda df: df.groupBy("id", "key").agg(F.collect_set(F.struct("start", "windows")).cast(PLACES).alias("places"))
    single = _single_windows(_with_places(body, listed(repeated.where("NOT again")), "inner"), window_words)
    later = (single.withColumn("n", F.rank().over(Window.partitionBy("content").orderBy("id", "key", "start")))
             .where("n > 1").select("id", "key", "start", F.lit(1).alias("windows")))
    gone = scratch.save(listed(repeated.where("again").select("id", "key", "start", "windows").union(later)))
    return _without_passages(_with_places(body, gone, "left"), window_words).withColumnRenamed("id", id_column)


def passage_report(docs: DataFrame) -> DataFrame:
    """Word counts and a digest of the kept text for each document."""
    kept = drop_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
