"""Removal of lines that many documents share.

Lines are compared by key: outer white space stripped, A-Z lower-cased. One
pass counts in how many documents each key occurs. The keys of common lines go
into a sharded minimal perfect hash that indexes compact arrays of fingerprints
and counts; a second pass over the documents probes these arrays, so neither
texts nor lines are shuffled or joined. An index too large to be held by every
executor is probed with a shuffle of line keys instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookrank.llm.hashing import TextGroup, mix, text_groups
from bookrank.llm.text import Scratch, whole_text

MIN_DOCUMENTS = 10
SHARD_KEYS = 1 << 16
# Largest index that is sent to every executor, at about 13 bytes a line.
INDEX_BYTES = 256 << 20
KEY_BYTES = 13
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash of one shard: n keys get the slots 0 to n-1.

    Keys that fall alone on a place of a bit table keep it; the others go on to
    a next, smaller table. The slot of a key is the number of set bits before
    its own. Foreign keys may get any slot or none, so callers compare
    fingerprints.
    """

    def __init__(self, keys: np.ndarray | None = None, tables: list[np.ndarray] | None = None):
        self.tables = tables if tables is not None else list(self._build(keys))
        self.ranks, total = [], 0
        for table in self.tables:
            ones = _ONES[table]
            self.ranks.append(total + np.cumsum(ones) - ones)
            total += int(ones.sum())

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x51ED270B + 1)) % np.uint64(size)).astype(np.int64)

    def _build(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        level = 0
        while len(keys):
            size = 8 * (len(keys) // 4 + 1)
            place = self._places(keys, level, size)
            alone = np.bincount(place, minlength=size)[place] == 1
            bits = np.zeros(size, np.uint8)
            bits[place[alone]] = 1
            yield np.packbits(bits)
            keys, level = keys[~alone], level + 1

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of every key, -1 for keys that reach no table entry."""
        found, open_ = np.full(len(keys), -1), np.arange(len(keys))
        for level, (table, rank) in enumerate(zip(self.tables, self.ranks, strict=True)):
            place = self._places(keys[open_], level, 8 * len(table))
            byte, bit = table[place >> 3], 7 - (place & 7)
            hit = (byte >> bit) & 1 == 1
            found[open_[hit]] = (rank[place >> 3] + _ONES[byte.astype(np.int64) >> (bit + 1)])[hit]
            open_ = open_[~hit]
        return found


def _line_spans(group: TextGroup) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every line, the same without outer white space, and the first line of each row."""
    breaks = np.flatnonzero(group.bytes == 10)
    # A row of n breaks has n + 1 lines, also an empty row.
    rows, ends = group.rows[:-1], group.rows[1:]
    before = np.searchsorted(breaks, group.rows)
    first = before + np.arange(len(before))
    begin, end = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    row_of_break = np.repeat(np.arange(len(rows)), np.diff(before))
    at = np.arange(len(breaks)) + row_of_break
    begin[first[:-1]], begin[at + 1] = rows, breaks + 1
    end[first[1:] - 1], end[at] = ends, breaks
    solid = np.flatnonzero(~group.spaces())
    left, right = np.searchsorted(solid, begin), np.searchsorted(solid, end)
    filled = right > left
    key_begin, key_end = begin.copy(), begin.copy()
    key_begin[filled], key_end[filled] = solid[left[filled]], solid[right[filled] - 1] + 1
    return begin, end, key_begin, key_end, first


def _keys(group: TextGroup) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Line spans, key hashes, whether the key is non-empty, and the first line of each row."""
    begin, end, key_begin, key_end, first = _line_spans(group)
    return begin, end, group.hashes(key_begin, key_end, fold_case=True), key_end > key_begin, first


def _document_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row number in the batch's id column, key) once per document and key."""
    for batch in batches:
        for group in text_groups(batch.column("body")):
            _, _, keys, filled, first = _keys(group)
            row = np.repeat(np.arange(len(first) - 1), np.diff(first))[filled]
            pairs = np.unique(np.rec.fromarrays([row, keys[filled]], names="row,key"))
            ids = batch.column("id").take(pa.array(pairs["row"] + group.first_row))
            yield pa.RecordBatch.from_arrays([ids, pa.array(pairs["key"].view(np.int64))], ["id", "key"])


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["key"].to_numpy(np.int64).view(np.uint64)
    index = PerfectHash(keys)
    slots = index.slots(keys)
    prints, counts = np.empty(len(keys), np.uint64), np.empty(len(keys), np.uint32)
    prints[slots], counts[slots] = keys, np.minimum(rows["n_docs"], 2**32 - 1)
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "tables": [[t.tobytes() for t in index.tables]],
                         "prints": [prints.tobytes()], "counts": [counts.tobytes()]})


class LineIndex:
    """All shards of the index of common lines."""

    def __init__(self, shards: list):
        self.shards = {s.shard: (PerfectHash(tables=[np.frombuffer(t, np.uint8) for t in s.tables]),
                                 np.frombuffer(s.prints, np.uint64), np.frombuffer(s.counts, np.uint32)) for s in shards}
        self.size = max(self.shards, default=-1) + 1

    def counts(self, keys: np.ndarray, n_shards: int) -> np.ndarray:
        """Number of documents that hold each line; 0 for lines that are not common."""
        out = np.zeros(len(keys), np.int64)
        shard = (keys % np.uint64(n_shards)).astype(np.int64)
        for s in np.unique(shard):
            if s in self.shards:
                index, prints, counts = self.shards[s]
                mine = np.flatnonzero(shard == s)
                slot = index.slots(keys[mine])
                ok = (slot >= 0) & (prints[slot] == keys[mine])
                out[mine[ok]] = counts[slot[ok]]
        return out


def _without_lines(group: TextGroup, common: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple]:
    """(text, number of lines, dropped lines) of each row; ``common`` tells from keys and their rows what goes."""
    begin, end, keys, filled, first = _keys(group)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    drop = filled & common(keys, row + group.first_row)
    n_dropped = np.add.reduceat(drop, first[:-1], dtype=np.int64)
    data = group.bytes.tobytes()
    for r, dropped in enumerate(n_dropped):
        a, b = first[r], first[r + 1]
        if dropped:
            text = b"\n".join(data[begin[i]:end[i]] for i in range(a, b) if not drop[i])
        else:
            text = data[group.rows[r]:group.rows[r + 1]]
        yield text.decode("utf-8", "replace"), b - a, dropped


def _output(batch: pa.RecordBatch, rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """The first columns of the batch, followed by the results."""
    texts, lines, dropped = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [*batch.columns[:len(names) - 3], pa.array(texts, pa.string()), pa.array(lines, pa.int64()),
         pa.array(dropped, pa.int64())], names)


def common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, text: str = "text",
                 id_column: str = "doc_id") -> DataFrame:
    """``(key, n_docs)`` of every non-empty line found in at least ``min_documents`` documents."""
    body = docs.select(F.col(id_column).alias("id"), whole_text(text).alias("body"))
    id_type = body.schema["id"].dataType.simpleString()
    return (body.mapInArrow(_document_keys, f"id {id_type}, key bigint")
            .groupBy("key").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") >= min_documents))


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, text: str = "text",
                      id_column: str = "doc_id", index_bytes: int = INDEX_BYTES, keep: Sequence[str] = ()) -> DataFrame:
    """Texts without the lines that at least ``min_documents`` documents share.

    Returns ``(id, *keep, kept_text, n_lines, n_dropped)``, one row per input row;
    ``keep`` names further columns to carry along. All
    copies of a common line go, in every document; empty lines stay. Null and
    empty texts are one empty line. Each row counts as one document, also when
    its id repeats or is missing. Other columns are not read.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "line-dedup")
    common = scratch.save(common_lines(docs, min_documents, text, id_column))
    n_common = common.count()
    body = docs.select(F.col(id_column).alias("id"), *[F.col(c).alias(f"kept {c}") for c in keep], whole_text(text).alias("body"))
    long = F.lit(0).cast("bigint")
    result = body.drop("body").select("*", F.lit("").alias("kept_text"), long.alias("n_lines"), long.alias("n_dropped")).schema

    if n_common * KEY_BYTES <= index_bytes:
        n_shards = n_common // SHARD_KEYS + 1
        # The hash is unsigned: the remainder of its upper and lower halves together.
        shard = F.pmod(F.pmod(F.shiftrightunsigned("key", 32), F.lit(n_shards)) * (2**32 % n_shards)
                       + F.pmod(F.col("key").bitwiseAND(0xFFFFFFFF), F.lit(n_shards)), F.lit(n_shards)).cast("int")
        shards = (common.withColumn("shard", shard).groupBy("shard")
                  .applyInPandas(_build_shard, "shard int, tables array<binary>, prints binary, counts binary").collect())
        index = spark.sparkContext.broadcast([s.asDict() for s in shards])

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from types import SimpleNamespace
            lines = LineIndex([SimpleNamespace(**s) for s in index.value])
            for batch in batches:
                rows = [r for g in text_groups(batch.column("body"))
                        for r in _without_lines(g, lambda keys, _: lines.counts(keys, n_shards) > 0)]
                if rows:
                    yield _output(batch, rows, result.names)

        kept = body.mapInArrow(probe, result)
    else:
        # By a hash of the text, so that rows without an id or with a repeated one find their own lines.
        found = (body.select(F.xxhash64("body").alias("id"), "body").mapInArrow(_document_keys, "id bigint, key bigint")
                 .join(common, "key").groupBy(F.col("id").alias("text")).agg(F.collect_set("key").alias("common")))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column("common").to_pylist()
                pairs = np.array([(r, k) for r, keys in enumerate(own) for k in keys or ()], np.int64).reshape(-1, 2)
                known = mix(pairs[:, 1].view(np.uint64) + mix(pairs[:, 0].astype(np.uint64)))
                rows = [r for g in text_groups(batch.column("body")) for r in _without_lines(
                    g, lambda keys, row: np.isin(mix(keys + mix(row.astype(np.uint64))), known))]
                if rows:
                    yield _output(batch, rows, result.names)

        kept = body.join(found, F.xxhash64(body["body"]) == found["text"], "left").drop("text").mapInArrow(compare, result)
    return kept.toDF(id_column, *keep, "kept_text", "n_lines", "n_dropped")


def line_dedup_report(docs: DataFrame) -> DataFrame:
    """Line counts and a digest of the kept text for each document."""
    kept = drop_common_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
