"""Groups of near-identical documents by compressed MinHash registers.

A document is the set of its word shingles. Each of 128 buckets keeps the
smallest hash of the set, stored like a small floating-point number: its count
of leading zeros and ten mantissa bits, 16 bits in all. Four registers make a
band of 64 bits; documents that agree in a band are candidates. The share of
equal registers, corrected for registers that agree by chance, estimates their
similarity; likely pairs are confirmed on the full sets.

Documents with equal sets are one node from the start. Among the members of a
band value, all are first compared with the most connected one, which joins a
group of copies without comparing all its pairs. Members that are then still in
different groups are compared if they share one of their rarest shingles, as any two
similar sets must. So no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookrank.llm.graph import connected_components
from bookrank.llm.hashing import constants, frees_memory, mix, text_groups
from bookrank.llm.text import Scratch, sent_whole_if_small, whole_text

BUCKETS, BAND = 128, 4
SHINGLE_WORDS, MIN_PERCENT = 5, 80
_BUCKET_FACTORS = constants(BUCKETS, 11)
# Chance that two different minima of sets of like size agree in leading zeros and mantissa.
COLLISION = 2.0 ** -11
# Size of the table that tells rare shingles from frequent ones.
RARITY_SLOTS = 1 << 20
# Estimates this far below the threshold (six standard deviations) are not confirmed.
MARGIN = 0.21


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For groups of rows: the first row and each row's sorted distinct shingle hashes.

    A text of fewer than ``size`` words has its whole sequence as one shingle; without words it has none.
    """
    factors = constants(size, 7)
    for group in text_groups(texts):
        words, first = group.words(fold_case=True)
        n = np.diff(first)
        windows = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for k in range(size):
            windows += words[k:k + len(windows)] * factors[k]
        windows = mix(windows)
        sets = []
        for a, m in zip(first[:-1].tolist(), n.tolist(), strict=True):
            if m >= size:
                sets.append(np.unique(windows[a:a + m - size + 1]))
            else:
                sets.append(mix(np.array([int((words[a:a + m] * factors[:m]).sum()) ^ m], np.uint64))[:min(m, 1)])
        yield group.first_row, sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """Compressed minimum of every bucket for non-empty sets, packed in bands: one 64-bit number per band."""
    out = np.empty((len(sets), BUCKETS), np.uint64)
    joined = np.concatenate(sets)
    begin = np.cumsum([0, *map(len, sets[:-1])])
    for bucket, factor in enumerate(_BUCKET_FACTORS):
        lowest = np.minimum.reduceat(joined * factor, begin)
        # A double holds the leading zeros as exponent; its low 6 exponent and high 10 mantissa bits are kept.
        out[:, bucket] = (lowest.astype(np.float64).view(np.uint64) >> np.uint64(42)) & np.uint64(0xFFFF)
    lanes = out.reshape(len(sets), BUCKETS // BAND, BAND) << (np.arange(BAND, dtype=np.uint64) * np.uint64(16))
    return np.bitwise_or.reduce(lanes, axis=2)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of pairs of sets from their packed registers, corrected for chance agreement."""
    equal = (np.ascontiguousarray(a).view(np.uint16) == np.ascontiguousarray(b).view(np.uint16)).mean(axis=1)
    return np.clip((equal - COLLISION) / (1 - COLLISION), 0, 1)


def _lists(rows: list[np.ndarray], kind: pa.DataType = pa.int64()) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    values = np.concatenate(rows).view(np.int64) if len(rows) else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sketch(body: DataFrame, shingle_words: int) -> DataFrame:
    """``(id, n_shingles, set_a, set_b, bands)``: size, identity (128 bits) and registers of every text's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("body"), shingle_words):
                filled = [s for s in sets if len(s)]
                bands = iter(registers(filled) if filled else ())
                none = np.zeros(0, np.uint64)
                identity = np.array([[s.sum(), mix(s + np.uint64(1)).sum()] for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(identity[:, 0]), pa.array(identity[:, 1]),
                     _lists([next(bands) if len(s) else none for s in sets])],
                    ["id", "n_shingles", "set_a", "set_b", "bands"])

    return body.mapInArrow(frees_memory(run), "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>")


def _likely(pairs: DataFrame, sketches: DataFrame, min_percent: int) -> DataFrame:
    """Pairs whose registers allow the required similarity."""
    side = lambda n: sketches.select(F.col("id").alias(n), F.col("bands").alias(f"{n}_bands"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = estimated_similarity(_matrix(batch.column("a_bands")), _matrix(batch.column("b_bands")))
                yield batch.select(["a", "b"]).filter(pa.array(near >= min_percent / 100 - MARGIN))

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(frees_memory(run), "a bigint, b bigint")


def _full_sets(body: DataFrame, ids: DataFrame, shingle_words: int, scratch: Scratch) -> DataFrame:
    """``(id, shingles)`` of the given ids, whose texts are read again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column("body"), shingle_words):
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(sets)), _lists(sets)], ["id", "shingles"])

    wanted = body.join(sent_whole_if_small(scratch.save(ids.distinct())), "id", "left_semi")
    return scratch.save(wanted.mapInArrow(frees_memory(run), "id bigint, shingles array<bigint>"))


def _packed_counts(rows: pa.Table) -> pa.Table:
    counts = np.zeros(1024, np.uint8)
    counts[rows["slot"].to_numpy() & 1023] = np.minimum(1 + 8 * np.log2(rows["n"].to_numpy()), 255)
    return pa.table({"page": rows["page"].slice(0, 1), "counts": pa.array([counts.tobytes()], pa.binary())})


def _rarest_shingles(sets: DataFrame, min_percent: int) -> DataFrame:
    """``(id, size, shingle, place)``: the rarest shingles of every set, of which two similar sets share at least one.

    Rarity is counted in a table of fixed size, where a shingle may share its place
    with others, on a logarithmic scale of one byte. Any order would find all pairs, as long as it is the same for all sets.
    """
    slot = F.col("shingle").bitwiseAND(RARITY_SLOTS - 1).cast("int")
    counted = (sets.select(F.explode("shingles").alias("shingle")).groupBy(slot.alias("slot")).agg(F.count("*").alias("n"))
               .withColumn("page", F.shiftright("slot", 10)))
    counts = np.zeros((RARITY_SLOTS >> 10, 1024), np.uint8)
    for page, packed in counted.groupBy("page").applyInArrow(_packed_counts, "page int, counts binary").collect():
        counts[page] = np.frombuffer(packed, np.uint8)
    counts = counts.ravel()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, shingles in zip(batch.column("id").to_pylist(), batch.column("shingles"), strict=True):
                shingles = shingles.values.to_numpy()
                order = np.lexsort((shingles, shared.value[shingles & (RARITY_SLOTS - 1)]))
                size = len(shingles)
                rarest = shingles[order[:size - -(-min_percent * size // 100) + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rarest), key)), pa.array(np.full(len(rarest), size)), pa.array(rarest),
                     pa.array(np.arange(len(rarest)))], ["id", "size", "shingle", "place"])

    return sets.mapInArrow(frees_memory(run), "id bigint, size bigint, shingle bigint, place bigint")


def _across_groups(rarest: DataFrame, groups: DataFrame, min_percent: int, scratch: Scratch) -> DataFrame:
    """Pairs ``(a, b)`` of different groups that share a rare shingle and may still be similar enough."""
    placed = scratch.save(rarest.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")))
    sizes = placed.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    largest = (sizes.groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select("shingle", F.col("top.component").alias("largest")))
    split = placed.join(largest, "shingle")
    others = split.where("component != largest").select(
        "shingle", F.col("id").alias("a"), F.col("size").alias("a_size"), F.col("place").alias("a_place"),
        F.col("component").alias("a_group"))
    # All shingles before the shared ones are missing in the other set.
    common = F.least(F.col("size") - F.col("place"), F.col("a_size") - F.col("a_place"))
    enough = (100 + min_percent) * common >= min_percent * (F.col("size") + F.col("a_size"))
    return (split.join(others, "shingle")
            .where((F.col("component") != F.col("a_group")) & _possible_size(min_percent, "size", "a_size") & enough)
            .select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct())


def _confirmed(pairs: DataFrame, body: DataFrame, shingle_words: int, min_percent: int, scratch: Scratch) -> DataFrame:
    """Pairs whose full sets reach the required similarity."""
    sets = _full_sets(body, pairs.select(F.col("a").alias("id")).union(pairs.select("b")), shingle_words, scratch)
    both = F.size(F.array_intersect("x", "y"))
    links = scratch.save(pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
                         .where(100 * both >= min_percent * (F.size("x") + F.size("y") - both)).select("a", "b"))
    scratch.drop(sets)
    return links


def _possible_size(min_percent: int, a: str, b: str) -> Column:
    """Sets of very different sizes can't be similar."""
    return 100 * F.least(a, b) >= min_percent * F.greatest(a, b)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                          text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``min_percent`` %.

    Returns ``(id, n_shingles, component_id, kept)``, one row per input row:
    ``component_id`` is the smallest id reachable over links, ``kept`` marks the
    document of that id. Upper-case A-Z counts as lower case. Null texts and
    texts without words are linked with nothing and kept. Rows without an id are
    linked with nothing and kept, without a component. Repeated rows all get the
    result of their id; of different texts with one id, one is compared for all.
    Other columns are not read; an empty table gives an empty result.
    A pair at exactly 80 % becomes a candidate with a chance of 1 - 5e-8.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    body = docs.select(F.col(id_column).cast("bigint").alias("id"), whole_text(text).alias("body"))
    sketches = scratch.save(sketch(body, shingle_words))

    # One set for every id, and one node for all ids with the same set.
    filled = (sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy("id")
              .agg(F.min(F.struct("set_a", "set_b", "n_shingles", "bands")).alias("s")).select("id", "s.*"))
    same = scratch.save(filled.groupBy("set_a", "set_b").agg(F.min("id").alias("node"), F.count("*").alias("n"))
                        .where("n > 1").drop("n"))
    nodes = scratch.save(filled.join(same, ["set_a", "set_b"], "left")
                         .select("id", F.coalesce("node", "id").alias("node")).where("id != node"))
    distinct = filled.join(nodes, "id", "left_anti")

    bands = distinct.select("id", "n_shingles", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    members = scratch.save(bands.join(shared, ["band", "value"]))

    # Everyone against the most connected member of the band value.
    rank = members.groupBy("id").agg(F.sum("n").alias("reach"))
    ranked = members.join(rank, "id")
    hubs = (ranked.groupBy("band", "value")
            .agg(F.max(F.struct("reach", (-F.col("id")).alias("minus_id"), "n_shingles")).alias("hub"))
            .select("band", "value", (-F.col("hub.minus_id")).alias("b"), F.col("hub.n_shingles").alias("b_size")))
    to_hub = (members.join(hubs, ["band", "value"]).where(F.col("id") != F.col("b"))
              .where(_possible_size(min_percent, "n_shingles", "b_size")).select(F.col("id").alias("a"), "b").distinct())
    pairs = scratch.save(_likely(to_hub, sketches, min_percent))
    links = _confirmed(pairs, body, shingle_words, min_percent, scratch)
    groups = scratch.save(connected_components(links, scratch))

    # Members of one band value in different groups are compared if they share a rare shingle.
    placed = members.join(groups, "id", "left").select("band", "value", "id", F.coalesce("component", "id").alias("component"))
    apart = (placed.groupBy("band", "value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("band", "value"))
    sets = _full_sets(body, placed.join(apart, ["band", "value"]).select("id"), shingle_words, scratch)
    across = _across_groups(_rarest_shingles(sets, min_percent), groups, min_percent, scratch)
    tried = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = scratch.save(_likely(across.join(tried, ["a", "b"], "left_anti"), sketches, min_percent))
    if not more.isEmpty():
        links = links.union(_confirmed(more, body, shingle_words, min_percent, scratch))
        groups = scratch.save(connected_components(links, scratch))

    found = (sketches.select("id", "n_shingles").join(nodes, "id", "left").withColumn("node", F.coalesce("node", "id"))
             .join(groups.toDF("node", "component"), "node", "left"))
    component = F.coalesce("component", "node")
    return found.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
