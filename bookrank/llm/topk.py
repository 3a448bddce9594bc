"""Exact top-k inner-product search on a bit-sliced index.

The integer components of a block of vectors are stored by bit: slice b of
attribute a is a bitmap with one bit per vector. For a query, the slices of all
attributes are added with bitmap arithmetic, weighted by the bits of the query's
components, which gives the scores of the whole block as slices again. The top
rows are then selected from the most significant slice downward; rows that tie
at the boundary are resolved by id.

Queries and vectors meet in blocks: every block of queries visits every block
of vectors once and leaves its k best rows there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookrank.llm.text import Scratch

BLOCK_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 7
SCALE = 1024


def quantise(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component; null for vectors that are null, empty or not finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vector.isNotNull() & ~F.coalesce(F.exists(vector, bad), F.lit(False))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


class Slices:
    """Sum of weighted bitmaps, held as one bitmap per bit of the sum."""

    def __init__(self, words: int):
        self.columns: dict[int, list[np.ndarray]] = {}
        self.words = words

    def add(self, bitmap: np.ndarray, bit: int) -> None:
        """Adds 2**bit to every row whose bit is set."""
        self.columns.setdefault(bit, []).append(bitmap)

    def total(self) -> list[np.ndarray]:
        """Slices of the sum, least significant first. Three bitmaps of a bit become one, and one of the next bit."""
        out, bit = [], 0
        while self.columns:
            column = self.columns.pop(bit, [])
            carry = self.columns.pop(bit + 1, []) if len(column) > 1 or bit + 1 in self.columns else []
            while len(column) > 2:
                rest = len(column) // 3 * 3
                a, b, c = (np.stack(column[i:rest:3]) for i in range(3))
                either = a ^ b
                carry.extend((a & b) | (either & c))
                column = [*(either ^ c), *column[rest:]]
            if len(column) == 2:
                carry.append(column[0] & column[1])
                column = [column[0] ^ column[1]]
            out.append(column[0] if column else np.zeros(self.words, np.uint64))
            if carry:
                self.columns[bit + 1] = carry
            bit += 1
        return out


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


class Block:
    """Bit-sliced index of some vectors, in order of id."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, values = ids[order], values[order]
        self.low = values.min(axis=0)
        above = (values - self.low).astype(np.uint64)
        self.bits = [int(x).bit_length() for x in above.max(axis=0)]
        padded = np.zeros((-(-len(ids) // 64) * 64, above.shape[1]), np.uint64)
        padded[:len(ids)] = above
        pack = lambda a, b: np.packbits((padded[:, a] >> np.uint64(b)).astype(np.uint8) & 1, bitorder="little").view(np.uint64)
        self.slices = [[pack(a, b) for b in range(n)] for a, n in enumerate(self.bits)]
        self.all = np.packbits(np.arange(len(padded)) < len(ids), bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of every score above a common base, and the base.

        A negative weight counts the complement of each slice instead, so that only additions are needed.
        """
        total, base = Slices(len(self.all)), int(self.low.astype(object) @ query.astype(object))
        for q, slices in zip(query.tolist(), self.slices, strict=True):
            if q < 0:
                base += q * ((1 << len(slices)) - 1)
                slices = [~s for s in slices]
            weight, shift = abs(q), 0
            while weight:
                if weight & 1:
                    for b, bitmap in enumerate(slices):
                        total.add(bitmap, b + shift)
                weight, shift = weight >> 1, shift + 1
        return total.total(), base

    def top(self, query: np.ndarray, k: int, skip: int) -> list[tuple[int, int]]:
        """(score, id) of the ``k`` best rows other than id ``skip``; ties go to the smaller id."""
        slices, base = self.scores(query)
        allowed = self.all.copy()
        own = np.searchsorted(self.ids, [skip, skip + 1])
        for row in range(*own):
            allowed[row // 64] &= ~np.uint64(1 << (row % 64))
        chosen, ties = np.zeros_like(allowed), allowed
        for s in reversed(slices):
            upper = ties & s
            if _count(chosen) + _count(upper) >= k:
                ties = upper
            else:
                chosen, ties = chosen | upper, ties & ~s
        rows = _rows(chosen)
        rows = np.concatenate([rows, _rows(ties)[:k - len(rows)]]).astype(np.int64)
        score = [base + sum(int(s[r // 64] >> np.uint64(r % 64)) % 2 << b for b, s in enumerate(slices)) for r in rows.tolist()]
        return sorted(zip(score, self.ids[rows].tolist(), strict=True), key=lambda x: (-x[0], x[1]))


def search(queries: DataFrame, vectors: DataFrame, k: int = 10, vector: str = "embedding", id_column: str = "vec_id",
           scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Returns ``(query_id, rank, vec_id, score)``, rank from 1; fewer rows where
    there are fewer vectors. A query never finds vectors of its own id. Ties go
    to the smaller id. Vectors that are null or hold null or non-finite
    components take no part; a shorter vector counts as ending in zeros.
    Repeated rows are answered and found once. Scores must fit 63 bits. Other
    columns are not read; empty tables give an empty result.
    """
    scratch = Scratch(vectors.sparkSession, "topk")
    usable = lambda df: (df.select(F.col(id_column).cast("bigint").alias("id"), quantise(F.col(vector), scale).alias("v"))
                         .where(F.col("v").isNotNull()).distinct())
    index, asked = scratch.save(usable(vectors)), scratch.save(usable(queries))
    counts = [df.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first() for df in (index, asked)]
    (n_index, _), (n_asked, _) = counts
    width = max(w for _, w in counts)
    n_blocks, n_query_blocks = n_index // BLOCK_VECTORS + 1, n_asked // BLOCK_QUERIES + 1

    def matrix(v: pd.Series) -> np.ndarray:
        out = np.zeros((len(v), width), np.int64)
        for row, x in zip(out, v, strict=True):
            row[:len(x)] = x
        return out

    def gather(df: DataFrame, n: int) -> DataFrame:
        """One row of packed arrays per block; blocks hold equal shares of the ids' hash range."""
        pack = lambda rows: pd.DataFrame({"block": [rows["block"].iloc[0]], "ids": [rows["id"].to_numpy(np.int64).tobytes()],
                                          "matrix": [matrix(rows["v"]).tobytes()]})
        return (df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
                .groupBy("block").applyInPandas(pack, "block int, ids binary, matrix binary"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lambda b: np.frombuffer(b, np.int64)
        known, block = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != known:
                    known, block = row["block"], Block(read(row["ids"]), read(row["matrix"]).reshape(-1, width))
                found = [(q, i, s) for q, x in zip(read(row["q_ids"]).tolist(), read(row["q_matrix"]).reshape(-1, width), strict=True)
                         for s, i in block.top(x, k, q)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)],
                                                     ["query_id", "vec_id", "score"])

    blocks = gather(index, n_blocks).withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1))))
    asked = gather(asked, n_query_blocks).toDF("q_block", "q_ids", "q_matrix")
    met = blocks.join(asked, "q_block").repartition(max(n_blocks * n_query_blocks, 1), "block", "q_block")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(visit, "query_id bigint, vec_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
