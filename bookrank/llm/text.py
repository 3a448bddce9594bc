"""Column helpers shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookrank.sources.storage import checkpoint_root

SPACE = r"\x20\x09-\x0D"
# Marks the ends of matches. A private-use character, replaced by its
# neighbour where a text holds it, so that places in the text stay the same.
MARK, OTHER = "\ue000", "\ue001"
BLOCK = 256


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Array of the words of ``text``."""
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def split_at_matches(text: Column, pattern: str) -> Column:
    """Text between and inside the leftmost non-overlapping matches, in turn.

    Even elements (from 0) lie between matches, odd elements are matches; a
    text without a match gives one element.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(OTHER)), pattern, f"{MARK}$0{MARK}")
    return F.split(marked, MARK)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row.

    A filter on a result moves its whole expression below the projection. A value named
    inside a lambda would then be computed again for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def starts(parts: Column) -> Column:
    """Start of each element of ``parts`` in their joined text, in code points.

    Running sums are built block by block, so that a text with very many
    matches does not copy one growing array for each of them.
    """
    def add(acc: Column, part: Column) -> Column:
        return F.struct((acc["at"] + F.length(part)).alias("at"),
                        F.concat(acc["starts"], F.array(acc["at"])).alias("starts"))

    def add_block(acc: Column, first: Column) -> Column:
        block = F.aggregate(F.slice(parts, first, F.lit(BLOCK)),
                            F.struct(acc["at"].alias("at"), F.array().cast("array<bigint>").alias("starts")), add)
        return F.element_at(F.transform(F.array(block), lambda b: F.struct(
            b["at"].alias("at"), F.concat(acc["blocks"], F.array(b["starts"])).alias("blocks"))), 1)

    zero = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<array<bigint>>").alias("blocks"))
    blocks = F.aggregate(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), zero, add_block)
    return F.flatten(blocks["blocks"])


class Scratch:
    """Intermediate Parquet tables of one job in the session's shared checkpoint folder.

    A written table cuts the lineage: a lost executor costs a re-read, not a
    recomputation. ``drop`` removes tables that this object wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        saved.scratch_path = path
        return saved

    def drop(self, *tables: DataFrame) -> None:
        jvm = self.spark.sparkContext._jvm
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(table.scratch_path)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def sent_whole_if_small(ids: DataFrame, max_rows: int = 5_000_000) -> DataFrame:
    """A written table of ids, sent to every executor if it has at most ``max_rows`` rows.

    That keeps a large table on the other side of a join where it is; more ids are joined by a shuffle.
    """
    return F.broadcast(ids) if ids.count() <= max_rows else ids


def any_of(conditions: list[Column]) -> Column:
    return functools.reduce(lambda a, b: a | b, conditions)
