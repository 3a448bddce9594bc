"""Top-n, top-k per key and positions within ordered groups.

``top_k_per_key`` filters ``row_number() <= k``; Spark plans that as a
partial ``WindowGroupLimit`` before the shuffle, so even a key holding a
third of all rows ships at most k rows per input partition.

``group_positions`` numbers rows inside groups whose size is not bounded (a
bulk account may hold millions of rows). Instead of one window task per
group it range-partitions on ``(group, order)``, numbers rows inside each
partition and adds the counts of the earlier partitions of the same group,
the way a distributed ``zipWithIndex`` works.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookrank.sources.storage import reliable_checkpoint


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_n(df: DataFrame, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based rank column.

    ``orderBy().limit()`` runs as a per-partition top-n and one merge of at
    most ``n`` rows per partition; the rank window then sees only ``n`` rows.
    """
    head = df.orderBy(*_cols(order)).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))).cast("int"))


def preview(df: DataFrame, order: list, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table in an explicit order (a per-partition top-n and one merge)."""
    return df.orderBy(*_cols(order)).limit(n)


def list_keys(df: DataFrame, col: str, limit: int | None = None) -> DataFrame:
    """Distinct non-null values of ``col`` in ascending order, optionally the first ``limit``.

    The keys a model can be asked about (titles of a similarity core, users
    of a factor model), for pickers and lookup validation.
    """
    keys = df.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
    return keys.limit(limit) if limit else keys


def top_k_per_key(df: DataFrame, keys: list[str], order: list, k: int,
                  rank_col: str = "rank") -> DataFrame:
    """Rows ranked ``1..k`` within each key by ``order`` (ties broken by ``order``)."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def group_positions(df: DataFrame, group: list[str], order: list, pos_col: str = "pos",
                    size_col: str | None = "group_size", num_partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its group by ``order``, and the group size.

    ``order`` must make rows of a group distinct for positions to be
    reproducible. Works for groups of any size and for no group at all
    (``group=[]`` numbers the whole table), without a single-task window over
    the rows. The numbered table is checkpointed into the shared checkpoint
    folder so that positions stay fixed if a task is retried.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = _cols(group) + _cols(order)
    numbered = (df.repartitionByRange(n, *sort_cols)
                .sortWithinPartitions(*sort_cols)
                .withColumn("_rowid", F.monotonically_increasing_id()))
    numbered = reliable_checkpoint(numbered).withColumn("_part", F.shiftrightunsigned("_rowid", 33))

    # One row per (group, partition) holding a piece of the group: small.
    blocks = numbered.groupBy(*group, "_part").agg(F.min("_rowid").alias("_first"),
                                                   F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(*group).orderBy("_part")
    blocks = blocks.withColumns({
        "_before": F.coalesce(F.sum("_n").over(by_group.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_total": F.sum("_n").over(Window.partitionBy(*group)),
    })
    cond = reduce(lambda a, b: a & b,
                  [numbered[c].eqNullSafe(blocks[c]) for c in group] + [numbered["_part"] == blocks["_part"]])
    joined = numbered.join(blocks, cond).select(
        numbered["*"], blocks["_first"], blocks["_before"], blocks["_total"])
    out = joined.withColumn(pos_col, F.col("_rowid") - F.col("_first") + F.col("_before") + 1)
    if size_col:
        out = out.withColumn(size_col, F.col("_total"))
    return out.drop("_rowid", "_part", "_first", "_before", "_total")


def dense_index(df: DataFrame, order: list, index_col: str = "idx") -> DataFrame:
    """Number distinct rows ``0..n-1`` in ``order`` (a distributed label encoder)."""
    return (group_positions(df, [], order, pos_col="_pos", size_col=None)
            .withColumn(index_col, (F.col("_pos") - 1).cast("int")).drop("_pos"))


def running_max_before(df: DataFrame, order: list, value: str, out_col: str,
                       num_partitions: int | None = None) -> DataFrame:
    """For each row, the greatest ``value`` among rows strictly earlier in ``order`` (null for the first).

    A running maximum over one global order, computed without a single-task
    window: rows are range-partitioned on ``order``, each range gets a running
    maximum of its own, and the maxima of all earlier ranges (one row per
    range) are folded in. The numbered rows are checkpointed so that a retried
    task sees the same ranges.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _cols(order)
    numbered = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
                .withColumn("_rowid", F.monotonically_increasing_id()))
    numbered = reliable_checkpoint(numbered).withColumn("_part", F.shiftrightunsigned("_rowid", 33))
    ranges = numbered.groupBy("_part").agg(F.max(value).alias("_range_max"))
    earlier = ranges.withColumn(
        "_before_range", F.max("_range_max").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    within = Window.partitionBy("_part").orderBy("_rowid").rowsBetween(Window.unboundedPreceding, -1)
    return (numbered.join(earlier.select("_part", "_before_range"), "_part")
            .withColumn(out_col, F.greatest(F.max(value).over(within), F.col("_before_range")))
            .drop("_rowid", "_part", "_before_range"))
