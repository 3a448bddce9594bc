"""Reader-title interactions: cores, strengths, splits, histories and unseen items.

An item is a title: several ISBNs (editions) of one title collapse into one
item, so a reader may hold several rows for one item.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookrank.functions.keys import seeded_hash
from bookrank.operators.ranking import dense_index, group_positions


def filter_by_frequency(df: DataFrame, key: str, min_count: int, counted: Column | None = None) -> DataFrame:
    """Rows whose ``key`` has at least ``min_count`` counted rows (a left-semi join).

    ``counted`` is the expression counted per key (default: every row). The
    count is a partial aggregation, so a key holding a third of all rows adds
    only one row per partition to the shuffle.
    """
    n = F.count(F.lit(1)) if counted is None else F.count(counted)
    frequent = df.groupBy(key).agg(n.alias("_n")).where(F.col("_n") >= min_count).select(key)
    return df.join(frequent, key, "left_semi")


def active_core(df: DataFrame, user: str, item: str, min_user: int, min_item: int,
                counted: Column | None = None) -> DataFrame:
    """Rows of active users, then of items frequent among those rows (one pass, not a k-core)."""
    active = filter_by_frequency(df, user, min_user, counted)
    return filter_by_frequency(active, item, min_item, counted)


def users_with_distinct_items(df: DataFrame, user: str, item: str, min_items: int) -> DataFrame:
    """``(user, n_titles)`` for users with at least ``min_items`` distinct items."""
    pairs = df.select(user, item).distinct()
    return (pairs.groupBy(user).agg(F.count(F.lit(1)).alias("n_titles"))
            .where(F.col("n_titles") >= min_items))


def interaction_strength(df: DataFrame, user: str, item: str, rating: str = "book_rating") -> DataFrame:
    """``log2(1 + sum)`` (0 when no rating) and ``log2(1 + mean)`` (null when none) per pair."""
    return df.groupBy(user, item).agg(
        F.log2(F.lit(1) + F.coalesce(F.sum(rating), F.lit(0))).alias("strength_sum"),
        F.log2(F.lit(1) + F.avg(rating)).alias("strength_mean"))


def rating_cells(df: DataFrame, item: str, user: str, rating: str = "book_rating") -> DataFrame:
    """Non-zero cells ``(item, user, value)``: the mean of the user's ratings of the item.

    A zero cell equals a missing one in every cosine and product, so zero and
    null cells are not stored.
    """
    return (df.groupBy(item, user).agg(F.avg(rating).alias("value"))
            .where(F.col("value").isNotNull() & (F.col("value") != 0)))


def encode_labels(df: DataFrame, col: str, id_col: str) -> DataFrame:
    """Distinct values of ``col`` numbered ``0..n-1`` in ascending (code-point) order."""
    return dense_index(df.select(col).where(F.col(col).isNotNull()).distinct(), [col], id_col)


def stratified_split(pairs: DataFrame, user: str, item: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Adds ``is_test``: per user exactly ``min(n - 1, floor(f * n + 0.5))`` test pairs.

    Which pairs are held out follows a seeded hash of ``(user, item)``, so the
    split does not depend on partitioning and repeats on rerun. Positions are
    computed with :func:`group_positions`, which spreads a very large user
    over many tasks.
    """
    ordered = pairs.withColumn("_h", seeded_hash(seed, user, item))
    pos = group_positions(ordered, [user], [F.col("_h"), F.col(item)], "_pos", "_n")
    t = F.least(F.col("_n") - 1, F.floor(F.col("_n") * F.lit(test_fraction) + F.lit(0.5)))
    return pos.withColumn("is_test", F.col("_pos") <= t).drop("_h", "_pos", "_n")


def holdout_last(pairs: DataFrame, user: str, item: str, test_fraction: float = 0.2) -> DataFrame:
    """Adds ``is_test``: per user the ``min(n - 1, floor(f * n + 0.5))`` greatest items."""
    pos = group_positions(pairs, [user], [F.col(item).desc()], "_pos", "_n")
    t = F.least(F.col("_n") - 1, F.floor(F.col("_n") * F.lit(test_fraction) + F.lit(0.5)))
    return pos.withColumn("is_test", F.col("_pos") <= t).drop("_pos", "_n")


def holdout_by_digest(pairs: DataFrame, user: str, item: str, test_fraction: float = 0.2, keep_one: bool = False) -> DataFrame:
    """Adds ``is_test``: per user the ``floor(f * n + 0.5)`` pairs whose ``user:item`` has the smallest MD5 digest.

    The digest does not depend on the engine, so other systems can hold out the same
    pairs. ``keep_one`` leaves every user at least one pair to learn from.
    """
    digest = F.md5(F.concat_ws(":", F.col(user).cast("string"), F.col(item)))
    pos = group_positions(pairs.withColumn("_h", digest), [user], ["_h", item], "_pos", "_n")
    t = F.floor(F.col("_n") * F.lit(test_fraction) + F.lit(0.5))
    t = F.least(F.col("_n") - 1, t) if keep_one else t
    return pos.withColumn("is_test", F.col("_pos") <= t).drop("_h", "_pos", "_n")


def expand_ids(df: DataFrame, n: int, id_col: str, chunk: int = 4096) -> DataFrame:
    """Every row of ``df`` repeated with ``id_col`` = 0..n-1.

    Ids are generated in chunks and the chunk rows are spread over the
    cluster before the inner expansion, so one input row never makes one task
    produce all ``n`` rows.
    """
    n_chunks = max(1, math.ceil(n / chunk))
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))))
    if n_chunks > 1:
        chunks = chunks.repartition("_chunk", *df.columns)
    start = F.col("_chunk") * F.lit(chunk)
    end = F.least(start + F.lit(chunk), F.lit(n)) - F.lit(1)
    return chunks.withColumn(id_col, F.explode(F.sequence(start, end))).drop("_chunk")


CATALOG_BLOCK = 256


def unseen_items(users: DataFrame, catalog: DataFrame, history: DataFrame, user: str, item: str) -> DataFrame:
    """Per user, every catalog item without a history row.

    The catalog is cut into blocks of about ``CATALOG_BLOCK`` items. Each user meets each block
    once, as one row with the items of the block that the user has seen, and the others are
    listed in the task that holds the block. So the output, users x catalog minus history,
    is never shuffled.
    """
    names = catalog.select(item).where(F.col(item).isNotNull()).distinct()
    n_blocks = names.count() // CATALOG_BLOCK + 1
    block = F.pmod(F.xxhash64(item), F.lit(n_blocks)).cast("int").alias("_block")
    blocks = names.groupBy(block).agg(F.collect_list(item).alias("_items"))
    seen = history.select(user, item).groupBy(user, block).agg(F.collect_set(item).alias("_seen"))
    met = expand_ids(users.select(user).distinct(), n_blocks, "_block").join(seen, [user, "_block"], "left")
    new = F.array_except("_items", F.coalesce("_seen", F.array().cast("array<string>")))
    # The rows are few and small until they are listed, so the number of tasks follows the blocks, not the bytes.
    return met.repartition(n_blocks, "_block").join(blocks, "_block").select(user, F.explode(new).alias(item))
