"""Item-item cosine similarity over sparse rating cells, and neighbour lists.

Cosine of two items is the dot product of their cell vectors over users
divided by the two vector norms; vectors are not centred. The dot products
are a sparse matrix product: cells are joined with themselves on the user and
the products summed per item pair. Only pairs with ``a < b`` are produced and
the sum is partially aggregated before the shuffle; AQE splits the join
partition of a user with very many items.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookrank.operators.interactions import encode_labels
from bookrank.operators.ranking import top_k_per_key
from bookrank.sources.storage import materialize


def item_norms(cells: DataFrame, item: str, value: str = "value") -> DataFrame:
    return cells.groupBy(item).agg(F.sqrt(F.sum(F.col(value) * F.col(value))).alias("_norm"))


DENSE_ITEMS = 4000


def _cosine_from_gram(cells: DataFrame, item: str, user: str, value: str) -> DataFrame:
    """All-pairs cosine through the Gram entries of the cell matrix (items numbered in name order)."""
    from bookrank.operators.factorization import gram_entries

    spark = cells.sparkSession
    names = [r[0] for r in cells.select(item).distinct().orderBy(item).collect()]
    ids = spark.createDataFrame(list(enumerate(names)), f"item_id int, {item} string")
    coded = cells.join(F.broadcast(ids), item).select(user, "item_id", F.col(value).cast("double").alias("value"))
    entries = gram_entries(coded, user, len(names))
    norms = entries.where(F.col("i") == F.col("j")).select(F.col("i").alias("_k"), F.sqrt("v").alias("_n"))
    off = entries.where(F.col("i") < F.col("j"))
    return (off.join(norms.withColumnRenamed("_k", "i").withColumnRenamed("_n", "_ni"), "i")
            .join(norms.withColumnRenamed("_k", "j").withColumnRenamed("_n", "_nj"), "j")
            .join(F.broadcast(ids.select(F.col("item_id").alias("i"), F.col(item).alias("item_a"))), "i")
            .join(F.broadcast(ids.select(F.col("item_id").alias("j"), F.col(item).alias("item_b"))), "j")
            .select("item_a", "item_b", (F.col("v") / (F.col("_ni") * F.col("_nj"))).alias("similarity")))


def cosine_pairs(cells: DataFrame, item: str, user: str, value: str = "value",
                 left_items: DataFrame | None = None, right_items: DataFrame | None = None,
                 dense_items: int = DENSE_ITEMS) -> DataFrame:
    """``(item_a, item_b, similarity)`` for unordered pairs ``item_a < item_b`` with a shared user.

    ``left_items``/``right_items`` (one column, ``item``) restrict the sides
    before the join, so lookups for a few items do not pay for all pairs.
    For all pairs over at most ``dense_items`` items, the dot products are
    the entries of the Gram matrix, computed by per-bucket BLAS products or
    the join, whichever is cheaper (the id table broadcast here is bounded
    by ``dense_items``); with more items, blocks of them meet in tasks. Pairs whose dot product is 0 do not appear.
    """
    if left_items is None and right_items is None:
        if cells.select(item).distinct().count() <= dense_items:
            return _cosine_from_gram(cells, item, user, value)
        return cosine_pairs_by_blocks(cells, item, user, value)
    a = cells.select(F.col(item).alias("item_a"), F.col(user).alias("_u"), F.col(value).alias("_va"))
    b = cells.select(F.col(item).alias("item_b"), F.col(user).alias("_u"), F.col(value).alias("_vb"))
    if left_items is not None:
        a = a.join(left_items.select(F.col(item).alias("item_a")), "item_a", "left_semi")
    if right_items is not None:
        b = b.join(right_items.select(F.col(item).alias("item_b")), "item_b", "left_semi")
    dots = (a.join(b, "_u").where(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.sum(F.col("_va") * F.col("_vb")).alias("_dot")))
    norms = item_norms(cells, item, value)
    na = norms.select(F.col(item).alias("item_a"), F.col("_norm").alias("_na"))
    nb = norms.select(F.col(item).alias("item_b"), F.col("_norm").alias("_nb"))
    return (dots.join(na, "item_a").join(nb, "item_b")
            .select("item_a", "item_b", (F.col("_dot") / (F.col("_na") * F.col("_nb"))).alias("similarity")))


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each unordered pair as two ordered rows ``(item, neighbor, similarity)``."""
    fwd = pairs.select(F.col("item_a").alias("item"), F.col("item_b").alias("neighbor"), "similarity")
    bwd = pairs.select(F.col("item_b").alias("item"), F.col("item_a").alias("neighbor"), "similarity")
    return fwd.unionByName(bwd)


def nearest_neighbors(directed: DataFrame, k: int, tie_digits: int = 9) -> DataFrame:
    """Top ``k`` neighbours per item by similarity, ties (after rounding) by neighbour."""
    order = [F.round("similarity", tie_digits).desc(), F.col("neighbor").asc()]
    return top_k_per_key(directed, ["item"], order, k)


def pad_with_first(directed: DataFrame, items: DataFrame, item: str, k: int) -> DataFrame:
    """Add zero-similarity candidates so every item can fill ``k`` neighbour slots.

    An item with ``p < k`` positive neighbours needs ``k - p`` zero ones, the
    first in name order; they are always among the first ``2k`` item names, so
    those (a bounded list, ``2k`` rows) are attached to every item and
    de-duplicated against the positive pairs.
    """
    first = [r[0] for r in items.select(item).distinct().orderBy(item).limit(2 * k).collect()]
    if not first:
        return directed
    zeros = (items.select(F.col(item).alias("item")).distinct()
             .withColumn("neighbor", F.explode(F.array(*[F.lit(x) for x in first])))
             .where(F.col("item") != F.col("neighbor"))
             .withColumn("similarity", F.lit(0.0)))
    return (directed.unionByName(zeros).groupBy("item", "neighbor")
            .agg(F.max("similarity").alias("similarity")))


def exact_pair_cosine(cells: DataFrame, pairs: DataFrame, item: str, user: str, value: str = "value") -> DataFrame:
    """Exact cosine of given ``(item_a, item_b)`` pairs (pairs without a shared user get 0)."""
    a = cells.select(F.col(item).alias("item_a"), F.col(user).alias("_u"), F.col(value).alias("_va"))
    b = cells.select(F.col(item).alias("item_b"), F.col(user).alias("_u"), F.col(value).alias("_vb"))
    dots = (pairs.select("item_a", "item_b").join(a, "item_a").join(b, ["item_b", "_u"])
            .groupBy("item_a", "item_b").agg(F.sum(F.col("_va") * F.col("_vb")).alias("_dot")))
    norms = item_norms(cells, item, value)
    return (pairs.select("item_a", "item_b").join(dots, ["item_a", "item_b"], "left")
            .join(norms.select(F.col(item).alias("item_a"), F.col("_norm").alias("_na")), "item_a")
            .join(norms.select(F.col(item).alias("item_b"), F.col("_norm").alias("_nb")), "item_b")
            .select("item_a", "item_b",
                    (F.coalesce("_dot", F.lit(0.0)) / (F.col("_na") * F.col("_nb"))).alias("similarity")))


def approximate_neighbors(cells: DataFrame, item: str, user: str, k: int, sample_fraction: float = 0.6,
                          oversample: int = 8, seed: int = 42) -> DataFrame:
    """Approximate top-``k`` positive-cosine neighbours per item, with exact similarities.

    Candidates come from a co-rating search over a seeded sample of users
    (a hash of the user id, so the sample is the same on every run and
    layout): each item keeps its ``oversample * k`` best candidates by the
    sampled cosine, found block by block (:func:`cosine_candidates`). Every candidate is then rescored exactly over all users,
    so the pair search (the quadratic part) runs on the sample while returned
    similarities and their order are exact. Recall is below 1 only when a
    true neighbour shares no sampled user or ranks outside the candidates.
    """
    from bookrank.functions.keys import seeded_hash

    threshold = int(sample_fraction * 10_000)
    sampled = cells.where(F.pmod(seeded_hash(seed, user), F.lit(10_000)) < threshold)
    candidates = nearest_neighbors(cosine_candidates(sampled, item, user, oversample * k), oversample * k)
    pairs = candidates.select(F.col("item").alias("item_a"), F.col("neighbor").alias("item_b"))
    exact = exact_pair_cosine(cells, pairs, item, user)
    directed = exact.where(F.col("similarity") > 0).select(
        F.col("item_a").alias("item"), F.col("item_b").alias("neighbor"), "similarity")
    return nearest_neighbors(directed, k)


BLOCK_ITEMS, BLOCK_USERS = 1 << 15, 1 << 10


def _best_in_block(index: pd.DataFrame, asked: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` items of one block with the highest positive score for each user of one block.

    Rows of ``asked`` without a value name a seen item in place of an axis. An item scores as the best of its parts.
    """
    if index.empty or asked.empty:
        return pd.DataFrame({"user_id": [], "item_id": [], "score": []})
    index = index.sort_values("axis", kind="stable")
    parts, first, part = np.unique(index["part"].to_numpy(), return_index=True, return_inverse=True)
    owner = index["item_id"].to_numpy()[first]
    by_item = np.argsort(owner, kind="stable")
    part = np.argsort(by_item)[part]
    items, start = np.unique(owner[by_item], return_index=True)
    axes, first = np.unique(index["axis"].to_numpy(), return_index=True)
    ends, value = np.append(first, len(index)), index["value"].to_numpy()
    found = []
    for user, own in asked.groupby("user_id", sort=False):
        axis, weight = own["axis"].to_numpy(), own["value"].to_numpy(np.float64)
        is_seen = np.isnan(weight)
        seen, axis, weight = axis[is_seen], axis[~is_seen], weight[~is_seen]
        at = np.searchsorted(axes, axis)
        hit = (at < len(axes)) & (axes[np.minimum(at, len(axes) - 1)] == axis)
        at, weight = at[hit], weight[hit]
        size = ends[at + 1] - ends[at]
        place = np.repeat(ends[at] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        score = np.maximum.reduceat(np.bincount(part[place], value[place] * np.repeat(weight, size), len(parts)), start)
        if len(seen):
            own = np.minimum(np.searchsorted(items, seen), len(items) - 1)
            score[own[items[own] == seen]] = 0
        some = np.flatnonzero(score > 0)
        rounded = np.round(score[some], 9)
        if len(some) > n:
            least = rounded >= np.partition(rounded, len(some) - n)[len(some) - n]
            some, rounded = some[least], rounded[least]
        best = some[np.lexsort((some, -rounded))[:n]]
        found.append(pd.DataFrame({"user_id": user, "item_id": items[best], "score": score[best]}))
    return pd.concat(found)


def best_unseen_by_profile(profiles: DataFrame, vectors: DataFrame, seen: DataFrame, n: int,
                           block_items: int = BLOCK_ITEMS, block_users: int = BLOCK_USERS,
                           users: DataFrame | None = None) -> DataFrame:
    """Candidates ``(user_id, item_id, score)`` for each user's ``n`` best items by the product of profile and item vector.

    ``profiles (user_id, axis, value)`` and ``vectors (item_id, axis, value)`` are sparse and not
    negative; ``seen (user_id, item_id)`` is left out. Ties (9 decimals) go to the smaller item id.
    Every block of users meets every block of items once and keeps its ``n`` best there, so the
    single products never leave a task, and a task holds one block of each. ``users`` (one column,
    ``user_id``) names all users with a profile, so that profiles are computed once and need not be written before.
    A column ``part`` of ``vectors`` splits items into parts with a vector each; the best part counts.
    """
    users = profiles.select("user_id").distinct() if users is None else users
    count = lambda df, column: df.agg(F.count_distinct(column)).first()[0]
    n_items, n_users = count(vectors, "item_id") // block_items + 1, count(users, "user_id") // block_users + 1
    item_block, user_block = (F.pmod(F.xxhash64(c), F.lit(k)).cast("bigint") for c, k in (("item_id", n_items), ("user_id", n_users)))
    every = lambda k: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(k - 1).cast("bigint")))
    met = lambda df: df.repartition(n_items * n_users, "item_block", "user_block").groupBy("item_block", "user_block")
    index = vectors.select(item_block.alias("item_block"), every(n_users).alias("user_block"), F.col("item_id").cast("bigint"), "axis", "value",
                           F.col("part" if "part" in vectors.columns else "item_id").cast("bigint").alias("part"))
    known = seen.join(users, "user_id", "left_semi")
    # The aliases keep the two sides apart where profiles and vectors come from one table.
    asked = (profiles.select(every(n_items).alias("item_block"), user_block.alias("user_block"), F.col("user_id").alias("user_id"),
                             F.col("axis").alias("axis"), F.col("value").alias("value"))
             .union(known.select(item_block, user_block, "user_id", F.col("item_id").cast("bigint"), F.lit(None).cast("double"))))
    return met(index).cogroup(met(asked)).applyInPandas(
        lambda left, right: _best_in_block(left, right, n), "user_id bigint, item_id bigint, score double")


WHOLE_ENTRIES = 1 << 23
_DENSE_NUMBERS, _GATHERED = 1 << 25, 1 << 9


def _summed_by_item(start: np.ndarray, axis: np.ndarray, value: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Products of items with profiles (axes x users). Items come in order of size; those of one size are multiplied at once."""
    size = np.diff(start)
    out = np.empty((len(size), profiles.shape[1]))
    room = np.empty((max(_GATHERED, size.max(initial=0)), profiles.shape[1]))
    low = 0
    while low < len(size):
        width = size[low]
        high = min(np.searchsorted(size, width, side="right"), low + max(1, _GATHERED // width))
        part = slice(start[low], start[high])
        gathered = np.take(profiles, axis[part], axis=0, out=room[:part.stop - part.start], mode="clip")
        out[low:high] = np.matmul(value[part].reshape(-1, 1, width), gathered.reshape(high - low, width, -1))[:, 0]
        low = high
    return out


def _best_of_columns(score: np.ndarray, items: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(column, item, score)`` of the ``n`` best positive scores of each column, ties (9 decimals) by item."""
    # The n-th best of the groups' maxima is at most the n-th best score, so few scores are left to sort.
    best = score[:len(score) // 64 * 64].reshape(-1, 64, score.shape[1]).max(axis=1)
    least = np.partition(best, len(best) - n, axis=0)[len(best) - n] if len(best) > n else np.zeros(score.shape[1])
    row, column = np.nonzero((score >= least - 1e-9) & (score > 0))
    found = score[row, column]
    order = np.lexsort((items[row], -np.round(found, 9), column))
    row, column, found = row[order], column[order], found[order]
    kept = np.arange(len(column)) - np.searchsorted(column, column) < n
    return column[kept], items[row[kept]], found[kept]


def _best_for_likes(index: pa.Table, asked: pa.Table, n: int) -> pa.Table:
    """The ``n`` best items for each user of one block; rows of ``asked`` without a weight name a seen item."""
    read = lambda table, column: table.column(column).to_numpy()
    flat = lambda column: np.concatenate([c.flatten().to_numpy() for c in index.column(column).chunks] or [np.zeros(0)])
    items = read(index, "item_id")
    owner = np.repeat(np.arange(len(items)), pc.list_value_length(index.column("axes")).to_numpy())
    axis, value = np.unique(flat("axes"), return_inverse=True)[1], flat("values")
    # An axis of one item adds to that item's product with itself only, and liked items are left out.
    shared = np.bincount(axis)[axis] > 1 if len(axis) else np.zeros(0, bool)
    owner, value = owner[shared], value[shared]
    axes, axis = np.unique(axis[shared], return_inverse=True)
    size = np.bincount(owner, minlength=len(items))
    by_size = np.argsort(size, kind="stable")
    by_size = by_size[size[by_size] > 0]
    place = np.full(len(items), -1)
    place[by_size] = np.arange(len(by_size))
    order = np.argsort(place[owner], kind="stable")
    axis, value, items_left = axis[order], value[order], items[by_size]
    size = size[by_size]
    start = np.append(0, np.cumsum(size))

    by_id = np.argsort(items)
    item = np.searchsorted(items, read(asked, "item_id"), sorter=by_id)
    item = place[by_id[np.minimum(item, len(items) - 1)]] if len(items) else np.full(len(item), -1)
    known = np.isin(read(asked, "item_id"), items) & (item >= 0)
    users, user = np.unique(read(asked, "user_id")[known], return_inverse=True)
    order = np.argsort(user, kind="stable")
    item, user, weight = item[known][order], user[order], read(asked, "weight").astype(np.float64)[known][order]
    ends = np.searchsorted(user, np.arange(len(users) + 1))
    width = min(256, max(1, _DENSE_NUMBERS // max(1, len(axes) + len(size))))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for low in range(0, len(users), width):
        high = min(low + width, len(users))
        profiles = np.empty((high - low, len(axes)))
        for k in range(low, high):
            own = slice(ends[k], ends[k + 1])
            is_liked = ~np.isnan(weight[own])
            liked, likes = item[own][is_liked], weight[own][is_liked]
            n_own = size[liked]
            at = np.repeat(start[liked] - (np.cumsum(n_own) - n_own), n_own) + np.arange(n_own.sum())
            profiles[k - low] = np.bincount(axis[at], value[at] * np.repeat(likes, n_own), len(axes))
        score = _summed_by_item(start, axis, value, np.ascontiguousarray(profiles.T))
        own = slice(ends[low], ends[high])
        score[item[own], user[own] - low] = 0
        column, best, scores = _best_of_columns(score, items_left, n)
        found.append((users[low + column], best, scores))
    return pa.table(dict(zip(("user_id", "item_id", "score"), map(np.concatenate, zip(*found)), strict=True)))


def best_unseen_for_likes(liked: DataFrame, vectors: DataFrame, seen: DataFrame, n: int,
                          whole_entries: int = WHOLE_ENTRIES) -> DataFrame:
    """Candidates ``(user_id, item_id, score)``: each user's ``n`` best items by their weighted products with the items the user likes.

    ``liked (user_id, item_id, weight)`` and ``vectors (item_id, axis, value)`` are not negative; items
    in ``liked`` or ``seen (user_id, item_id)`` are left out. Ties (9 decimals) go to the smaller item id.
    A user's profile, the weighted sum of the liked vectors, can touch most axes. So it is added up in the
    task that scores the user, which holds all vectors up to ``whole_entries`` values.
    With more, profiles are a table and meet blocks of items.
    """
    users = liked.select("user_id").distinct()
    left_out = seen.select("user_id", "item_id").join(users, "user_id", "left_semi")
    if vectors.count() > whole_entries:
        profiles = liked.join(vectors, "item_id").groupBy("user_id", "axis").agg(F.sum(F.col("weight") * F.col("value")).alias("value"))
        return best_unseen_by_profile(profiles, vectors, left_out.union(liked.select("user_id", "item_id")), n, users=users)
    n_users = users.count()
    n_blocks = max(min(n_users // 256, 48), n_users // 4096) + 1
    # More partitions than blocks, so that few blocks share a task.
    met = lambda df: df.repartition(4 * n_blocks, "user_block").groupBy("user_block")
    entries = F.collect_list(F.struct("axis", "value"))
    index = materialize(vectors.groupBy(F.col("item_id").cast("bigint").alias("item_id")).agg(entries.alias("e"))
                        .select("item_id", F.col("e.axis").alias("axes"), F.col("e.value").alias("values")), "item-vectors")
    rows = liked.select("user_id", "item_id", F.col("weight").cast("double")).union(left_out.withColumn("weight", F.lit(None).cast("double")))
    asked = rows.select(F.pmod(F.xxhash64("user_id"), F.lit(n_blocks)).cast("int").alias("user_block"), "user_id",
                        F.col("item_id").cast("bigint").alias("item_id"), "weight")
    copies = index.withColumn("user_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    return met(copies).cogroup(met(asked)).applyInArrow(
        lambda left, right: _best_for_likes(left, right, n), "user_id bigint, item_id bigint, score double")


PAIR_BLOCK = 1 << 10


def _cosines_of_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
    """``(item_a, item_b, similarity)`` of the related pairs between two blocks of unit vectors."""
    axes = np.intersect1d(left["axis"].to_numpy(), right["axis"].to_numpy())

    def block(table: pa.Table) -> tuple[np.ndarray, pa.ChunkedArray, np.ndarray, np.ndarray, np.ndarray]:
        table = table.filter(pa.array(np.isin(table["axis"].to_numpy(), axes)))
        numbers, first, item = np.unique(table["item_id"].to_numpy(), return_index=True, return_inverse=True)
        return numbers, table["item"].take(pa.array(first)), item, np.searchsorted(axes, table["axis"].to_numpy()), table["value"].to_numpy()

    (a, names_a, item_a, axis_a, value_a), (b, names_b, item_b, axis_b, value_b) = block(left), block(right)
    size = np.bincount(item_a, minlength=len(a))
    by_size = np.argsort(size, kind="stable")
    order = np.argsort(np.argsort(by_size)[item_a], kind="stable")
    start = np.append(0, np.cumsum(size[by_size]))
    width = min(256, max(1, _DENSE_NUMBERS // max(1, len(axes))))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for low in range(0, len(b), width):
        own = (item_b >= low) & (item_b < low + width)
        dense = np.zeros((len(axes), min(width, len(b) - low)))
        np.add.at(dense, (axis_b[own], item_b[own] - low), value_b[own])
        products = _summed_by_item(start, axis_a[order], value_a[order], dense)
        row, column = np.nonzero(products)
        ordered = a[by_size[row]] < b[low + column]
        row, column = row[ordered], column[ordered]
        found.append((by_size[row], low + column, products[row, column]))
    row, column, similarity = map(np.concatenate, zip(*found))
    return pa.table({"item_a": names_a.take(pa.array(row)), "item_b": names_b.take(pa.array(column)), "similarity": similarity})


def cosine_pairs_by_blocks(cells: DataFrame, item: str, user: str, value: str = "value", block_items: int = PAIR_BLOCK) -> DataFrame:
    """All pairs of :func:`cosine_pairs`; a task adds up the products of two blocks of items, so only finished pairs leave it."""
    numbers = materialize(encode_labels(cells, item, "item_id"), "item-numbers")
    unit = materialize(cells.join(item_norms(cells, item, value), item).join(numbers, item).select(
        F.floor(F.col("item_id") / block_items).cast("int").alias("block"), "item_id", F.col(item).alias("item"),
        F.xxhash64(user).alias("axis"), (F.col(value) / F.col("_norm")).alias("value")), "unit-vectors")
    last = numbers.count() // block_items
    # Items are numbered in order, so the first item of a pair lies in the earlier block.
    a = unit.withColumn("other", F.explode(F.sequence(F.col("block"), F.lit(last))))
    b = unit.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("block")))).select(
        F.col("other").alias("block"), F.col("block").alias("other"), "item_id", "item", "axis", "value")
    met = lambda df: df.repartition((last + 1) * (last + 2), "block", "other").groupBy("block", "other")
    return met(a).cogroup(met(b)).applyInArrow(_cosines_of_blocks, "item_a string, item_b string, similarity double")


NEIGHBOR_BLOCK = 1 << 14


def cosine_candidates(vectors: DataFrame, item: str, axis: str, k: int, value: str = "value",
                      block_items: int = BLOCK_ITEMS, block_users: int = NEIGHBOR_BLOCK, asked: DataFrame | None = None) -> DataFrame:
    """``(item, neighbor, similarity)``: all that can be among an item's ``k`` nearest others with positive cosine.

    ``vectors (item, axis, value)`` are scaled to unit length. Blocks of items meet blocks of items
    in :func:`best_unseen_by_profile` and keep their ``k`` best, so no table of pairs is shuffled,
    however many pairs share an axis. :func:`nearest_neighbors` ranks the rows. ``asked`` (one
    column, ``item``) limits the items whose neighbours are searched, not the neighbours.
    """
    numbers = materialize(encode_labels(vectors, item, "item_id"), "item-numbers")
    unit = materialize(vectors.join(item_norms(vectors, item, value), item).join(numbers, item).select(
        "item_id", F.xxhash64(axis).alias("axis"), (F.col(value) / F.col("_norm")).alias("value")), "unit-vectors")
    own = numbers.select(F.col("item_id").cast("bigint").alias("user_id"), "item_id")
    # The same type as in ``own``: blocks follow a hash, which differs between int and bigint.
    profiles = unit.select(F.col("item_id").cast("bigint").alias("user_id"), "axis", "value")
    if asked is not None:
        profiles = profiles.join(own.join(numbers.join(asked, item, "left_semi"), "item_id", "left_semi"), "user_id", "left_semi")
    best = best_unseen_by_profile(profiles, unit, own, k, block_items, block_users)
    name = lambda number, alias: numbers.select(F.col("item_id").alias(number), F.col(item).alias(alias))
    return (best.join(name("user_id", "item"), "user_id").join(name("item_id", "neighbor"), "item_id")
            .select("item", "neighbor", F.col("score").alias("similarity")))


def members_to_search(members: DataFrame, group: str, n: int) -> int:
    """How many of the best members hold the ``n`` best groups besides one's own, whatever the scores are.

    A group counts as much as its best member, so one member more than the ``n`` largest groups have will do.
    """
    largest = members.groupBy(group).count().orderBy(F.col("count").desc()).limit(n)
    return 1 + (largest.agg(F.sum("count")).first()[0] or 0)
