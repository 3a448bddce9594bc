"""Mixing sources to target weights by weighted fair queueing.

Every document of a source gets a virtual finish time: the words its source has
served up to and including it, in a shuffled order, divided by the source's
target. Serving all documents by finish time gives each source its share at any
moment; the mix ends where the total budget is used up. A source smaller than
its target is served again, up to ``MAX_EPOCHS`` times.

Running sums over unbounded groups are taken in two levels (blocks, then rows
of one block), so no task holds a whole source. All steps are built-in column
expressions, joins and windows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookrank.llm.text import Scratch, whole_text, words

MAX_EPOCHS = 3
BLOCK_ROWS = 10_000
WEIGHTS = (1, 2, 3)


def _running_sum(df: DataFrame, value: str, group: list[str], block: Column, order: list[str], name: str) -> DataFrame:
    """Adds the running sum of ``value`` in each group by ``order``; ``block`` must rise with ``order``.

    Only one row per block of about ``BLOCK_ROWS`` rows meets in the first window.
    """
    df = df.withColumn("block", block)
    before = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = (df.groupBy(*group, "block").agg(F.sum(value).alias("block_sum"))
            .select(*group, "block", F.coalesce(F.sum("block_sum").over(before), F.lit(0)).alias("block_start")))
    inside = Window.partitionBy(*group, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn("in_block", F.sum(value).over(inside)).join(sums, [*group, "block"])
            .withColumn(name, F.col("block_start") + F.col("in_block")).drop("block", "block_start", "in_block"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: ``(source_id, source_size, n_docs, target)``.

    Sources by code point, null last, weigh ``weights`` in turn and share the
    words of all sources by weight. No target exceeds ``max_epochs`` times the
    source; what it leaves over goes to the others by weight. Filling in order
    of capacity per weight finds the common level in one pass over the sources.
    """
    per_source = (sizes.groupBy("source_id").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")))
    by_name = Window.orderBy(F.col("source_id.missing"), F.col("source_id.name"))
    weighted = (per_source.withColumn("place", F.row_number().over(by_name) - 1)
                .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("place") % len(weights)))
                .withColumn("cap", max_epochs * F.col("source_size")))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    earlier = rising.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    levels = weighted.withColumn("level", level)
    below_cap = F.col("cap") >= F.col("level") * F.col("weight")
    order = F.when(below_cap, F.struct(F.col("cap") / F.col("weight"), "place"))
    free = F.min_by("level", order).over(everything)
    return levels.select("source_id", "source_size", "n_docs",
                         F.least(F.col("cap").cast("double"), free * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17,
                text: str = "text", id_column: str = "doc_id", source: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns ``(id, size, source_size, target, copies, taken)``, one row per
    distinct id: ``size`` is the number of words (null text: 0), ``taken`` is
    ``copies * size``. Rows that repeat an id count as one document, the one
    with the largest source and size. Documents without words cost nothing and may
    be taken or not. A null source is a source of its own.
    The order is a seeded hash of the id, so a rerun gives the same mix. An
    empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    source_id = F.struct(F.col(source).isNull().alias("missing"),
                         F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name"))
    sized = (docs.select(F.col(id_column).alias("id"), source_id.alias("source_id"),
                         F.size(words(whole_text(text))).cast("bigint").alias("size"))
             .groupBy("id").agg(F.max(F.struct("source_id", "size")).alias("row"))
             .select("id", "row.*", F.xxhash64(F.lit(seed), "id").alias("draw")))
    sized = scratch.save(sized)
    targets = scratch.save(source_targets(sized, weights, max_epochs))
    budget, n_docs = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()

    # Equal slices of the 64-bit hash range hold about BLOCK_ROWS documents of a source each.
    blocks = F.ceil(F.col("n_docs") / BLOCK_ROWS)
    served = _running_sum(sized.join(targets, "source_id"), "size", ["source_id"],
                          F.floor((F.col("draw") / 2.0**64 + 0.5) * blocks), ["draw", "id"], "served")
    copies = served.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch"))
    virtual = lambda served_words: F.coalesce(F.try_divide(served_words, F.col("target")), F.lit(0.0))
    end = F.col("epoch") * F.col("source_size") + F.col("served")
    # Every source has met its target at virtual time 1, so no copy starts later.
    queue = (copies.where(virtual(end - F.col("size")) < 1.0)
             .select("id", "source_id", "size", "epoch", virtual(end).alias("finish")))
    # Words are served at an even rate, so equal slices of virtual time hold about as many documents each.
    slices = math.ceil(n_docs / BLOCK_ROWS)
    total = _running_sum(queue, "size", [], F.floor(F.least("finish", F.lit(2.0)) * slices),
                         ["finish", "source_id", "id", "epoch"], "total")
    taken = total.where(F.col("total") <= budget).groupBy("id").agg(F.count("*").alias("copies"))
    times = F.coalesce("copies", F.lit(0))
    return (sized.join(targets, "source_id").join(taken, "id", "left")
            .select(F.col("id").alias(id_column), "size", "source_size", "target",
                    times.alias("copies"), (times * F.col("size")).alias("taken")))
