"""Quality filter by the perplexity of an interpolated modified Kneser-Ney model.

The model predicts each byte of a text from the four before it and is trained on
all trusted text. Counts, discounts and probabilities are Spark tables keyed by
gram, so the model grows with the variety of the text. For scoring, a loss is
written as a sum of table entries. The most frequent entries go to every
executor; documents look up the others, if there are any, by a join.

A document goes if its perplexity lies above a high quantile of trusted documents
in its language that the model has not been trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookrank.llm.hashing import TextGroup, frees_memory, text_groups
from bookrank.llm.text import Scratch, sent_whole_if_small, whole_text

ORDER = 5
# Most entries of the model that are sent to every executor, at 12 bytes each.
SENT_ENTRIES = 8_000_000
# Bytes whose grams are sorted at a time.
SLICE = 1 << 20
# Share of a language's trusted documents that the limit lets pass. Where few are known, the
# limit lies at least this many standard deviations above their mean.
QUANTILE, MIN_DEVIATIONS = 0.999, 4
# One in this many trusted documents sets the limits; the others train the model.
HELD_OUT = 5
# Short texts are noisy: a score is drawn to the mean of its language as if the text had this many more bytes of average text.
PRIOR_BYTES = 200
# Marks entries for a gram that comes before the predicted byte.
CONTEXT = 1 << 62


def _grams(group: TextGroup) -> Iterator[np.ndarray]:
    """The last ``ORDER`` bytes up to each byte as one number, slice by slice; every row starts as after line breaks."""
    data, lead = group.bytes.tobytes(), b"\n" * (ORDER - 1)
    padded = np.frombuffer(b"".join(lead + data[a:b] for a, b in pairwise(group.rows.tolist())), np.uint8)
    places = np.arange(len(data)) + np.repeat(np.arange(1, len(group.rows)) * (ORDER - 1), np.diff(group.rows))
    for first in range(0, len(places), SLICE):
        at = places[first:first + SLICE]
        gram = padded[at].astype(np.int64)
        for k in range(1, ORDER):
            gram |= padded[at - k].astype(np.int64) << (8 * k)
        yield gram


def count_grams(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(gram, n)`` over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column("body"), SLICE):
                for grams in _grams(group):
                    seen, n = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], ["gram", "n"])

    return docs.select(whole_text(text).alias("body")).mapInArrow(frees_memory(run), "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def _discount(grams: DataFrame) -> Column:
    """What is taken from a count of 1, 2, and 3 or more, by how many grams have small counts."""
    n = [max(x, 1) for x in grams.agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).first()]
    y = n[0] / (n[0] + 2 * n[1])
    one, two, more = (float(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.1, k)) for k in (1, 2, 3))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def _key(gram: str, length: int) -> Column:
    """Number of a gram that also tells its length."""
    return F.col(gram) + F.lit(1 << (8 * length))


def kneser_ney(counts: DataFrame, scratch: Scratch) -> DataFrame:
    """Entries ``(key, n, bits)`` whose sum is the loss -log2 p of a byte after those before it.

    ``counts`` has the grams of full length. Shorter grams count in how many
    different ways they are preceded. A byte's loss is the sum over all grams that end
    with it and, marked as context, all that end before it; unknown ones add nothing.
    """
    levels = [counts]
    for length in range(ORDER - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << (8 * length)) - 1)
        levels.append(scratch.save(levels[-1].groupBy(shorter.alias("gram")).agg(F.count("*").alias("n"))))

    # Single bytes share what is taken from them evenly among all 256.
    single = levels.pop()
    taken = _discount(single)
    total, rest = single.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(taken), F.lit(0.0))).first()
    p = (F.coalesce(F.col("n") - taken, F.lit(0.0)) + rest / 256) / total if total else F.lit(1 / 256)
    lower = scratch.save(counts.sparkSession.range(256).select(F.col("id").alias("gram")).join(single, "gram", "left")
                         .select("gram", F.lit(2**62).alias("n"), p.alias("p")))
    entries = lower.select(_key("gram", 1).alias("key"), "n", (-F.log2("p")).alias("bits"))

    for length in range(2, ORDER + 1):
        grams = levels.pop()
        taken = _discount(grams)
        before = F.shiftright("gram", 8).alias("context")
        contexts = scratch.save(grams.groupBy(before).agg(F.sum("n").alias("total"), (F.sum(taken) / F.sum("n")).alias("left")))
        shorter = F.col("gram").bitwiseAND((1 << (8 * (length - 1))) - 1)
        p = (F.col("n") - taken) / F.col("total") + F.col("left") * F.col("p_shorter")
        known = scratch.save(grams.select("*", before, shorter.alias("shorter")).join(contexts, "context")
                             .join(lower.select(F.col("gram").alias("shorter"), F.col("p").alias("p_shorter")), "shorter")
                             .select("gram", "n", p.alias("p"), (F.log2("left") + F.log2("p_shorter") - F.log2(p)).alias("bits")))
        entries = (entries.union(known.select(_key("gram", length), "n", "bits"))
                   .union(contexts.select(_key("context", length - 1) + F.lit(CONTEXT), "total", -F.log2("left"))))
        lower = known
    return entries


def _entry_keys(grams: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of all entries that the losses of ``grams`` consist of."""
    for length in range(1, ORDER + 1):
        size = 1 << (8 * length)
        yield (grams & (size - 1)) + size
        if length < ORDER:
            yield ((grams >> 8) & (size - 1)) + (size + CONTEXT)


class SentEntries:
    """Entries held by every executor, sorted by key."""

    def __init__(self, table: pa.Table):
        keys = table.column("key").to_numpy()
        order = np.argsort(keys)
        self.keys, self.bits = keys[order], table.column("bits").to_numpy()[order].astype(np.float32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bits of every key (0 if it is not here), and whether it is here."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        here = self.keys[at] == keys
        return np.where(here, self.bits[at], 0), here

    def losses(self, grams: np.ndarray) -> np.ndarray:
        return sum(self.find(keys)[0] for keys in _entry_keys(grams))


def _frequent(entries: DataFrame, most: int) -> Column:
    """Picks the entries with the highest counts, at most ``most`` (and those of single bytes)."""
    power = F.floor(F.log2("n")).cast("int")
    least = 62
    for row in sorted(entries.groupBy(power.alias("power")).count().collect(), reverse=True):
        most -= row["count"]
        if most < 0:
            break
        least = row.power
    return power >= least


def _joined_bits(body: DataFrame, others: DataFrame, sent) -> DataFrame:
    """``(text_key, more)``: for every text, the sum of the entries that were not sent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, group in enumerate(g for r in range(batch.num_rows) for g in text_groups(batch.column("body").slice(r, 1))):
                for part, grams in enumerate(_grams(group)):
                    seen, n = np.unique(grams, return_counts=True)
                    for kind, keys in enumerate(_entry_keys(seen)):
                        away = ~sent.value.find(keys)[1]
                        key, at = np.unique(keys[away], return_inverse=True)
                        times = np.bincount(at, n[away], len(key)).astype(np.int64)
                        text_key = pa.array(np.full(len(key), batch.column("text_key")[row].as_py()), pa.int64())
                        yield pa.RecordBatch.from_arrays([text_key, pa.array(np.full(len(key), part)), pa.array(key), pa.array(times)],
                                                         ["text_key", "part", "key", "times"])

    found = body.mapInArrow(run, "text_key bigint, part bigint, key bigint, times bigint").join(others, "key")
    # Equal texts give equal rows, which count once.
    return (found.groupBy("text_key", "part", "key").agg(F.first(F.col("times") * F.col("bits")).alias("bits"))
            .groupBy("text_key").agg(F.sum("bits").alias("more")))


def log_losses(docs: DataFrame, trusted: DataFrame, text: str = "text", sent_entries: int = SENT_ENTRIES) -> DataFrame:
    """All columns of ``docs`` but the text, with ``n_bytes`` and ``log_loss``, the mean -log2 probability of a byte.

    The model is trained on every text of ``trusted``. Null and empty texts have a loss of 0.
    ``sent_entries`` bounds what executors hold of the model; the result does not depend on it.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    entries = scratch.save(kneser_ney(scratch.save(count_grams(trusted, text)), scratch))
    frequent = _frequent(entries, sent_entries)
    sent = docs.sparkSession.sparkContext.broadcast(SentEntries(entries.where(frequent).select("key", "bits").toArrow()))
    others = [c for c in docs.columns if c not in (text, "n_bytes", "log_loss")]
    body = docs.select(*others, F.xxhash64(whole_text(text)).alias("text_key"), whole_text(text).alias("body"))
    result = body.drop("body").select("*", F.lit(0).cast("bigint").alias("n_bytes"), F.lit(0.0).alias("bits")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, bits = [np.zeros(0, np.int64)], [np.zeros(0)]
            for group in text_groups(batch.column("body"), SLICE):
                sums = [np.zeros(1)]
                for grams in _grams(group):
                    seen, at = np.unique(grams, return_inverse=True)
                    sums.append(sums[-1][-1] + np.cumsum(sent.value.losses(seen)[at], dtype=np.float64))
                size.append(np.diff(group.rows))
                bits.append(np.diff(np.concatenate(sums)[group.rows]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate(size)), pa.array(np.concatenate(bits))], result.names)

    scores, total = body.mapInArrow(frees_memory(run), result), F.col("bits")
    rest = entries.where(~frequent).select("key", "bits")
    if not rest.isEmpty():
        more = scratch.save(_joined_bits(body.select("text_key", "body"), rest, sent))
        scores, total = scores.join(more, "text_key", "left"), total + F.coalesce("more", F.lit(0.0))
    return scores.select(*others, "n_bytes", (total / F.greatest("n_bytes", F.lit(1))).alias("log_loss"))


def score_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE, text: str = "text",
                  id_column: str = "doc_id", language: str = "lang") -> DataFrame:
    """Perplexity of every text and whether it passes the limit of its language.

    ``trusted_ids`` has a column ``id_column`` with the ids of trusted texts.
    Returns ``(id, language, n_bytes, perplexity, limit, kept)``, one row per
    input row. A language without trusted texts, also a null one, has the limit
    of all languages together. Null and empty texts pass; without any trusted
    text all pass. Repeated rows get repeated results; other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "perplexity")
    ids = sent_whole_if_small(scratch.save(trusted_ids.select(id_column).distinct()))
    rows = docs.select(F.col(id_column), F.col(language), F.col(text))
    held_out = F.pmod(F.xxhash64(id_column), F.lit(HELD_OUT)) == 0
    scores = scratch.save(log_losses(rows, rows.where(~held_out).join(ids, id_column, "left_semi"), text))

    trusted = scores.where(held_out & (F.col("n_bytes") > 0)).join(ids, id_column, "left_semi")
    pulled = lambda mean: (F.col("log_loss") * F.col("n_bytes") + mean * PRIOR_BYTES) / (F.col("n_bytes") + PRIOR_BYTES)
    means = trusted.groupBy(language).agg((F.sum(F.col("log_loss") * F.col("n_bytes")) / F.sum("n_bytes")).alias("mean"))
    limits = (trusted.join(means, trusted[language].eqNullSafe(means[language])).drop(means[language])
              .withColumn("score", pulled(F.col("mean"))).groupBy(language)
              .agg(F.first("mean").alias("mean"), F.greatest(
                  F.percentile_approx("score", quantile, 100_000),
                  F.avg("score") + MIN_DEVIATIONS * F.coalesce(F.stddev_samp("score"), F.lit(0.0))).alias("limit"), F.count("*").alias("n")))
    limits = scratch.save(limits)
    overall = limits.agg(F.try_divide(F.sum(F.col("mean") * F.col("n")), F.sum("n")), F.max("limit")).first()
    mean, limit = (F.coalesce(c, F.lit(x if x is not None else 1e9)) for c, x in zip(("mean", "limit"), overall, strict=True))
    own = limits.where(F.col(language).isNotNull()).select(language, "mean", "limit")
    score = F.when(F.col("n_bytes") > 0, pulled(mean)).otherwise(F.lit(0.0))
    return (scores.join(own, language, "left").select(
        id_column, language, "n_bytes", F.pow(F.lit(2.0), "log_loss").alias("perplexity"),
        F.pow(F.lit(2.0), F.least(limit, F.lit(1000.0))).alias("limit"), (score <= limit).alias("kept")))
