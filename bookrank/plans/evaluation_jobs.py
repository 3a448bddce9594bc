"""Popularity-ranking evaluation on a fixed per-reader hold-out of the batch-rule core.

The hold-out is deterministic: each reader's greatest titles (in code-point
order) are held out, ``min(n - 1, floor(0.2 n + 0.5))`` of them. A title's
popularity is the number of train pairs holding it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookrank.operators import evaluation as ev
from bookrank.operators import interactions as ia
from bookrank.plans.common import SEED
from bookrank.plans.interaction_jobs import SCRIPT_CORE_SQL, script_core_rows
from bookrank.sources.storage import materialize

KS = (5, 10)


def _core_pairs(spark, data_dir):
    pairs = materialize(script_core_rows(spark, data_dir).select("user_id", "book_title").distinct(), "shared-rows")
    return ia.filter_by_frequency(pairs, "user_id", 2)


def _holdout(spark, data_dir):
    split = ia.holdout_last(_core_pairs(spark, data_dir), "user_id", "book_title", 0.2)
    return materialize(split, "shared-rows")


def _popularity(split: DataFrame) -> DataFrame:
    catalog = split.select("book_title").distinct()
    counts = split.where(~F.col("is_test")).groupBy("book_title").agg(F.count(F.lit(1)).alias("c"))
    return catalog.join(counts, "book_title", "left").select(
        "book_title", F.coalesce("c", F.lit(0)).cast("double").alias("score"))


def hits_at_k(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = KS) -> DataFrame:
    """Per held-out pair and k, whether popularity ranks the title within the reader's top k."""
    split = _holdout(spark, data_dir)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    top = ev.top_k_unseen_by_global_rank(split.select("user_id").distinct(), _popularity(split), train,
                                         "user_id", "book_title", max(ks))
    return ev.hits(test, top, "user_id", "book_title", ks)


_HOLDOUT_SQL = SCRIPT_CORE_SQL + (
    ", p AS (SELECT DISTINCT user_id, book_title FROM c), "
    "p2 AS (SELECT * FROM p WHERE user_id IN (SELECT user_id FROM p GROUP BY 1 HAVING count(*) >= 2)), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY book_title DESC) AS pos, "
    "count(*) OVER (PARTITION BY user_id) AS n FROM p2), "
    "split AS (SELECT user_id, book_title, pos <= least(n - 1, floor(0.2 * n + 0.5)) AS is_test FROM ranked), "
    "pop AS (SELECT t.book_title, count(s.user_id) AS score FROM (SELECT DISTINCT book_title FROM split) t "
    "LEFT JOIN split s ON s.book_title = t.book_title AND NOT s.is_test GROUP BY 1), "
    "unseen AS (SELECT u.user_id, pop.book_title, pop.score FROM (SELECT DISTINCT user_id FROM split) u, pop "
    "WHERE NOT EXISTS (SELECT 1 FROM split s WHERE s.user_id = u.user_id AND s.book_title = pop.book_title AND NOT s.is_test)), "
    "rk AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_title) AS rnk FROM unseen), "
    "h AS (SELECT s.user_id, s.book_title, k.k::INTEGER AS k, CASE WHEN rk.rnk <= k.k THEN 1 ELSE 0 END::INTEGER AS hit "
    "FROM split s JOIN rk ON rk.user_id = s.user_id AND rk.book_title = s.book_title "
    "CROSS JOIN (VALUES (5), (10)) k(k) WHERE s.is_test) ")
HITS_AT_K_SQL = _HOLDOUT_SQL + "SELECT * FROM h"
RECALL_AT_K_POPULARITY_SQL = _HOLDOUT_SQL + (
    "SELECT ks.k::INTEGER AS k, coalesce(avg(h.hit), 0.0) AS recall, count(h.hit) AS n_test_pairs "
    "FROM (VALUES (5), (10)) ks(k) LEFT JOIN h ON h.k = ks.k GROUP BY ks.k")


def recall_at_k_popularity(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = KS) -> DataFrame:
    """Recall@5/10 of the popularity ranking, averaged over held-out pairs."""
    return ev.recall_at_k(hits_at_k(spark, data_dir, ks), ks)


def sample_negatives(spark: SparkSession, data_dir: str, size: int = 100, seed: int = SEED) -> DataFrame:
    """Per core reader, a seeded uniform sample of up to ``size`` core titles they have not rated."""
    # Users, catalog and history all derive from the core pairs: compute them once.
    pairs = materialize(script_core_rows(spark, data_dir).select("user_id", "book_title").distinct(), "shared-rows")
    return ev.sample_unrated(pairs.select("user_id").distinct(), pairs.select("book_title").distinct(),
                             pairs, "user_id", "book_title", size, seed)


def sampled_candidate_recall(spark: SparkSession, data_dir: str, size: int = 100, seed: int = SEED,
                             ks: tuple[int, ...] = KS) -> DataFrame:
    """Recall@k of popularity when each held-out title competes with ``size`` sampled unrated titles."""
    split = _holdout(spark, data_dir)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    sample = ev.sample_unrated(split.select("user_id").distinct(), split.select("book_title").distinct(),
                               train, "user_id", "book_title", size, seed)
    h = ev.sampled_candidate_hits(test, sample, _popularity(split), "user_id", "book_title", ks)
    return ev.recall_at_k(h, ks)
