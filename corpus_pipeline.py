"""From raw documents to packed training sequences.

Five stages, each on all rows that the one before it kept: drop texts unlike
trusted ones, drop lines that many documents share, keep one of each group of
near copies, mix the sources to their target weights, pack token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookrank.llm import language_model, line_dedup, mixing, near_dedup, packing, queries
from bookrank.llm.text import Scratch, sent_whole_if_small


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _short_batches(spark: SparkSession) -> None:
    """At most 1,000 texts at once go to a Python worker.

    Whole texts are long: Spark's 10,000 rows take a hundred megabytes on both sides of each
    running task. The setting stays, since a stage's result is computed after its function returns.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= 1000:
        spark.conf.set(BATCH_ROWS, 1000)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not in ``dropped``; texts are shuffled only where that list is long."""
    ids = Scratch(docs.sparkSession, "dropped").save(dropped.select("doc_id"))
    return docs.join(sent_whole_if_small(ids), "doc_id", "left_anti").select(docs.columns)


def keep_fluent(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose perplexity passes the limit of their language."""
    _short_batches(spark)
    verdicts = language_model.score_quality(docs, queries.trusted_ids(spark, data_dir))
    return _without(docs, verdicts.where("NOT kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that ten or more of them share; those with nothing left go."""
    _short_batches(spark)
    kept = line_dedup.drop_common_lines(docs, keep=[c for c in docs.columns if c not in ("doc_id", "text")])
    text = F.col("kept_text")
    return (kept.where((F.col("n_dropped") == 0) | text.rlike(r"[^\x20\x09-\x0D]"))
            .withColumns({"text": text, "n_chars": F.length(text).cast("bigint")}).select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies.

    Different texts of one id and texts without an id are documents of their
    own: only such rows get a new number to be compared and dropped by.
    """
    _short_batches(spark)
    scratch = Scratch(spark, "near-copies")
    digest = F.xxhash64("text")
    unclear = (docs.groupBy("doc_id").agg(F.count("*").alias("n"), F.min(digest).alias("first"))
               .where("n > 1 OR doc_id IS NULL").select(F.col("doc_id").alias("unclear_id"), "first"))
    unclear = sent_whole_if_small(scratch.save(unclear))
    same = docs["doc_id"].eqNullSafe(unclear["unclear_id"])
    last = docs.agg(F.max("doc_id")).first()[0] or 0
    number = (F.when(F.col("doc_id").isNotNull() & (digest == F.col("first")), F.col("doc_id"))
              .otherwise(F.monotonically_increasing_id() + F.lit(last + 1)))
    renumbered = scratch.save(docs.join(unclear, same).dropDuplicates(["doc_id", "text"])
                              .withColumn("number", number).select(*docs.columns, "number"))
    numbered = docs.join(unclear, same, "left_anti").withColumn("number", F.col("doc_id")).unionByName(renumbered)
    copies = near_dedup.near_duplicate_groups(numbered, id_column="number").where("NOT kept").select("number")
    return numbered.join(sent_whole_if_small(scratch.save(copies)), "number", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; repeats are rows of their own.

    A document is known by its id and text, so that texts without an id take part too.
    """
    keyed = docs.withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("digest")))
    taken = mixing.mix_sources(keyed, id_column="key").where("copies > 0").select("key", "copies")
    taken = sent_whole_if_small(Scratch(spark, "mix").save(taken))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return keyed.join(taken, "key").withColumn("copies", copies).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their ids and places in sequences of 4,096 tokens."""
    _short_batches(spark)
    return packing.pack_pieces(packing.token_pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("quality classifier", keep_fluent),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written and read again."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = queries.documents(spark, data_dir)
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir))
    return docs
