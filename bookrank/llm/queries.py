"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookrank.llm import (language_model, licenses, line_dedup, mixing, near_dedup, packing, pii, quality_rules,
                          substring_dedup, topk, toxicity)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and credentials in every document: counts, places and a digest of them."""
    return pii.personal_data_report(documents(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document and whether it passes the rules."""
    return quality_rules.apply_quality_rules(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    return mixing.mix_sources(documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document: labels, places and confidence."""
    return licenses.license_report(documents(spark, data_dir))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    return line_dedup.line_dedup_report(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 4,096 tokens."""
    return packing.packing_report(documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return topk.search(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents over shingles of four words; one of each group is kept."""
    return near_dedup.near_duplicate_groups(documents(spark, data_dir), shingle_words=4)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 20 words or more that occur earlier in the corpus."""
    return substring_dedup.passage_report(documents(spark, data_dir))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good and free of toxic language."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").where("quality = 1 AND toxic = 0").select("doc_id")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it passes."""
    return language_model.score_quality(documents(spark, data_dir), trusted_ids(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; documents of the held-out fold are scored by a model that never saw their labels."""
    return toxicity.toxicity_report(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
