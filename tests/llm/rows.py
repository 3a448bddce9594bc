"""Small document tables for the corpus tests. All texts are made up."""

from __future__ import annotations

SCHEMA = "doc_id bigint, text string, source string, lang string, spans string, n_words int"


def documents(spark, texts, sources=None):
    """A documents table with one row per text and two extra columns whose names clash with results."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, s, "en", "clash", -1) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)
