"""Stages of the corpus pipeline on made-up rows with repeated and missing ids."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_repeated_rows_and_missing_ids_count_as_documents(spark):
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcde")
    rows = [(1, a, "s"), (1, a, "s"), (2, a, "s"), (3, b, "s"), (3, c, "s"), (None, d, "t"), (None, e, "t"), (None, e, "t")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    single = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in single.collect()) == Counter([(1, a), (3, b), (3, c), (None, d), (None, e)])
    # 200 words by weights 1 and 2: five documents of 40 words, most of them from the second source.
    mixed = corpus_pipeline.mix_sources(spark, single, "").collect()
    assert len(mixed) == 5 and {d, e} <= {r.text for r in mixed}
