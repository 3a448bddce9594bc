"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames:

* ``pii``              - personal data and credentials with their places in the text.
* ``line_dedup``       - lines shared by many documents, found by probing a sharded
  minimal perfect hash.
* ``quality_rules``    - threshold table over text ratios, one projection.
* ``near_dedup``       - groups of near-identical documents by compressed MinHash registers.
* ``packing``          - token sequences filled by the sum-of-squares rule.
* ``language_model``   - interpolated modified Kneser-Ney perplexity filter.
* ``mixing``           - weighted fair queueing of sources to target shares.
* ``topk``             - exact inner-product search on a bit-sliced index.
* ``substring_dedup``  - long passages repeated anywhere in the corpus.
* ``licenses``         - license notices by ordered signature rules.
* ``toxicity``         - learned terms, also misspelled, weighed by their context.
* ``spelling``         - spelling variants led to their most frequent form.
* ``periodic_runs``    - words that repeat with a short period.

``queries`` applies every operator to the tables of a data folder.
"""
