"""bookrank: ratings analytics and book recommendations as Spark DataFrame jobs.

The package turns three raw tables (readers, books, ratings), a rating change
feed and raw catalog CSV exports into cleaned interaction tables, profiles,
popularity rankings, item and content similarity, truncated-SVD
recommendations and Recall@k evaluations. Every operator is a function from
DataFrames to DataFrames so that Catalyst can plan the whole job.

Layout:

* ``sources``   - table readers with explicit schemas, CSV parsing, writers.
* ``functions`` - column expressions (text cleaning, year parsing, seeded hashes).
* ``operators`` - reusable DataFrame operators (cleaning, profiling, ranking,
  similarity, TF-IDF, SVD, evaluation, change-feed merges).
* ``plans``     - named jobs that read a data folder and return one result table.
* ``streaming`` - Structured Streaming versions of the change-feed jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
