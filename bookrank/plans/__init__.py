"""Named jobs: each reads a data folder and returns one result DataFrame.

A job function takes ``(spark, data_dir, **parameters)``. Where a job's result
can be stated in SQL, the module holds that statement as a ``*_SQL`` constant
(DuckDB dialect, tables registered as views under their own names); the tests
compare the job with it.
"""
