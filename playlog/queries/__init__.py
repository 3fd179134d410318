"""Jobs and reports, each exposed as a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is either a store or a directory with one ``<table>.parquet`` per input. It is
read-only: queries that write use a temporary store under ``spark.checkpoint.dir``, seeded with
tables from ``data_dir``.

Where a query can be expressed in SQL, an adjacent ``_SQL`` constant holds the DuckDB equivalent,
written against views named after the tables. The tests compare the two results.
"""
