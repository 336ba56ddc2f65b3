"""Ready-made queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one ``<name>.parquet`` per table. Queries
that write files put them in a fresh folder below ``spark.checkpoint.dir``.
Where a query's result can be stated in SQL, the module carries that SQL as a
constant named after what it computes; the tests run it in DuckDB over the
same tables and compare.
"""
