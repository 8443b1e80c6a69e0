"""Entry points that run each job and report on a catalog snapshot, called as ``plan(spark, data_dir)``.

A snapshot is a directory with one Parquet table per name in ``snapshot.TABLES``. It is read-only: a plan
that modifies tables writes to a new lake in the shared directory and returns the data stored there.

Where a result can be specified exactly, a constant next to the plan holds a DuckDB reference query over
the same tables. These queries are not optimized for scale; the tests compare each plan's output against them.
"""
