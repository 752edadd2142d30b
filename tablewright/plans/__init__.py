"""Batch jobs and queries over the public-statistics extracts, with one module per domain.

Each ``run_...`` function is an end-to-end job that reads one Parquet table or CSV extract and returns a
``JobResult``. Functions taking ``(spark, data_dir)`` are queries over a directory of Parquet tables; any
table they write goes to a new path under the session's shared directory. Queries expressible in plain
SQL have a DuckDB reference implementation in ``sql/``, and the tests compare the two results.
"""
