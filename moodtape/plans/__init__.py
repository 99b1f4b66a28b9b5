"""Batch jobs.

Every job is called as ``job(spark, data_dir, work_dir=None, **options)`` and returns a DataFrame.
``data_dir`` holds the input tables and is never modified. ``work_dir`` holds job outputs, which are
visible to later jobs that use the same directory. If omitted, the job writes to a new scratch directory.

Each ``*_sql`` module holds DuckDB reference queries for the jobs in its sibling module; tests compare the results.
"""
