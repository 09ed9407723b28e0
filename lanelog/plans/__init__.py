"""Batch jobs and reports, organized into one subpackage per domain.

In each subpackage, `queries` exposes the jobs as functions of `(spark, data_dir)`, and `sql` holds
the equivalent DuckDB reference queries that the tests compare them against.
"""
