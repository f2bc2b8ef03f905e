"""Batch jobs. Each takes ``(spark, data_dir, settings)`` and returns its main result.

The ``*_sql`` modules contain equivalent DuckDB reference queries, which the tests compare the jobs against.
"""
