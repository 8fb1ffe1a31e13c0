"""Batch jobs, organized by subject area.

Each module defines DataFrame transformations, followed by entry points that take
``(spark, data_dir, ...)``. A companion ``*_sql`` module computes the same results in DuckDB SQL, and
the tests compare the two.
"""
