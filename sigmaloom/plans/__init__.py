"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries that run a job write its output under the shared directory and return that output. Each module has a
companion `_sql` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
