"""Predefined queries that run every job and report on a directory of Parquet tables.

Each public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Job
output is written to scratch space and kept for the lifetime of the application. Each module has a
companion ``_sql`` module with equivalent DuckDB SQL, which the tests compare results against.
"""
