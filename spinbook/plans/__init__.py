"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files use a new scratch
directory. The ``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as the reference.
"""
