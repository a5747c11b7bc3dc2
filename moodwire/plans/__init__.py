"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write tables or run a
stream use a new temporary directory, then read back and return the output. Each module has a
companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
