"""Predefined queries over a data directory that stores each table as `<name>.parquet`.

Every query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that run a full
job write its output to a new directory in shared storage. Each `*_sql` module is an independent
DuckDB SQL reference implementation of its sibling module, and the tests check that the two match.
"""
