"""Batch and streaming readers for input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from purser.operators.relational import (
    cast_columns,
    select_columns,
    normalise_column_case,
)
from purser.sources.csv_files import read_csv
from purser.sources.csv_lines import LINES_SCHEMA, list_lines
from purser.sources.storage import is_file
from purser.sources.uploads import CSV_SUFFIXES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV if the path ends in .csv or .gz (case-insensitive), and Parquet otherwise.

    If `schema` is given, select `columns` (default: all) with the schema's names and types,
    regardless of their case and order in the input. Raise `ValueError` if any are missing.
    """
    expected_schema = StructType.fromDDL(schema) if schema else None
    df = (
        read_csv(spark, path, expected_schema)
        if _is_csv(path)
        else spark.read.parquet(path)
    )
    if expected_schema is None:
        return df

    names = list(columns or expected_schema.names)
    types = {name: expected_schema[name].dataType.simpleString() for name in names}
    return cast_columns(select_columns(normalise_column_case(df, names), names), types)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a lines table from CSV if the path ends in .csv or .gz, and from Parquet otherwise."""
    return (
        list_lines(spark, path)
        if _is_csv(path)
        else read_table(spark, path, LINES_SCHEMA)
    )


def read_stream(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Stream the Parquet files under a path, splitting any backlog into micro-batches by size."""
    # Spark only streams directories and globs, so convert a single file to a glob matching itself.
    pattern = f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(pattern)


def _is_csv(path: str) -> bool:
    return path.lower().endswith(CSV_SUFFIXES)
