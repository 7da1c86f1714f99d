"""Test helpers for comparing DataFrames and computing expected results in DuckDB."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd

from purser.runtime import create_small_df

NAN, INF = math.nan, math.inf


def table(spark, schema, *rows):
    """Create a DataFrame from the rows. Single-column rows may be passed as bare values."""
    return create_small_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def values(df, name, order_by=None):
    """Collect a column as a list, sorted by the `order_by` column if given."""
    return [row[name] for row in (df.orderBy(order_by) if order_by else df).collect()]


def read_pandas(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def read_csv_parts(directory):
    """Read all CSV part files under a directory into a pandas DataFrame of strings."""
    return pd.concat(
        pd.read_csv(part, dtype=str) for part in Path(directory).rglob("part-*.csv")
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_rows(df, expected, rel=1e-9):
    """Assert that `df` has the expected rows in any order, with a relative tolerance for floats."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row, [rel] * len(actual_row))
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the same column names, types and rows as the SQL result."""
    expected = run_sql(data_dir, sql)
    assert df.dtypes == df.sparkSession.createDataFrame(expected.slice(0, 0)).dtypes
    assert_rows(df, zip(*expected.to_pydict().values()))


@contextmanager
def setting(spark, key, value):
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(a, b, rel):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-13)
    return a == b


def _sort_key(row):
    rounded = (float(f"{v:.7g}") if isinstance(v, float) else v for v in row)
    return [(v is None, v) for v in rounded]
