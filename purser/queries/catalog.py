"""Look up queries and their expected-result SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

from purser.queries import (
    analysis,
    cleaning,
    enrichment,
    features,
    loading,
    modelling,
    profiling,
    repairs,
    shaping,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    profiling,
    shaping,
    repairs,
    cleaning,
    enrichment,
    analysis,
    features,
    modelling,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions with signature `(spark, data_dir)`, by name in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if not name.startswith("_")
        and inspect.isfunction(function)
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def expected_sql(query: Query) -> str | None:
    """Return the DuckDB SQL for a query's expected result, or None if it has no SQL equivalent."""
    module_name = f"{query.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)
