"""Tests that job results are unchanged when all executor state is lost between Spark actions."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from purser import runtime
from purser.queries import cleaning, features, loading, modelling, repairs
from tests.support import assert_rows


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs, and return the number of persisted RDDs."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.env()
    cached_ids = list(java_context.getPersistentRDDs())
    for rdd_id in cached_ids:
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return len(cached_ids)


@pytest.mark.parametrize(
    ("query", "caches"),
    [
        (cleaning.clean_and_enrich_strict, False),
        (modelling.compare_binary_models_any_table, True),
        (loading.with_row_id, False),
        (repairs.impute_group_median, False),
        (features.roc_auc, False),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_same_result_after_executor_loss(
    spark, awkward_dir, many_partitions, monkeypatch, query, caches
):
    expected = query(spark, awkward_dir).collect()
    evicted_rdd_counts = []

    def with_executor_loss(action):
        def wrapper(df):
            result = action(df)
            evicted_rdd_counts.append(simulate_executor_loss(spark))
            return result

        return wrapper

    # Run actions serially so that each simulated loss occurs between two actions.
    monkeypatch.setattr(runtime, "ThreadPoolExecutor", partial(ThreadPoolExecutor, 1))
    for name in ("collect", "checkpoint"):
        monkeypatch.setattr(
            DataFrame, name, with_executor_loss(getattr(DataFrame, name))
        )
    result = query(spark, awkward_dir)
    assert_rows(result, expected)
    assert_rows(result, expected)
    assert any(evicted_rdd_counts) == caches
