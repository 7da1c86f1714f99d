import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from purser.operators import quantiles as module
from purser.operators.quantiles import (
    group_quantile,
    compute_order_statistics,
    compute_quantiles,
)
from tests.brute_force import is_within_rank_tolerance
from tests.support import INF, NAN, assert_rows, table

FRACTIONS = [0, 0.01, 0.25, 0.5, 0.75, 0.999, 1]
RNG = np.random.default_rng(1)
DISTRIBUTIONS = {
    "smooth": RNG.lognormal(size=20_000),
    "one value in a third of the rows": np.append(
        RNG.normal(size=20_000), [0.1234] * 10_000
    ),
    "tiny spread around a huge value": 1e15 + RNG.integers(0, 5000, 20_000),
    "neighbouring doubles": 1 + np.arange(10_000) * 2.0**-52,
    "clusters within clusters": np.concatenate(
        [1 + RNG.random(500) * 1e-4**k for k in range(4)]
    ),
    "every magnitude": RNG.choice([-1, 1], 5000) * 10 ** RNG.uniform(-320, 308, 5000),
}


def numbers(spark, series):
    return table(spark, "x double", *map(float, series))


def assert_ranks(df, series, ranks):
    fractions = [rank / (len(series) - 1) for rank in ranks]
    (result,) = compute_order_statistics(df, [F.col("x")], fractions, lambda _: [ranks])
    assert result.values == {rank: sorted(series)[rank] for rank in ranks}


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_quantiles_are_exact_for_any_distribution(spark, shape):
    result = compute_quantiles(numbers(spark, DISTRIBUTIONS[shape]), ["x"], FRACTIONS)[
        "x"
    ]
    assert result.count == len(DISTRIBUTIONS[shape])
    np.testing.assert_allclose(
        result.values, np.quantile(DISTRIBUTIONS[shape], FRACTIONS), rtol=1e-11
    )


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_order_statistics_match_sorted_values(spark, shape):
    assert_ranks(
        numbers(spark, DISTRIBUTIONS[shape]), DISTRIBUTIONS[shape], [3, 777, 1001, 1500]
    )


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_approximate_quantiles_are_within_rank_error(spark, shape):
    result = compute_quantiles(
        numbers(spark, DISTRIBUTIONS[shape]), ["x"], FRACTIONS, rank_error=0.001
    )["x"]
    assert result.values == sorted(result.values)
    assert all(
        is_within_rank_tolerance(DISTRIBUTIONS[shape], *pair)
        for pair in zip(FRACTIONS, result.values)
    )


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=30))
def test_order_statistics_preserve_bigint_precision(spark, series):
    series = series + [value ^ low_bit for value in series for low_bit in (1, 2)]
    assert_ranks(table(spark, "x bigint", *series), series, range(0, len(series), 4))


def test_ignores_null_and_nan_but_keeps_infinities(spark):
    rows = [
        (1, None, -INF),
        (2, NAN, 5.0),
        (3, None, 6.0),
        (4, NAN, 7.0),
        (None, None, INF),
    ]
    result = compute_quantiles(
        table(spark, "a int, b double, c double", *rows), list("abc"), [0, 0.5, 1]
    )
    assert result == {
        "a": (4, [1, 2.5, 4]),
        "b": (0, [None] * 3),
        "c": (5, [-INF, 6, INF]),
    }


def test_data_collected_to_driver_is_bounded(spark, monkeypatch):
    collected_sizes = []
    original_cells_near = module._cells_near

    def cells_near_spy(*args):
        cells = original_cells_near(*args)
        collected_sizes.append(len(cells))
        return cells

    monkeypatch.setattr(module, "_cells_near", cells_near_spy)
    distinct_df = spark.range(3_000_001).select((F.col("id") / 7).alias("x"))
    assert compute_quantiles(distinct_df, ["x"], [0.5])["x"].values == [1_500_000 / 7]
    assert len(collected_sizes) <= 3 and max(collected_sizes) <= 5


def test_rejects_fractions_outside_unit_interval(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_quantiles(numbers(spark, [1]), ["x"], [50])


@pytest.mark.parametrize("fraction", [0.5, 0.9])
def test_group_quantile_with_skewed_keys(spark, many_partitions, fraction):
    rng = np.random.default_rng(2)
    keys = np.append(rng.integers(0, 300, 1000), [7] * 2000)
    pdf = pd.DataFrame({"k": keys, "x": rng.normal(size=3000).round(2)})
    df = table(
        spark, "k bigint, x double", *pdf.itertuples(index=False), (None, 1.0), (7, NAN)
    )
    expected = pdf.groupby("k").x.quantile(fraction).items()
    assert_rows(group_quantile(df, "x", ["k"], fraction), expected)
