"""Unit tests for the basic operators, using small inputs with known results."""

import pytest
from pyspark.sql import functions as F

from purser.functions.numeric import Bins
from purser.manifest import AGE_GROUPS
from purser.operators import (
    distributions,
    duplicates,
    frequencies,
    impute,
    invalid,
    outliers,
    profile,
    relational,
    summaries,
)
from purser.queries import profiling, repairs, shaping, shaping_sql
from tests.brute_force import is_within_rank_tolerance
from tests.support import INF, NAN, assert_rows, read_pandas, run_sql, table, values


def numbers(spark, *series):
    return table(spark, "x double", *(None if x is None else float(x) for x in series))


def test_impute_median_interpolates_and_leaves_all_missing_columns_null(spark):
    df = table(spark, "`a.b` int, c double", *((x, NAN) for x in (1, 2, 3, 4, None)))
    assert_rows(
        impute.impute_median(df, df.columns), [(x, None) for x in (1, 2, 3, 4, 2.5)]
    )


def test_mode_breaks_ties_by_smallest_value_for_any_type(spark):
    rows = [("b", 10, True, None), ("B", 9, False, None), (None, None, None, None)]
    df = table(spark, "text string, number int, flag boolean, empty string", *rows)
    assert impute.modes(df, df.columns) == {"text": "B", "number": 9, "flag": False}
    assert profile.has_missing(df, ["text"])
    assert not profile.has_missing(impute.impute_mode(df, df.columns), df.columns[:3])


def test_group_mean_repair_requires_non_null_key_and_valid_value_in_group(spark):
    rows = [
        ("a", 0.0),
        ("a", 10.0),
        ("a", NAN),
        ("a", -13.0),
        ("b", -13.0),
        (None, -13.0),
    ]
    df = table(spark, "mean string, x double", *rows, (None, 4.0))
    repaired = invalid.repair_by_group_mean(df, "x", ["mean"])
    assert values(repaired, "x") == [0, 10, None, 5, -13, -13, 4]


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ([1, 2, 3, 4, 100, None, NAN], [1, 2, 3, 4, 7, None, None]),
        ([5, 5, 5, 5, 9], [5] * 5),
        ([-INF, 2, 3, 4, INF], [-1, 2, 3, 4, 7]),
        ([None], [None]),
    ],
)
def test_winsorize_iqr(spark, before, after):
    assert values(outliers.winsorize_iqr(numbers(spark, *before), ["x"]), "x") == after


def test_boxplot_whiskers_end_at_observed_values_and_fences_are_inclusive(spark):
    stats_df = distributions.boxplot_stats(numbers(spark, -1, 2, 3, 4, 100), ["x"])
    assert_rows(stats_df, [("x", 2, 3, 4, -1, 4, 1)])


def test_histogram_edges_and_constant_columns(spark):
    histogram_df = distributions.histogram(
        numbers(spark, 0, 1, 2, 3, 4, INF, NAN), "x", bins=2
    )
    assert_rows(histogram_df, [(1, 0, 2, 2), (2, 2, 4, 3)])
    constant_df = numbers(spark, 7, 7)
    assert_rows(
        distributions.histogram(constant_df, "x", bins=2),
        [(1, 6.5, 7, 0), (2, 7, 7.5, 2)],
    )
    assert distributions.kernel_density(constant_df, "x").count() == 0


def test_bins_are_right_closed(spark):
    df = numbers(spark, 0, 0.5, 12, 12.5, 60, 60.5, NAN, None).coalesce(1)
    binned = df.withColumns(
        {"no": AGE_GROUPS.number(df.x), "label": AGE_GROUPS.label(df.x)}
    )
    bin_numbers = [None, 1, 1, 2, 4, None, None, None]
    assert values(binned, "no") == bin_numbers
    assert values(binned, "label") == [
        n and AGE_GROUPS.labels[n - 1] for n in bin_numbers
    ]
    with pytest.raises(ValueError, match="increase"):
        Bins((0, 5, 5), ("a", "b"))


def test_outcome_rate_ignores_null_outcomes_and_can_drop_empty_bins(spark):
    rows = [("a", 1, 1), ("a", 1, 0), ("a", 1, None), ("b", 7, None), (None, 1, 1)]
    df = table(spark, "k string, x int, y int", *rows)
    assert_rows(
        summaries.outcome_rate(df, ["k"], "y"), [("a", 2, 1, 50), ("b", 0, 0, None)]
    )
    bins = Bins((0, 5, 10), ("low", "high"))
    assert summaries.outcome_rate_by_bin(df, "x", bins, ["k"], "y").count() == 4
    non_empty_df = summaries.outcome_rate_by_bin(
        df, "x", bins, ["k"], "y", keep_empty=False
    )
    assert_rows(non_empty_df, [("a", "low", 1, 2, 1, 50), ("b", "high", 2, 0, 0, None)])


def test_range_and_spread_per_group(spark):
    df = table(
        spark, "k string, x double", ("a", 1.0), ("a", 3.0), ("a", NAN), ("b", 5.0)
    )
    assert_rows(
        summaries.group_range_stats(df, ["k"], "x"), [("a", 2, 1, 3), ("b", 5, 5, 5)]
    )
    assert_rows(
        summaries.group_spread_stats(df, ["k"], "x"), [("a", 2, 2**0.5), ("b", 5, None)]
    )


def test_deduplication_treats_nan_as_null_and_signed_zeros_as_equal(spark):
    rows = [(4, 0.0, "late"), (1, -0.0, None), (3, NAN, "kept"), (5, None, "late")]
    df = table(spark, "id int, x double, note string", *rows)
    assert_rows(duplicates.count_duplicates(df, ["x"]), [(4, 2, 2)])
    deduplicated = duplicates.drop_duplicates(df, ["x"], "id")
    assert_rows(deduplicated, [(1, 0, None, 2), (3, None, "kept", 2)])


def test_unknown_columns_raise_unless_optional(spark):
    df = table(spark, "a int, b boolean")
    assert relational.select_existing(df, ["z", "b", "a"]).columns == ["b", "a"]
    assert relational.select_by_type(df, "categorical").columns == ["b"]
    for operator in (
        relational.drop_columns,
        relational.select_columns,
        impute.impute_median,
    ):
        with pytest.raises(ValueError, match=r"missing columns \['z'\]"):
            operator(df, ["a", "z"])


def test_nan_is_treated_as_null_in_filters_casts_and_sorts(spark):
    df = numbers(spark, NAN, 3, None, -1, 9)
    assert values(relational.filter_range(df, "x", lowest=0), "x") == [3, 9]
    assert values(relational.filter_range(df, "x", highest=3), "x") == [3, -1]
    assert values(relational.cast_columns(df, {"x": "string"}), "x")[:3] == [
        None,
        "3.0",
        None,
    ]
    assert_rows(relational.head(df, ["x"], 3), [(1, -1), (2, 3), (3, 9)])


def test_sort_rows_returns_rows_in_bin_order(spark, data_dir):
    expected = run_sql(data_dir, shaping_sql.SORT_ROWS)["passengerid"].to_pylist()
    assert values(shaping.sort_rows(spark, data_dir), "passengerid") == expected


def test_finds_frequent_values_in_long_tailed_and_sparse_columns(spark):
    id_string = F.col("id").cast("string")
    df = spark.range(200_000, numPartitions=20).select(
        F.when(F.col("id") % 500 == 0, "just")
        .when(F.col("id") < 399, "not")
        .otherwise(id_string),
        F.when(F.col("id") < 4, "few").when(F.col("id") > 199_000, id_string),
    )
    result = frequencies.find_frequent_values(
        df.toDF("long", "sparse"), ["long", "sparse"]
    )
    assert_rows(result, [("long", "just", 400), ("sparse", "few", 4)])


def test_describe_approx(spark, any_dir):
    survey = read_pandas(any_dir, "passenger_survey").drop(columns="passengerid")
    rows = profiling.describe_approx(spark, any_dir).collect()
    assert [row.column_name for row in rows] == list(survey.select_dtypes("number"))
    for name, n, mean, std, minimum, *quartiles, maximum in rows:
        x = survey[name].dropna()
        if x.empty:
            assert (n, {mean, std, minimum, maximum, *quartiles}) == (0, {None})
            continue
        assert (n, minimum, maximum) == (len(x), x.min(), x.max())
        assert (mean, std) == pytest.approx((x.mean(), x.std()))
        assert quartiles == sorted(quartiles)
        assert all(
            is_within_rank_tolerance(x, *pair)
            for pair in zip((0.25, 0.5, 0.75), quartiles)
        )


def test_distinct_counts_approx(spark, any_dir):
    passengers = read_pandas(any_dir, "passengers")
    rows = profiling.distinct_counts_approx(spark, any_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(passengers)
    for name, n_non_null, n_distinct in rows:
        exact = passengers[name].nunique()
        assert n_distinct <= n_non_null == passengers[name].count()
        assert abs(n_distinct - exact) <= max(0.05 * exact, 2)


def test_impute_and_clip_approx(spark, any_dir):
    fares = read_pandas(any_dir, "passengers").set_index("passengerid").fare
    result = repairs.impute_and_clip_approx(spark, any_dir)
    ((fill_value, q1, q3),) = (
        result.select("fill_value", "q1", "q3").distinct().collect()
    )
    imputed = fares.fillna(fill_value)
    assert is_within_rank_tolerance(fares.dropna(), 0.5, fill_value)
    assert is_within_rank_tolerance(imputed, 0.25, q1) and is_within_rank_tolerance(
        imputed, 0.75, q3
    )
    clipped = imputed.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    raw = fares.astype(object).where(fares.notna(), None)
    assert_rows(
        result.select("passengerid", "raw_fare", "fare"), zip(fares.index, raw, clipped)
    )
