import math

import numpy as np
import pandas as pd
import pytest

from purser.functions.tails import chi_square_p_value, f_p_value, normal_p_value
from purser.operators import significance
from purser.queries import analysis
from tests.brute_force import chi_square_tail, f_tail
from tests.support import INF, assert_rows, read_pandas, table


@pytest.mark.parametrize("dof", [1, 2, 7, 300, 5001])
@pytest.mark.parametrize("ratio", [0.01, 0.9, 1.0, 1.1, 4.0, 30.0])
def test_p_values_match_numerical_integration(dof, ratio):
    expected = chi_square_tail(ratio * dof, dof)
    assert chi_square_p_value(ratio * dof, dof) == pytest.approx(
        expected, rel=1e-8, abs=0
    )
    for dof_within in (1, 12, 200_000):
        expected = f_tail(ratio, dof, dof_within)
        assert f_p_value(ratio, dof, dof_within) == pytest.approx(
            expected, rel=1e-8, abs=0
        )


def test_p_values_at_known_points_and_boundaries():
    assert normal_p_value(-1.959964) == pytest.approx(0.05)
    assert chi_square_p_value(3.841459, 1) == pytest.approx(0.05)
    assert f_p_value(3.0, 2, 10**12) == pytest.approx(math.exp(-3), rel=1e-4)
    assert [chi_square_p_value(x, 3) for x in (0, 100, INF)] == [1, 0, 0]
    assert [f_p_value(x, 3, 9) for x in (0, INF)] == [1, 0]


def test_anova_matches_sum_of_squares_formula(spark, any_dir):
    passengers = read_pandas(any_dir, "passengers")
    expected = []
    for value_col in ("age", "fare"):
        for group_col in ("pclass", "embarked", "barco"):
            rows = passengers[[value_col, group_col]].dropna()
            x = rows[value_col]
            fitted = rows.groupby(group_col)[value_col].transform("mean")
            n, k = len(rows), rows[group_col].nunique()
            f = (
                ((fitted - x.mean()) ** 2).sum()
                / (k - 1)
                / (((x - fitted) ** 2).sum() / (n - k))
            )
            expected.append(
                (value_col, group_col, n, k - 1, n - k, f, f_tail(f, k - 1, n - k))
            )
    assert_rows(analysis.anova_oneway(spark, any_dir), expected, rel=1e-8)


def test_anova_with_zero_variance_or_zero_degrees_of_freedom(spark):
    rows = [(0.1 * (i % 3 + 1), i % 3, i, 1) for i in range(90)] + [(INF, 0, 0, 1)]
    df = table(spark, "x double, level int, own int, same int", *rows).repartition(7)
    expected = [("level", 2, 87), ("own", 89, 0), ("same", 0, 89)]
    result = significance.anova_oneway(df, ["x"], ["level", "own", "same"])
    assert_rows(
        result,
        [("x", group, 90, dof1, dof2, None, None) for group, dof1, dof2 in expected],
    )


def test_chi_square_matches_full_contingency_table(spark, any_dir):
    passengers = read_pandas(any_dir, "passengers")
    expected = []
    for name in ("pclass", "sex", "embarked", "barco"):
        f_obs = pd.crosstab(passengers[name], passengers.survived).to_numpy()
        f_exp = np.outer(f_obs.sum(axis=1), f_obs.sum(axis=0)) / f_obs.sum()
        chi2 = ((f_obs - f_exp) ** 2 / f_exp).sum()
        dof = (len(f_obs) - 1) * (len(f_obs.T) - 1)
        expected.append((name, f_obs.sum(), dof, chi2, chi_square_tail(chi2, dof)))
    assert_rows(analysis.chi_square(spark, any_dir), expected, rel=1e-8)


def test_chi_square_with_empty_cells_one_level_or_no_rows(spark):
    rows = [(i % 2, i // 2 % 2, 1, None, i % 2) for i in range(8)]
    df = table(spark, "tied int, free int, same int, empty int, y int", *rows)
    expected = [
        ("tied", 8, 1, 8.0, math.erfc(2)),
        ("free", 8, 1, 0.0, 1.0),
        ("same", 8, 0, None, None),
        ("empty", 0, 0, None, None),
    ]
    assert_rows(significance.chi_square(df, df.columns[:4], "y"), expected)


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [
        (1e9 + 1, 0.1, 3.0),
        (1e9 + 2, 0.1, 2.0),
        (1e9 + 3, 0.1, 1.0),
        (INF, 5.0, None),
    ]
    df = table(spark, "a double, b double, c double", *rows)
    matrix = significance.correlation_matrix(df, df.columns)
    stats_by_pair = {
        row.column_a + row.column_b: (row.n, row.r) for row in matrix.collect()
    }
    assert stats_by_pair["ac"] == stats_by_pair["ca"] == (3, pytest.approx(-1))
    assert stats_by_pair["ab"] == (3, None) and stats_by_pair["bb"] == (4, 1)


def test_outlier_in_incomplete_row_does_not_affect_correlation(spark):
    rows = [(1.0, 2.0), (2.0, 1.0), (3.0, 4.0), (4.0, 3.0), (None, 1e15)]
    df = table(spark, "age double, fare double", *rows)
    matrix = significance.correlation_matrix(df, df.columns).where(
        "column_a < column_b"
    )
    assert_rows(matrix, [("age", "fare", 4, 0.6)])
