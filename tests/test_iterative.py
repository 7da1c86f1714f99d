import json

import numpy as np
import pytest

from purser.manifest import NUMERIC_COLUMNS
from purser.operators import iterative
from purser.operators.iterative import IterativeImputer
from purser.queries import repairs, streams
from tests.brute_force import bayesian_ridge, impute_iteratively
from tests.support import INF, NAN, assert_rows, physical_plan, read_pandas, table


def read_manifest_numeric_columns(data_dir):
    return read_pandas(data_dir, "passengers").sort_values("passengerid")[
        list(NUMERIC_COLUMNS)
    ]


def expected_trace(data_dir):
    survey = read_pandas(data_dir, "passenger_survey")[
        list(repairs.QUESTIONNAIRE_NUMBERS)
    ]
    return [
        (round_no, name, len(imputed), imputed.mean(), imputed.std())
        for round_no, state in enumerate(impute_iteratively(survey), start=1)
        for j, name in enumerate(survey)
        if len(imputed := state[survey[name].isna(), j])
    ]


def test_imputed_values_match_reference(spark, any_dir):
    raw = read_manifest_numeric_columns(any_dir)
    imputed = (
        repairs.impute_iterative(spark, any_dir).toPandas().sort_values("passengerid")
    )
    imputed = imputed[raw.columns].to_numpy()
    is_observed = raw.notna().to_numpy()
    np.testing.assert_allclose(imputed, impute_iteratively(raw)[-1], rtol=1e-7)
    assert (imputed[is_observed] == raw.to_numpy(float)[is_observed]).all()


def test_imputer_round_trips_through_json(spark):
    rows = [(float(i), None if i % 4 else 2.0 * i + i % 3) for i in range(40)]
    df = table(spark, "x double, y double", *rows)
    fitted = IterativeImputer.fit(df, df.columns)
    loaded = IterativeImputer.from_document(
        json.loads(json.dumps(fitted.to_document()))
    )
    assert_rows(loaded.transform(df), fitted.transform(df).collect(), rel=0)


def test_streaming_imputation_applies_regressions_fitted_on_manifest(spark, any_dir):
    feed = (
        read_pandas(any_dir, "passenger_feed")
        .drop_duplicates("msg_id")
        .sort_values("msg_id")
    )
    train = read_manifest_numeric_columns(any_dir)
    raw = np.vstack([train.to_numpy(float), feed[train.columns].to_numpy(float)])
    raw[(raw < 0) & train.columns.isin(["age", "fare"])] = NAN
    is_missing = np.isnan(raw)
    is_train = np.arange(len(raw)) < len(train)
    current = np.where(is_missing, np.nanmean(raw[is_train], axis=0), raw)
    for _ in range(10):
        previous = current.copy()
        for j in np.argsort(is_missing[is_train].sum(axis=0), kind="stable"):
            predictors = np.delete(current, j, axis=1)
            fit_mask = is_train & ~is_missing[:, j]
            intercept, weights = bayesian_ridge(
                predictors[fit_mask], current[fit_mask, j]
            )
            current[is_missing[:, j], j] = (
                intercept + predictors[is_missing[:, j]] @ weights
            )
        change = np.abs(current - previous)[is_train].sum(axis=1).max()
        if change < 1e-3 * np.nanmax(np.abs(raw[is_train])):
            break
    imputed = (
        streams.stream_impute_iterative(spark, any_dir).toPandas().sort_values("msg_id")
    )
    np.testing.assert_allclose(
        imputed[train.columns], current[~is_train], rtol=1e-6, atol=1e-9
    )
    assert imputed.n_filled.tolist() == is_missing[~is_train].sum(axis=1).tolist()


def test_trace_matches_reference(spark, any_dir):
    assert_rows(
        repairs.impute_iterative_trace(spark, any_dir),
        expected_trace(any_dir),
        rel=1e-5,
    )


def test_scan_fallback_for_wide_tables_matches_reference(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(iterative, "MAX_PATTERNS", 2)
    monkeypatch.setattr(iterative, "_tabulate_products", None)
    trace = repairs.impute_iterative_trace(spark, awkward_dir)
    assert_rows(trace, expected_trace(awkward_dir), rel=1e-5)


def test_compare_imputations_matches_reference(spark, any_dir):
    raw = read_manifest_numeric_columns(any_dir)
    ages = {
        "observed": raw.age.dropna(),
        "simple": raw.age.fillna(raw.age.median()),
        "iterative": impute_iteratively(raw)[-1][:, NUMERIC_COLUMNS.index("age")],
    }
    expected = [
        (method, len(age), age.mean(), age.std(ddof=1)) for method, age in ages.items()
    ]
    assert_rows(repairs.compare_imputations(spark, any_dir), expected, rel=1e-8)


def test_learns_linear_relationship_and_applies_it_to_new_rows(spark):
    rows = [(x, None if x == 7 else 2.0 * x + 1, None) for x in range(1, 21)]
    schema = "x int, `y.z` double, empty double"
    imputer = IterativeImputer.fit(table(spark, schema, *rows), ["x", "y.z", "empty"])
    assert imputer.settled and len(imputer.rounds) == 2

    new_df = table(spark, schema, (7, None, None), (100, NAN, None), (None, 3.0, None))
    expected = [(7, 15, None), (100, 201, None), (10.5, 3, None)]
    assert_rows(imputer.transform(new_df), expected, rel=1e-6)


def test_single_column_uses_mean_and_complete_column_skips_iteration(spark):
    df = table(spark, "x double, y int", (1.0, 1), (3.0, 1), (None, 1))
    assert_rows(IterativeImputer.fit(df, ["x"]).transform(df), [(1, 1), (2, 1), (3, 1)])
    assert IterativeImputer.fit(df, ["y"]).rounds == []


def test_reports_non_convergence_at_max_rounds(spark):
    df = table(spark, "x int, y int", (1, 2), (2, 4), (3, 6), (9, None))
    assert not IterativeImputer.fit(df, ["x", "y"], max_rounds=1).settled


def test_rejects_infinite_values(spark):
    with pytest.raises(ValueError, match="infinite"):
        IterativeImputer.fit(table(spark, "x double", 1.0, INF, None), ["x"])


def test_filter_on_imputed_columns_keeps_plan_size_bounded(spark, data_dir):
    survey_df = spark.read.parquet(f"{data_dir}/passenger_survey.parquet")
    imputer = IterativeImputer.fit(
        survey_df, repairs.QUESTIONNAIRE_NUMBERS, tolerance=0
    )
    filtered_df = imputer.transform(survey_df).where("age IS NULL OR nights IS NULL")
    assert len(imputer.rounds) == 10 and len(physical_plan(filtered_df)) < 200_000
    assert filtered_df.count() == 0


def test_all_null_column_stays_null(spark):
    df = table(spark, "x int, empty int", (1, None), (None, None))
    imputed_df = iterative.impute_iterative(df, df.columns)
    assert imputed_df.dtypes == [("x", "double"), ("empty", "double")]
    assert_rows(imputed_df, [(1, None), (1, None)])
