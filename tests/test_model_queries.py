"""Tests that compare the model queries with single-machine reference fits."""

import math

import numpy as np
import pandas as pd
import pytest

from purser.models.metrics import roc_auc
from purser.queries import features, loading, modelling, streams
from purser.queries.shared_sql import (
    ANALYSIS_SELECT_LIST,
    SHIP_JOIN_CONDITION,
    cleaning_stages_sql,
)
from tests import brute_force
from tests.brute_force import INVERSE_LINKS
from tests.support import assert_rows, physical_plan, read_pandas, run_sql

NUMERIC = ["pclass", "age", "sibsp", "parch", "fare"]
CATEGORICAL = ["sex", "embarked"]
LINKS = ["logit", "probit"]


def filter_labelled(pdf, label="survived"):
    return pdf[pdf[label].isin([0, 1])].reset_index(drop=True)


def read_labelled_study(data_dir):
    return filter_labelled(read_pandas(data_dir, "study_passengers"))


def expected_probabilities(study, rows, link):
    x = brute_force.design(study, NUMERIC, CATEGORICAL)
    estimates, *_ = brute_force.fit(x, study.survived, link)
    eta = brute_force.design(study, NUMERIC, CATEGORICAL, rows).to_numpy() @ estimates
    p = INVERSE_LINKS[link](eta)
    return np.where(p < 1e-9, 0, p)


def assert_valid_comparison(result, x, y):
    """Assert exact split sizes, consistent metrics, and a test AUC close to the full-data AUC."""
    n_test = math.ceil(len(y) / 5)
    rows = result.collect()
    assert [row.model for row in rows] == LINKS
    for row in rows:
        assert (row.n_train, row.n_test) == (len(y) - n_test, n_test)
        assert row.tn + row.fp + row.fn + row.tp == n_test
        assert abs(row.tp + row.fn - n_test * y.mean()) <= 1
        assert row.accuracy == pytest.approx((row.tn + row.tp) / n_test)
        estimates, *_ = brute_force.fit(x, y, row.model)
        assert abs(row.auc - brute_force.auc(y, x @ estimates)) <= 2.5 / math.sqrt(
            n_test
        )


@pytest.mark.parametrize("link", LINKS)
def test_coefficient_table(spark, any_dir, link):
    study = read_labelled_study(any_dir)
    x = brute_force.design(study, NUMERIC, CATEGORICAL)
    expected = []
    for term, b, se in zip(x, *brute_force.fit(x, study.survived, link)[:2]):
        p = math.erfc(abs(b / se) / math.sqrt(2))
        margin = 1.959964 * se
        expected.append(
            (term, b, se, b / se, p if p >= 1e-12 else 0, b - margin, b + margin)
        )
    query = {"logit": modelling.fit_logit, "probit": modelling.fit_probit}[link]
    assert_rows(query(spark, any_dir), expected, rel=1e-6)


def test_fit_statistics(spark, any_dir):
    study = read_labelled_study(any_dir)
    x = brute_force.design(study, NUMERIC, CATEGORICAL)
    (n, k), ll_null = x.shape, brute_force.null_log_likelihood(study.survived)
    expected = []
    for link in LINKS:
        ll = brute_force.fit(x, study.survived, link)[2]
        lr_stat = 2 * (ll - ll_null)
        p = brute_force.chi_square_tail(lr_stat, k - 1)
        expected.append(
            (link, n, k - 1, n - k, ll, ll_null, 1 - ll / ll_null, lr_stat, p)
        )
    assert_rows(modelling.fit_statistics(spark, any_dir), expected, rel=1e-8)


def test_batch_predictions(spark, any_dir):
    passengers = read_pandas(any_dir, "passengers")
    logit, probit = (
        expected_probabilities(read_labelled_study(any_dir), passengers, link)
        for link in LINKS
    )
    expected = zip(passengers.passengerid, logit, logit >= 0.5, probit, probit >= 0.5)
    assert_rows(modelling.predict_probability(spark, any_dir), expected, rel=1e-8)


def test_streaming_predictions(spark, any_dir):
    feed = read_pandas(any_dir, "passenger_feed").drop_duplicates("msg_id")
    p = expected_probabilities(read_labelled_study(any_dir), feed, "logit")
    ids = [None if pd.isna(key) else int(key) for key in feed.passengerid]
    expected = zip(feed.msg_id, ids, p, p >= 0.5)
    assert_rows(streams.stream_predict(spark, any_dir), expected, rel=1e-8)


def test_comparison_matches_local_fit_on_same_split(spark, data_dir):
    study = read_labelled_study(data_dir).merge(
        features.stratified_split(spark, data_dir).toPandas()
    )
    x = brute_force.design(study, NUMERIC, CATEGORICAL)
    y = study.survived
    is_test = study.split == "test"
    expected = []
    for link in LINKS:
        eta = (x[is_test] * brute_force.fit(x[~is_test], y[~is_test], link)[0]).sum(
            axis=1
        )
        tn, fp, fn, tp = np.bincount(2 * y[is_test] + (eta >= 0), minlength=4)
        precision, recall = tp / (tp + fp), tp / (tp + fn)
        f1 = 2 / (1 / precision + 1 / recall)
        metrics = (
            (tn + tp) / is_test.sum(),
            precision,
            recall,
            f1,
            brute_force.auc(y[is_test], eta),
        )
        expected.append(
            (link, (~is_test).sum(), is_test.sum(), tn, fp, fn, tp, *metrics)
        )
    assert_rows(modelling.compare_binary_models(spark, data_dir), expected)


def test_comparison_ignores_non_binary_labels(spark, awkward_dir):
    study = read_labelled_study(awkward_dir)
    x = brute_force.design(study, NUMERIC, CATEGORICAL)
    assert_valid_comparison(
        modelling.compare_binary_models(spark, awkward_dir), x, study.survived
    )


def test_comparison_with_derived_features(spark, any_dir, caplog):
    study = read_labelled_study(any_dir)
    relatives = study[["sibsp", "parch"]]
    study["isalone"] = (relatives.fillna(relatives.median()).sum(axis=1) == 0) * 1
    titles = study.name.str.extract(r"^[^,]*,([^.]*)\.")[0].str.strip(" ")
    study["title"] = titles.where(titles != "")
    x = brute_force.design(study, [*NUMERIC, "isalone"], [*CATEGORICAL, "title"])
    result = modelling.compare_binary_models_enriched(spark, any_dir)
    assert_valid_comparison(result, x, study.survived)
    assert "redundant terms left out: ['familysize']" in caplog.text


def test_comparison_infers_target_and_features(spark, any_dir):
    survey = filter_labelled(read_pandas(any_dir, "passenger_survey"), "rebooked")
    candidates = survey.drop(
        columns=["passengerid", "name", "cabin", "refund", "rebooked"]
    )
    numeric = [
        name
        for name in candidates.select_dtypes("number")
        if candidates[name].nunique() > 1
    ]
    x = brute_force.design(survey, numeric, ["form_code", "trip_purpose", "seasick"])
    result = modelling.compare_binary_models_any_table(spark, any_dir)
    assert_valid_comparison(result, (x - x.mean()).assign(const=1), survey.rebooked)
    assert {(row.target, row.n_features) for row in result.collect()} == {
        ("rebooked", 12)
    }


def test_comparison_on_uploaded_files(spark, any_dir):
    records = filter_labelled(loading.read_csv_gzip(spark, any_dir).toPandas())
    x = brute_force.design(records, NUMERIC, CATEGORICAL)
    result = modelling.compare_binary_models_from_files(spark, any_dir)
    assert_valid_comparison(result, x, records.survived)


def test_validation_by_group(spark, any_dir):
    sql = f"""{cleaning_stages_sql()} SELECT c.*, p.survived AS y, 'all' AS "g all", c.sex AS "g sex",
        p.pclass::TEXT AS "g pclass", upper(c.barco) AS "g barco"
        FROM cleaned c JOIN passengers p USING (passengerid)"""
    study = read_labelled_study(any_dir)
    rows = filter_labelled(run_sql(any_dir, sql).to_pandas(), "y")
    x = brute_force.design(study, NUMERIC, CATEGORICAL)
    expected = []
    for link in LINKS:
        estimates, *_ = brute_force.fit(x, study.survived, link)
        x_validation = brute_force.design(study, NUMERIC, CATEGORICAL, rows)
        rows["eta"] = (x_validation * estimates).sum(axis=1)
        for name in ("all", "pclass", "sex", "barco"):
            for value, group in rows.groupby(f"g {name}"):
                y, eta = group.y.astype(int), group.eta
                tn, fp, fn, tp = np.bincount(2 * y + (eta >= 0), minlength=4)
                precision_recall_f1 = tp / np.maximum(
                    [tp + fp, tp + fn, tp + (fp + fn) / 2], 0.5
                )
                auc = brute_force.auc(y, eta) if y.nunique() == 2 else None
                group_stats = (
                    len(y),
                    y.sum(),
                    INVERSE_LINKS[link](eta).sum(),
                    (tn + tp) / len(y),
                )
                expected.append(
                    (link, name, value, *group_stats, *precision_recall_f1, auc)
                )
    assert_rows(modelling.validate_models(spark, any_dir), expected, rel=1e-7)


def test_validation_auc_does_not_compute_probabilities(spark, awkward_dir, monkeypatch):
    plans = []

    def roc_auc_spy(*args, **kwargs):
        auc_df = roc_auc(*args, **kwargs)
        plans.append(physical_plan(auc_df))
        return auc_df

    monkeypatch.setattr("purser.models.metrics.roc_auc", roc_auc_spy)
    modelling.validate_models(spark, awkward_dir)
    assert plans and not any("EXP(" in plan for plan in plans)


def test_weather_likelihood_ratio(spark, any_dir):
    sql = f"FROM passengers JOIN ship_weather ON {SHIP_JOIN_CONDITION} WHERE sex IN ('male', 'female')"
    joined = filter_labelled(
        run_sql(any_dir, sql).to_pandas().query("age >= 0 and fare >= 0")
    )
    joined = joined.dropna(subset=["pclass", "clima", "temperaturamedia"])
    numeric = ["pclass", "age", "fare"]
    x_base = brute_force.design(joined, numeric, ["sex"])
    x_full = brute_force.design(
        joined, [*numeric, "temperaturamedia"], ["sex", "clima"]
    )
    ll_base, ll_full = (
        brute_force.fit(x, joined.survived, "logit")[2] for x in (x_base, x_full)
    )
    lr_stat = 2 * (ll_full - ll_base)
    dof = x_full.shape[1] - x_base.shape[1]
    expected = (
        len(joined),
        ll_base,
        ll_full,
        lr_stat,
        dof,
        brute_force.chi_square_tail(lr_stat, dof),
    )
    assert_rows(modelling.weather_value_test(spark, any_dir), [expected], rel=1e-7)


def test_cleaning_effect_on_model(spark, any_dir):
    distinct_sql = f"(SELECT DISTINCT {ANALYSIS_SELECT_LIST} FROM clipped)"
    expected = []
    for variant, stage in {
        "filled": "filled",
        "cleaned": "cleaned",
        "strict": distinct_sql,
    }.items():
        rows = filter_labelled(
            run_sql(any_dir, f"{cleaning_stages_sql()} FROM {stage}").to_pandas()
        )
        dummies = {
            "f": rows.sex == "female",
            "q": rows.embarked == "Q",
            "s": rows.embarked == "S",
        }
        x = rows[NUMERIC].assign(const=1, **dummies).astype(float)
        y = rows.survived
        estimates, _, ll = brute_force.fit(x, y, "logit")
        pseudo_r2 = 1 - ll / brute_force.null_log_likelihood(y)
        auc = brute_force.auc(y, (x * estimates).sum(axis=1))
        expected.append((variant, len(rows), pseudo_r2, auc))
    assert_rows(modelling.cleaning_effect_on_model(spark, any_dir), expected, rel=1e-8)
