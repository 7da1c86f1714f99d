import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from purser.functions.normal import normal_cdf
from purser.models import newton
from purser.models.classifier import Classifier
from purser.models.fit import coefficient_table, fit_statistics
from purser.models.regression import ModelSpec, fit_models
from purser.models.rows import SignedRows
from tests import brute_force
from tests.support import INF, table, values


def terms(*names):
    return {name: F.col(name) for name in names}


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"a": rng.normal(size=4000), "b": rng.lognormal(3, 1, 4000)})
    return pdf.assign(y=(0.3 + pdf.a - 0.02 * pdf.b + rng.logistic(size=4000) > 0) * 1)


def assert_fits_match_reference(fits, pdf, term_names):
    for link, fit in fits.items():
        x = pdf.assign(const=1)[["const", *term_names]]
        estimates, std_errors, log_likelihood = brute_force.fit(x, pdf.y, link)
        assert fit.converged
        np.testing.assert_allclose(list(fit.estimates.values()), estimates, rtol=1e-8)
        np.testing.assert_allclose(list(fit.std_errors.values()), std_errors, rtol=1e-6)
        assert fit.log_likelihood == pytest.approx(log_likelihood, rel=1e-12)


def test_binary_predictor_matches_closed_form_solution(spark):
    rows = [
        (0, 1),
        (0, 0),
        (0, 0),
        (0, 0),
        (1, 1),
        (1, 1),
        (1, 1),
        (1, 0),
        (1, 2),
        (1, None),
    ]
    logit, probit = fit_models(
        table(spark, "x int, y int", *rows), "y", terms("x")
    ).values()
    assert logit.estimates == pytest.approx(
        {"const": -1.098612, "x": 2.197225}, abs=1e-6
    )
    assert logit.std_errors["x"] == pytest.approx(1.632993, abs=1e-6)
    assert probit.estimates == pytest.approx(
        {"const": -0.674490, "x": 1.348980}, abs=1e-6
    )
    for fit in (logit, probit):
        stats = (fit.n, fit.log_likelihood, fit.null_log_likelihood, fit.pseudo_r2)
        assert stats == pytest.approx((8, -4.498681, -5.545177, 0.188722), abs=1e-6)
        assert fit.problems == []


@pytest.mark.parametrize(
    "layout", ["one partition", "many", "sorted by label", "sorted by term"]
)
def test_fit_is_independent_of_partitioning(spark, sample, layout):
    df = spark.createDataFrame(sample)
    partitioned_df = {
        "one partition": df.coalesce(1),
        "many": df.repartition(40, "a"),
        "sorted by label": df.repartitionByRange(6, "y", "b"),
        "sorted by term": df.repartitionByRange(6, "b"),
    }[layout]
    assert_fits_match_reference(
        fit_models(partitioned_df, "y", terms("a", "b")), sample, ["a", "b"]
    )


def test_warm_start_pools_estimates_from_all_blocks(sample):
    def make_block(pdf):
        signed = pdf.assign(c=1)[["c", "a", "b"]].mul(2 * pdf.y - 1, axis=0)
        return SignedRows(3, signed.to_numpy(float), [0, 1, 2], [])

    pooled = np.zeros((3, 4))
    for start in range(0, 4000, 250):
        newton.update_warm_start(
            "logit", make_block(sample[start : start + 250]), [0, 1, 2], pooled
        )
    exact, std_errors, _ = brute_force.fit(
        sample.assign(c=1)[["c", "a", "b"]], sample.y, "logit"
    )
    assert (
        abs(newton.pool_estimates(pooled[:, :3], pooled[:, 3]) - exact) < std_errors
    ).all()


def test_fits_every_level_of_high_cardinality_categorical(spark):
    df = spark.range(6_000).selectExpr(
        "lpad(id % 1200, 4, '0') AS title", "id div 1200 AS turn"
    )
    df = df.selectExpr("title", "int(title) % 4 + 1 AS wins", "int(turn < wins) AS y")
    classifier = Classifier.train(df, "y", ["title"], ["logit"])
    assert (
        classifier.fits["logit"].df_model == 1_199
        and classifier.fits["logit"].converged
    )
    assert classifier.predict(df).where("abs(logit_prob - wins / 5) > 1e-9").isEmpty()


def test_fit_is_exact_with_heterogeneous_blocks_in_one_partition(spark, sample):
    pdf = pd.concat([sample] * 3 + [sample.assign(a=-sample.a)] * 4)
    fits = fit_models(spark.createDataFrame(pdf).coalesce(1), "y", terms("a", "b"))
    assert_fits_match_reference(fits, pdf, ["a", "b"])


@pytest.mark.parametrize("link", ["logit", "probit"])
def test_estimates_match_mllib(spark, sample, link):
    df = spark.createDataFrame(sample)
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    glr = GeneralizedLinearRegression(
        family="binomial", link=link, labelCol="y", tol=1e-10
    )
    mllib_model = glr.fit(assembled_df)
    fit = fit_models(df, "y", terms("a", "b"), {link: ModelSpec(link)})[link]
    assert list(fit.estimates.values()) == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients]
    )


def test_fit_is_stable_under_large_offset_and_small_scale(spark, sample):
    df = spark.createDataFrame(sample)
    baseline_fits = fit_models(df, "y", terms("a", "b"))
    transformed_fits = fit_models(
        df, "y", {"a": F.col("a") + 1e8, "b": F.col("b") * 1e-12}
    )
    for link, fit in baseline_fits.items():
        assert transformed_fits[link].problems == []
        assert transformed_fits[link].estimates["a"] == pytest.approx(
            fit.estimates["a"]
        )
        assert transformed_fits[link].std_errors["b"] == pytest.approx(
            fit.std_errors["b"] * 1e12
        )


def test_extreme_outlier_is_not_flagged_as_separation(spark, sample):
    with_outlier = pd.concat([sample, pd.DataFrame({"a": [0.0], "b": [1e9], "y": [0]})])
    fits = fit_models(spark.createDataFrame(with_outlier), "y", terms("a", "b"))
    assert_fits_match_reference(fits, sample, ["a", "b"])


def test_collinear_terms_are_reported_and_dropped(spark, sample, caplog):
    pdf = sample.assign(fixed=0.1, total=sample.a + sample.b + 1)
    fits = fit_models(
        spark.createDataFrame(pdf), "y", terms("a", "fixed", "b", "total")
    )
    assert_fits_match_reference(fits, sample, ["a", "b"])
    assert fits["logit"].redundant == ["fixed", "total"] and "redundant" in caplog.text
    dropped_terms_df = coefficient_table(spark, fits).where(
        "model = 'logit' AND estimate IS NULL"
    )
    assert values(dropped_terms_df, "term") == ["fixed", "total"]
    assert fit_statistics(spark, fits).select("df_model", "df_resid").first() == (
        4,
        3995,
    )


@pytest.mark.parametrize("partitions", [1, 8])
def test_separating_term_is_reported_and_other_estimates_are_correct(
    spark, sample, partitions
):
    pdf = sample.assign(rare=((sample.index < 20) & (sample.y == 1)) * 1)
    df = spark.createDataFrame(pdf).coalesce(partitions)
    unseparated = pdf[pdf.rare == 0]
    for link, fit in fit_models(df, "y", terms("a", "b", "rare")).items():
        assert (
            not fit.converged
            and fit.diverging == ["rare"]
            and "separation" in fit.problems[0]
        )
        estimates, *_ = brute_force.fit(
            unseparated.assign(c=1)[["c", "a", "b"]], unseparated.y, link
        )
        assert list(fit.estimates.values())[:3] == pytest.approx(estimates)


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_per_partition_separation_by_rare_levels_does_not_affect_fit(
    spark, sample, seed
):
    rng = np.random.default_rng(seed)
    pdf = sample.head(400).copy()
    positives, negatives = (rng.permutation(pdf.index[pdf.y == y]) for y in (1, 0))
    rare_levels = {
        f"rare{i}": [*positives[3 * i : 3 * i + 3], negatives[i]] for i in range(5)
    }
    pdf = pdf.assign(
        **{name: pdf.index.isin(rows) * 1 for name, rows in rare_levels.items()}
    )
    df = spark.createDataFrame(pdf).repartition(16, "a")
    assert_fits_match_reference(
        fit_models(df, "y", terms("a", "b", *rare_levels)),
        pdf,
        ["a", "b", *rare_levels],
    )


@pytest.mark.parametrize("link", ["logit", "probit"])
def test_solver_recovers_from_start_on_likelihood_plateau(link):
    rows = np.array([[1.0, 0]] * 9000 + [[-1, 0]] * 1000 + [[1, 1]] * 3 + [[-1, -1]])
    rows = SignedRows(2, rows, [0, 1], [])
    solutions = []
    for start in ([0.0, 0.0], [1.5, 60.0]):
        solver = newton.NewtonSolver(np.array(start))
        while not solver.finished:
            solver.advance(
                newton.compute_likelihood_sums(link, rows, [0, 1], solver.trial)
            )
        assert solver.settled
        solutions.append(solver.trial)
    np.testing.assert_allclose(*solutions)


def test_classifier_predicts_under_complete_separation(spark):
    df = table(spark, "x int, y int", *((x, int(x > 4)) for x in range(10)))
    classifier = Classifier.train(df, "y", ["x"])
    assert all("x" in fit.diverging for fit in classifier.fits.values())
    assert (
        classifier.predict(df).where("logit_class = y AND probit_class = y").count()
        == 10
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, 1), (2, 1), (3, 1)]], ids=["no rows", "one class"]
)
def test_degenerate_data_is_reported_without_raising(spark, rows):
    fits = fit_models(table(spark, "x int, y int", *rows), "y", terms("x"))
    report = fit_statistics(spark, fits).first()
    assert report.n == len(rows) and report.pseudo_r2 is None
    assert not report.converged and report.problems


def test_reports_non_convergence_at_max_iterations(spark, sample, monkeypatch):
    monkeypatch.setattr(newton, "MAX_ITERATIONS", 2)
    df = spark.createDataFrame(sample).repartitionByRange(2, "y")
    assert fit_models(df, "y", terms("a"))["logit"].problems == [
        "no convergence in 2 iterations"
    ]


@pytest.mark.parametrize("bad", [None, INF])
def test_rejects_terms_with_null_or_infinite_values(spark, bad):
    with pytest.raises(ValueError, match=r"gaps or infinite values: \['x'\]"):
        fit_models(table(spark, "x double, y int", (1.0, 0), (bad, 1)), "y", terms("x"))


def test_classifier_round_trips_through_json(spark, sample):
    pdf = sample.assign(flag=sample.b > 20, word=np.where(sample.a > 1, "é", "z"))
    trained = Classifier.train(spark.createDataFrame(pdf), "y", ["a", "flag", "word"])
    assert list(trained.fits["logit"].estimates) == [
        "const",
        "a",
        "flag_true",
        "word_é",
    ]
    assert (
        Classifier.from_document(json.loads(json.dumps(trained.to_document())))
        == trained
    )


def test_normal_cdf_is_accurate_in_extreme_tails(spark):
    z = np.linspace(-37, 9, 461)
    df = table(spark, "z double", *z.tolist()).withColumn("p", normal_cdf(F.col("z")))
    np.testing.assert_allclose(
        values(df, "p", "z"), brute_force.INVERSE_LINKS["probit"](z), 1e-12
    )
    edge_cases_df = table(spark, "z double", -INF, 0.0, INF, None).withColumn(
        "p", normal_cdf(F.col("z"))
    )
    assert values(edge_cases_df, "p") == [0, 0.5, 1, None]
