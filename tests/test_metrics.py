import numpy as np
import pytest

from purser.models import metrics
from purser.queries import features
from tests import brute_force
from tests.support import INF, NAN, assert_rows, read_pandas, setting, table

SCHEMA = "y int, score double"


def compute_metrics(df, **options):
    return metrics.classification_metrics(
        metrics.confusion_counts(df, "y", "score", **options)
    )


def test_metrics_match_hand_computed_values(spark):
    invalid_rows = [(None, 0.9), (2, 0.9), (1, None), (0, NAN)]
    df = table(spark, SCHEMA, (0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), *invalid_rows)
    assert_rows(compute_metrics(df), [(1, 1, 0, 2, 4, 0.75, 2 / 3, 1, 0.8)])
    assert_rows(compute_metrics(df, threshold=0.95), [(2, 0, 2, 0, 4, 0.5, 0, 0, 0)])
    assert_rows(metrics.roc_auc(df, "y", "score"), [(2, 2, 0.875)])
    assert_rows(
        metrics.confusion_counts_and_auc(df, "y", "score"), [(2, 2, 0.875, 1, 1, 0, 2)]
    )
    assert_rows(
        metrics.confusion_counts_and_auc(df.limit(0), "y", "score"),
        [(0, 0, None, 0, 0, 0, 0)],
    )


@pytest.mark.parametrize("area", [metrics.roc_auc, metrics.roc_auc_approx])
def test_auc_is_null_for_single_class_and_handles_extreme_scores(spark, area):
    assert_rows(
        area(table(spark, SCHEMA, (1, 0.2), (1, 0.3)), "y", "score"), [(2, 0, None)]
    )
    assert_rows(area(table(spark, SCHEMA), "y", "score"), [(0, 0, None)])
    scores = [-INF, -1e308, -2.0, 0.0, 1e-300, 3.0, 1e308, INF]
    labels = [0, 1, 0, 0, 1, 1, 0, 1]
    df = table(spark, SCHEMA, *zip(labels, scores))
    assert_rows(area(df, "y", "score"), [(4, 4, brute_force.auc(labels, range(8)))])


def test_exact_auc_per_group_across_partitions(spark, many_partitions):
    rng = np.random.default_rng(6)
    group = rng.choice(3, 6000, p=[0.8, 0.15, 0.05])
    y = rng.integers(0, 2, 6000)
    score = np.where(rng.random(6000) < 0.35, 0.5, rng.normal(y * 0.7))
    df = table(
        spark, f"g int, {SCHEMA}", *zip(group.tolist(), y.tolist(), score.tolist())
    )
    expected = [
        (g, y[mask].sum(), (1 - y[mask]).sum(), brute_force.auc(y[mask], score[mask]))
        for g, mask in enumerate(group == np.arange(3)[:, None])
    ]
    assert_rows(metrics.roc_auc(df, "y", "score", ["g"]), expected)
    confusion = np.bincount(4 * group + 2 * y + (score >= 0.5)).reshape(3, 4)
    expected_with_counts = [
        (*row, *counts) for row, counts in zip(expected, confusion.tolist())
    ]
    assert_rows(
        metrics.confusion_counts_and_auc(df, "y", "score", ["g"]), expected_with_counts
    )


def test_weighted_segment_metrics_with_ties_across_range_partitions(
    spark, many_partitions
):
    rng, n = np.random.default_rng(7), 1500
    model = rng.integers(0, 2, n)
    y = rng.integers(0, 2, n)
    weight = rng.integers(1, 4, n)
    tied_scores = rng.choice([-0.0, 0.0, 0.5], n)
    score = np.where(rng.random(n) < 0.4, tied_scores, rng.normal(y * 0.7).round(2))
    segments = {"a": rng.choice(["x", "", None], n), "b": rng.integers(0, 5, n)}
    columns = (
        values.tolist() for values in (model, *segments.values(), weight, y, score)
    )
    df = table(spark, f"model int, a string, b int, w int, {SCHEMA}", *zip(*columns))
    expected_auc, expected_counts = [], []
    for name, values in segments.items():
        for m, value in {
            pair for pair in zip(model.tolist(), values) if pair[1] is not None
        }:
            idx = np.arange(n).repeat(weight * (model == m) * (values == value))
            group = (m, name, str(value))
            auc = brute_force.auc(y[idx], score[idx])
            expected_auc.append((*group, y[idx].sum(), (1 - y[idx]).sum(), auc))
            expected_counts.append(
                (
                    *group,
                    *np.bincount(2 * y[idx] + (score[idx] >= 0.5)),
                    score[idx].sum(),
                )
            )
    options = {"by": ["model"], "each": list(segments), "weight": "w"}
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"):
        assert_rows(metrics.roc_auc(df, "y", "score", **options), expected_auc)
    assert_rows(
        metrics.confusion_counts(df, "y", "score", expected=True, **options),
        expected_counts,
    )
    assert_rows(metrics.roc_auc(df.limit(0), "y", "score", **options), [])


def test_approx_auc_per_segment(spark, any_dir):
    survey = read_pandas(any_dir, "passenger_survey").dropna(
        subset=["rebooked", "agency_score"]
    )
    actual = {
        row.trip_purpose: row
        for row in features.roc_auc_approx(spark, any_dir).collect()
    }
    assert set(actual) == set(survey.trip_purpose.dropna())
    for purpose, segment in survey.groupby("trip_purpose"):
        assert actual[purpose][1:3] == (
            (segment.rebooked == 1).sum(),
            (segment.rebooked == 0).sum(),
        )
        assert (
            abs(
                actual[purpose].auc
                - brute_force.auc(segment.rebooked, segment.agency_score)
            )
            <= 0.002
        )


def test_approx_auc_skips_exact_pass_for_rounded_scores(spark, data_dir, monkeypatch):
    monkeypatch.setattr(metrics, "_exact_auc", None)
    assert features.roc_auc_approx(spark, data_dir).count() == 4


def test_approx_auc_falls_back_to_exact_for_clustered_scores(spark):
    clustered_rows = [(None, int(i >= 50), 0.4321 + i * 1e-9) for i in range(100)]
    uniform_rows = [("spread", int(i < 50), i / 100) for i in range(100)]
    df = table(spark, f"g string, {SCHEMA}", *clustered_rows, *uniform_rows)
    expected = [(None, 50, 50, 1.0), ("spread", 50, 50, 0.0)]
    assert_rows(metrics.roc_auc_approx(df, "y", "score", ["g"]), expected)
    assert_rows(
        metrics.roc_auc_approx(df.where("g IS NULL"), "y", "score"), [(50, 50, 1.0)]
    )
