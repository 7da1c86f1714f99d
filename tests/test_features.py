"""Tests for target detection, feature selection, design matrices and train/test splitting."""

import datetime
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from purser.models import design, roles, split
from purser.models.design import FeatureEncoder
from purser.models.split import allocate_test_quotas, stratified_split
from purser.models.terms import to_long_matrix, to_wide_matrix
from purser.operators import duplicates
from purser.queries import features
from tests import brute_force
from tests.support import NAN, assert_rows, read_pandas, table, values


def test_target_defaults_to_first_binary_column(spark):
    df = table(
        spark,
        "text string, empty int, nearly int, share double, flag boolean, zeros int",
        ("0", None, 0, 0.0, True, 0),
        ("1", None, 1, NAN, None, 0),
        ("1", None, 2, 1.0, False, 0),
    )
    assert roles.detect_binary_target(df, "NEARLY") == ("nearly", "preferred")
    assert roles.detect_binary_target(df, "absent") == ("share", "first_binary")
    assert roles.detect_binary_target(df.drop("share")).name == "flag"
    assert roles.detect_binary_target(df.drop("share", "flag")).name == "zeros"
    assert roles.detect_binary_target(df.select("text", "empty", "nearly")) == (
        None,
        "none",
    )


def test_detect_binary_target_on_sample_tables(spark, any_dir):
    expected = [("ship_weather", None, "none", None, None, None)]
    for name, label, reason in [
        ("study_passengers", "survived", "preferred"),
        ("passenger_survey", "rebooked", "first_binary"),
    ]:
        y = read_pandas(any_dir, name)[label]
        expected.append(
            (name, label, reason, (y == 1).sum(), (y == 0).sum(), y.isna().sum())
        )
    assert_rows(features.detect_binary_target(spark, any_dir), expected)


def test_select_features_excludes_label_and_falls_back_below_three_preferred(spark):
    df = table(spark, "ID int, c int, B int, a int, other int")
    assert roles.select_features(df, "other", "abc", ["id"]) == (
        ["a", "B", "c"],
        "preferred",
    )
    assert roles.select_features(df, "a", "abc", ["id"]) == (
        ["c", "B", "other"],
        "fallback",
    )


def test_select_features_on_sample_tables(spark, any_dir):
    survey = read_pandas(any_dir, "passenger_survey")
    selected_features = {
        (
            "study_passengers",
            "preferred",
        ): "pclass sex age sibsp parch fare embarked".split(),
        ("passenger_survey", "fallback"): survey.columns[3:].drop("rebooked"),
    }
    categorical_cols = {"sex", "embarked", "form_code", "trip_purpose", "seasick"}
    expected = [
        (
            source,
            name,
            position,
            "categorical" if name in categorical_cols else "numeric",
            rule,
        )
        for (source, rule), names in selected_features.items()
        for position, name in enumerate(names, start=1)
    ]
    assert_rows(features.select_features(spark, any_dir), expected)


def test_encoder_imputes_encodes_and_ignores_unseen_levels(spark):
    day = datetime.date(2020, 1, 1)
    schema = "id int, class int, `a.b` double, port string, day date, empty string"
    train_df = table(
        spark,
        schema,
        (1, 10, 1.0, "S", day, None),
        (2, 9, 2.0, "Q", day, None),
        (3, 10, NAN, None, day.replace(day=2), None),
    )
    encoder = FeatureEncoder.fit(train_df, train_df.columns[1:], categorical=["class"])
    new_df = table(
        spark, schema, (4, None, None, None, None, "x"), (5, 3, 7.0, "Z", day, None)
    )
    matrix = to_wide_matrix(new_df, "id", design.add_intercept(encoder.terms(new_df)))
    assert matrix.columns == [
        "id",
        "const",
        "a.b",
        "class_10",
        "port_S",
        "day_2020-01-02",
    ]
    assert_rows(matrix, [(4, 1, 1.5, 1, 0, 0), (5, 1, 7, 0, 0, 0)])


def test_wide_design_matrix_matches_reference(spark, any_dir):
    study = read_pandas(any_dir, "study_passengers")
    x = brute_force.design(
        study, ["pclass", "age", "sibsp", "parch", "fare"], ["sex", "embarked"]
    )
    matrix = features.add_intercept(spark, any_dir)
    assert matrix.columns == ["passengerid", *x]
    assert_rows(matrix, x.set_index(study.passengerid).itertuples())


def test_one_hot_encodes_high_cardinality_column(spark):
    df = spark.range(5_001).selectExpr("id", "lpad(id, 4, '0') AS code")
    sample_df = df.where("id IN (0, 77, 5000)")
    encoded = design.one_hot(sample_df, design.fit_levels(df, ["code"]))
    for terms in encoded, FeatureEncoder.fit(df, ["code"]).terms(sample_df):
        long_matrix = to_long_matrix(sample_df, "id", terms)
        assert long_matrix.count() == 3 * 5_000
        expected_nonzero = [(77, "code_0077", 76, 1), (5000, "code_5000", 4_999, 1)]
        assert_rows(long_matrix.where("value != 0"), expected_nonzero)


def test_add_intercept_raises_on_name_collision(spark):
    with pytest.raises(ValueError, match="'const'"):
        design.add_intercept({"const": F.lit(2)})


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ([7, 4], [2, 1]),
        ([10, 5], [2, 1]),
        ([1, 1, 1], [1, 0, 0]),
        ([0, 6], [0, 2]),
        ([0], [0]),
    ],
)
def test_quotas_use_largest_remainder_method(sizes, expected):
    assert allocate_test_quotas(sizes, 0.2) == expected


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=9), st.integers(1, 99))
def test_quota_cutoff_is_within_two_ranks_of_quantile(sizes, percent):
    test_fraction = percent / 100
    for size, quota in zip(sizes, allocate_test_quotas(sizes, test_fraction)):
        assert quota <= size and abs(quota - 1 - test_fraction * (size - 1)) < 2


def test_study_split_is_stratified_and_unbiased(spark, any_dir):
    study = read_pandas(any_dir, "study_passengers")
    split_pdf = features.stratified_split(spark, any_dir).toPandas().merge(study)
    test_pdf = split_pdf[split_pdf.split == "test"]
    assert len(split_pdf) == len(study) and len(test_pdf) == math.ceil(len(study) / 5)
    expected_counts = study.survived.value_counts(normalize=True) * len(test_pdf)
    assert (
        test_pdf.survived.value_counts().sub(expected_counts, fill_value=0).abs() < 1
    ).all()
    for name in ("passengerid", "age", "fare"):
        assert abs(
            split_pdf[name].rank().corr(split_pdf.split == "test")
        ) < 4 / math.sqrt(len(study))


@pytest.mark.parametrize("key", ["id", None])
def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark, key):
    df = spark.range(1001).selectExpr("id", "nullif(id % 3, 2) AS y")

    def get_test_ids(input_df, **options):
        split_df = stratified_split(input_df, "y", key, **options)
        return values(split_df.where("split = 'test'"), "id", "id")

    baseline_ids = get_test_ids(df)
    assert len(baseline_ids) == 201
    assert get_test_ids(df.orderBy(F.desc("id")).repartition(5)) == baseline_ids
    assert get_test_ids(df, seed=1) != baseline_ids


def test_duplicate_rows_are_split_independently(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "COPIES_PER_RUN", 64)
    rows = (
        [(1, None, 1)] * 1000
        + [(None, 1, 1)] * 1000
        + [(i, i, i % 2) for i in range(500)]
    )
    split_df = stratified_split(table(spark, "a int, b int, y int", *rows), "y")
    assert_rows(split_df.drop("split"), rows)
    test_df = split_df.where("split = 'test'")
    assert test_df.count() == 500 and 150 < test_df.where("a IS NULL").count() < 250


def test_quotas_are_exact_with_many_strata(spark, many_partitions):
    df = spark.range(20_003).selectExpr("id", "pmod(hash(id), 1000) AS y")
    strata = stratified_split(df, "y", "id").groupBy("y")
    counts = strata.agg(F.count("*"), F.count_if(F.col("split") == "test")).collect()
    _, sizes, test_counts = zip(*sorted(counts))
    assert list(test_counts) == allocate_test_quotas(sizes, 0.2)


def test_sort_based_split_matches_selection_based_split(spark, monkeypatch):
    df = spark.range(503).selectExpr("id", "nullif(id % 4, 2) AS y")
    expected = stratified_split(df, "y", "id").collect()
    monkeypatch.setattr(split, "FEW_STRATA", 1)
    assert_rows(stratified_split(df, "y", "id"), expected)
