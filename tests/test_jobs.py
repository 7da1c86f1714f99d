"""Tests for batch job outputs, reports and input validation."""

import json
import re
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from purser.manifest import ANALYSIS_COLUMNS, EXPORT_COLUMNS
from purser.plans import export, modelling, upsert
from purser.plans.cleaning import Cleaner, CleaningStages, CleaningRecipe
from purser.plans.passengers import (
    PASSENGER_RECIPE,
    age_group_report,
    class_and_sex_report,
)
from purser.queries import analysis, cleaning_sql, loading_sql
from purser.queries.shared_sql import cleaning_stages_sql, fences
from purser.sources.keyed_table import KeyedTable, read_current
from purser.sources.output import RUNNING_SUMMARY
from purser.sources.tables import load, table_path
from tests.plan_checks import record_plans
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_pandas,
    read_csv_parts,
    run_sql,
    table,
    values,
)


def run_export(spark, data_dir, folder, **options):
    inputs = table_path(data_dir, "passengers"), table_path(data_dir, "ship_weather")
    return export.run_export(spark, *inputs, folder, **options)


def expected_cleaning_audit(data_dir):
    return run_sql(data_dir, cleaning_sql.CLEANING_AUDIT).to_pandas().set_index("stage")


def with_failing_task(df):
    """Return the DataFrame with an assertion that fails the task for partition 1."""
    return df.where(F.assert_true(F.spark_partition_id() != 1, "stopped").isNull())


def test_export_recovers_from_failure_and_writes_reports(
    spark, awkward_dir, folder, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Cleaner, "verified", lambda _, df: with_failing_task(df))
        run_export(spark, awkward_dir, folder)
    assert not Path(folder, "export/_SUCCESS").exists()
    assert not Path(folder, "summary.json").exists()
    Path(folder, "export/part-00000-half-committed.csv").write_text("survived\n1.0\n")

    result = run_export(spark, awkward_dir, folder)
    exported = read_csv_parts(Path(folder, "export"))
    summary = result.summary
    assert tuple(exported) == EXPORT_COLUMNS
    assert exported.shape == (summary["exported_rows"], summary["exported_columns"])
    assert_matches_sql(result.table, awkward_dir, cleaning_sql.CLEAN_AND_ENRICH)
    assert json.loads(Path(folder, "summary.json").read_text()) == summary

    raw = read_pandas(awkward_dir, "passengers")[list(ANALYSIS_COLUMNS)]
    is_missing = raw.isna().assign(any_column=raw.isna().any(axis=1))
    assert_rows(
        result.reports["missing"],
        zip(is_missing, is_missing.sum(), is_missing.mean() * 100),
    )
    rows_in, rows_out, _ = expected_cleaning_audit(awkward_dir).loc["duplicates"]
    assert summary["duplicates_kept"] == rows_in - rows_out
    age_group_sql = (
        f"SELECT * EXCLUDE (position) FROM ({cleaning_sql.SURVIVAL_BY_AGEGROUP_CLASS})"
    )
    for report, sql in [
        ("age_groups", age_group_sql),
        ("class_and_sex", cleaning_sql.SURVIVAL_BY_CLASS_SEX),
        ("class_and_sex", cleaning_sql.AGE_STATS_BY_SEX_CLASS),
        ("class_and_sex", cleaning_sql.FARE_STATS_BY_SEX_CLASS),
    ]:
        columns = run_sql(awkward_dir, sql).column_names
        assert_matches_sql(result.reports[report].select(columns), awkward_dir, sql)


def test_strict_export_overwrites_previous_export(spark, awkward_dir, folder):
    run_export(spark, awkward_dir, folder)
    result = run_export(spark, awkward_dir, folder, strict=True)
    assert (
        len(read_csv_parts(Path(folder, "export"))) == result.summary["exported_rows"]
    )
    assert_matches_sql(result.table, awkward_dir, cleaning_sql.CLEAN_AND_ENRICH_STRICT)

    rows_in, rows_out, _ = expected_cleaning_audit(awkward_dir).loc["duplicates"]
    assert result.summary["duplicates_dropped"] == rows_in - rows_out
    fare_bounds = run_sql(
        awkward_dir, f"{cleaning_stages_sql()} FROM {fences('cleaned', 'fare')}"
    )
    assert result.summary["fences"]["fare"] == pytest.approx(fare_bounds.to_pylist()[0])
    sql = f"SELECT pclass, sex, strict_total AS total FROM ({cleaning_sql.COMPARE_CLEANING_FLOWS})"
    totals = result.reports["class_and_sex"].select("pclass", "sex", "total")
    assert_matches_sql(totals, awkward_dir, sql)


def test_failed_rerun_leaves_no_stale_summary(spark, awkward_dir, folder):
    passengers = load(spark, awkward_dir, "passengers")
    export.split_by_sex(passengers, folder)
    with pytest.raises(Exception, match="stopped"):
        export.split_by_sex(with_failing_task(passengers), folder)
    assert json.loads(Path(folder, "summary.json").read_text()) == RUNNING_SUMMARY


@pytest.mark.parametrize(("strict", "most"), [(False, 8), (True, 7)])
def test_export_manifest_scan_count_is_bounded(
    spark, data_dir, folder, monkeypatch, strict, most
):
    plans = record_plans(monkeypatch)
    run_export(spark, data_dir, folder, strict=strict)
    assert (
        0
        < len(re.findall(r"FileScan parquet .*/passengers\.parquet", "".join(plans)))
        <= most
    )


def test_survival_totals_include_rows_with_null_outcome(spark):
    schema = "survived double, pclass double, sex string, age double, fare double"
    df = table(spark, schema, *[(None, 1.0, "male", 30.0, 5.0)] * 3)
    for report in class_and_sex_report(df), age_group_report(df).where(
        "agegroup_no = 3"
    ):
        assert_rows(report.select("total", "survivors", "survival_pct"), [(3, 0, 0)])


def test_export_raises_on_missing_column_before_writing(spark, data_dir, tmp_path):
    inputs = table_path(data_dir, "study_passengers"), table_path(
        data_dir, "ship_weather"
    )
    with pytest.raises(ValueError, match=r"missing columns \['barco'\]"):
        export.run_export(spark, *inputs, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_saved_cleaner_applies_to_new_rows(spark, data_dir, folder):
    saved = export.save_cleaned(load(spark, data_dir, "passengers"), folder)
    cleaner = Cleaner.load(spark, folder, PASSENGER_RECIPE)
    schema = "survived int, pclass int, sex string, age double, sibsp int, parch int, fare double, "
    new_df = table(
        spark, schema + "embarked string", (1, 1, "feemaale", None, 0, 0, -1.0, None)
    )
    row = cleaner.clean(new_df).first()
    assert (row.sex, row.embarked) == ("female", "S")
    assert row.age == read_pandas(data_dir, "passengers").age.median()
    assert row.fare == pytest.approx(
        saved.table.where("pclass = 1").agg(F.avg("fare")).first()[0]
    )


def test_verification_rejects_null_and_negative_values(spark):
    cleaner = Cleaner(
        CleaningRecipe(fill_median=["x"], drop_negative=["x"]), {"x": 1.0}, {}
    )
    for invalid_value in (None, -1.0):
        with pytest.raises(PySparkException, match="remains after cleaning"):
            cleaner.verified(table(spark, "x double", 2.0, invalid_value)).count()


def test_group_key_typos_are_corrected_before_computing_means(spark):
    df = table(
        spark, "kind string, x double", ("plum", 2.0), ("pluum", 4.0), ("plumm", -1.0)
    )
    recipe = CleaningRecipe(
        vocabularies={"kind": ["plum"]}, repair_negative={"x": ["kind"]}
    )
    assert_rows(CleaningStages(df, recipe).cleaned, [("plum", x) for x in (2, 3, 4)])
    assert values(
        CleaningStages(df, replace(recipe, vocabularies={})).cleaned, "x", "x"
    ) == [-1, 2, 4]


def test_all_missing_columns_stay_null(spark, awkward_dir, folder, caplog):
    passengers = load(spark, awkward_dir, "passengers")
    empty_cols = {"age": F.lit(float("nan")), "embarked": F.lit(None).cast("string")}
    weather = load(spark, awkward_dir, "ship_weather").limit(0)
    result = export.export_manifest(passengers.withColumns(empty_cols), weather, folder)
    assert (
        result.table.where("age IS NULL AND embarked IS NULL").count()
        == passengers.count()
    )
    assert "age has no value" in caplog.text


def test_split_by_sex_writes_partitions_and_reports_counts(spark, awkward_dir, folder):
    passengers = load(spark, awkward_dir, "passengers")
    export.split_by_sex(passengers, folder)
    summary = export.split_by_sex(passengers, folder).summary
    assert sum(summary.values()) == passengers.count() and summary["left_out"] > 0
    for sex in ("male", "female"):
        assert (
            len(pd.read_parquet(Path(folder, f"subsets/sex={sex}"))) == summary[sex] > 0
        )
    with pytest.raises(ValueError, match="cabin"):
        export.split_by_sex(passengers.drop("cabin"), folder)


def test_upsert_is_order_independent_idempotent_and_atomic(
    spark, awkward_dir, folder, monkeypatch
):
    passengers, feed = (
        load(spark, awkward_dir, name) for name in ("passengers", "passenger_feed")
    )
    later_batch = feed.where("msg_id >= 150")
    earlier_batch = feed.where("msg_id < 170")
    first = upsert.upsert_passengers(passengers, later_batch, folder)
    feed_ids = set(values(later_batch.dropna(subset="passengerid"), "passengerid"))
    existing_ids = set(values(passengers, "passengerid"))
    counts = [first.summary[metric] for metric in ("inserted", "updated", "untouched")]
    assert counts == [
        len(feed_ids - existing_ids),
        len(feed_ids & existing_ids),
        len(existing_ids - feed_ids),
    ]

    original_replace = KeyedTable.replace
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            KeyedTable,
            "replace",
            lambda self, parts, df, n: original_replace(
                self, parts, with_failing_task(df.repartition(2)), n
            ),
        )
        upsert.upsert_passengers(passengers, earlier_batch, folder)
    assert_rows(read_current(spark, folder, "passengers"), first.table.collect())

    upsert.upsert_passengers(passengers, earlier_batch, folder)
    last = upsert.upsert_passengers(passengers, feed, folder)
    assert (last.summary["inserted"], last.summary["updated"]) == (0, 0)
    assert_matches_sql(
        last.table.drop("recorded_at"), awkward_dir, loading_sql.UPSERT_PASSENGERS
    )
    null_key_msg_ids = set(values(feed.where("passengerid IS NULL"), "msg_id"))
    assert values(last.reports["quarantine"], "msg_id", "msg_id") == sorted(
        null_key_msg_ids
    )


def test_small_upsert_rewrites_only_affected_parts(spark, data_dir, folder):
    passengers, feed = (
        load(spark, data_dir, name) for name in ("passengers", "passenger_feed")
    )
    first = upsert.upsert_passengers(passengers, feed.limit(0), folder)
    min_id, max_id = passengers.agg(F.min("passengerid"), F.max("passengerid")).first()
    keys = F.explode(
        F.lit([min_id - 1, min_id, max_id, max_id + 1]).cast("array<long>")
    )
    small_feed = feed.limit(1).withColumn("passengerid", keys)
    second = upsert.upsert_passengers(passengers, small_feed, folder)

    files_before, files_after = (
        set(result.table.inputFiles()) for result in (first, second)
    )
    assert (
        len(files_before) > 2
        and len(files_before - files_after) == second.summary["parts_rewritten"] == 2
    )
    counts = [second.summary[metric] for metric in ("inserted", "updated", "untouched")]
    assert counts == [2, 2, passengers.count() - 2]
    ids = values(second.table, "passengerid")
    assert len(set(ids)) == len(ids) == sum(counts)


def test_model_job_writes_reports_and_is_reproducible(spark, awkward_dir, folder):
    survey = load(spark, awkward_dir, "passenger_survey")
    result = modelling.compare_models(survey, folder)
    assert result.summary["unlabelled_rows"] == survey.where("rebooked IS NULL").count()
    assert result.summary["problems"]["probit"] == [
        "redundant terms left out: ['comfort']"
    ]
    assert values(result.reports["fit_statistics"], "converged") == [True, True]
    logit = result.table.where("model = 'logit'").first()
    expected_confusion = [
        (0, 0, logit.tn),
        (0, 1, logit.fp),
        (1, 0, logit.fn),
        (1, 1, logit.tp),
    ]
    assert_rows(
        result.reports["confusion"].where("model = 'logit'").drop("model"),
        expected_confusion,
    )
    assert "seasick_true" in set(
        read_csv_parts(Path(folder, "reports/coefficients")).term
    )

    rerun = modelling.compare_models(survey.repartition(3), folder)
    assert_rows(rerun.table, result.table.collect())


def test_preprocessing_can_be_fitted_on_training_rows_only(spark, folder):
    df = spark.range(500).selectExpr("id", "hash(id) > 0 AS y", "sqrt(id) AS x")
    medians = []
    for prepare_on_all in (True, False):
        result = modelling.compare_models(
            df, folder, "id", prepare_on_all=prepare_on_all
        )
        assert result.summary["features"] == ["x"]
        medians.append(modelling.load_classifier(spark, folder).design.medians["x"])
    assert medians[0] == pytest.approx((249**0.5 + 250**0.5) / 2) != medians[1]


def test_model_with_derived_features_scores_raw_table(spark, awkward_dir, folder):
    study_path, raw_path = (
        table_path(awkward_dir, name) for name in ("study_passengers", "passengers")
    )
    modelling.run_comparison(spark, study_path, folder, derive=True)
    scored_df = modelling.run_scoring(spark, folder, raw_path, f"{folder}-scores").table
    non_null_df = scored_df.dropna(subset=["familysize", "logit_prob", "probit_prob"])
    assert non_null_df.count() == spark.read.parquet(raw_path).count()


@pytest.mark.parametrize("label", ["survived", "other"])
def test_model_job_requires_binary_label(spark, folder, label):
    with pytest.raises(ValueError, match="no binary label"):
        modelling.compare_models(
            table(spark, f"{label} int, x int", (2, 5), (3, 6)), folder
        )


def test_exploratory_report_matches_pandas(spark, any_dir):
    study = read_pandas(any_dir, "study_passengers")
    rows = analysis.exploratory_report(spark, any_dir).collect()
    report = {tuple(row[:4]): row.value for row in rows}
    assert len(report) == len(rows) and len({row.section for row in rows}) == 9

    solo_passengers = study[study.sibsp + study.parch == 0]
    expected = {
        ("missing", "cabin", None, "n_missing"): study.cabin.isna().sum(),
        ("summary", "fare", None, "median"): study.fare.median(),
        ("summary", "familysize", None, "mean"): (study.sibsp + study.parch + 1).mean(),
        ("survival", "isalone", "1", "survival_pct"): 100
        * solo_passengers.survived.mean(),
        ("boxplot", "age", None, "q3"): study.age.quantile(0.75),
        ("anova", "fare", "pclass", "df_between"): study.pclass.nunique() - 1,
        ("chi_square", "sex", None, "n"): study.sex.count(),
        ("correlation", "age", "fare", "r"): study.age.corr(study.fare),
        ("density", "age", "199", "x"): study.age.max(),
    }
    assert {key: report[key] for key in expected} == pytest.approx(expected)
    assert (
        sum(report["histogram", "age", str(i), "n"] for i in range(1, 31))
        == study.age.count()
    )
