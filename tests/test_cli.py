from pathlib import Path

import pandas as pd
import pytest

from purser import cli
from purser.manifest import EXPORT_COLUMNS
from purser.sources.tables import table_path
from tests.support import read_pandas, read_csv_parts

INPUTS = {
    "lines": "manifest_lines",
    "passengers": "passengers",
    "weather": "ship_weather",
    "feed": "passenger_feed",
    "table": "study_passengers",
    "training": "study_passengers",
}


@pytest.mark.parametrize(
    ("command", "inputs", "written"),
    [
        ("load-lines", ["lines"], "lines"),
        ("clean-lines", ["lines", "weather"], "export"),
        ("store-cleaned", ["passengers"], "passengers"),
        ("prepare", ["passengers"], "prepared"),
        ("validate", ["training", "passengers"], "validation"),
        ("stream-impute", ["feed", "passengers"], "filled"),
        ("split", ["passengers"], "subsets/sex=female"),
        ("upsert", ["passengers", "feed"], "passengers"),
        ("explore", ["table"], "report"),
        ("stream-lines", ["lines"], "lines"),
        ("stream-clean", ["feed", "passengers", "weather"], "cleaned"),
        ("stream-distinct", ["feed"], "distinct"),
        ("stream-score", ["feed", "training"], "predictions"),
        ("stream-survival", ["feed"], "survival"),
        ("stream-missing", ["feed"], "missing"),
        ("stream-fares", ["feed", "passengers"], "fares"),
    ],
)
def test_each_command_writes_output_table(
    spark, data_root, folder, command, inputs, written
):
    options = [
        f"--{name}={table_path(data_root / 'sf0.001', INPUTS[name])}" for name in inputs
    ]
    assert cli.main([command, *options, f"--output={folder}"]) == 0
    assert list(Path(folder, written).rglob("part-*"))


def test_queries_can_be_listed_and_run(spark, data_dir, capsys):
    assert (
        cli.main(["list"])
        == cli.main(["query", "table_shape", f"--data={data_dir}"])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "survival_by_class_sex" in stdout and "n_columns" in stdout


def test_clean_model_and_score_csv_files_end_to_end(spark, data_root, tmp_path, capsys):
    for name in ("passengers", "study_passengers", "ship_weather"):
        pdf = read_pandas(data_root / "sf0.001", name).rename(columns=str.title)
        pdf.to_csv(tmp_path / f"{name}.csv.gz", index=False)

    def run_cli(*args, **paths):
        return cli.main([*args, *(f"--{k}={tmp_path / v}" for k, v in paths.items())])

    manifest_file = "passengers.csv.gz"
    weather_file = "ship_weather.csv.gz"
    assert (
        run_cli("clean", passengers=manifest_file, weather=weather_file, output="clean")
        == 0
    )
    assert tuple(read_csv_parts(tmp_path / "clean/export")) == EXPORT_COLUMNS
    assert (
        run_cli(
            "model", "--categorical=pclass", table="study_passengers.csv.gz", output="m"
        )
        == 0
    )
    assert {"Sex_male", "pclass_3"} < set(
        read_csv_parts(tmp_path / "m/reports/coefficients").term
    )
    assert run_cli("score", model="m", table="clean/export/*.csv", output="scores") == 0
    scored_pdf = pd.read_parquet(tmp_path / "scores/scored")
    assert (scored_pdf.logit_class == scored_pdf.survived).mean() > 0.7

    assert run_cli("model", table=weather_file, output="none") == 1
    assert "no binary label" in capsys.readouterr().err


def test_model_uploads_reports_record_count_and_unreadable_files(
    spark, awkward_dir, tmp_path, capsys
):
    (tmp_path / "in").mkdir()
    for _, name, content in read_pandas(awkward_dir, "study_files").itertuples(
        index=False
    ):
        (tmp_path / "in" / name).write_bytes(content)
    assert (
        cli.main(
            ["model-uploads", f"--uploads={tmp_path}/in", f"--output={tmp_path}/out"]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert '"files_unreadable": 1' in stdout and '"records": 550' in stdout
    assert "cut.gz" in stdout and "notes.json" in stdout


def test_loads_and_cleans_malformed_csv_with_arbitrary_schema(spark, tmp_path):
    # The malformed line is synthetic test data.
    (tmp_path / "t.csv").write_text(
        'id,reason,outcome\n1,a,2.5\n2,"cut\n3,b,NA\n4,a,3.5\n'
    )
    assert (
        cli.main(["load-csv", f"--files={tmp_path}/t.csv", f"--output={tmp_path}/in"])
        == 0
    )
    options = [f"--table={tmp_path}/in/loaded", "--key=id", f"--output={tmp_path}/out"]
    assert cli.main(["clean-any", *options]) == 0
    assert sorted(pd.read_parquet(tmp_path / "out/cleaned").outcome) == [2.5, 3.0, 3.5]


def test_check_lines_quarantines_malformed_lines(spark, tmp_path):
    # The malformed line is synthetic test data.
    (tmp_path / "m.csv").write_text('header\n1,0,3,"Ash, Mr. A",male,22\n2,1,first\n')
    assert (
        cli.main(
            ["check-lines", f"--lines={tmp_path}/*.csv", f"--output={tmp_path}/out"]
        )
        == 0
    )
    rejected_rows = pd.read_parquet(tmp_path / "out/quarantine").to_numpy().tolist()
    assert rejected_rows == [[3, 1, "bad_number", "pclass", "2,1,first"]]
