from pathlib import Path
from types import SimpleNamespace

import pytest

from purser import runtime
from purser.sources.output import (
    PREVIOUS_RUN_DIR,
    VersionedParquetStore,
    OutputFolder,
    read_document,
)
from tests.support import assert_rows, table


def test_rejects_folder_with_unrelated_files_without_modifying_it(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("years of work")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError):
            OutputFolder(spark, str(path), "test")
    assert [path.name for path in tmp_path.iterdir()] == ["thesis.txt"]


def test_rejects_folder_owned_by_another_job(spark, output):
    with pytest.raises(FileExistsError, match="belongs to the test job"):
        OutputFolder(spark, output.root, "other")


def test_write_overwrites_only_the_output_with_the_same_name(spark, output):
    output.write_table("t", table(spark, "k string, x int", ("a", 1), ("b", 2)), ["k"])
    output.write_document("note", {"run": 1})
    Path(output.path("mine.txt")).write_text("kept")

    reopened = OutputFolder(spark, output.root, "test")
    saved_df = reopened.write_table(
        "t", table(spark, "k string, x int", ("a", 3)), ["k"]
    )
    assert_rows(saved_df, [("a", 3)])
    reopened.write_document("note", {"run": "ñ"})
    assert read_document(spark, output.root, "note") == {"run": "ñ"}
    assert Path(output.path("mine.txt")).read_text() == "kept"


def test_overwritten_tables_are_archived_even_if_write_fails(spark, output):
    for run in 1, 2:
        output.write_table("reports/t", table(spark, "run int", run))
    with pytest.raises(Exception, match="stopped"):
        output.write_table(
            "reports/t", spark.range(1).selectExpr("int(raise_error('stopped')) x")
        )
    assert_rows(output.write_table("reports/t", table(spark, "run int", 3)), [(3,)])
    assert_rows(
        spark.read.parquet(output.path(f"{PREVIOUS_RUN_DIR}/reports/t/*")), [(1,), (2,)]
    )


def test_learn_once_reuses_saved_value(output):
    assert (
        output.learn_once("value", lambda: 1)
        == output.learn_once("value", pytest.fail)
        == 1
    )


def test_versioned_store_ignores_replayed_and_uncommitted_writes(spark, output):
    def make_df(x):
        return table(spark, "x int", x)

    store = VersionedParquetStore(output, "t", make_df(0).schema)
    assert store.last_number() is None and store.read_last().count() == 0
    for version, x in [(0, 10), (1, 11), (1, 99), (2, 12)]:
        store.write(make_df(x), version)
    next(Path(store.root).glob("*2/*/_SUCCESS")).unlink()
    assert_rows(store.read_all(), [(10,), (11,)])
    assert_rows(store.read_last(), [(11,)])

    store.write(make_df(13), 2)
    assert_rows(store.read_all(), [(10,), (11,), (13,)])


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def fake_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        runtime.get_shared_dir(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///a/"})
        )
        == "hdfs:///a"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(fake_cluster_session({}))
