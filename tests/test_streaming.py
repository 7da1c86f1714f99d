"""Test that streaming jobs produce the same results with incremental input and restarts."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from purser.manifest import FEED_SCHEMA
from purser.queries import streams, streams_sql
from purser.runtime import get_shared_dir
from purser.session import STATE_STORE_SETTINGS
from purser.sources import storage
from purser.sources.tables import load, read_stream, table_path
from purser.streaming import records, reports
from tests.support import assert_matches_sql, assert_rows


@pytest.fixture
def in_pieces(spark, awkward_dir, tmp_path, folder):
    """Run a job on two input batches, simulating a crash between the first write and its commit.

    `start_job(stream, path, load_table)` starts the job. After the restart, `load_table` returns
    empty tables, so a job that refits instead of reusing its saved values gives incorrect results.
    """

    def run_with_restart(start_job, table_name="passenger_feed", schema=FEED_SCHEMA):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        part_files = sorted(Path(table_path(awkward_dir, table_name)).iterdir())

        def process_files(files, load_table):
            for file in files:
                shutil.copy(file, input_dir)
            return start_job(
                read_stream(spark, str(input_dir), schema), folder, load_table
            ).finish()

        process_files(part_files[:2], lambda table: load(spark, awkward_dir, table))
        for commit_file in Path(folder, "progress/commits").glob("*0*"):
            commit_file.unlink()
        return process_files(
            part_files[2:], lambda table: load(spark, awkward_dir, table).limit(0)
        )

    return run_with_restart


def test_clean_and_enrich(spark, in_pieces, awkward_dir):
    def start_job(feed, path, load_table):
        weather_df = load(spark, awkward_dir, "ship_weather")
        return records.clean_and_enrich(
            feed, load_table("passengers"), weather_df, path
        )

    assert_matches_sql(
        in_pieces(start_job), awkward_dir, streams_sql.STREAM_CLEAN_AND_ENRICH
    )


def test_drop_duplicates(in_pieces, awkward_dir):
    result = in_pieces(lambda feed, path, _: records.drop_duplicates(feed, path))
    assert_matches_sql(result, awkward_dir, streams_sql.STREAM_DROP_DUPLICATES)


def test_predict(spark, in_pieces, awkward_dir):
    def start_job(feed, path, load_table):
        return records.predict(feed, load_table("study_passengers"), path)

    assert_rows(
        in_pieces(start_job), streams.stream_predict(spark, awkward_dir).collect()
    )


def test_impute(spark, in_pieces, awkward_dir):
    def start_job(feed, path, load_table):
        return records.impute(feed, load_table("passengers"), path)

    assert_rows(
        in_pieces(start_job),
        streams.stream_impute_iterative(spark, awkward_dir).collect(),
    )


def test_single_correction_updates_one_rocksdb_state_row(
    spark, data_dir, tmp_path, folder
):
    input_dir = str(tmp_path / "inbox")
    feed = load(spark, data_dir, "passenger_feed")

    def process_batch(batch_df):
        batch_df.write.mode("append").parquet(input_dir)
        job = reports.survival_rates(read_stream(spark, input_dir, FEED_SCHEMA), folder)
        return (
            job.finish().agg(F.sum("total")).first()[0],
            job.query.lastProgress.stateOperators[0],
        )

    total_before, _ = process_batch(
        feed.withColumns({"sex": F.lit("male"), "survived": F.lit(1).cast("long")})
    )
    correction_df = (
        feed.filter("passengerid IS NOT NULL AND pclass IS NOT NULL")
        .limit(1)
        .withColumns(
            {"sex": F.lit("?"), "recorded_at": F.expr("TIMESTAMP_NTZ '2999-01-01'")}
        )
    )
    total_after, state_operator = process_batch(correction_df)
    assert (total_after, state_operator.numRowsUpdated) == (total_before - 1, 1)
    assert any("rocksdb" in name for name in state_operator.customMetrics)
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_SETTINGS)


def test_clean_and_enrich_batches_leave_no_files_in_shared_dir(
    spark, awkward_dir, folder
):
    feed = read_stream(spark, table_path(awkward_dir, "passenger_feed"), FEED_SCHEMA, 1)
    static_dfs = (
        load(spark, awkward_dir, name) for name in ("passengers", "ship_weather")
    )
    job = records.clean_and_enrich(feed, *static_dfs, folder)
    initial_entries = storage.children(spark, get_shared_dir(spark))
    job.finish()
    assert sorted(storage.children(spark, get_shared_dir(spark))) == sorted(
        initial_entries
    )


def test_survival_rates(in_pieces, awkward_dir):
    result = in_pieces(lambda feed, path, _: reports.survival_rates(feed, path))
    assert_matches_sql(result, awkward_dir, streams_sql.STREAM_SURVIVAL_RATES)


def test_missing_by_day(in_pieces, awkward_dir):
    result = in_pieces(lambda feed, path, _: reports.missing_by_day(feed, path))
    assert_matches_sql(result, awkward_dir, streams_sql.STREAM_MISSING_BY_DAY)


def test_fare_stats(in_pieces, awkward_dir):
    def start_job(feed, path, load_table):
        return reports.fare_stats(feed, load_table("passengers"), path)

    assert_matches_sql(in_pieces(start_job), awkward_dir, streams_sql.STREAM_FARE_STATS)


def test_active_query_output_is_readable_between_micro_batches(
    spark, awkward_dir, folder
):
    feed = read_stream(spark, table_path(awkward_dir, "passenger_feed"), FEED_SCHEMA, 1)
    job = reports.missing_by_day(feed, folder, every="100 milliseconds")
    try:
        job.query.processAllAvailable()
        assert (
            sum(progress.numInputRows > 0 for progress in job.query.recentProgress) == 5
        )
        assert_matches_sql(job.read(), awkward_dir, streams_sql.STREAM_MISSING_BY_DAY)
    finally:
        job.query.stop()


def test_most_duplicates_are_dropped_before_stateful_operator(
    spark, awkward_dir, folder
):
    feed = read_stream(spark, table_path(awkward_dir, "passenger_feed"), FEED_SCHEMA)
    job = records.drop_duplicates(feed, folder)
    duplicate_count = (
        load(spark, awkward_dir, "passenger_feed").count() - job.finish().count()
    )
    (state_operator,) = job.query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < duplicate_count / 3
