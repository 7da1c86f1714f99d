"""Upsert a change feed of new and corrected records into a stored manifest."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import nan_to_null
from purser.manifest import FEED_VERSION, KEY
from purser.operators import merge
from purser.operators.relational import select_columns
from purser.plans.result import JobResult, finish
from purser.runtime import run_concurrently
from purser.sources.keyed_table import KeyedTable
from purser.sources.output import VersionedParquetStore, OutputFolder


def upsert_passengers(
    passengers: DataFrame, feed: DataFrame, output_path: str
) -> JobResult:
    """Merge a feed into the table under `passengers/`, rewriting only the affected key ranges.

    `passengers` seeds the first version and is never modified. Each row stores the version of the
    message that wrote it, so feeds can be replayed, split into batches or applied out of order. An
    interrupted run leaves the previous version current. Messages without a passenger ID are
    appended to `quarantine/`.
    """
    feed = nan_to_null(feed)
    changes = select_columns(feed, [*passengers.columns, *FEED_VERSION])
    output = OutputFolder(feed.sparkSession, output_path, "upsert")
    table = KeyedTable(output, "passengers", changes.schema, KEY)

    def merge_and_commit() -> dict[str, int]:
        if table.version:
            affected_parts = table.touched_by(changes)
            target_df = table.read(affected_parts)
            n_before = sum(part.rows for part in table.parts)
        else:
            null_versions = {
                name: F.lit(None).cast(feed.schema[name].dataType)
                for name in FEED_VERSION
            }
            affected_parts = []
            target_df = nan_to_null(passengers).withColumns(null_versions)
            n_before = passengers.count()
        merged_df = merge.merge_versions(target_df, changes, KEY, FEED_VERSION)
        action_counts = Counter(dict(merged_df.groupBy("action").count().collect()))
        table.replace(affected_parts, merged_df.drop("action"), action_counts.total())
        return {
            merge.INSERTED: action_counts[merge.INSERTED],
            merge.UPDATED: action_counts[merge.UPDATED],
            merge.UNTOUCHED: n_before - action_counts[merge.UPDATED],
            "parts_rewritten": len(affected_parts),
        }

    counts, quarantine = run_concurrently(
        output.spark, merge_and_commit, lambda: _quarantine_invalid_rows(feed, output)
    )
    summary = {"version": table.version, **counts, "quarantined": quarantine.count()}
    return finish(output, table.read(), summary, {"quarantine": quarantine})


def _quarantine_invalid_rows(feed: DataFrame, output: OutputFolder) -> DataFrame:
    quarantine = VersionedParquetStore(output, "quarantine", feed.schema)
    null_key_df = feed.filter(F.col(KEY).isNull()).distinct()
    new_rows_df = null_key_df.join(
        quarantine.read_all().select("msg_id"), "msg_id", "left_anti"
    )
    quarantine.write(new_rows_df, (quarantine.last_number() or 0) + 1)
    return quarantine.read_all()
