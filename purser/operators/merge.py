"""Idempotent, order-independent upserts of versioned changes into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from purser.functions.columns import column
from purser.operators.joins import Lookup
from purser.runtime import staged

INSERTED = "inserted"
UPDATED = "updated"
UNTOUCHED = "untouched"


def get_latest_versions(
    changes_df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per non-null key by `version_cols`, treating nulls as oldest."""
    payload = F.struct(*(column(name) for name in changes_df.columns if name != key))
    latest_row = F.max_by(payload, F.struct(*map(column, version_cols))).alias(
        "_newest"
    )
    keyed_df = changes_df.filter(column(key).isNotNull())
    return (
        keyed_df.groupBy(column(key)).agg(latest_row).select(column(key), "_newest.*")
    )


def merge_versions(
    target_df: DataFrame, changes_df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Upsert new or newer rows into `target_df`, recording each row's outcome in `action`.

    Updates replace the whole row. Only the keys and versions of the changes are joined to the
    target, so it is never shuffled as long as they are small enough to broadcast.
    """
    row_version = F.struct(*map(column, version_cols))
    columns = [column(name) for name in target_df.columns]
    latest_df = staged(
        get_latest_versions(changes_df.select(*columns), key, version_cols)
    )
    version_lookup = Lookup.of(
        latest_df.select(column(key), row_version.alias("_offered"))
    )

    joined_df = version_lookup.join(target_df, {key: column(key)})
    joined_df = joined_df.withColumn("_outdated", F.col("_offered") > row_version)
    is_outdated = F.col("_outdated")
    unchanged_df = joined_df.filter(~is_outdated.eqNullSafe(True))

    matched_keys_df = joined_df.filter(is_outdated.isNotNull()).select(
        column(key), is_outdated
    )
    upserts_df = latest_df.join(matched_keys_df, key, "left").filter(
        ~is_outdated.eqNullSafe(False)
    )
    return unchanged_df.select(*columns, F.lit(UNTOUCHED).alias("action")).union(
        upserts_df.select(*columns, F.when(is_outdated, UPDATED).otherwise(INSERTED))
    )
