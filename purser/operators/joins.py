"""Lookup joins that add a few columns to a large table whose join keys may be heavily skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from purser.functions.columns import all_of, column, nan_to_null, require_columns
from purser.operators.relational import select_columns
from purser.operators.skew import hash_bucket, find_heavy_buckets
from purser.runtime import checkpoint

# Maximum estimated size at which a lookup table is broadcast.
BROADCAST_BYTES = 64 * 2**20

# Salted splits are hash-partitioned, so keep them small enough for several to share a partition.
_PARTS_PER_SHARE = 4

_FIELD_BYTES = 16
_NAME_KEY = "_name_key"


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table with a size estimate used to choose the join strategy."""

    table: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> Lookup:
        """Checkpoint `table` to shared storage, estimating its size in the same pass."""
        observation = Observation()
        checkpointed_df = checkpoint(
            table.observe(observation, F.sum(_estimate_row_bytes(table)).alias("size"))
        )
        return cls(checkpointed_df, observation.get["size"] or 0)

    def join(
        self, rows: DataFrame, on: Mapping[str, Column], how: str = "left"
    ) -> DataFrame:
        """Add the lookup table's non-key columns to `rows` using a null-safe join.

        `on` maps each key column of the table to an expression over `rows`. A table within
        `BROADCAST_BYTES` is broadcast. A larger one uses `salted_join`, or a plain shuffle join
        if `rows` is a streaming DataFrame, whose keys cannot be counted in advance.
        """
        if self.size_bytes > BROADCAST_BYTES:
            return (_join_on_keys if rows.isStreaming else salted_join)(
                rows, self.table, on, how
            )
        return _join_on_keys(rows, F.broadcast(self.table), on, how)


def salted_join(
    rows: DataFrame, table: DataFrame, on: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Run a left or inner shuffle join, salting skewed keys of `rows` so no task is overloaded.

    One scan of the keys finds the hash buckets with more rows than an average partition. Each is
    split in proportion to its size, and only the `table` rows in those buckets are replicated.
    """
    partition_share = 1 / int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = [key.try_cast(table.schema[name].dataType) for name, key in on.items()]
    rows = rows.withColumn("_bucket", hash_bucket(join_keys, partition_share))
    table = table.withColumn(
        "_bucket", hash_bucket([column(name) for name in on], partition_share)
    )
    n_splits = F.ceil(
        F.col("_rows") / F.col("_total") / partition_share * _PARTS_PER_SHARE
    ).alias("_parts")
    skewed_df = F.broadcast(
        checkpoint(
            find_heavy_buckets(rows, partition_share).select("_bucket", n_splits)
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(skewed_df, "_bucket", "left")
            .withColumn("_salt", salt)
            .drop("_bucket", "_parts")
        )

    n_salts = F.coalesce("_parts", F.lit(1))
    # A retried task reads the same partition again, so this salt is safe to recompute.
    rows = add_salt(rows, F.spark_partition_id() % n_salts)
    table = add_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return _join_on_keys(rows, table, {**on, "_salt": F.col("_salt")}, how).drop(
        "_salt"
    )


def build_name_lookup(table: DataFrame, name: str, columns: Sequence[str]) -> Lookup:
    """Build a lookup of `columns` for `lookup_join`, keyed on the normalised `name` column."""
    require_columns(table, [name, *columns])
    keyed_df = table.select(
        normalise_join_key(name).alias(_NAME_KEY), *map(column, columns)
    )
    return Lookup.of(nan_to_null(keyed_df))


def lookup_join(
    rows: DataFrame, name: str, lookup: Lookup, how: str = "left"
) -> DataFrame:
    """Join case-insensitively on the `name` column, preserving its original values.

    Duplicate keys in the lookup produce one output row per match.
    """
    require_columns(rows, [name])
    return lookup.join(rows, {_NAME_KEY: normalise_join_key(name)}, how)


def normalise_join_key(name: str) -> Column:
    """Upper-case a column for use as a join key, preserving whitespace and accents."""
    return F.upper(column(name))


def audit_lookup_join(
    rows: DataFrame, name: str, table: DataFrame, table_name_col: str
) -> DataFrame:
    """Report the per-key cardinality of `lookup_join` from key counts, without running the join.

    Returns `key`, `n_rows`, `n_entries`, `n_joined` and a `status` of unused, unmatched,
    multiplied or matched.
    """
    keys_df = rows.select(
        normalise_join_key(name).alias("key"), F.lit(True).alias("is_row")
    ).union(table.select(normalise_join_key(table_name_col), F.lit(False)))
    n_rows = F.count_if("is_row")
    n_entries = F.count_if(~F.col("is_row"))
    return keys_df.groupBy("key").agg(
        n_rows.alias("n_rows"),
        n_entries.alias("n_entries"),
        (n_rows * F.greatest(n_entries, F.lit(1))).alias("n_joined"),
        F.when(n_rows == 0, "unused")
        .when(n_entries == 0, "unmatched")
        .when(n_entries > 1, "multiplied")
        .otherwise("matched")
        .alias("status"),
    )


def attach_by_row_id(
    rows: DataFrame, source: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Left join `columns` from `source`, where `key` is unique; `found` flags matched rows."""
    lookup_df = select_columns(source, [key, *columns]).withColumn("found", F.lit(True))
    joined_df = salted_join(rows, lookup_df, {key: column(key)})
    return joined_df.withColumn("found", F.col("found").isNotNull())


def _join_on_keys(
    rows: DataFrame, table: DataFrame, on: Mapping[str, Column], how: str
) -> DataFrame:
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    key_aliases = {name: f"_key{i}" for i, name in enumerate(on)}
    condition = all_of(
        key.eqNullSafe(F.col(key_aliases[name])) for name, key in on.items()
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    size = F.lit(_FIELD_BYTES * len(table.columns)).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.zeroifnull(F.octet_length(column(field.name)))
        elif not isinstance(field.dataType, AtomicType):
            size += F.zeroifnull(F.octet_length(column(field.name).cast("string")))
    return size
