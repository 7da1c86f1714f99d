import re

import pytest
from pyspark.sql import functions as F

from purser.operators import joins
from purser.operators.joins import Lookup, lookup_join, build_name_lookup
from purser.queries import cleaning, cleaning_sql, repairs, repairs_sql
from tests.support import (
    assert_matches_sql,
    assert_rows,
    physical_plan,
    setting,
    table,
    values,
)


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch, many_partitions):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def joined_names(spark):
    df = table(spark, "ship string", "Ab", "Ab ", "zz", "straße", None)
    lookup_df = table(
        spark, "name string, n int", ("AB", 1), ("ab", 2), (None, 3), ("STRASSE", 4)
    )
    return lookup_join(df, "ship", build_name_lookup(lookup_df, "name", ["n"]))


EXPECTED_JOINED_NAMES = [
    ("Ab", 1),
    ("Ab", 2),
    ("Ab ", None),
    ("zz", None),
    ("straße", 4),
    (None, 3),
]


def test_small_lookup_uses_broadcast_join(spark):
    joined = joined_names(spark)
    assert "BroadcastHashJoin" in physical_plan(joined)
    assert_rows(joined, EXPECTED_JOINED_NAMES)


def test_large_lookup_uses_sort_merge_join_with_same_result(
    spark, nothing_fits_a_broadcast
):
    joined = joined_names(spark)
    assert_rows(joined, EXPECTED_JOINED_NAMES)
    plan = physical_plan(joined)
    assert "SortMergeJoin" in plan
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) == {"_bucket"}


def test_lookup_size_includes_string_length(spark):
    short_df, long_df = (
        table(spark, "k string", "x" * length, None) for length in (1, 100_000)
    )
    assert Lookup.of(long_df).size_bytes - Lookup.of(short_df).size_bytes == 99_999
    assert Lookup.of(short_df.filter(F.lit(False))).size_bytes == 0


@pytest.mark.parametrize("hot_key", [7, None])
def test_skewed_join_key_is_spread_across_partitions(
    spark, nothing_fits_a_broadcast, hot_key
):
    join_key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id")).cast("int")
    skewed_df = spark.range(40_000, numPartitions=16).select(join_key.alias("k"))
    lookup = Lookup.of(spark.range(40_000).selectExpr("id AS k", "id * 2 AS twice"))
    joined = lookup.join(skewed_df, {"k": F.col("k")}).withColumn(
        "task", F.spark_partition_id()
    )
    correct_count = F.count_if(F.col("twice").eqNullSafe(F.col("k") * 2)).alias("right")
    partition_counts = values(joined.groupBy("task").agg(correct_count), "right")
    assert sum(partition_counts) == 40_000 and max(partition_counts) < 40_000 / 3


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (cleaning.clean_and_enrich_strict, cleaning_sql.CLEAN_AND_ENRICH_STRICT),
        (repairs.impute_group_median, repairs_sql.IMPUTE_GROUP_MEDIAN),
    ],
    ids=["strict export", "group median"],
)
def test_jobs_match_sql_when_lookups_exceed_broadcast_threshold(
    spark, awkward_dir, nothing_fits_a_broadcast, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)
