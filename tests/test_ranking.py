import random
from collections import Counter

from pyspark.sql import functions as F

from purser.operators.ranking import number_rows, running_totals
from tests.support import assert_rows, table

RNG = random.Random(3)
ROWS = [
    (i, RNG.choice(["hot", "hot", None, f"g{i % 40}"]), i % 5 + 1)
    for i in range(-50, 900, 3)
]


def make_shuffled_df(spark):
    return table(spark, "at bigint, k string, w bigint", *RNG.sample(ROWS, len(ROWS)))


def test_row_numbers_are_consecutive_globally_and_within_interleaved_groups(
    spark, many_partitions
):
    group_counts, expected = Counter(), []
    for row_number, row in enumerate(ROWS, start=1):
        group_counts[row[1]] += 1
        expected.append((*row, row_number, group_counts[row[1]]))
    numbered = number_rows(
        make_shuffled_df(spark), [F.col("at")], {"overall": [], "own": ["k"]}, start=1
    )
    assert_rows(numbered, expected)


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    group_totals, rows_with_prefix_sum = Counter(), []
    for row in ROWS:
        rows_with_prefix_sum.append((*row, group_totals[row[1]]))
        group_totals[row[1]] += row[2]
    expected = [(*row, group_totals[row[1]]) for row in rows_with_prefix_sum]
    assert_rows(running_totals(make_shuffled_df(spark), ["k"], "at", "w"), expected)
