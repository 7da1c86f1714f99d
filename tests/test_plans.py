"""Tests for column pruning, predicate pushdown and bottleneck detection in physical plans."""

import re

import pytest

from purser.queries import cleaning, repairs, shaping
from tests.plan_checks import find_plan_violations, record_plans
from tests.support import physical_plan


@pytest.mark.parametrize(
    ("flaw", "sql"),
    [
        (
            "a join of all pairs",
            "SELECT * FROM range(9) a JOIN range(9) b ON a.id < b.id",
        ),
        (
            "a window over one partition",
            "SELECT rank() OVER (ORDER BY -id) FROM range(0, 9, 1, 2)",
        ),
        ("an aggregate that gathers every value", "SELECT median(id) FROM range(9)"),
    ],
)
def test_detects_plan_violations(spark, flaw, sql):
    assert find_plan_violations([physical_plan(spark.sql(sql))]) == [flaw]


def test_report_scans_prune_unused_columns(spark, data_dir, monkeypatch):
    plans = record_plans(monkeypatch)
    cleaning.survival_by_class_sex(spark, data_dir).collect()
    scans = re.findall(r"FileScan parquet \[(.*?)\]", "".join(plans))
    assert len(scans) == 3
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == {
        "survived",
        "pclass",
        "sex",
        "age",
    }


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (shaping.filter_range, "GreaterThanOrEqual(age,0.0)"),
        (repairs.outlier_rows, "LessThan(age,"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, query, pushed):
    assert pushed in physical_plan(query(spark, data_dir))
