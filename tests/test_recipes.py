"""Tests for the jobs that pick a cleaning strategy per column, against hand-computed results."""

import math

import pytest

from purser.plans.any_table import clean_table
from purser.plans.preparation import prepare_manifest
from tests.support import NAN, assert_rows, table, values

MANIFEST_SCHEMA = (
    "passengerid long, survived long, pclass long, sex string, age double, sibsp long, "
    "parch long, fare double, embarked string"
)
PASSENGERS = [
    (1, 1, 1, "female", 50.0, 0, 0, 10.0, "S"),
    (2, 0, 1, "femael", 60.0, 1, None, -5.0, None),
    (3, None, 1, "female", -3.0, 0, 0, 30.0, "C"),
    (4, 0, 3, "male", 10.0, 2, 1, 0.0, "S"),
    (5, 0, 2, None, NAN, 0, 0, None, "S"),
]


def test_columns_are_cleaned_by_type_and_content(spark, folder):
    columns = {
        "id int": [1, 2, 3, 4, 5, 5],
        "`we.ight` double": [1.0, 2.0, NAN, 3.0, 4.0, 100.0],
        "visits int": [1, 1, 1, None, 1, 90],
        "kind string": ["b", "a", None, "a", "b", None],
        "flag boolean": [True, False, None, None, None, None],
        "code string": ["p", "q", "r", "s", "t", None],
        "same int": [7, 7, None, 7, 7, 7],
    }
    result = clean_table(
        table(spark, ", ".join(columns), *zip(*columns.values())), "id", folder
    )
    columns["`we.ight` double"] = [1.0, 2.0, 3.0, 3.0, 4.0, 6.0]
    columns["visits int"] = [1.0] * 5 + [90.0]
    columns["kind string"] = list("baaaba")
    columns["flag boolean"] = [True] + [False] * 5
    assert_rows(result.table, zip(*columns.values()))
    assert [dtype for _, dtype in result.table.dtypes][::6] == ["int", "double"]
    assert result.summary["untreated"] == {"code": "identifier", "same": "constant"}
    clipping_report = result.reports["treatment"].dropna(subset="upper_fence")
    assert_rows(clipping_report, [("we.ight", None, "3.0", 0.0, 6.0)])


def test_invalid_values_are_imputed_without_dropping_rows(spark, folder):
    result = prepare_manifest(table(spark, MANIFEST_SCHEMA, *PASSENGERS), folder)
    expected = [
        (1, "female", 50.0, "observed", 1.0, 1, math.log(11)),
        (2, "female", 60.0, "observed", 2.0, 0, math.log(11)),
        (3, "female", 55.0, "group", 1.0, 1, math.log(31)),
        (4, "male", 10.0, "observed", 4.0, 0, 0.0),
        (5, "female", 50.0, "overall", 1.0, 1, math.log(11)),
    ]
    columns = "passengerid sex age age_source familysize isalone log_fare".split()
    assert_rows(result.table.select(columns), expected)
    invalid_report = result.reports["fills"].filter("n_impossible > 0")
    assert_rows(invalid_report, [("age", 3, 1, 2), ("fare", 3, 1, 2)])


@pytest.mark.parametrize(
    ("method", "source"), [("median", "overall"), ("iterative", "iterative")]
)
def test_alternative_age_imputation_methods(spark, folder, method, source):
    prepared = prepare_manifest(
        table(spark, MANIFEST_SCHEMA, *PASSENGERS), folder, method
    ).table
    imputed = prepared.filter("age_source != 'observed'")
    assert_rows(imputed.select("passengerid", "age_source"), [(3, source), (5, source)])
    assert (values(imputed, "age") == [50.0, 50.0]) == (method == "median")
