"""Check that every query uses scalable plans and matches its reference SQL, if it has any."""

import pytest

from purser.queries.catalog import all_queries, expected_sql
from tests.plan_checks import find_plan_violations, record_plans
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(q, id=name) for name, q in all_queries().items() if expected_sql(q)
]
QUERIES_WITHOUT_SQL = [
    pytest.param(q, id=name) for name, q in all_queries().items() if not expected_sql(q)
]


@pytest.mark.parametrize("query", all_queries().values(), ids=all_queries())
def test_on_sample_tables(spark, data_dir, monkeypatch, query):
    plans = record_plans(monkeypatch)
    result = query(spark, data_dir)
    if expected_sql(query):
        assert_matches_sql(result, data_dir, expected_sql(query))
    else:
        assert result.collect()
    assert find_plan_violations(plans) == []
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert not spark.streams.active


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_on_edge_case_tables(spark, awkward_dir, many_partitions, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, expected_sql(query))


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, expected_sql(query))


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_handle_empty_tables(spark, empty_dir, query):
    if query.__name__.startswith("compare_binary_models"):
        with pytest.raises(ValueError, match="no binary label"):
            query(spark, empty_dir)
    else:
        query(spark, empty_dir).collect()
