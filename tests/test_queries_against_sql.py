"""Test that each query with a SQL equivalent returns the same columns, types and rows."""

import pytest

from stepledger.queries import (
    dashboard,
    dashboard_sql,
    loads,
    loads_sql,
    population,
    population_sql,
    records,
    records_sql,
    series,
    series_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.support.compare import assert_matches_sql

QUERY_TO_SQL_MODULES = {
    dashboard: dashboard_sql,
    loads: loads_sql,
    population: population_sql,
    records: records_sql,
    series: series_sql,
    steps: steps_sql,
    streams: streams_sql,
}

SQL_TEST_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in QUERY_TO_SQL_MODULES.items()
    for name, query in vars(query_module).items()
    if getattr(query, "__module__", None) == query_module.__name__
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), SQL_TEST_CASES)
def test_query_matches_reference_sql(result_of, data_dir, query, sql):
    assert_matches_sql(result_of(query), sql, data_dir)
