"""Check that each query with a SQL equivalent returns the same rows as that SQL run in DuckDB."""

import pytest

from eventlens.plans import get_query_sql
from eventlens.plans.index import all_queries
from tests.compare import assert_same_rows, run_sql

QUERIES = {name: query for name, query in all_queries().items() if get_query_sql(query)}


@pytest.fixture(scope="module")
def results(spark, data_dirs, concurrently):
    def run_query(data: str, name: str):
        return QUERIES[name](spark, data_dirs[data]).toArrow()

    return concurrently("test_query_matches_its_sql", run_query)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_its_sql(results, data_dirs, name, data):
    expected = run_sql(get_query_sql(QUERIES[name]), data_dirs[data])
    assert_same_rows(results[data, name].result(), expected)
