"""Tests that every query with a SQL equivalent matches its DuckDB reference result."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from recordlake.analytics import queries as analytics
from recordlake.duckdb_sql import has_statement, load_statement
from recordlake.operators import queries as operators
from recordlake.plans import queries as plans
from recordlake.streaming import queries as streaming
from tests.support import assert_matches_sql

QUERIES = {
    name: function
    for module in (operators, plans, analytics, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and has_statement(name)
}


@pytest.fixture(scope="module")
def comparisons(request, spark, table_dirs):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(name: str, tables: str) -> None:
        input_dir = table_dirs[tables]
        assert_matches_sql(
            QUERIES[name](spark, input_dir), input_dir, load_statement(name)
        )

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    pool = ThreadPoolExecutor(6)
    yield {
        test: pool.submit(compare, **test.callspec.params) for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node].result()
