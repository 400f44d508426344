"""Check that each query with a reference SQL statement exactly matches its result in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from leadmill.catalog import discover_queries
from tests.support import assert_matches_sql, side_by_side


def iter_queries_with_sql():
    for name, query in discover_queries().items():
        sql_module = query.__module__.replace(".queries", ".sql")
        if find_spec(sql_module) and (
            statement := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(query, statement, id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    def compare_results(query, statement, tables):
        assert_matches_sql(query(spark, folders[tables]), folders[tables], statement)

    with side_by_side(
        request.session, test_query_matches_its_statement, compare_results
    ) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(("query", "statement"), list(iter_queries_with_sql()))
def test_query_matches_its_statement(request, comparisons, query, statement, tables):
    comparisons[request.node].result()
