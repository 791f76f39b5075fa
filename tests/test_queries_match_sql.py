"""Check that every query with a reference SQL statement returns the same result as that SQL."""

import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

import tarmac.queries
from tests.support import assert_same_table, run_sql


def get_sql_by_query():
    """Map each query function to the statement of the same name in its sibling ``*_sql`` module."""
    module_names = {
        module.name for module in pkgutil.iter_modules(tarmac.queries.__path__)
    }
    sql_by_query = {}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module, sql_module = (
            import_module(f"tarmac.queries.{name}{suffix}") for suffix in ("", "_sql")
        )
        for query in vars(query_module).values():
            if getattr(query, "__module__", None) == query_module.__name__:
                if statement := getattr(sql_module, query.__name__.upper(), None):
                    sql_by_query[query] = statement
    return sql_by_query


SQL_BY_QUERY = get_sql_by_query()


@pytest.fixture(scope="module")
def results(request, spark, any_data):
    """Yield a future per selected query, run concurrently as each is too small to use all cores."""
    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in test_items
    )
    pool = ThreadPoolExecutor(6)
    yield {
        query: pool.submit(lambda q: q(spark, any_data).toArrow(), query)
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, any_data, query):
    expected = run_sql(any_data, SQL_BY_QUERY[query])
    assert_same_table(results[query].result(), expected)
