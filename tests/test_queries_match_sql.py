"""Check that every exact (non-approximate) query matches its DuckDB reference SQL."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from nightledger.queries import estimates, loads
from nightledger.queries.index import all_queries
from tests.comparing import assert_matches_sql


def get_exact_query_cases():
    """Yield each exact query with the SQL constant of the same name from its sibling ``_sql`` module.

    ``reconcile_deliveries`` is excluded because DuckDB cannot open workbooks.
    """
    for name, query in all_queries().items():
        if (
            query.__module__ != estimates.__name__
            and query is not loads.reconcile_deliveries
        ):
            sql_module = importlib.import_module(f"{query.__module__}_sql")
            yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected test cases concurrently, since on tables this small one query leaves most cores idle."""

    def compare(query, statement, export_dir):
        return assert_matches_sql(query(spark, export_dir), statement, export_dir)

    params_by_item = {
        item: item.callspec.params
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(
            compare,
            params["query"],
            params["statement"],
            request.getfixturevalue(params["export"]),
        )
        for item, params in params_by_item.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "statement"), list(get_exact_query_cases()))
@pytest.mark.parametrize("export", ["sample_export", "awkward_export", "empty_export"])
def test_query_matches_sql(request, comparisons, export, query, statement):
    row_count = comparisons[request.node].result()
    assert row_count > 0 or export == "empty_export"
