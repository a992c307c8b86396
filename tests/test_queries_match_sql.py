"""Tests that every query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barloom.queries.catalog import QUERIES, get_reference_sql
from tests.comparison import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def results(request, spark, small_dir, odd_dir):
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""
    data_dirs = {"generated": small_dir, "odd": odd_dir}

    def run_case(name: str, data: str):
        query = QUERIES[name]
        return query(spark, data_dirs[data]).toArrow(), run_sql(
            data_dirs[data], get_reference_sql(query)
        )

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_case, **item.callspec.params)
        for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["generated", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, data):
    actual, expected = results[request.node.name].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
