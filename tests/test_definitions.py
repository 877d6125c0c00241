"""Check that every query with a SQL definition matches it on both typical and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridtally.queries.catalog import discover_queries
from gridtally.queries.definitions import list_sql_queries, load_query_sql
from tests.comparison import assert_same_table, run_sql
from tests.odd_market import write_edge_case_dataset


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since one query on tables this small leaves most cores idle."""
    dataset_dirs = {
        "ordinary": data_dir,
        "odd": write_edge_case_dataset(spark, tmp_path_factory.mktemp("odd")),
    }

    def compare(name, data):
        expected = run_sql(load_query_sql(name), dataset_dirs[data])
        assert expected.num_rows > 0
        assert_same_table(discover_queries()[name](spark, dataset_dirs[data]), expected)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["ordinary", "odd"])
@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()
