"""Test every query that has reference SQL against DuckDB, using sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fairstars.plans import all_queries, reference_sql
from tests.support import assert_matches_sql, data_dir

QUERIES = {name: query for name, query in all_queries().items() if reference_sql(name)}


@pytest.fixture(scope="module")
def comparisons(request, spark, strained, awkward_dir, empty_dir):
    """Run the selected comparisons in a thread pool. Small queries mostly wait, so concurrency saves minutes."""
    inputs = {
        "sample": (spark, data_dir("sf0.01")),
        "awkward": (strained, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(name: str, tables: str) -> None:
        session, path = inputs[tables]
        assert_matches_sql(
            QUERIES[name](session, path),
            path,
            reference_sql(name),
            may_be_empty=tables == "empty",
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
