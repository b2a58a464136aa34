"""Tests that each query returns the same rows as its equivalent SQL in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cardsift import catalog, equivalent_sql
from tests.support import assert_matches_sql, get_sample_data_dir, session_setting

QUERIES_WITH_SQL = {
    name: query
    for name, query in catalog.discover_queries().items()
    if equivalent_sql.exists(query.package, name)
}


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def comparisons(request, spark, awkward_dir, empty_dir) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons on one dataset concurrently, since each is latency-bound.

    Auto-broadcast is disabled for the edge-case dataset to cover both broadcast and shuffle joins.
    """
    dataset_name = request.param
    data_dirs = {
        "generated": get_sample_data_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["comparisons"] == dataset_name
    ]

    def compare(name: str) -> None:
        sql = equivalent_sql.load(QUERIES_WITH_SQL[name].package, name)
        assert_matches_sql(
            QUERIES_WITH_SQL[name].run(spark, data_dirs[dataset_name]),
            data_dirs[dataset_name],
            sql,
        )

    threshold = "-1" if dataset_name == "awkward" else "10m"
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        with ThreadPoolExecutor(6) as pool:
            yield {name: pool.submit(compare, name) for name in selected_queries}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
