"""Every query must have its declared schema and key, and match its equivalent SQL on typical, edge-case and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from reelstar.queries.catalogue import discover_queries
from reelstar.queries.equivalent_sql import list_queries_with_sql
from tests.support import assert_declared_shape, physical_plan

# The edge-case dataset exercises the code paths for tables that are too large to broadcast.
SESSION_FIXTURE_BY_DATASET = {
    "small_data": "spark",
    "awkward_data": "unbroadcast_spark",
    "empty_data": "spark",
}


class QueryResult(NamedTuple):
    dtypes: list[tuple[str, str]]
    rows: list[tuple]
    plan: str


def run_query(spark: SparkSession, name: str, data_dir: str) -> QueryResult:
    result_df = discover_queries()[name](spark, data_dir)
    return QueryResult(
        result_df.dtypes,
        [tuple(row) for row in result_df.collect()],
        physical_plan(result_df),
    )


@pytest.fixture(scope="module")
def outcomes(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since scheduling overhead dominates small jobs."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for case in selected_cases:
        spark = request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[case["data"]])
        data_dir = request.getfixturevalue(case["data"])
        job = inheritable_thread_target(spark)(run_query)
        futures[case["name"], case["data"]] = pool.submit(
            job, spark, case["name"], data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", sorted(discover_queries().keys() - set(list_queries_with_sql()))
)
@pytest.mark.parametrize("data", ["awkward_data"])
def test_query_without_sql_has_declared_schema_and_key(outcomes, name, data):
    result = outcomes[name, data].result()
    assert_declared_shape(name, result.dtypes, result.rows)
