"""Compare each query that has a reference DuckDB SQL statement against that statement's result."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from channelmill.registry import discover_queries
from tests.support import assert_matches_sql, write_tables

QUERIES_WITH_SQL = {
    name: (query, sql)
    for package in ("plans", "streaming", "operators", "analytics")
    for name, query in discover_queries(package).items()
    if (
        sql := getattr(
            import_module(f"channelmill.{package}.duckdb_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, messy_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since each leaves cores idle on such small tables.

    Broadcast joins are disabled for the messy tables to exercise the shuffle joins used at scale.
    """
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inputs = {
        "sample": (spark, sample_dir),
        "messy": (no_broadcast_session, messy_dir),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"))),
    }

    def compare(query_name, dataset):
        (query, sql), (session, data_dir) = (
            QUERIES_WITH_SQL[query_name],
            inputs[dataset],
        )
        assert_matches_sql(query(session, data_dir), sql, data_dir)

    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "messy", "empty"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
