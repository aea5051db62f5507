"""Tests that results stay exact when all shuffle output is repeatedly lost, as on executor loss."""

import pytest

from channelmill.plans import duckdb_sql, queries
from tests.support import assert_matches_sql, losing_shuffle_output


@pytest.fixture(autouse=True)
def lost_executors(spark):
    with losing_shuffle_output(spark):
        yield


def test_harvest_stores_each_record_exactly_once(spark, messy_dir):
    result = queries.harvest_channels(spark, messy_dir)
    assert_matches_sql(result, duckdb_sql.HARVEST_CHANNELS, messy_dir)


def test_load_counts_each_record_exactly_once(spark, messy_dir):
    result = queries.load_responses_directly(spark, messy_dir)
    assert_matches_sql(result, duckdb_sql.LOAD_RESPONSES_DIRECTLY, messy_dir)
