"""Tests for loading responses directly into the warehouse, using synthetic responses."""

from datetime import datetime

import pytest

from channelmill.plans.load import LoadReport, load_responses
from channelmill.plans.queries import load_responses_directly
from channelmill.sources.catalog import Catalog
from channelmill.sources.endpoints import (
    CHANNEL_ENDPOINT,
    COMMENT_ENDPOINT,
    VIDEO_ENDPOINT,
)
from tests.support import (
    counting_rows_read,
    item,
    response,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    redelivered_response = response("a", [item(VIDEO_ENDPOINT, video_id="a"), None])
    refetched_item = item(VIDEO_ENDPOINT, video_id="a", published_at="2030-01-01")
    data_dir = write_tables(
        tmp_path_factory.mktemp("landed"),
        channel_responses=[response("c", [item(CHANNEL_ENDPOINT)])],
        video_responses=[
            redelivered_response,
            redelivered_response,
            response("a", [refetched_item], batch_id=2),
            response(
                "b", [item(VIDEO_ENDPOINT, video_id="b", published_at="2023-01-01")]
            ),
            response("keyless", [item(VIDEO_ENDPOINT, video_id=None)]),
        ],
        comment_responses=[
            response("a", [item(COMMENT_ENDPOINT, comment_published_at="never")])
        ],
    )
    return Catalog(spark, data_dir)


def test_report_includes_tables_without_rows_or_timestamps(spark, landed):
    assert collect_sorted_rows(load_responses_directly(spark, landed.location)) == [
        ("channels", 1, 1, 0, 0, None),
        ("playlists", 0, 0, 0, 0, None),
        ("video_comments", 1, 0, 0, 1, None),
        ("videos", 3, 2, 1, 0, datetime(2023, 1, 1)),
    ]


@pytest.mark.parametrize(
    ("table", "n_rows", "n_passes"), [("channels", 1, 1), ("videos", 2, 2)]
)
def test_new_rows_are_scanned_once_for_count_and_once_for_timestamp_if_present(
    spark, landed, table, n_rows, n_passes
):
    with counting_rows_read(spark, table) as n_read:
        load_responses_directly(spark, landed.location).collect()
    assert n_read.value == n_rows * n_passes


def test_reload_counts_existing_rows_as_duplicates(landed, catalog):
    first_report, second_report = (
        load_responses(landed.responses(), catalog)[2] for _ in range(2)
    )
    assert first_report == LoadReport(
        "videos", 3, 2, n_duplicate=1, n_rejected=0, n_rows_after=2
    )
    assert second_report == LoadReport(
        "videos", 3, 0, n_duplicate=3, n_rejected=0, n_rows_after=2
    )
