"""Tests for harvest output, reject and failure logging, and crash recovery."""

import pytest
from pyspark.sql.functions import isnull

from channelmill.entities import CHANNELS, COMMENTS, ENTITIES, VIDEOS
from channelmill.operators import nesting, queries
from channelmill.operators.documents import (
    document_sizes,
    filter_by_channel_names,
    explode_section,
)
from channelmill.operators.extraction import extract_rejects
from channelmill.operators.groups import with_row_numbers
from channelmill.plans.harvest import harvest, harvest_incrementally
from channelmill.sources.catalog import (
    DOCUMENTS,
    FAILED_REQUESTS,
    REQUESTS,
    Catalog,
    rejects_table_name,
)
from channelmill.sources.endpoints import (
    CHANNEL_ENDPOINT,
    COMMENT_ENDPOINT,
    ENDPOINTS,
    PLAYLIST_ENDPOINT,
    UPLOAD_ENDPOINT,
    VIDEO_ENDPOINT,
)
from tests.support import (
    Stop,
    assert_tables_equal,
    create_df,
    item,
    record,
    response,
    collect_sorted_rows,
    stopping_before_publishing,
    write_tables,
)


def uploads(*video_ids):
    return [item(UPLOAD_ENDPOINT, video_id=video_id) for video_id in video_ids]


def channel(channel_id, **envelope):
    return response(
        channel_id, [item(CHANNEL_ENDPOINT, playlist_id=f"up-{channel_id}")], **envelope
    )


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    channel_ids_by_batch = {
        1: ["whole", "whole", "cut", "gone", "bare"],
        2: ["whole", "cut"],
    }
    threads = [item(COMMENT_ENDPOINT, comment_id=f"m{n}") for n in range(70)]
    threads[3] = item(COMMENT_ENDPOINT, comment_id="m3", comment_author=None)
    data_dir = write_tables(
        tmp_path_factory.mktemp("landed"),
        job_requests=[
            {"batch_id": batch_id, "kind": "harvest", "channel_id": channel_id}
            for batch_id, channel_ids in channel_ids_by_batch.items()
            for channel_id in channel_ids
        ],
        channel_responses=[
            *map(channel, ["whole", "whole", "cut", "bare"]),
            channel("cut", batch_id=2),
            response("gone", []),
            response("down", None, error="timeout"),
            response(
                "mixed",
                [
                    item(CHANNEL_ENDPOINT),
                    item(CHANNEL_ENDPOINT, total_videos=None),
                    None,
                ],
            ),
        ],
        upload_responses=[
            response("up-whole", uploads("v2", "broken"), page_no=1, page_token="next"),
            response("up-whole", uploads("v2", None, "v1", "lost"), next_token="next"),
            response("up-cut", uploads("v1"), next_token="next"),
            response("up-cut", [], batch_id=2),
            response("up-bare", []),
        ],
        playlist_responses=[
            response("whole", []),
            response("cut", []),
            response("cut", [], batch_id=2),
        ],
        video_responses=[
            response(
                "v1",
                [item(VIDEO_ENDPOINT, video_id="v1", like_count=None, duration="soon")],
            ),
            response("v2", [item(VIDEO_ENDPOINT, video_id="v2")]),
            response(
                "broken", [item(VIDEO_ENDPOINT, video_id="broken", view_count=None)]
            ),
        ],
        comment_responses=[
            response("v2", threads, error="commentsDisabled"),
            response("v1", threads),
            response("v1", threads, page_no=1),
        ],
    )
    return Catalog(spark, data_dir)


@pytest.fixture(scope="module")
def harvested(spark, landed, tmp_path_factory):
    store = Catalog(spark, str(tmp_path_factory.mktemp("store")))
    return harvest(landed.read(REQUESTS), landed.responses(), store), store


def test_reports_outcome_per_request_and_records_failures(harvested):
    outcomes, store = harvested
    expected_failures = [
        (1, "bare", "incomplete_playlists"),
        (1, "cut", "incomplete_uploads"),
        (1, "gone", "no_channel_record"),
    ]
    assert collect_sorted_rows(store.read(FAILED_REQUESTS)) == expected_failures
    assert collect_sorted_rows(outcomes) == [
        *(
            (batch_id, channel_id, "failed", reason, None)
            for batch_id, channel_id, reason in expected_failures
        ),
        (1, "whole", "stored", None, 1),
        (2, "cut", "stored", None, 2),
        (2, "whole", "known", None, None),
    ]


def test_document_contains_raw_records_in_fetch_order(harvested):
    populated_doc, channel_only_doc = (
        harvested[1].read(DOCUMENTS).orderBy("doc_no").toArrow().to_pylist()
    )
    assert populated_doc[CHANNELS.section] == [
        record(CHANNELS, "whole", playlist_id="up-whole")
    ]
    assert populated_doc[VIDEOS.section] == [
        record(VIDEOS, "v2"),
        record(VIDEOS, "v1", like_count=None, duration="soon"),
        record(VIDEOS, "v2"),
    ]
    assert populated_doc[COMMENTS.section] == [
        record(COMMENTS, f"m{n}") for n in range(50) if n != 3
    ]
    assert [channel_only_doc[entity.section] for entity in ENTITIES[1:]] == [[], [], []]


def test_rejects_are_recorded_with_reason(harvested):
    def collect_reject_reasons(endpoint):
        rejects = harvested[1].read(rejects_table_name(endpoint.table))
        return collect_sorted_rows(
            rejects.select("origin.request_id", "origin.pos", "reject_reason")
        )

    assert collect_reject_reasons(UPLOAD_ENDPOINT) == [
        ("up-whole", 1, "missing_video_id")
    ]
    assert collect_reject_reasons(VIDEO_ENDPOINT) == [
        ("broken", 0, "missing_view_count")
    ]
    assert collect_reject_reasons(COMMENT_ENDPOINT) == [
        ("v1", 3, "missing_comment_author"),
        ("v2", None, "failed_response"),
    ]


def test_invalid_channel_responses_have_reject_reason(landed):
    rejects = extract_rejects(landed.read(CHANNEL_ENDPOINT.table), CHANNEL_ENDPOINT)
    assert collect_sorted_rows(
        rejects.select("record_key", "origin.pos", "reject_reason")
    ) == [
        ("down", None, "failed_response"),
        ("gone", None, "no_items"),
        ("mixed", 0, "voided_response"),
        ("mixed", 1, "missing_total_videos"),
        ("mixed", 2, "null_item"),
    ]


@pytest.mark.parametrize(
    ("query", "endpoint"),
    [
        (queries.extract_channels, CHANNEL_ENDPOINT),
        (queries.extract_playlists, PLAYLIST_ENDPOINT),
        (queries.extract_comments, COMMENT_ENDPOINT),
    ],
)
def test_extraction_writes_rejects_table(spark, messy, catalog, query, endpoint):
    query(spark, messy.location, log_dir=catalog.location)
    expected = collect_sorted_rows(
        extract_rejects(messy.read(endpoint.table), endpoint)
    )
    assert (
        collect_sorted_rows(catalog.read(rejects_table_name(endpoint.table)))
        == expected
        != []
    )


def test_single_batch_is_written_incrementally(messy, catalog):
    requests = messy.read(REQUESTS).where("batch_id = 1")
    progress = harvest_incrementally(requests, messy.responses(), catalog, steps=2)
    assert 0 < next(progress) == catalog.read(DOCUMENTS).count() < next(progress)


@pytest.fixture(scope="module")
def uninterrupted(spark, messy_dir):
    source = Catalog(spark, messy_dir)
    store = source.working_copy(DOCUMENTS)
    harvest(source.read(REQUESTS), source.responses(), store)
    return store


@pytest.mark.parametrize(
    ("table", "after_writes"),
    [(DOCUMENTS, 0), (DOCUMENTS, 1), (rejects_table_name(VIDEO_ENDPOINT.table), 1)],
)
def test_rerun_after_crash_matches_uninterrupted_run(
    messy, uninterrupted, table, after_writes
):
    requests = messy.read(REQUESTS)
    responses = messy.responses()
    store = messy.working_copy(DOCUMENTS)
    with stopping_before_publishing(table, after_writes), pytest.raises(Stop):
        list(harvest_incrementally(requests, responses, store, steps=3))
    assert store.read(DOCUMENTS).count() < uninterrupted.read(DOCUMENTS).count()
    assert store.read(DOCUMENTS).exceptAll(uninterrupted.read(DOCUMENTS)).isEmpty()

    harvest(requests, responses, store)
    reject_tables = (rejects_table_name(endpoint.table) for endpoint in ENDPOINTS)
    assert_tables_equal(
        store, uninterrupted, DOCUMENTS, FAILED_REQUESTS, *reject_tables
    )


def test_multi_row_document_reads_same_as_single_row(spark, messy, tmp_path):
    responses = messy.responses()
    channels = nesting.extract_fetched_channels(responses[CHANNEL_ENDPOINT])
    numbered_channels = with_row_numbers(channels, ["batch_id", "channel_id"], "doc_no")
    calls = nesting.map_document_calls(numbered_channels, responses[UPLOAD_ENDPOINT])

    def round_trip_documents(records_per_row):
        table = Catalog(spark, str(tmp_path / str(records_per_row))).table(DOCUMENTS)
        table.append(nesting.nest_documents(calls, responses, records_per_row))
        return table.read()

    unsplit_df = round_trip_documents(nesting.RECORDS_PER_ROW)
    split_df = round_trip_documents(10)
    assert (
        unsplit_df.count()
        == channels.count()
        == split_df.where(isnull("continues_at")).count()
    )
    assert split_df.count() > unsplit_df.count()
    for entity in ENTITIES:
        assert collect_sorted_rows(
            explode_section(split_df, entity)
        ) == collect_sorted_rows(explode_section(unsplit_df, entity))
    channel_names = create_df(spark, channel_name=[f"name {n}" for n in range(8)])
    expected_sizes = collect_sorted_rows(
        document_sizes(filter_by_channel_names(unsplit_df, channel_names))
    )
    assert (
        collect_sorted_rows(
            document_sizes(filter_by_channel_names(split_df, channel_names))
        )
        == expected_sizes
        != []
    )
