"""End-to-end CLI tests, from ingesting landed files to querying results."""

import json

import pytest

from channelmill.cli import main
from channelmill.plans.duckdb_sql import (
    HARVEST_BY_CHANNEL_ID,
    HARVEST_CHANNELS,
    HARVEST_TO_ANSWERS,
)
from channelmill.sources.catalog import DOCUMENTS, HARVEST_QUEUE, REQUESTS
from channelmill.sources.endpoints import ENDPOINTS
from channelmill.sources.landed import as_landed_line
from channelmill.streaming import duckdb_sql, monitors
from tests.support import assert_matches_sql, collect_sorted_rows, fetch_sql_rows


@pytest.fixture
def run(catalog, capsys):
    def run_cli(*args):
        main([*map(str, args), "--data", catalog.location])
        return capsys.readouterr().out

    return run_cli


def test_pipeline_runs_end_to_end(spark, run, messy, catalog, tmp_path):
    for endpoint in ENDPOINTS:
        lines_df = messy.read(endpoint.table).select(as_landed_line())
        lines_df.write.text(str(tmp_path / "landing" / endpoint.table))
    main(["copy", catalog.location, REQUESTS, "--data", messy.location])
    assert "comment_responses" in run("ingest", tmp_path / "landing")
    assert "stored" in run("harvest")
    assert "n_inserted" in run("migrate")
    run("ask", 7, "--out", tmp_path / "answer")
    expected_sql = f"SELECT channel_name, channel_views FROM ({HARVEST_TO_ANSWERS})"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "answer")), expected_sql, messy.location
    )

    n_videos = catalog.read("videos").count()
    assert f"|{n_videos}" in run("sql", "SELECT count(*) FROM videos")
    assert "caption_status" in run("browse", "videos", "--show", 1)
    run("refresh")
    assert catalog.read("videos").count() > n_videos
    assert (
        run("tidy", "videos").split()
        == catalog.table("videos").obsolete_folders()
        != []
    )


def test_harvests_single_channel_by_id_and_migrates_by_name(run, messy, catalog):
    messy.copy_to(catalog, *(endpoint.table for endpoint in ENDPOINTS))
    valid_channels_sql = f"""
        SELECT batch_id, channel_id, channel_name FROM ({HARVEST_CHANNELS})
        SEMI JOIN ({HARVEST_TO_ANSWERS}) USING (channel_id, channel_name)"""
    batch_id, channel_id, channel_name = max(
        fetch_sql_rows(valid_channels_sql, messy.location)
    )
    assert "stored" in run("harvest", "--channel", channel_id, "--batch", batch_id)
    assert "known" in run("harvest", "--channel", channel_id, "--batch", batch_id)
    assert collect_sorted_rows(catalog.read(DOCUMENTS).select("source_channel_id")) == [
        (channel_id,)
    ]
    run("migrate", "--name", "nobody")
    assert catalog.read("channels").isEmpty()
    run("migrate", "--name", channel_name)
    assert collect_sorted_rows(catalog.read("channels").select("channel_id")) == [
        (channel_id,)
    ]


def test_harvest_without_batch_id_and_top_up_are_idempotent(run, messy, catalog):
    messy.copy_to(catalog, *(endpoint.table for endpoint in ENDPOINTS))
    stored_channels_sql = f"SELECT batch_id, channel_id FROM ({HARVEST_BY_CHANNEL_ID}) WHERE outcome = 'stored'"
    batch_id, channel_id = max(fetch_sql_rows(stored_channels_sql, messy.location))
    for outcome in ("stored", "known"):
        assert outcome in run("harvest", "--channel", channel_id, "--channel", "nobody")
    headers_df = catalog.read(DOCUMENTS).select("batch_id", "source_channel_id")
    assert collect_sorted_rows(headers_df) == [(batch_id, channel_id)]
    assert collect_sorted_rows(catalog.read("failed_requests")) == [
        (None, "nobody", "not_landed")
    ]

    run("top-up")
    rows_after_top_up = collect_sorted_rows(catalog.read(DOCUMENTS))
    run("top-up")
    assert (
        len(rows_after_top_up) > 1
        and collect_sorted_rows(catalog.read(DOCUMENTS)) == rows_after_top_up
    )


def test_stream_outputs_match_reference_sql(spark, run, messy, catalog, tmp_path):
    messy.copy_to(catalog, REQUESTS, DOCUMENTS, "video_responses", "comment_responses")
    run("stream", "queue", "--state", tmp_path / "queue")
    queue_df = catalog.read(HARVEST_QUEUE)
    assert_matches_sql(queue_df, duckdb_sql.STREAM_NEW_CHANNEL_REQUESTS, messy.location)
    run("stream", "video-pairs", "--state", tmp_path / "pairs")
    catalog.table("video_responses").append(messy.read("video_responses"))
    run("stream", "video-pairs", "--state", tmp_path / "pairs")
    run("tidy-monitor", "video-pairs", "--state", tmp_path / "pairs")
    pairs_df = monitors.VIDEO_PAIRS.table(spark, str(tmp_path / "pairs")).read()
    assert_matches_sql(pairs_df, duckdb_sql.STREAM_PAIR_VIDEO_RESPONSES, messy.location)


def test_lists_available_choices_and_rejects_unknown_ones(run):
    assert "Mean video duration per channel name" in run("ask")
    assert "upload_cadence" in run("query", "--show", 200)
    for args in (
        ["ask", 11],
        ["query", "nothing"],
        ["tidy-monitor", "queue", "--state", "s"],
    ):
        with pytest.raises(SystemExit):
            run(*args)
