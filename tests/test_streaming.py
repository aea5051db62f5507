"""Streaming results are independent of micro-batch boundaries and crash points."""

from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from channelmill.plans.harvest import harvest
from channelmill.plans.maintenance import compact_documents, purge_deleted_videos
from channelmill.sources.catalog import DOCUMENTS, REQUESTS, WAREHOUSE_TABLES, Catalog
from channelmill.streaming import duckdb_sql, loads, monitors, queries, replay
from channelmill.streaming.runtime import drain
from tests.support import (
    BASE_TIMESTAMP,
    Stop,
    assert_matches_sql,
    response,
    collect_sorted_rows,
    stopping_before_publishing,
    write_tables,
)


def assert_query_matches_sql(query, catalog):
    sql = getattr(duckdb_sql, query.__name__.upper())
    assert_matches_sql(query(catalog.spark, catalog.location), sql, catalog.location)


def inject_crash_once(monkeypatch, table_name):
    """Crash the job during its second micro-batch, which Spark reprocesses after the restart."""
    call_counter = count()

    def drain_or_crash(job):
        if next(call_counter) != 1:
            return drain(job)
        with stopping_before_publishing(table_name), pytest.raises(
            StreamingQueryException
        ):
            drain(job)

    monkeypatch.setattr(replay, "drain", drain_or_crash)


@pytest.mark.parametrize(
    ("query", "stopped_table"),
    [
        (queries.stream_new_channel_requests, "harvest_queue"),
        (queries.stream_migrate_documents, "video_comments"),
        (queries.stream_load_comments, "video_comments"),
        (queries.stream_latest_channel_stats, "summary"),
        (queries.stream_hourly_errors, "summary"),
        (queries.stream_listing_progress, "summary"),
        (queries.stream_pair_video_responses, "ledger"),
    ],
)
def test_recovers_from_crash_during_micro_batch(
    messy, monkeypatch, query, stopped_table
):
    monkeypatch.setattr(queries, "replay", partial(replay.replay, increments=4))
    inject_crash_once(monkeypatch, stopped_table)
    assert_query_matches_sql(query, messy)


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_latest_channel_stats,
        queries.stream_hourly_errors,
        queries.stream_listing_progress,
        queries.stream_pair_video_responses,
    ],
)
def test_monitors_handle_out_of_order_and_duplicate_responses(
    messy, monkeypatch, query
):
    monkeypatch.setattr(queries, "_landing_time", lambda: F.hash("_metadata.row_index"))
    assert_query_matches_sql(query, messy)


def test_running_job_reads_table_created_after_start(spark, messy, catalog, tmp_path):
    table = catalog.table("channel_responses")
    streaming_query = monitors.latest_channel_stats(table, str(tmp_path)).start()
    try:
        streaming_query.processAllAvailable()
        table.append(messy.read("channel_responses"))
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    stats_df = (
        monitors.channel_stats_table(spark, str(tmp_path)).read().drop("batch_id")
    )
    assert_matches_sql(stats_df, duckdb_sql.STREAM_LATEST_CHANNEL_STATS, messy.location)


def test_job_streams_from_plain_parquet_folder(spark, messy, catalog, tmp_path):
    table = catalog.table("channel_responses")
    state_dir = str(tmp_path / "state")
    for condition in ("batch_id = 1", "batch_id <> 1"):
        messy.read("channel_responses").where(condition).write.parquet(
            table.location, "append"
        )
        drain(monitors.latest_channel_stats(table, state_dir))
    stats_df = monitors.channel_stats_table(spark, state_dir).read().drop("batch_id")
    assert_matches_sql(stats_df, duckdb_sql.STREAM_LATEST_CHANNEL_STATS, messy.location)


def test_stream_ignores_uncommitted_writes_and_compaction(messy, catalog, tmp_path):
    def migrate_new_documents():
        drain(
            loads.migrate_documents(
                catalog.table(DOCUMENTS), catalog, str(tmp_path / "state")
            )
        )

    with stopping_before_publishing(DOCUMENTS), pytest.raises(Stop):
        harvest(messy.read(REQUESTS), messy.responses(), catalog)
    migrate_new_documents()
    assert all(
        catalog.read(name, missing_ok=True).isEmpty() for name in WAREHOUSE_TABLES
    )

    for remainder in (0, 1):
        catalog.table(DOCUMENTS).append(
            messy.read(DOCUMENTS).where(f"doc_no % 2 = {remainder}")
        )
    migrate_new_documents()
    deleted_df = messy.read("video_responses").withColumn(
        "response", expr("IF(false, response, NULL)")
    )
    assert not purge_deleted_videos(deleted_df, catalog).isEmpty()
    rows_after_purge = collect_sorted_rows(catalog.read("videos"))
    catalog.table(DOCUMENTS).consolidate()
    compact_documents(catalog, catalog)
    migrate_new_documents()
    assert collect_sorted_rows(catalog.read("videos")) == rows_after_purge


@pytest.mark.parametrize(
    ("summary", "untouched", "n_summarised"),
    [
        (monitors.LISTING_PROGRESS, "batch_id=[12]", 4),
        (monitors.HOURLY_ERRORS, "day=*-0[78]", 2),
    ],
)
def test_micro_batch_processes_only_affected_partitions_and_keys(
    spark, catalog, tmp_path, summary, untouched, n_summarised
):
    def ingest_pages(name, pages):
        responses = [
            response(
                f"up{key}",
                [],
                batch_id=day,
                page_no=page,
                fetched_at=BASE_TIMESTAMP + timedelta(day),
            )
            for day, key, page in pages
        ]
        source_catalog = Catalog(
            spark, write_tables(tmp_path / name, upload_responses=responses)
        )
        catalog.table("upload_responses").append(
            source_catalog.read("upload_responses")
        )
        tables = [catalog.table(endpoint.table) for endpoint in summary.endpoints]
        drain(
            replace(summary, summarize=count_and_summarize).job(tables, str(tmp_path))
        )

    def count_and_summarize(facts_df):
        row_counts.append(facts_df.count())
        return summary.summarize(facts_df)

    row_counts = []
    ingest_pages("history", [(day, key, 0) for day in range(4) for key in range(500)])
    files = list(tmp_path.glob(f"ledger/*/{untouched}/*.parquet"))
    for file in files:
        # Corrupt the file so that the test fails if its partition is scanned.
        file.write_text("not Parquet")
    ingest_pages("late and timely", [(0, 7, 1), (3, 8, 1), (3, 9, 0)])
    assert files and row_counts == [2_000, n_summarised]
    assert (
        sum(
            row[2]
            for row in collect_sorted_rows(summary.table(spark, str(tmp_path)).read())
        )
        == 2_002
    )
