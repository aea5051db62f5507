"""Tests that refresh, purge and compaction apply their changes once and leave other data intact."""

import pytest

from channelmill.entities import ENTITIES
from channelmill.operators.documents import explode_section
from channelmill.plans import maintenance
from channelmill.sources.catalog import DOCUMENTS, Catalog
from tests.support import (
    Stop,
    collect_rows,
    response,
    collect_sorted_rows,
    stopping_before_publishing,
    write_tables,
)


def test_refresh_updates_only_counters_and_is_idempotent(messy):
    responses = messy.read("video_responses")
    warehouse = messy.working_copy("videos")
    before = warehouse.read("videos")
    with stopping_before_publishing("videos"), pytest.raises(Stop):
        maintenance.refresh_counters(responses, warehouse)
    assert collect_sorted_rows(warehouse.read("videos")) == collect_sorted_rows(before)

    maintenance.refresh_counters(responses, warehouse)
    after = warehouse.read("videos")
    existing_videos = after.join(before, "video_id", "left_semi")
    assert collect_sorted_rows(existing_videos) != collect_sorted_rows(before)
    counter_cols = maintenance.VIDEO_COUNTERS
    assert collect_sorted_rows(
        existing_videos.drop(*counter_cols)
    ) == collect_sorted_rows(before.drop(*counter_cols))

    maintenance.refresh_counters(responses, warehouse)
    assert collect_sorted_rows(warehouse.read("videos")) == collect_sorted_rows(after)


@pytest.mark.parametrize("stopped_table", ["video_comments", "videos"])
def test_purge_rerun_after_crash_removes_comments_of_deleted_videos(
    spark, tmp_path, stopped_table
):
    data_dir = write_tables(
        tmp_path,
        video_responses=[
            response("gone", [{}], batch_id=1),
            response("gone", [], batch_id=2),
            response("gone", None, batch_id=3, error="timeout"),
            response("back", None, batch_id=1),
            response("back", [None], batch_id=2),
            response("never stored", []),
        ],
        videos=[{"video_id": video_id} for video_id in ("gone", "back", "unasked")],
        video_comments=[
            {"comment_id": f"m{i}", "video_id": video_id}
            for i, video_id in enumerate(["gone", "gone", "back", "never stored", None])
        ],
    )
    source = Catalog(spark, data_dir)
    responses = source.read("video_responses")
    warehouse = source.working_copy("videos", "video_comments")
    with stopping_before_publishing(stopped_table), pytest.raises(Stop):
        maintenance.purge_deleted_videos(responses, warehouse)

    assert collect_sorted_rows(
        maintenance.purge_deleted_videos(responses, warehouse)
    ) == [("gone",)]
    assert (
        collect_sorted_rows(maintenance.purge_deleted_videos(responses, warehouse))
        == []
    )
    assert collect_sorted_rows(warehouse.read("videos")) == collect_sorted_rows(
        source.read("videos").where("video_id <> 'gone'")
    )
    assert [
        row[0] for row in collect_sorted_rows(warehouse.read("video_comments"))
    ] == ["m2", "m3", "m4"]


@pytest.mark.parametrize("records_per_row", [100_000, 10])
def test_compaction_keeps_latest_records_intact(messy, records_per_row):
    store = messy.working_copy(DOCUMENTS)
    before = messy.read(DOCUMENTS)
    maintenance.compact_documents(store, store, records_per_row)
    after = store.read(DOCUMENTS)

    channel_id_is_null = "source_channel_id IS NULL"
    assert (
        collect_sorted_rows(after.where(channel_id_is_null))
        == collect_sorted_rows(before.where(channel_id_is_null))
        != []
    )
    head_rows = after.where(
        f"continues_at IS NULL AND NOT {channel_id_is_null}"
    ).select("source_channel_id")
    assert collect_sorted_rows(head_rows) == collect_sorted_rows(
        before.select("source_channel_id").dropna().distinct()
    )

    for entity in ENTITIES:
        columns = ["source_channel_id", *entity.fields]
        original_df = explode_section(before, entity).dropna(subset=columns[:2])
        oldest_first = collect_rows(
            original_df.orderBy("batch_id", "doc_no", "pos").select(*columns)
        )
        latest_by_key = {row[:2]: row for row in oldest_first}
        compacted_df = explode_section(after.where(f"NOT {channel_id_is_null}"), entity)
        assert collect_sorted_rows(compacted_df.select(*columns)) == [
            latest_by_key[key] for key in sorted(latest_by_key)
        ]
        assert compacted_df.select("doc_no", "pos").distinct().count() == len(
            latest_by_key
        )


def test_compaction_keeps_document_for_channel_without_records(
    spark, tmp_path, catalog
):
    documents = [
        {"doc_no": 9 - n, "batch_id": n, "source_channel_id": "c"} for n in (1, 2)
    ]
    store = Catalog(spark, write_tables(tmp_path, channel_documents=documents))
    maintenance.compact_documents(store, catalog)
    assert collect_sorted_rows(catalog.read(DOCUMENTS)) == [
        (7, 2, "c", [], [], [], [], None, None)
    ]
