"""Maintenance for insert-only loads: refresh counters, purge deleted videos and compact the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, max_by, struct

from channelmill.entities import COMMENTS, ENTITIES, VIDEOS, Entity, FieldKind
from channelmill.operators.documents import explode_section
from channelmill.operators.extraction import (
    explode_records,
    filter_successful_pages,
    item_count,
)
from channelmill.operators.frames import union_all
from channelmill.operators.groups import first_per_key
from channelmill.operators.nesting import RECORDS_PER_ROW, to_fragments, pack_documents
from channelmill.operators.validation import get_valid_records
from channelmill.session import map_concurrently
from channelmill.sources.catalog import DOCUMENTS, Catalog
from channelmill.sources.endpoints import VIDEO_ENDPOINT
from channelmill.sources.scratch import materialize

VIDEO_COUNTERS = VIDEOS.fields_of(FieldKind.COUNTER)


def refresh_counters(video_responses: DataFrame, warehouse: Catalog) -> None:
    """Upsert each video's latest valid record, updating only the counters of existing videos.

    All other columns of existing videos are preserved. The table is replaced atomically.
    """
    valid = get_valid_records(explode_records(video_responses, VIDEO_ENDPOINT), VIDEOS)
    latest = first_per_key(valid, ["video_id"], [desc("batch_id"), "request_id", "pos"])
    latest = materialize(latest, "newest")
    table = warehouse.table(VIDEOS.table)
    existing = table.read()
    # Unlike a full outer join, these two joins can avoid shuffling existing rows for small updates.
    latest_counters = latest.select("video_id", struct(*VIDEO_COUNTERS).alias("fresh"))
    counters = coalesce("fresh", struct(*VIDEO_COUNTERS))
    updated = existing.join(latest_counters, "video_id", "left").withColumns(
        {name: counters[name] for name in VIDEO_COUNTERS}
    )
    table.replace(union_all([updated, latest.join(existing, "video_id", "left_anti")]))


def find_deleted_video_ids(video_responses: DataFrame) -> DataFrame:
    """Return the video ids whose latest successful response had no items, ignoring failed calls."""
    return (
        filter_successful_pages(video_responses, VIDEO_ENDPOINT)
        .groupBy(col("request_id").alias("video_id"))
        .agg(max_by(item_count(VIDEO_ENDPOINT), "batch_id").alias("n_items"))
        .where("n_items = 0")
        .select("video_id")
    )


def purge_deleted_videos(video_responses: DataFrame, warehouse: Catalog) -> DataFrame:
    """Remove videos that were deleted upstream, along with their comments, and return their ids.

    Comments are removed first. If the job stops between the two tables, a rerun still finds the
    same videos, so no orphaned comments are left.
    """
    stored_ids = warehouse.read(VIDEOS.table).select("video_id")
    deleted_ids = find_deleted_video_ids(video_responses).join(
        stored_ids, "video_id", "left_semi"
    )
    deleted_ids = materialize(deleted_ids, "vanished")
    if not deleted_ids.isEmpty():
        for entity in (COMMENTS, VIDEOS):
            table = warehouse.table(entity.table)
            table.replace(table.read().join(deleted_ids, "video_id", "left_anti"))
    return deleted_ids


def get_latest_records(documents: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest version of each record per source channel, with its `n_versions` count."""
    key_cols = ["source_channel_id", entity.key]
    records = explode_section(documents, entity).dropna(subset=key_cols)
    payload = struct(*(name for name in records.columns if name not in key_cols))
    return (
        records.groupBy(*key_cols)
        .agg(
            max_by(payload, struct("batch_id", "doc_no", "pos")).alias("newest"),
            count("*").alias("n_versions"),
        )
        .select(*key_cols, "newest.*", "n_versions")
    )


def compact_documents(
    store: Catalog, target: Catalog, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Merge each channel's documents into one and overwrite the documents table in `target`.

    `target` may be `store` itself. A merged document takes the `doc_no` and `batch_id` of the
    channel's latest document and keeps its records in storage order. Documents without a source
    channel pass through unchanged. Returns each retained record's original position and version count.
    """
    documents = store.read(DOCUMENTS)

    def materialize_latest(entity: Entity) -> DataFrame:
        return materialize(get_latest_records(documents, entity), "newest")

    latest_by_entity = dict(
        zip(ENTITIES, map_concurrently(store.spark, materialize_latest, ENTITIES))
    )
    headers = materialize(
        documents.where("source_channel_id IS NOT NULL")
        .groupBy("source_channel_id")
        .agg(F.max(struct("batch_id", "doc_no")).alias("newest"))
        .select("source_channel_id", "newest.*"),
        "heads",
    )
    fragments = union_all(
        to_fragments(records, entity) for entity, records in latest_by_entity.items()
    )
    fragments = fragments.drop("doc_no", "batch_id")
    # Include the header rows so that a channel with no records still keeps its document.
    fragments = union_all([fragments.join(headers, "source_channel_id"), headers])
    merged = pack_documents(fragments, records_per_row)
    passthrough = documents.where("source_channel_id IS NULL")
    target.table(DOCUMENTS).replace(union_all([merged, passthrough]))

    return union_all(
        records.select(
            "source_channel_id",
            lit(entity.section).alias("section"),
            col(entity.key).alias("record_key"),
            "doc_no",
            "pos",
            "n_versions",
        )
        for entity, records in latest_by_entity.items()
    )
