"""Incremental load of new records for already stored channels, which later harvests always skip."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from channelmill.entities import CHANNELS, COMMENTS, PLAYLISTS, VIDEOS, Entity
from channelmill.operators.documents import (
    next_doc_no,
    explode_section,
    stored_channel_ids,
)
from channelmill.operators.frames import union_all
from channelmill.operators.groups import (
    first_per_key,
    prefilter_by_keys,
    with_row_numbers,
)
from channelmill.operators.nesting import (
    to_fragments,
    map_document_calls,
    extract_fetched_channels,
    nest_documents,
    pack_documents,
)
from channelmill.operators.validation import (
    select_valid,
    validate_records,
    select_rejects,
    get_valid_records,
)
from channelmill.session import map_concurrently
from channelmill.sources.catalog import DOCUMENTS, Catalog
from channelmill.sources.endpoints import CHANNEL_ENDPOINT, UPLOAD_ENDPOINT, Responses
from channelmill.sources.scratch import materialize

TOP_UP_ENTITIES = (PLAYLISTS, VIDEOS, COMMENTS)


def top_up(responses: Responses, store: Catalog) -> DataFrame:
    """Append new valid records from all fetches of the channels already in the store.

    Each fetch with new records becomes one document containing those records and its channel
    records. Records are deduplicated by key, keeping the earliest fetch, and invalid records are
    logged as rejects. The job is idempotent. Returns the appended documents, read back from the
    store.
    """
    table = store.table(DOCUMENTS)
    existing = table.read(missing_ok=True)
    channels = extract_fetched_channels(responses[CHANNEL_ENDPOINT])
    known_channels = channels.join(
        stored_channel_ids(existing), "channel_id", "left_semi"
    )
    numbered = with_row_numbers(
        known_channels, ["batch_id", "channel_id"], "doc_no", next_doc_no(existing)
    )
    calls = map_document_calls(numbered, responses[UPLOAD_ENDPOINT])
    fetched_docs = materialize(nest_documents(calls, responses), "fetched")

    def build_new_fragments(entity: Entity) -> DataFrame:
        return materialize(
            to_fragments(_find_new_records(fetched_docs, store, entity), entity),
            "new-records",
        )

    fragments = union_all(
        map_concurrently(store.spark, build_new_fragments, TOP_UP_ENTITIES)
    )
    channel_records = explode_section(fetched_docs, CHANNELS).join(
        fragments.select("doc_no").distinct(), "doc_no"
    )
    write_id = table.append(
        pack_documents(union_all([to_fragments(channel_records, CHANNELS), fragments]))
    )
    return table.rows_of([write_id])


def _find_new_records(
    fetched_docs: DataFrame, store: Catalog, entity: Entity
) -> DataFrame:
    """Return the first valid record, in raw form, for each key with no valid stored record."""
    # Locate rejects by batch and channel, which are stable across runs, unlike document numbers.
    records = explode_section(fetched_docs, entity).select(
        struct("*").alias("raw"),
        "batch_id",
        col("source_channel_id").alias("request_id"),
        "pos",
        *entity.fields,
    )
    validated = materialize(validate_records(records, entity), "checked")
    store.record_rejects(entity.table, select_rejects(validated, entity))
    valid = select_valid(validated).select("raw.*")
    existing = explode_section(store.read(DOCUMENTS, missing_ok=True), entity)
    existing_valid = get_valid_records(
        prefilter_by_keys(existing, valid, [entity.key], valid.count()), entity
    )
    deduplicated = first_per_key(valid, [entity.key], ["doc_no", "pos"])
    return deduplicated.join(
        existing_valid.select(entity.key).distinct(), entity.key, "left_anti"
    )
