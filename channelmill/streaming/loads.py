"""Streaming versions of the batch jobs. State lives in the target table, not a state store."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from channelmill.entities import COMMENTS, ENTITIES, Entity
from channelmill.operators.documents import explode_section, stored_channel_ids
from channelmill.operators.extraction import explode_records, extract_rejects
from channelmill.operators.groups import find_conflicting_keys
from channelmill.operators.requests import filter_harvest_requests
from channelmill.plans.load import insert_records, rows_to_insert
from channelmill.session import map_concurrently
from channelmill.sources.catalog import DOCUMENTS, HARVEST_QUEUE, Catalog
from channelmill.sources.endpoints import COMMENT_ENDPOINT
from channelmill.sources.scratch import materialize
from channelmill.sources.tables import ParquetTable
from channelmill.streaming.runtime import stream_tables


def queue_new_channels(
    requests: ParquetTable, store: Catalog, queue: Catalog, checkpoint: str
) -> DataStreamWriter:
    """Enqueue the first request for each channel that is not in the store when the job starts."""
    stored_ids = materialize(
        stored_channel_ids(store.read(DOCUMENTS, missing_ok=True)), "known-ids"
    )

    def enqueue_batch(_epoch_id: int, batch_df: DataFrame) -> None:
        requests_df = filter_harvest_requests(batch_df)
        queue_table = queue.table(HARVEST_QUEUE)
        seen_ids = stored_ids.union(
            queue_table.read(missing_ok=True).select("channel_id")
        )
        seen_ids = find_conflicting_keys(
            seen_ids, requests_df, ["channel_id"], requests_df.count()
        )
        queue_table.append(
            rows_to_insert(requests_df, seen_ids, "channel_id", ["request_no"])
        )

    return stream_tables([requests], enqueue_batch, checkpoint)


def migrate_documents(
    documents: ParquetTable, warehouse: Catalog, checkpoint: str
) -> DataStreamWriter:
    """Stream documents into all four warehouse tables, keeping the first valid record per key."""

    def migrate_batch(_epoch_id: int, batch_df: DataFrame) -> None:
        def load_entity(entity: Entity) -> None:
            insert_records(
                warehouse, entity, explode_section(batch_df, entity), ["doc_no", "pos"]
            )

        map_concurrently(warehouse.spark, load_entity, ENTITIES)

    return stream_tables([documents], migrate_batch, checkpoint)


def load_comments(
    responses: ParquetTable, warehouse: Catalog, checkpoint: str
) -> DataStreamWriter:
    """Load comments as responses arrive, keeping the first valid record for each comment."""
    arrival_order = ["landed_at", "batch_id", "request_id", "pos"]

    def load_batch(_epoch_id: int, batch_df: DataFrame) -> None:
        warehouse.record_rejects(
            COMMENT_ENDPOINT.table, extract_rejects(batch_df, COMMENT_ENDPOINT)
        )
        records_df = explode_records(batch_df, COMMENT_ENDPOINT, "landed_at")
        insert_records(warehouse, COMMENTS, records_df, arrival_order)

    return stream_tables([responses], load_batch, checkpoint)
