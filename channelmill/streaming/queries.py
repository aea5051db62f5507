"""Replay each streaming job over the tables in `data_dir`, restarting after every increment.

Each job writes to a temporary location, and its output is read back and returned.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from channelmill.entities import COMMENTS, ENTITIES
from channelmill.functions.times import epoch_micros
from channelmill.operators.frames import union_all
from channelmill.sources.catalog import (
    DOCUMENTS,
    HARVEST_QUEUE,
    REQUESTS,
    WAREHOUSE_TABLES,
    Catalog,
)
from channelmill.sources.endpoints import CHANNEL_ENDPOINT, COMMENT_ENDPOINT
from channelmill.sources.scratch import create_scratch_folder
from channelmill.streaming import loads, monitors
from channelmill.streaming.replay import replay
from channelmill.streaming.summaries import IncrementalSummary


def _landing_time() -> Column:
    return epoch_micros(col("landed_at"))


def _replay_summary(
    spark: SparkSession, data_dir: str, summary: IncrementalSummary
) -> DataFrame:
    location = create_scratch_folder(spark, "summary")
    replay(
        Catalog(spark, data_dir),
        [endpoint.table for endpoint in summary.endpoints],
        _landing_time(),
        lambda *tables: summary.job(tables, location),
    )
    return summary.table(spark, location).read()


def stream_new_channel_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the harvest queue, which holds the first request for each new channel."""
    source = Catalog(spark, data_dir)
    queue = Catalog.temporary(spark)
    checkpoint = create_scratch_folder(spark, "progress")
    replay(
        source,
        [REQUESTS],
        col("request_no"),
        lambda requests: loads.queue_new_channels(requests, source, queue, checkpoint),
    )
    return queue.read(HARVEST_QUEUE, missing_ok=True)


def stream_migrate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate documents in arrival order and return the inserted rows with their lineage."""
    source = Catalog(spark, data_dir)
    warehouse = source.working_copy(*WAREHOUSE_TABLES)
    checkpoint = create_scratch_folder(spark, "progress")
    replay(
        source,
        [DOCUMENTS],
        col("doc_no"),
        lambda documents: loads.migrate_documents(documents, warehouse, checkpoint),
    )
    return union_all(
        warehouse.read(entity.table)
        .where("origin.doc_no IS NOT NULL")
        .select(
            lit(entity.table).alias("table_name"),
            col(entity.key).alias("record_key"),
            "origin.doc_no",
            "origin.pos",
            col(entity.name_field).alias("record_name"),
        )
        for entity in ENTITIES
    )


def stream_load_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load responses in arrival order and return the inserted comments with their batch IDs."""
    source = Catalog(spark, data_dir)
    warehouse = source.working_copy(COMMENTS.table)
    checkpoint = create_scratch_folder(spark, "progress")
    replay(
        source,
        [COMMENT_ENDPOINT.table],
        _landing_time(),
        lambda responses: loads.load_comments(responses, warehouse, checkpoint),
    )
    inserted_df = warehouse.read(COMMENTS.table).where("origin.batch_id IS NOT NULL")
    return inserted_df.select(*COMMENTS.fields, "origin.batch_id")


def stream_latest_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's most recently fetched name and counters."""
    location = create_scratch_folder(spark, "summary")
    replay(
        Catalog(spark, data_dir),
        [CHANNEL_ENDPOINT.table],
        _landing_time(),
        lambda responses: monitors.latest_channel_stats(responses, location),
    )
    return monitors.channel_stats_table(spark, location).read().drop("batch_id")


def stream_hourly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls, failures, quota errors and late arrivals per endpoint and hour."""
    return _replay_summary(spark, data_dir, monitors.HOURLY_ERRORS)


def stream_listing_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploads listing's page and item counts and its first completion time."""
    return _replay_summary(spark, data_dir, monitors.LISTING_PROGRESS)


def stream_pair_video_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video response with its comment response, if fetched within the next hour."""
    return _replay_summary(spark, data_dir, monitors.VIDEO_PAIRS)
