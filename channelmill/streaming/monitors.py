"""Streaming harvest monitors: channel stats, API errors, listing progress and missing comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, when
from pyspark.sql.streaming import DataStreamWriter

from channelmill.entities import CHANNELS
from channelmill.functions.times import hour_start
from channelmill.operators.extraction import (
    explode_records,
    filter_successful_pages,
    item_count,
)
from channelmill.operators.groups import first_per_key
from channelmill.operators.listings import page_headers, progress
from channelmill.operators.validation import get_valid_records
from channelmill.sources.endpoints import (
    CHANNEL_ENDPOINT,
    COMMENT_ENDPOINT,
    COMMENTS_PER_VIDEO,
    ENDPOINTS,
    LISTING_KEY,
    PAGE_KEY,
    QUOTA_EXCEEDED,
    UPLOAD_ENDPOINT,
    VIDEO_ENDPOINT,
    Endpoint,
)
from channelmill.sources.tables import ParquetTable
from channelmill.streaming.runtime import stream_tables
from channelmill.streaming.summaries import IncrementalSummary, UpsertTable

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"
COMMENTS_DUE_WITHIN = "INTERVAL 1 HOUR"

# Columns that order a channel's stats snapshots from oldest to newest.
SNAPSHOT_ORDER = ["fetched_at", "batch_id"]


def channel_stats_table(spark: SparkSession, location: str) -> UpsertTable:
    schema = (
        "channel_id string, channel_name string, channel_views bigint, total_videos bigint, "
        "fetched_at timestamp_ntz, batch_id bigint"
    )
    return UpsertTable(
        spark, f"{location}/summary", schema, ["channel_id"], SNAPSHOT_ORDER
    )


def latest_channel_stats(
    channel_responses: ParquetTable, location: str
) -> DataStreamWriter:
    """Upsert each channel's latest valid name and counters by fetch time, in any arrival order.

    The table resolves the latest snapshot on read, so a micro-batch only reads its own rows.
    """
    table = channel_stats_table(channel_responses.spark, location)

    def upsert_batch(epoch_id: int, batch_df: DataFrame) -> None:
        records_df = explode_records(batch_df, CHANNEL_ENDPOINT, "fetched_at").where(
            "pos = 0"
        )
        order_by = [*map(desc, SNAPSHOT_ORDER)]
        latest_df = first_per_key(
            get_valid_records(records_df, CHANNELS), ["channel_id"], order_by
        )
        table.upsert(latest_df, epoch_id)

    return stream_tables([channel_responses], upsert_batch, f"{location}/checkpoint")


def _select_call_facts(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    return responses.select(
        lit(endpoint.table).alias("endpoint"),
        *PAGE_KEY,
        hour_start(col("fetched_at")).alias("hour_start"),
        "error",
        expr(f"landed_at > fetched_at + {LATENESS_THRESHOLD}").alias("late"),
        col("fetched_at").cast("date").alias("day"),
    )


def _errors_per_hour(calls: DataFrame) -> DataFrame:
    return calls.groupBy("endpoint", "hour_start").agg(
        count("*").alias("n_responses"),
        count("error").alias("n_failed"),
        count_if(col("error") == QUOTA_EXCEEDED).alias("n_quota"),
        count_if("late").alias("n_late"),
    )


# Counts of calls, failures, quota errors and late arrivals per endpoint and fetch hour.
HOURLY_ERRORS = IncrementalSummary(
    endpoints=ENDPOINTS,
    facts=_select_call_facts,
    period="day",
    key=["endpoint", "hour_start"],
    summarize=_errors_per_hour,
    schema=(
        "endpoint string, hour_start timestamp_ntz, n_responses bigint, n_failed bigint, "
        "n_quota bigint, n_late bigint"
    ),
    additive=True,
)

# Running page and item counts for each uploads listing, and the time it first became complete.
LISTING_PROGRESS = IncrementalSummary(
    endpoints=[UPLOAD_ENDPOINT],
    facts=page_headers,
    period="batch_id",
    key=LISTING_KEY,
    summarize=progress,
    schema=(
        "batch_id bigint, request_id string, n_pages bigint, n_items bigint, "
        "completed_at timestamp_ntz"
    ),
)


def _select_fetch_facts(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    return filter_successful_pages(responses, endpoint).select(
        lit(endpoint.table).alias("endpoint"),
        *PAGE_KEY,
        col("request_id").alias("video_id"),
        "fetched_at",
        item_count(endpoint).alias("n_items"),
    )


def _pair_fetches(fetches: DataFrame) -> DataFrame:
    is_video = col("endpoint") == VIDEO_ENDPOINT.table
    in_window = f"comments_at BETWEEN video_fetched_at AND video_fetched_at + {COMMENTS_DUE_WITHIN}"
    return (
        fetches.groupBy("batch_id", "video_id")
        .agg(
            F.max(when(is_video, col("fetched_at"))).alias("video_fetched_at"),
            F.max(when(~is_video, col("fetched_at"))).alias("comments_at"),
            F.max(when(~is_video, col("n_items"))).alias("n_items"),
        )
        .where("video_fetched_at IS NOT NULL")
        .selectExpr(
            "batch_id",
            "video_id",
            "video_fetched_at",
            f"CASE WHEN {in_window} THEN comments_at END AS comments_fetched_at",
            f"CASE WHEN {in_window} THEN least(n_items, {COMMENTS_PER_VIDEO}) END AS n_threads",
        )
    )


# Each video response matched to the comment response fetched within COMMENTS_DUE_WITHIN after it.
# A video appears as unmatched as soon as it arrives, and is updated when its comment response does.
VIDEO_PAIRS = IncrementalSummary(
    endpoints=[VIDEO_ENDPOINT, COMMENT_ENDPOINT],
    facts=_select_fetch_facts,
    period="batch_id",
    key=["batch_id", "video_id"],
    summarize=_pair_fetches,
    schema=(
        "batch_id bigint, video_id string, video_fetched_at timestamp_ntz, "
        "comments_fetched_at timestamp_ntz, n_threads int"
    ),
)
