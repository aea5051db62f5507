"""Change tracking across batches. Rows are deduplicated per key and batch before windowing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lag, lead, row_number, try_subtract

from channelmill.entities import CHANNELS
from channelmill.functions.conversions import parse_counter
from channelmill.functions.numbers import safe_divide
from channelmill.functions.times import MICROS_PER_DAY, micros_between
from channelmill.operators.documents import explode_section
from channelmill.operators.extraction import explode_records, filter_successful_pages
from channelmill.sources.endpoints import CHANNEL_ENDPOINT, VIDEO_ENDPOINT


def build_channel_name_history(
    documents: DataFrame, channel_responses: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of channel names, with each version's start and end batch."""
    columns = ["channel_id", "batch_id", "channel_name"]
    window = Window.partitionBy("channel_id").orderBy("batch_id")
    return (
        explode_section(documents, CHANNELS)
        .select(*columns)
        .unionByName(
            explode_records(channel_responses, CHANNEL_ENDPOINT).select(*columns)
        )
        .dropna()
        .groupBy("channel_id", "batch_id")
        .agg(F.min("channel_name").alias("channel_name"))
        .withColumn("name_before", lag("channel_name").over(window))
        .where("NOT channel_name <=> name_before")
        .select(
            "channel_id",
            row_number().over(window).alias("version_no"),
            "channel_name",
            col("batch_id").alias("from_batch_id"),
            lead("batch_id").over(window).alias("to_batch_id"),
        )
    )


def compute_video_view_growth(video_responses: DataFrame) -> DataFrame:
    """Compute each video's view growth between consecutive snapshots, in total and per day."""
    views = parse_counter(
        get(f"response.items.{VIDEO_ENDPOINT.paths['view_count']}", 0)
    )
    snapshots = (
        filter_successful_pages(video_responses, VIDEO_ENDPOINT)
        .withColumnRenamed("request_id", "video_id")
        .select("video_id", "batch_id", "fetched_at", views.alias("view_count"))
        .where("view_count IS NOT NULL")
        .distinct()
    )
    window = Window.partitionBy("video_id").orderBy("batch_id")
    views_gained = try_subtract("view_count", lag("view_count").over(window))
    days = (
        micros_between(lag("fetched_at").over(window), col("fetched_at"))
        / MICROS_PER_DAY
    )
    return snapshots.select(
        "video_id",
        "batch_id",
        lag("batch_id").over(window).alias("previous_batch_id"),
        "view_count",
        views_gained.alias("views_gained"),
        safe_divide(views_gained, days).alias("views_per_day"),
    ).where("previous_batch_id IS NOT NULL")
