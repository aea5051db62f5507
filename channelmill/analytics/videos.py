"""Reports with one row per video or per video segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    lit,
    nullif,
    row_number,
    when,
    zeroifnull,
)

from channelmill.analytics.joins import (
    filter_to_stored_channels,
    with_channel_name,
    with_comment_count,
)
from channelmill.functions.numbers import safe_divide, decimal_sum
from channelmill.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, micros_between
from channelmill.operators.frames import union_all
from channelmill.operators.groups import exact_median, top_k_per_key

SHORT_VIDEO_SECONDS = 60
MEDIUM_VIDEO_SECONDS = 1200


def join_videos_with_channel_names(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Join each video to its channel name, dropping videos whose channel is not stored."""
    joined = with_channel_name(videos, channels)
    return joined.select("video_id", "video_name", "channel_id", "channel_name")


def get_top_videos(
    videos: DataFrame, channels: DataFrame, metric_col: str, k: int = 10
) -> DataFrame:
    """Return the top `k` videos of stored channels by `metric_col`; ties sort by ascending ID."""
    sort_cols = [desc(metric_col), "video_id"]
    candidates = with_channel_name(videos.where(isnotnull(metric_col)), channels)
    top_videos = candidates.orderBy(*sort_cols).limit(k)
    # An unpartitioned window is safe here because the input is already limited to k rows.
    rank = row_number().over(Window.orderBy(*sort_cols))
    return top_videos.select(
        "video_id", rank.alias("place"), "video_name", "channel_name", metric_col
    )


def get_top_videos_per_channel(
    videos: DataFrame, channels: DataFrame, k: int = 3
) -> DataFrame:
    """Return each channel's `k` most viewed videos and their share of its total video views."""
    videos_with_views = videos.where("view_count IS NOT NULL")
    totals = videos_with_views.groupBy("channel_id").agg(
        decimal_sum(col("view_count")).alias("total")
    )
    view_share = safe_divide(col("view_count"), col("total")).alias("view_share")
    return (
        top_k_per_key(
            videos_with_views, ["channel_id"], [desc("view_count"), "video_id"], k
        )
        .join(filter_to_stored_channels(totals, channels), "channel_id")
        .select(
            "channel_id", "place", "video_id", "video_name", "view_count", view_share
        )
    )


def count_comments_per_video(
    comments: DataFrame, videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Count the stored comments on each video that belongs to a stored channel."""
    comment_counts = with_comment_count(with_channel_name(videos, channels), comments)
    return comment_counts.select("video_id", "video_name", "channel_name", "n_comments")


def compute_comment_delay(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Summarize comment delays per video. Comments that predate it count only toward `n_early`."""
    delay = micros_between(col("published_at"), col("comment_published_at"))
    # Repartition to avoid skew: Spark would otherwise reuse the join's partitioning and
    # aggregate all comments on a hot video in a single task.
    delay_histogram = (
        comments.where("comment_published_at IS NOT NULL")
        .join(videos.where("published_at IS NOT NULL"), "video_id")
        .select("video_id", greatest(delay, lit(-1)).alias("delay"))
        .repartition("video_id", "delay")
        .groupBy("video_id", "delay")
        .count()
        .withColumn("n_timely", when(col("delay") >= 0, col("count")).otherwise(0))
    )
    first_day_count = when(col("delay") < MICROS_PER_DAY, col("n_timely")).otherwise(0)
    totals = delay_histogram.groupBy("video_id").agg(
        F.sum(col("count") - col("n_timely")).alias("n_early"),
        F.sum("n_timely").alias("n_comments"),
        F.sum(first_day_count).alias("n_first_day"),
        (F.min(nullif("delay", lit(-1))) / MICROS_PER_HOUR).alias("first_delay_hours"),
    )
    medians = exact_median(delay_histogram, "video_id", "delay", "n_timely").select(
        "video_id", (col("median") / MICROS_PER_HOUR).alias("median_delay_hours")
    )
    return totals.join(medians, "video_id", "left")


def compute_engagement_by_duration(videos: DataFrame) -> DataFrame:
    """Aggregate views, likes and captions by year and duration band, labeling subtotals 'all'."""
    duration = col("duration")
    duration_band = (
        when(duration.isNull(), "unknown")
        .when(duration <= SHORT_VIDEO_SECONDS, "short")
        .when(duration <= MEDIUM_VIDEO_SECONDS, "medium")
        .otherwise("long")
    )
    year = coalesce(F.year("published_at").cast("string"), lit("unknown"))
    has_likes_and_views = isnotnull("like_count") & isnotnull("view_count")
    segment_totals = videos.groupBy(
        year.alias("publication_year"), duration_band.alias("duration_band")
    ).agg(
        count("*").alias("n_videos"),
        count_if(col("caption_status") == "true").alias("n_captioned"),
        count("view_count").alias("n_viewed"),
        decimal_sum(col("view_count")).alias("views"),
        decimal_sum(when(has_likes_and_views, col("like_count"))).alias("rated_likes"),
        decimal_sum(when(has_likes_and_views, col("view_count"))).alias("rated_views"),
    )
    metrics = [
        zeroifnull(F.sum("n_videos")).alias("n_videos"),
        zeroifnull(F.sum("n_captioned")).alias("n_captioned"),
        safe_divide(F.sum("views"), F.sum("n_viewed")).alias("avg_views"),
        safe_divide(F.sum("rated_likes"), F.sum("rated_views")).alias("like_rate"),
    ]
    # Apply grouping sets to the few pre-aggregated rows to avoid expanding every video row.
    # Compute the grand total separately because cube() returns no total row for empty input.
    dimensions = ["publication_year", "duration_band"]
    subtotals = segment_totals.groupingSets(
        [dimensions, dimensions[:1], dimensions[1:]], *dimensions
    ).agg(*metrics)
    return union_all([subtotals, segment_totals.agg(*metrics)]).fillna("all")
