"""The ten predefined menu queries. Grouping by channel name combines channels that share a name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, desc, desc_nulls_first

from channelmill.analytics.joins import with_channel_name
from channelmill.functions.numbers import format_mean, decimal_sum
from channelmill.functions.times import is_in_year

DEFAULT_YEAR = 2022


def video_channel_ids(videos: DataFrame) -> DataFrame:
    """Return each video's title and channel ID, whether or not that channel is stored."""
    return videos.select("video_name", "channel_id")


def channels_by_video_count(channels: DataFrame) -> DataFrame:
    """Return all channels sorted by reported video count, descending with nulls first."""
    sorted_channels = channels.orderBy(desc_nulls_first("total_videos"), "channel_id")
    return sorted_channels.select("channel_name", "total_videos")


def videos_of_top_channels(
    videos: DataFrame, channels: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` videos ranked by their channel's view count rather than their own."""
    return (
        videos.join(channels.where("channel_views IS NOT NULL"), "channel_id")
        .orderBy(desc("channel_views"), "video_id")
        .select("channel_views", "channel_name", "video_name")
        .limit(k)
    )


def comment_listing(
    comments: DataFrame, videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return each non-null comment text with its video title and channel name."""
    return (
        comments.where("comment_text IS NOT NULL")
        .join(with_channel_name(videos, channels), "video_id")
        .select("channel_name", "video_name", "comment_text")
    )


def videos_by_likes(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Return videos with a non-null like count and their channel names, most liked first."""
    return (
        with_channel_name(videos.where("like_count IS NOT NULL"), channels)
        .orderBy(desc("like_count"), "video_id")
        .select("video_name", "channel_name", "like_count")
    )


def video_likes(videos: DataFrame) -> DataFrame:
    """Return each video's like count. Hidden like counts remain null."""
    return videos.select("like_count", "video_name")


def channel_views(channels: DataFrame) -> DataFrame:
    """Return each channel's view count as reported by the API."""
    return channels.select("channel_name", "channel_views")


def videos_in_year(
    videos: DataFrame, channels: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the videos published in `year`, with their channel names."""
    year_videos = with_channel_name(
        videos.where(is_in_year(col("published_at"), year)), channels
    )
    return year_videos.select("video_name", "published_at", "channel_name")


def avg_duration(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """The exact mean video duration per channel name, in seconds, as text with four places."""
    channel_totals = videos.groupBy("channel_id").agg(
        decimal_sum(col("duration")).alias("seconds"),
        count("duration").alias("n_timed"),
    )
    return (
        with_channel_name(channel_totals, channels)
        .groupBy("channel_name")
        .agg(format_mean(F.sum("seconds"), F.sum("n_timed")).alias("avg_duration"))
    )


def most_commented_channel(
    comments: DataFrame, videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return the channel name with the most stored comments, breaking ties by ascending name."""
    comment_counts = (
        comments.groupBy("video_id")
        .count()
        .join(videos, "video_id")
        .groupBy("channel_id")
        .agg(F.sum("count").alias("count"))
    )
    return (
        with_channel_name(comment_counts, channels)
        .groupBy("channel_name")
        .agg(F.sum("count").alias("num_comments"))
        .orderBy(desc("num_comments"), asc_nulls_first("channel_name"))
        .limit(1)
    )
