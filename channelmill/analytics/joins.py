"""Shared joins from comments to videos and from videos to channels. Orphan rows are dropped.

The join keys can be heavily skewed: one video may account for a large share of all comments, and
one channel for a large share of all videos. Reports therefore aggregate before joining where
possible. The joins here are plain equi-joins that read directly from a shuffle, so adaptive query
execution (AQE) can split their skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count


def with_channel_name(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Add `channel_name` by joining on `channel_id`, dropping rows with no matching channel."""
    return df.join(channels.select("channel_id", "channel_name"), "channel_id")


def filter_to_stored_channels(df: DataFrame, channels: DataFrame) -> DataFrame:
    return df.join(channels.select("channel_id"), "channel_id", "left_semi")


def with_channel_id(df: DataFrame, videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Add `channel_id` by joining on `video_id`, dropping rows with no matching video or channel."""
    video_channels = filter_to_stored_channels(
        videos.select("video_id", "channel_id"), channels
    )
    return df.join(video_channels, "video_id")


def with_comment_count(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Add `n_comments`, the number of stored comments for each video."""
    counts = comments.groupBy("video_id").agg(count("*").alias("n_comments"))
    return videos.join(counts, "video_id", "left").fillna({"n_comments": 0})


def get_authored_comments(
    comments: DataFrame, videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return comments with a non-null author and a matching channel, adding `channel_id`."""
    return with_channel_id(
        comments.where("comment_author IS NOT NULL"), videos, channels
    )


def aggregate_author_activity(
    comments: DataFrame, videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Count comments per `channel_id` and `comment_author` as `n_comments`."""
    return (
        get_authored_comments(comments, videos, channels)
        .groupBy("channel_id", "comment_author")
        .agg(count("*").alias("n_comments"))
    )
