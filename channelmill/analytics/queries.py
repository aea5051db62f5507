"""Query entry points that run each question and report against the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from channelmill.analytics import (
    audience,
    audits,
    channels,
    history,
    questions,
    sketches,
    tags,
    videos,
)
from channelmill.analytics.questions import DEFAULT_YEAR
from channelmill.sources.catalog import DOCUMENTS, WAREHOUSE_TABLES, read_tables
from channelmill.sources.endpoints import CHANNEL_ENDPOINT, VIDEO_ENDPOINT
from channelmill.sources.scratch import create_scratch_folder
from channelmill.sources.tables import ParquetTable

VIDEO_TABLES = ("videos", "channels")
COMMENT_TABLES = ("video_comments", "videos", "channels")


def video_channel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: list each video's title and channel ID."""
    return questions.video_channel_ids(*read_tables(spark, data_dir, "videos"))


def channels_by_video_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2: list all channels sorted by reported video count."""
    return questions.channels_by_video_count(*read_tables(spark, data_dir, "channels"))


def videos_of_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3: list the top ten videos ranked by their channel's view count."""
    return questions.videos_of_top_channels(
        *read_tables(spark, data_dir, *VIDEO_TABLES)
    )


def comment_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 4: list each comment with its video title and channel name."""
    return questions.comment_listing(*read_tables(spark, data_dir, *COMMENT_TABLES))


def videos_by_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 5: list videos with a non-null like count, most liked first."""
    return questions.videos_by_likes(*read_tables(spark, data_dir, *VIDEO_TABLES))


def video_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 6: list each video's like count."""
    return questions.video_likes(*read_tables(spark, data_dir, "videos"))


def channel_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 7: list each channel's reported view count."""
    return questions.channel_views(*read_tables(spark, data_dir, "channels"))


def videos_in_year(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Question 8: list the videos published in a given year, with their channel names."""
    return questions.videos_in_year(*read_tables(spark, data_dir, *VIDEO_TABLES), year)


def avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 9: the mean video duration per channel name, as text."""
    return questions.avg_duration(*read_tables(spark, data_dir, *VIDEO_TABLES))


def most_commented_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 10: find the channel name with the most stored comments."""
    return questions.most_commented_channel(
        *read_tables(spark, data_dir, *COMMENT_TABLES)
    )


def videos_with_channel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each video with its channel name."""
    return videos.join_videos_with_channel_names(
        *read_tables(spark, data_dir, *VIDEO_TABLES)
    )


def most_viewed_videos(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top videos by view count."""
    return videos.get_top_videos(
        *read_tables(spark, data_dir, *VIDEO_TABLES), "view_count", k
    )


def most_liked_videos(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top videos by like count."""
    return videos.get_top_videos(
        *read_tables(spark, data_dir, *VIDEO_TABLES), "like_count", k
    )


def most_commented_videos(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top videos by reported comment count, which includes unharvested comments."""
    return videos.get_top_videos(
        *read_tables(spark, data_dir, *VIDEO_TABLES), "comment_count", k
    )


def top_videos_per_channel(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return each channel's most viewed videos and their share of its total video views."""
    return videos.get_top_videos_per_channel(
        *read_tables(spark, data_dir, *VIDEO_TABLES), k
    )


def comments_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored comments per video."""
    return videos.count_comments_per_video(
        *read_tables(spark, data_dir, *COMMENT_TABLES)
    )


def comment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between each video's publication and its comments."""
    return videos.compute_comment_delay(
        *read_tables(spark, data_dir, "video_comments", "videos")
    )


def engagement_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, likes and captions by duration and publication year, with subtotals."""
    return videos.compute_engagement_by_duration(
        *read_tables(spark, data_dir, "videos")
    )


def likes_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum video likes per channel."""
    return channels.sum_likes_per_channel(*read_tables(spark, data_dir, *VIDEO_TABLES))


def avg_duration_by_channel_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average video duration as a number, grouped by channel ID rather than name."""
    return channels.compute_avg_duration_by_channel_id(
        *read_tables(spark, data_dir, *VIDEO_TABLES)
    )


def channels_active_in_year(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """List the channels that published a video in a given year."""
    return channels.get_channels_active_in_year(
        *read_tables(spark, data_dir, *VIDEO_TABLES), year
    )


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each channel's playlists, videos and comments in one row."""
    return channels.build_channel_scorecard(
        *read_tables(spark, data_dir, *WAREHOUSE_TABLES)
    )


def monthly_channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uploads and comments per channel and month, with a running total and monthly change."""
    return channels.compute_monthly_channel_activity(
        *read_tables(spark, data_dir, *COMMENT_TABLES)
    )


def upload_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how regularly each channel publishes videos."""
    return channels.upload_cadence(*read_tables(spark, data_dir, *VIDEO_TABLES))


def tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage counts and view statistics per tag."""
    return tags.compute_tag_performance(*read_tables(spark, data_dir, "videos"))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring tag pairs and compute their lift."""
    return tags.compute_tag_pairs(*read_tables(spark, data_dir, "videos"))


def comment_spam_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect comments that the same author posted across many channels."""
    return audience.detect_spam_campaigns(
        *read_tables(spark, data_dir, *COMMENT_TABLES)
    )


def commenter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each channel's monthly cohorts of new commenters."""
    return audience.compute_commenter_retention(
        *read_tables(spark, data_dir, *COMMENT_TABLES)
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of channels that share commenters."""
    return audience.compute_audience_overlap(
        *read_tables(spark, data_dir, *COMMENT_TABLES)
    )


def audience_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of channels linked by regular commenters."""
    return audience.find_audience_components(
        *read_tables(spark, data_dir, *COMMENT_TABLES)
    )


def channel_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each channel using a random walk on the channel-commenter graph."""
    return audience.compute_channel_influence(
        *read_tables(spark, data_dir, *COMMENT_TABLES)
    )


def migration_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's harvested records that are not yet in the warehouse."""
    return audits.compute_migration_backlog(
        *read_tables(spark, data_dir, DOCUMENTS, *WAREHOUSE_TABLES)
    )


def stale_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse values in each column that differ from newer documents."""
    return audits.audit_stale_columns(
        *read_tables(spark, data_dir, DOCUMENTS, *WAREHOUSE_TABLES)
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse rows whose parent record is missing."""
    return audits.find_orphan_records(*read_tables(spark, data_dir, *WAREHOUSE_TABLES))


def harvest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's reported video and comment counts with the stored counts."""
    return audits.compute_harvest_coverage(
        *read_tables(spark, data_dir, *COMMENT_TABLES)
    )


def channel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each channel's name history across batches."""
    tables = read_tables(spark, data_dir, DOCUMENTS, CHANNEL_ENDPOINT.table)
    return history.build_channel_name_history(*tables)


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's view growth rate between consecutive fetches."""
    return history.compute_video_view_growth(
        *read_tables(spark, data_dir, VIDEO_ENDPOINT.table)
    )


def approx_channel_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct commenters per channel."""
    return sketches.estimate_channel_audience(
        *read_tables(spark, data_dir, *COMMENT_TABLES)
    )


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches, then estimate distinct commenters per month and trailing year."""
    location = sketch_dir or create_scratch_folder(spark, "sketches")
    sketch_table = ParquetTable(spark, location, sketches.MONTHLY_SKETCH_SCHEMA)
    sketch_table.replace(
        sketches.build_monthly_sketches(*read_tables(spark, data_dir, "video_comments"))
    )
    return sketches.estimate_rolling_reach(sketch_table.read())


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of views per publication year."""
    return sketches.estimate_view_quantiles(*read_tables(spark, data_dir, "videos"))


def approx_heavy_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the authors who account for at least 0.1% of all comments."""
    return sketches.find_heavy_commenters(
        *read_tables(spark, data_dir, "video_comments")
    )
