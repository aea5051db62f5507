"""Per-channel and per-channel-month reports, keyed by ID so same-name channels are not merged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    when,
)

from channelmill.analytics.joins import with_channel_name, with_comment_count
from channelmill.analytics.questions import DEFAULT_YEAR
from channelmill.functions.numbers import safe_divide, decimal_sum
from channelmill.functions.times import (
    MICROS_PER_DAY,
    epoch_micros,
    is_in_year,
    month_start,
    week_number,
)
from channelmill.operators.groups import exact_median
from channelmill.sources.scratch import materialize


def sum_likes_per_channel(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Sum video likes per channel and count the videos with a hidden (null) like count."""
    totals = videos.groupBy("channel_id").agg(
        F.sum("like_count").alias("total_likes"),
        count("*").alias("n_videos"),
        count_if(isnull("like_count")).alias("n_hidden"),
    )
    report = with_channel_name(totals, channels)
    return report.select(
        "channel_id", "channel_name", "total_likes", "n_videos", "n_hidden"
    )


def compute_avg_duration_by_channel_id(
    videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute each channel's average video duration in seconds, ignoring null durations."""
    averages = videos.groupBy("channel_id").agg(
        count("duration").alias("n_timed"), avg("duration").alias("avg_duration")
    )
    report = with_channel_name(averages, channels)
    return report.select("channel_id", "channel_name", "n_timed", "avg_duration")


def get_channels_active_in_year(
    videos: DataFrame, channels: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the distinct channels that published a video in `year`."""
    active = (
        videos.where(is_in_year(col("published_at"), year))
        .select("channel_id")
        .distinct()
    )
    return with_channel_name(active, channels)


def _join_channel_metrics(
    channels: DataFrame, playlists: DataFrame, *metric_dfs: DataFrame
) -> DataFrame:
    """Left join playlist counts and `metric_dfs` onto channels, filling null counts with 0."""
    report = channels
    playlist_counts = playlists.groupBy("channel_id").agg(
        count("*").alias("n_playlists")
    )
    for metric_df in (playlist_counts, *metric_dfs):
        report = report.join(metric_df, "channel_id", "left")
    return report.fillna(0, [name for name in report.columns if name.startswith("n_")])


def build_channel_overview(
    channels: DataFrame,
    playlists: DataFrame,
    videos: DataFrame,
    comments: DataFrame,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Summarise the metrics from the predefined questions in one row per channel."""
    video_metrics = (
        with_comment_count(videos, comments)
        .groupBy("channel_id")
        .agg(
            count("*").alias("n_videos"),
            count_if(is_in_year(col("published_at"), year)).alias(f"n_videos_{year}"),
            avg("duration").alias("avg_duration"),
            F.sum("n_comments").alias("n_comments"),
        )
    )
    channel_info = channels.select("channel_id", "channel_name", "channel_views")
    return _join_channel_metrics(channel_info, playlists, video_metrics)


def build_channel_scorecard(
    channels: DataFrame, playlists: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Build a per-channel scorecard of publishing, audience and engagement metrics.

    Each table is aggregated by channel before the metrics are joined, to avoid join fan-out.
    """
    both_not_null = isnotnull("like_count") & isnotnull("view_count")
    likes, views = (
        decimal_sum(when(both_not_null, col(c))) for c in ("like_count", "view_count")
    )
    video_metrics = videos.groupBy("channel_id").agg(
        count("*").alias("n_videos"),
        F.sum("view_count").alias("total_views"),
        safe_divide(likes, views).alias("like_rate"),
        F.max("published_at").alias("last_published_at"),
    )
    comment_metrics = (
        comments.join(videos, "video_id")
        .groupBy("channel_id")
        .agg(
            count("*").alias("n_comments"),
            count_distinct("comment_author").alias("n_commenters"),
        )
    )
    channel_names = channels.select("channel_id", "channel_name")
    return _join_channel_metrics(
        channel_names, playlists, video_metrics, comment_metrics
    ).select(
        "channel_id",
        "channel_name",
        "n_playlists",
        "n_videos",
        "n_comments",
        "n_commenters",
        "total_views",
        "like_rate",
        "last_published_at",
    )


def compute_monthly_channel_activity(
    comments: DataFrame, videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Count uploads and comments per channel and month.

    Also returns a running total of uploads and the month-over-month change in comments.
    """
    uploads = videos.where("published_at IS NOT NULL").select(
        "channel_id",
        month_start(col("published_at")).alias("month_start"),
        lit(1).alias("n_videos"),
        lit(0).alias("n_comments"),
    )
    comment_counts = (
        comments.where("comment_published_at IS NOT NULL")
        .groupBy(
            "video_id", month_start(col("comment_published_at")).alias("month_start")
        )
        .agg(count("*").alias("n_comments"))
        .join(videos, "video_id")
        .select("channel_id", "month_start", lit(0).alias("n_videos"), "n_comments")
    )
    monthly_totals = (
        uploads.unionByName(comment_counts)
        .groupBy("channel_id", "month_start")
        .agg(
            F.sum("n_videos").alias("n_videos"), F.sum("n_comments").alias("n_comments")
        )
    )
    window = Window.partitionBy("channel_id").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(window) == add_months(
        "month_start", -1
    )
    prev_comments = when(
        is_consecutive_month, lag("n_comments").over(window)
    ).otherwise(0)
    return with_channel_name(monthly_totals, channels).select(
        *monthly_totals.columns,
        F.sum("n_videos").over(window).alias("videos_to_date"),
        (col("n_comments") - prev_comments).alias("comment_change"),
    )


def upload_cadence(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute each channel's median and longest upload gap, and its longest weekly streak.

    Videos are sorted only within a week. Cross-week gaps and streaks are derived from one row per
    week, so the channel-level window is bounded by the number of weeks even for skewed channels.
    """
    uploads = videos.where(
        "channel_id IS NOT NULL AND published_at IS NOT NULL"
    ).select(
        "channel_id",
        week_number(col("published_at")).alias("week"),
        epoch_micros(col("published_at")).alias("time"),
    )
    active_weeks = materialize(_compute_weekly_upload_streaks(uploads), "upload-weeks")
    gap_counts = (
        _compute_intra_week_gaps(uploads)
        .unionByName(active_weeks.select("channel_id", "gap", lit(1).alias("n")))
        .where("gap IS NOT NULL AND n > 0")
        .groupBy("channel_id", "gap")
        .agg(F.sum("n").alias("n"))
    )
    streaks = (
        active_weeks.groupBy("channel_id", "streak")
        .count()
        .groupBy("channel_id")
        .agg(F.max("count").cast("int").alias("longest_streak_weeks"))
    )
    totals = gap_counts.groupBy("channel_id").agg(
        (F.sum("n") + 1).alias("n_videos"), F.max("gap").alias("longest")
    )
    return (
        totals.join(exact_median(gap_counts, "channel_id", "gap", "n"), "channel_id")
        .join(with_channel_name(streaks, channels), "channel_id")
        .select(
            "channel_id",
            "n_videos",
            (col("median") / MICROS_PER_DAY).alias("median_gap_days"),
            (col("longest") / MICROS_PER_DAY).alias("longest_gap_days"),
            "longest_streak_weeks",
        )
    )


def _compute_weekly_upload_streaks(uploads: DataFrame) -> DataFrame:
    """Return one row per channel and active week.

    `gap` is the time from the previous upload to the week's first upload. `streak` is a
    gaps-and-islands group ID shared by consecutive weeks.
    """
    window = Window.partitionBy("channel_id").orderBy("week")
    return (
        uploads.groupBy("channel_id", "week")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
        .select(
            "channel_id",
            (col("first") - lag("last").over(window)).alias("gap"),
            (col("week") - row_number().over(window)).alias("streak"),
        )
    )


def _compute_intra_week_gaps(uploads: DataFrame) -> DataFrame:
    """Return each `gap` between consecutive uploads in the same week, with its frequency `n`.

    Duplicate timestamps are aggregated before the window sort and counted as zero-length gaps.
    """
    window = Window.partitionBy("channel_id", "week").orderBy("time")
    return (
        uploads.groupBy("channel_id", "week", "time")
        .count()
        .withColumn("since_last", col("time") - lag("time").over(window))
        .selectExpr("channel_id", "stack(2, since_last, 1L, 0L, count - 1) AS (gap, n)")
    )
