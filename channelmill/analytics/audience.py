"""Audience analytics: spam detection, retention, overlap and channel-commenter graph metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, xxhash64, year

from channelmill.analytics.joins import (
    aggregate_author_activity,
    get_authored_comments,
    with_channel_id,
)
from channelmill.functions.times import month_start
from channelmill.operators.graphs import bipartite_walk, connected_components
from channelmill.operators.groups import join_aggregate
from channelmill.operators.overlap import find_overlapping_pairs, with_member_frequency
from channelmill.sources.scratch import materialize


def detect_spam_campaigns(
    comments: DataFrame, videos: DataFrame, channels: DataFrame, min_channels: int = 3
) -> DataFrame:
    """Find comment texts posted by the same author on at least `min_channels` channels.

    Nearly all comments are unique, so candidate duplicates are first identified by counting
    64-bit hashes. Only those candidates are joined and grouped by their full text.
    """
    hashed = comments.dropna(subset=["comment_author", "comment_text"]).withColumn(
        "hash", xxhash64("comment_author", "comment_text")
    )
    repeated = hashed.groupBy("hash").count().where(col("count") >= min_channels)
    candidates = hashed.join(
        materialize(repeated.select("hash"), "repeated"), "hash", "left_semi"
    )
    return (
        with_channel_id(candidates, videos, channels)
        .groupBy("comment_author", "comment_text")
        .agg(
            count("*").alias("n_comments"),
            count_distinct("video_id").alias("n_videos"),
            count_distinct("channel_id").alias("n_channels"),
            F.min("comment_published_at").alias("first_at"),
            F.max("comment_published_at").alias("last_at"),
        )
        .where(col("n_channels") >= min_channels)
    )


def compute_commenter_retention(
    comments: DataFrame, videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute monthly cohort retention per channel, with cohorts based on first comment month.

    Both window partitions hold at most one row per month, regardless of author or channel skew.
    """
    month = col("month")
    cohort = col("cohort_month")
    months_since = 12 * (year(month) - year(cohort)) + F.month(month) - F.month(cohort)
    first_month = F.min(month).over(Window.partitionBy("channel_id", "comment_author"))
    cohort_size = F.max("n_active").over(
        Window.partitionBy("channel_id", "cohort_month")
    )
    return (
        get_authored_comments(
            comments.where("comment_published_at IS NOT NULL"), videos, channels
        )
        .select(
            "channel_id", "comment_author", month_start(col("comment_published_at"))
        )
        .toDF("channel_id", "comment_author", "month")
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("channel_id", "cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def compute_audience_overlap(
    comments: DataFrame, videos: DataFrame, channels: DataFrame, min_shared: int = 5
) -> DataFrame:
    """Compute Jaccard similarity for channel pairs sharing at least `min_shared` commenters."""
    audiences = aggregate_author_activity(comments, videos, channels).select(
        "channel_id", "comment_author"
    )
    return find_overlapping_pairs(
        with_member_frequency(audiences), min_shared
    ).selectExpr(
        "set_a AS channel_a",
        "set_b AS channel_b",
        "n_shared",
        "n_shared / (size_a + size_b - n_shared) AS jaccard",
    )


def find_audience_components(
    comments: DataFrame, videos: DataFrame, channels: DataFrame, min_comments: int = 2
) -> DataFrame:
    """Group channels into connected components linked by shared frequent commenters.

    Each component is labelled with its smallest channel ID. A frequent commenter has at least
    `min_comments` comments on a channel. Linking each commenter's channels to the one with the
    smallest ID yields the same components as generating an edge for every pair.
    """
    activity = aggregate_author_activity(comments, videos, channels)
    frequent_authors = materialize(
        activity.where(col("n_comments") >= min_comments), "regulars"
    )
    min_ids = frequent_authors.groupBy("comment_author").agg(
        F.min("channel_id").alias("a")
    )
    edges = join_aggregate(frequent_authors, min_ids, "comment_author").selectExpr(
        "a", "channel_id AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "channel_id")
    component_stats = components.groupBy("component").agg(
        F.min("channel_id").alias("group_id"), count("*").alias("group_size")
    )
    channel_groups = join_aggregate(components, component_stats, "component")
    return channels.join(channel_groups, "channel_id", "left").selectExpr(
        "channel_id",
        "coalesce(group_id, channel_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def compute_channel_influence(
    comments: DataFrame,
    videos: DataFrame,
    channels: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score channels with a PageRank-style random walk on the bipartite channel-commenter graph.

    Channels with no authored comments are excluded.
    """
    activity = aggregate_author_activity(comments, videos, channels)
    return bipartite_walk(activity, iterations, damping).toDF("channel_id", "influence")
