"""Tag usage and co-occurrence reports, ignoring case, surrounding spaces, order and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    exists,
    explode_outer,
    trim,
)

from channelmill.functions.tags import normalize_tags
from channelmill.operators.groups import exact_median
from channelmill.operators.overlap import find_overlapping_pairs


def explode_video_tags(videos: DataFrame) -> DataFrame:
    """Return one row per video and normalized `tag`, with the video's tag count in `n_tags`."""
    # Use explode_outer: with explode, Spark adds an empty-array check that normalizes tags twice.
    return (
        videos.withColumn("tags", normalize_tags(col("tags")))
        .withColumn("n_tags", array_size("tags"))
        .withColumn("tag", explode_outer("tags"))
        .where("tag IS NOT NULL")
    )


def compute_tag_performance(videos: DataFrame) -> DataFrame:
    """Compute the video count, channel count, total views and median views per tag."""
    video_tags = explode_video_tags(videos)
    totals = video_tags.groupBy("tag").agg(
        count("*").alias("n_videos"),
        count_distinct("channel_id").alias("n_channels"),
        F.sum("view_count").alias("total_views"),
    )
    view_histogram = (
        video_tags.where("view_count IS NOT NULL").groupBy("tag", "view_count").count()
    )
    medians = exact_median(view_histogram, "tag", "view_count", "count")
    return totals.join(
        medians.withColumnRenamed("median", "median_views"), "tag", "left"
    )


def compute_tag_pairs(videos: DataFrame, min_videos: int = 3) -> DataFrame:
    """Return the tag pairs that co-occur on at least `min_videos` videos, with their `lift`."""
    n_tagged_videos = videos.where(exists("tags", lambda tag: trim(tag) != "")).count()
    pairs = find_overlapping_pairs(
        explode_video_tags(videos).select("tag", "video_id", "n_tags"), min_videos
    )
    size_product = col("size_a").cast("double") * col("size_b")
    return pairs.select(
        col("set_a").alias("tag_a"),
        col("set_b").alias("tag_b"),
        col("n_shared").alias("n_videos"),
        (col("n_shared") * float(n_tagged_videos) / size_product).alias("lift"),
    )
