"""Entry points that train each model on the tables in `data_dir` and return its output.

Predictive models are trained only on data dated before `cutoff_year`.
"""

from pyspark.sql import DataFrame, SparkSession

from channelmill.analytics.queries import COMMENT_TABLES, VIDEO_TABLES
from channelmill.models import counters, recommendations, segments, tagging, topics
from channelmill.sources.catalog import read_tables

CUTOFF_YEAR = 2024


def predict_video_views(
    spark: SparkSession, data_dir: str, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Predict each new video's views from its metadata and its channel's earlier videos."""
    return counters.predict_views(*read_tables(spark, data_dir, "videos"), cutoff_year)


def estimate_hidden_likes(
    spark: SparkSession, data_dir: str, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Estimate likes for videos with a hidden like count, and for new videos as a test set."""
    return counters.estimate_likes(*read_tables(spark, data_dir, "videos"), cutoff_year)


def segment_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into six segments by video count, views and video duration."""
    return segments.segment_channels(*read_tables(spark, data_dir, *VIDEO_TABLES))


def recommend_channels(
    spark: SparkSession, data_dir: str, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Recommend five channels to each commenter, excluding those they have commented on."""
    tables = read_tables(spark, data_dir, *COMMENT_TABLES)
    return recommendations.recommend_channels(*tables, cutoff_year)


def suggest_video_tags(
    spark: SparkSession, data_dir: str, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Suggest three tags for each new or untagged video, based on its title and description."""
    return tagging.suggest_tags(*read_tables(spark, data_dir, "videos"), cutoff_year)


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment topics and each channel's topic distribution."""
    return topics.comment_topics(*read_tables(spark, data_dir, *COMMENT_TABLES))
