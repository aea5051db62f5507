"""Predict a video's views before publication, and estimate its likes when they are hidden.

Both models are linear regressions on a log scale. Most of the signal comes from the performance of
the channel's other videos, which is target-encoded as a single feature so that model size does not
grow with the number of channels.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expm1,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from channelmill.analytics.videos import SHORT_VIDEO_SECONDS
from channelmill.functions.numbers import array_size_or_zero, log1p_count
from channelmill.functions.times import year_start
from channelmill.sources.scratch import materialize

# Pseudo-count of average videos added to each channel, shrinking small ones to the global mean.
PRIOR_VIDEOS = 1.0
RIDGE_PENALTY = 1e-4
# Approximately the natural log of the largest 64-bit count.
MAX_LOG_COUNT = 43.0


def predict_views(videos: DataFrame, cutoff_year: int) -> DataFrame:
    """Predict ln(1 + views) for videos from `cutoff_year` onwards, without using their counters."""
    is_before_cutoff = col("published_at") < year_start(cutoff_year)
    log_views = log1p_count(col("view_count"))
    predictions = _fit_predict(
        videos, when(is_before_cutoff, log_views), _metadata_features()
    )
    return predictions.where(~is_before_cutoff).select(
        "video_id",
        log_views.alias("actual_log_views"),
        col("prediction").alias("predicted_log_views"),
    )


def estimate_likes(videos: DataFrame, cutoff_year: int) -> DataFrame:
    """Estimate likes from views for videos with a hidden like count (`role` = 'hidden').

    The model is trained on videos published before `cutoff_year`. Later videos with a visible like
    count are also scored (`role` = 'test') so that the model's error can be measured.
    """
    is_before_cutoff = col("published_at") < year_start(cutoff_year)
    log_views = log1p_count(col("view_count"))
    log_likes = log1p_count(col("like_count"))
    log_comment_rate = log1p_count(col("comment_count")) - log_views
    engagement_features = [
        log_views,
        log_views**2,
        log_comment_rate,
        log_comment_rate.isNull(),
    ]
    log_like_rate = when(is_before_cutoff, log_likes - log_views)
    valid_videos = videos.where("view_count >= 0")
    predictions = _fit_predict(
        valid_videos, log_like_rate, [*engagement_features, *_metadata_features()]
    )

    is_test = ~is_before_cutoff & log_likes.isNotNull()
    role = when(isnull("like_count"), "hidden").when(is_test, "test")
    log_estimate = least(log_views + col("prediction"), lit(MAX_LOG_COUNT))
    estimate = greatest(expm1(log_estimate), lit(0.0))
    return predictions.select(
        "video_id", role.alias("role"), "like_count", estimate.alias("estimated_likes")
    ).where("role IS NOT NULL")


def _metadata_features() -> list[Column]:
    log_duration = log1p_count(col("duration"))
    return [
        log_duration,
        log_duration.isNull(),
        col("duration") <= SHORT_VIDEO_SECONDS,
        col("caption_status") == "true",
        log1p(array_size_or_zero(col("tags"))),
    ]


def _fit_predict(
    videos: DataFrame, label: Column, features: Sequence[Column]
) -> DataFrame:
    """Train on the videos with a non-null label and add a `prediction` column to all videos.

    Null features are filled with 0. The channel mean is computed leave-one-out to avoid target
    leakage, which would make the model rely on it too heavily for unseen videos.
    """
    labelled = videos.withColumns(
        {"label": label, "own_features": _to_feature_array(features)}
    )
    label_aggs = F.sum("label").alias("total"), count("label").alias("n")
    channel_stats = materialize(
        labelled.groupBy("channel_id").agg(*label_aggs), "channel-labels"
    )
    global_mean = channel_stats.agg(try_divide(F.sum("total"), F.sum("n"))).first()[0]
    if global_mean is None:
        return videos.withColumn("prediction", lit(0.0))

    n_other_videos = col("n") - isnotnull("label").cast("int")
    residual_sum = col("total") - zeroifnull("label") - n_other_videos * global_mean
    channel_features = [
        residual_sum / (n_other_videos + PRIOR_VIDEOS),
        n_other_videos > 0,
    ]
    feature_vector = array_to_vector(
        concat(_to_feature_array(channel_features), "own_features")
    )
    examples = labelled.join(channel_stats, "channel_id", "left").withColumn(
        "features", feature_vector
    )
    regression = LinearRegression(solver="normal", regParam=RIDGE_PENALTY)
    return regression.fit(examples.where("label IS NOT NULL")).transform(examples)


def _to_feature_array(features: Sequence[Column]) -> Column:
    return array(*(zeroifnull(feature.cast("double")) for feature in features))
