"""Cluster channels by video count, average views and average video duration."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    stddev_pop,
)

from channelmill.analytics.joins import filter_to_stored_channels
from channelmill.sources.scratch import materialize

FEATURES = ["log_videos", "mean_log_views", "mean_log_duration"]

# A standard deviation this small is floating-point error, so the feature is treated as constant.
MIN_STDDEV = 1e-9


def segment_channels(
    videos: DataFrame, channels: DataFrame, n_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each channel's three features and `segment`, using k-means on standardised features.

    Segments are numbered from 0 by ascending views, so ids are roughly comparable across runs.
    """
    channel_features = (
        videos.where("view_count >= 0 AND duration >= 0")
        .groupBy("channel_id")
        .agg(log1p(count("*")), avg(log1p("view_count")), avg(log1p("duration")))
        .toDF("channel_id", *FEATURES)
    )
    profiles = materialize(
        filter_to_stored_channels(channel_features, channels), "profiles"
    )
    means, stddevs = profiles.agg(
        array(*map(avg, FEATURES)), array_compact(array(*map(stddev_pop, FEATURES)))
    ).first()
    if all(stddev <= MIN_STDDEV for stddev in stddevs):
        return profiles.withColumn("segment", lit(0))

    standardised = (
        (col(name) - mean) / stddev if stddev > MIN_STDDEV else lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    )
    features_df = profiles.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(k=n_segments, seed=seed, maxIter=30, tol=1e-2).fit(features_df)
    centroid_views = [
        centroid[FEATURES.index("mean_log_views")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_views = sorted(
        range(len(centroid_views)), key=centroid_views.__getitem__
    )
    segment = array_position(lit(clusters_by_views), col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )
