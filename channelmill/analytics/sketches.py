"""Approximate aggregations using fixed-size sketches, which shuffle far less than exact ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    sequence,
    when,
    xxhash64,
    year,
)

from channelmill.analytics.joins import get_authored_comments
from channelmill.functions.times import month_start
from channelmill.sources.scratch import materialize

# 2^14 registers give a standard error below 1%. Low-cardinality sketches remain compact.
SKETCH_PRECISION = 14
QUANTILE_ACCURACY = 10_000
BUCKETS_PER_HEAVY_HITTER = 64

MONTHLY_SKETCH_SCHEMA = "month_start date, n_comments bigint, authors binary"


def _build_author_sketch() -> Column:
    """Aggregate authors into a HyperLogLog sketch, hashing first because it skips empty strings."""
    return hll_sketch_agg(xxhash64("comment_author"), SKETCH_PRECISION)


def estimate_channel_audience(
    comments: DataFrame, videos: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return each channel's exact comment count and approximate distinct commenter count."""
    return (
        get_authored_comments(comments, videos, channels)
        .groupBy("channel_id")
        .agg(
            count("*").alias("n_comments"),
            hll_sketch_estimate(_build_author_sketch()).alias("approx_commenters"),
        )
    )


def build_monthly_sketches(comments: DataFrame) -> DataFrame:
    """Build one row per month with its comment count and a mergeable `authors` sketch."""
    return (
        comments.where(
            "comment_author IS NOT NULL AND comment_published_at IS NOT NULL"
        )
        .groupBy(month_start(col("comment_published_at")).alias("month_start"))
        .agg(count("*").alias("n_comments"), _build_author_sketch().alias("authors"))
    )


def estimate_rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct commenters per month and trailing year from `build_monthly_sketches`."""
    is_current_month = col("months_later") == 0
    return (
        sketches.withColumn("months_later", explode(sequence(lit(0), lit(11))))
        .groupBy(add_months("month_start", "months_later").alias("month_start"))
        .agg(
            F.max(when(is_current_month, col("n_comments"))).alias("n_comments"),
            F.max(when(is_current_month, hll_sketch_estimate("authors"))).alias(
                "approx_month_authors"
            ),
            hll_sketch_estimate(hll_union_agg("authors")).alias("approx_year_authors"),
        )
        .where("n_comments IS NOT NULL")
    )


def estimate_view_quantiles(videos: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of views per publication year."""
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "view_count", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        videos.where("view_count IS NOT NULL AND published_at IS NOT NULL")
        .groupBy(year("published_at").alias("publication_year"))
        .agg(
            count("*").alias("n_videos"),
            *(
                estimates[index].alias(f"p{p}_views")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def find_heavy_commenters(
    comments: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find the authors who account for at least `1 / inverse_support` of all comments.

    The first pass counts comments in a fixed number of hash buckets. A heavy hitter's bucket
    must also meet the threshold, and at most `inverse_support` buckets can, so those buckets are
    broadcast and the second pass counts only their authors. This avoids shuffling the long tail
    of authors while still producing exact counts.
    """
    bucket = pmod(
        xxhash64("comment_author"), lit(inverse_support * BUCKETS_PER_HEAVY_HITTER)
    )
    bucketed_comments = comments.where("comment_author IS NOT NULL").withColumn(
        "bucket", bucket
    )
    bucket_counts = materialize(bucketed_comments.groupBy("bucket").count(), "buckets")
    n_comments = bucket_counts.agg(F.sum("count")).first()[0] or 0
    is_heavy_hitter = col("count") * inverse_support >= n_comments
    return (
        bucketed_comments.join(
            broadcast(bucket_counts.where(is_heavy_hitter)), "bucket", "left_semi"
        )
        .groupBy("comment_author")
        .count()
        .where(is_heavy_hitter)
        .withColumnRenamed("count", "approx_comments")
    )
