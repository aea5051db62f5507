"""Recommend channels to commenters using MinHash-based collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    sign,
    sqrt,
    xxhash64,
)

from channelmill.analytics.joins import get_authored_comments
from channelmill.functions.times import MICROS_PER_DAY, micros_between, year_start
from channelmill.operators.frames import union_all
from channelmill.operators.groups import join_aggregate, top_k_per_key, with_row_numbers
from channelmill.sources.scratch import materialize

# Number of times authors are clustered into communities, each with a different MinHash seed.
N_CLUSTERINGS = 4
# Half-life of an interaction's weight, from the author's first comment on a channel to the cutoff.
HALF_LIFE_DAYS = 730
# Smoothing term added to each community's total weight, which dampens small communities' scores.
PRIOR_WEIGHT = 5.0
# Fixed-point scale: weights are integers, so their sums are exact regardless of order.
UNIT = 10**9
# Longer candidate lists are split across several tasks. This does not affect the result.
OFFERS_PER_STRIPE = 1_000


def recommend_channels(
    comments: DataFrame,
    videos: DataFrame,
    channels: DataFrame,
    cutoff_year: int,
    k: int = 5,
) -> DataFrame:
    """Return the top `k` unseen channels for each author who commented before `cutoff_year`.

    A channel is unseen if the author had not commented on it by then. Authors whose channel sets
    have the same MinHash form a community, which is more likely the more similar the sets are (Das,
    Datar, Garg and Rajaram, WWW 2007). A channel's score is its largest share of the weighted
    interactions in any of the author's communities. All interactions are used and no pairs are
    generated, so the cost stays linear even for a bot that comments on every channel. A global
    community of all authors ranks last, as a fallback that fills any remaining slots.
    """
    cutoff = year_start(cutoff_year)
    train_comments = comments.where(col("comment_published_at") < cutoff)
    age_days = micros_between(F.min("comment_published_at"), cutoff) / MICROS_PER_DAY
    interactions = materialize(
        get_authored_comments(train_comments, videos, channels)
        .groupBy("comment_author", "channel_id")
        .agg(F.pow(0.5, age_days / HALF_LIFE_DAYS).alias("recency")),
        "visits",
    )
    min_hashes = (
        F.min(xxhash64("channel_id", lit(seed))) for seed in range(N_CLUSTERINGS)
    )
    authors = materialize(
        interactions.groupBy("comment_author").agg(
            count("*").alias("n_seen"), array(lit(0), *min_hashes).alias("hashes")
        ),
        "authors",
    )
    seen_channels = interactions.select(
        "comment_author", "channel_id", lit(True).alias("seen")
    )
    candidates = (
        union_all(
            [
                _generate_candidates(authors, _rank_channels(interactions, authors), k),
                seen_channels,
            ]
        )
        .groupBy("comment_author", "channel_id")
        .agg(F.max("score").alias("score"), F.max("seen").alias("seen"))
        .where("seen IS NULL")
    )
    top_channels = top_k_per_key(
        candidates, ["comment_author"], [desc("score"), "channel_id"], k
    )
    return top_channels.select("comment_author", "place", "channel_id")


def _explode_communities(df: DataFrame) -> DataFrame:
    """Explode each row into one row per community of its author. Clustering 0 is the global one."""
    return df.select("*", posexplode("hashes").alias("clustering", "hash")).drop(
        "hashes"
    )


def _rank_channels(interactions: DataFrame, authors: DataFrame) -> DataFrame:
    """Sort channels by community and descending `weight`, adding a global row number as `rank`."""
    weight = ceil(UNIT * col("recency") / sqrt("n_seen"))
    channel_weights = (
        _explode_communities(interactions.join(authors, "comment_author"))
        .groupBy("clustering", "hash", "channel_id")
        .agg(F.sum(weight.cast("decimal(20,0)")).cast("double").alias("weight"))
    )
    return with_row_numbers(
        channel_weights, ["clustering", "hash", desc("weight"), "channel_id"], "rank"
    )


def _generate_candidates(authors: DataFrame, rankings: DataFrame, k: int) -> DataFrame:
    """Return the top `n_seen` + `k` channels from each of an author's communities, with scores.

    Any lower-ranked channel has at least `k` unseen channels above it, so it can safely be pruned.
    """
    community_stats = rankings.groupBy("clustering", "hash").agg(
        F.min("rank").alias("first"),
        F.max("rank").alias("last"),
        F.sum("weight").alias("total"),
    )
    stripe_ranks = sequence(
        "first", least("last", col("first") + OFFERS_PER_STRIPE - 1)
    )
    weight_share = col("weight") / (col("total") + PRIOR_WEIGHT * UNIT)
    return (
        join_aggregate(
            _explode_communities(authors), community_stats, ["clustering", "hash"]
        )
        .withColumn("last", least("last", col("first") + col("n_seen") + k - 1))
        .withColumn("first", explode(sequence("first", "last", lit(OFFERS_PER_STRIPE))))
        .hint("rebalance")
        .select("comment_author", "total", explode(stripe_ranks).alias("rank"))
        .join(rankings, "rank")
        .select(
            "comment_author",
            "channel_id",
            (sign("clustering") + weight_share).alias("score"),
        )
    )
