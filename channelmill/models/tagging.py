"""Tag suggestions based on the words in a video's title and description."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    posexplode,
    transform,
)

from channelmill.functions.tags import normalize_tags
from channelmill.functions.text import words
from channelmill.functions.times import year_start
from channelmill.operators.groups import join_aggregate, top_k_per_key
from channelmill.sources.scratch import materialize

# Smoothing pseudo-count added to each word's video count to down-weight rare words.
PRIOR_VIDEOS = 10
# Minimum increase in a tag's probability for a word to count as evidence for that tag.
MIN_GAIN = 0.1


def suggest_tags(videos: DataFrame, cutoff_year: int, k: int = 3) -> DataFrame:
    """Return the top `k` tags for each untagged video and each video from `cutoff_year` onward.

    Tagged videos published before that year are used to estimate how much a word raises a tag's
    probability. A tag's score is the sum of the squared gains of the video's words, so one strong
    predictor outweighs many weak ones. Videos without predictive words fall back to the most
    frequent tags.
    """
    features = videos.select(
        "video_id",
        _word_features().alias("cues"),
        normalize_tags(col("tags")).alias("tags"),
        (col("published_at") < year_start(cutoff_year)).alias("is_earlier"),
    )
    features = materialize(features, "described")
    training = features.where("is_earlier AND size(tags) > 0")
    to_predict = features.where("NOT is_earlier OR size(tags) = 0")

    tag_counts = training.select(explode("tags").alias("tag")).groupBy("tag").count()
    tag_counts = materialize(tag_counts, "tag-uses")
    top_tags = [row.tag for row in tag_counts.orderBy(desc("count"), "tag").take(k)]
    fallback_scores = to_predict.select(
        "video_id",
        posexplode(lit(top_tags[::-1]).cast("array<string>")).alias("vote", "tag"),
    )
    scores = (
        to_predict.select("video_id", explode("cues").alias("cue"))
        .join(_compute_tag_weights(training, tag_counts), "cue")
        .select("video_id", "vote", "tag")
        .unionByName(fallback_scores)
        .groupBy("video_id", "tag")
        .agg(F.sum("vote").alias("votes"))
    )
    suggestions = top_k_per_key(scores, ["video_id"], [desc("votes"), "tag"], k)
    return suggestions.select("video_id", "place", "tag")


def _word_features() -> Column:
    """Return a video's distinct words, prefixing title words because they are more predictive."""
    in_title = transform(
        words(col("video_name")), lambda word: concat(lit("title:"), word)
    )
    return array_union(in_title, words(col("video_description")))


def _compute_tag_weights(training: DataFrame, tag_counts: DataFrame) -> DataFrame:
    """Return the weight (`vote`) of each word feature (`cue`) for the tags it predicts.

    Weights are scaled by 1e9 and rounded up to integers so that their sums are exact.
    """
    exploded = training.select("tags", explode("cues").alias("cue"))
    pair_counts = (
        exploded.select("cue", explode("tags").alias("tag"))
        .groupBy("cue", "tag")
        .count()
    )
    feature_counts = exploded.groupBy("cue").agg(count("*").alias("n_videos"))
    base_rates = tag_counts.select(
        "tag", (col("count") / max(training.count(), 1)).alias("base_rate")
    )
    gain = col("likelihood") - col("base_rate")
    weights = (
        join_aggregate(pair_counts, feature_counts, "cue")
        .withColumn("likelihood", col("count") / (col("n_videos") + PRIOR_VIDEOS))
        .where(col("likelihood") >= MIN_GAIN)
        .join(base_rates, "tag")
        .where(gain >= MIN_GAIN)
        .select("cue", "tag", ceil(1e9 * gain**2).alias("vote"))
    )
    return materialize(weights, "votes")
