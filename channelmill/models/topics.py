"""Topic modelling of comments with latent Dirichlet allocation (LDA)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    lit,
    log,
    pmod,
    posexplode,
    sort_array,
    struct,
)

from channelmill.analytics.joins import with_channel_id
from channelmill.functions.text import words
from channelmill.models.lda import Lda
from channelmill.operators.frames import create_literal_df
from channelmill.operators.groups import first_per_key
from channelmill.sources.scratch import materialize

# Number of feature hashing buckets, which fixes the size of the model.
N_TERMS = 2**18
WORDS_PER_TOPIC = 8
ITERATIONS = 40

# Dirichlet priors. Expectation maximisation subtracts 1, so these apply almost no smoothing.
DOC_TOPIC_PRIOR = 1.1
TOPIC_WORD_PRIOR = 1 + 1 / N_TERMS


def comment_topics(
    comments: DataFrame,
    videos: DataFrame,
    channels: DataFrame,
    n_topics: int = 12,
    seed: int = 1,
) -> DataFrame:
    """Return the `share` and `top_words` of each `topic` for every channel that has comments.

    A single comment is too short to estimate a topic distribution, so each channel's comments form
    one document. A document holds one weight per term, so its size is bounded regardless of the
    channel's size. All words are included, with IDF down-weighting those common to many channels,
    and every iteration trains on all channels. A channel whose comments contain no words gets a
    uniform topic distribution.
    """
    word_counts = materialize(
        with_channel_id(comments, videos, channels)
        .select("channel_id", explode_outer(words(col("comment_text"))).alias("word"))
        .groupBy("channel_id", "word")
        .count(),
        "word-counts",
    )
    channel_ids = word_counts.select("channel_id").distinct()
    hashed_words = word_counts.dropna().withColumn(
        "term", pmod(F.hash("word"), lit(N_TERMS))
    )
    equal_shares = lit([1 / n_topics] * n_topics)
    if hashed_words.isEmpty():
        return _explode_topic_shares(channel_ids, equal_shares).withColumn(
            "top_words", lit("")
        )

    documents = materialize(
        _build_tfidf_documents(hashed_words, channel_ids.count()), "word-bags"
    )
    model = Lda(n_topics, N_TERMS, DOC_TOPIC_PRIOR, TOPIC_WORD_PRIOR, ITERATIONS, seed)
    doc_topics, top_terms = model.fit(documents, "channel_id")
    channel_topics = channel_ids.join(doc_topics, "channel_id", "left")
    shares = materialize(
        _explode_topic_shares(channel_topics, coalesce("mix", equal_shares)),
        "topic-shares",
    )
    top_words = _top_words(
        top_terms[:, :WORDS_PER_TOPIC].tolist(), hashed_words, shares
    )
    return shares.withColumn("top_words", lit(top_words)[col("topic")])


def _explode_topic_shares(df: DataFrame, distribution: Column) -> DataFrame:
    return df.select("channel_id", posexplode(distribution).alias("topic", "share"))


def _build_tfidf_documents(hashed_words: DataFrame, n_channels: int) -> DataFrame:
    """Return each channel's `terms` and their TF-IDF `weights`.

    Sublinear TF scaling keeps large channels from dominating every topic.
    """
    term_counts = hashed_words.groupBy("channel_id", "term").agg(
        F.sum("count").alias("count")
    )
    # Counting the column rather than the rows lets both uses of `term_counts` share one shuffle.
    idf = term_counts.groupBy("term").agg(
        log((n_channels + 1) / count("count")).alias("idf")
    )
    weight = ((1 + log("count")) * col("idf")).alias("weight")
    return (
        term_counts.join(broadcast(idf), "term")
        .groupBy("channel_id")
        .agg(sort_array(collect_list(struct("term", weight))).alias("bag"))
        .selectExpr("channel_id", "bag.term AS terms", "bag.weight AS weights")
    )


def _top_words(
    top_terms: list[list[int]], hashed_words: DataFrame, shares: DataFrame
) -> list[str]:
    """Map each topic's top hashed terms back to words, returning one string per topic.

    Hash collisions resolve to the most frequent word, weighted by each channel's topic share.
    """
    candidates = (
        create_literal_df(
            hashed_words.sparkSession,
            enumerate(top_terms),
            "topic int, terms array<int>",
        )
        .select("topic", posexplode("terms").alias("strength", "term"))
        .hint("broadcast")
        .join(hashed_words, "term")
        .join(shares, ["channel_id", "topic"])
        .groupBy("strength", "topic", "word")
        .agg(F.sum(col("count") * col("share")).alias("uses"))
    )
    rows = first_per_key(
        candidates, ["topic", "strength"], [desc("uses"), "word"]
    ).collect()
    topics = range(len(top_terms))
    return [
        " ".join(row.word for row in sorted(rows) if row.topic == topic)
        for topic in topics
    ]
