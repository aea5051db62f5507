"""Tests that the models beat simple baselines on held-out data, without data leakage."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from channelmill.analytics.duckdb_sql import AUTHORED_COMMENTS, VIDEO_TAGS
from channelmill.models import counters, queries, recommendations, tagging, topics
from channelmill.registry import discover_queries
from channelmill.sources.catalog import read_tables
from tests.support import collect_sorted_rows, settings, fetch_sql_rows, write_tables

EARLIER = "published_at < '2024-01-01'"
LATER = "published_at >= '2024-01-01'"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def rmse(pairs):
    return math.sqrt(
        np.mean([(actual - predicted) ** 2 for actual, predicted in pairs])
    )


def group_values_by_key(pairs):
    values_by_key = defaultdict(set)
    for key, value in pairs:
        values_by_key[key].add(value)
    return values_by_key


def collect_ranked_lists(df):
    """Collect (key, rank, value) rows into a list per key.

    Asserts that each key has consecutive ranks starting at 1 and no duplicate values.
    """
    ranked_lists = defaultdict(list)
    for key, rank, value in collect_sorted_rows(df):
        assert rank == len(ranked_lists[key]) + 1 and value not in ranked_lists[key]
        ranked_lists[key].append(value)
    return ranked_lists


def get_channels_by_author(data_dir, period_filter):
    sql = f"SELECT comment_author, channel_id FROM ({AUTHORED_COMMENTS}) WHERE comment_{period_filter}"
    return group_values_by_key(fetch_sql_rows(sql, data_dir))


def test_view_predictions_beat_mean_baseline(spark, data_dir):
    sql = f"SELECT avg(ln(1 + view_count)) FROM videos WHERE {EARLIER} AND view_count >= 0"
    [(mean,)] = fetch_sql_rows(sql, data_dir)
    test_pairs = collect_sorted_rows(
        queries.predict_video_views(spark, data_dir).drop("video_id").dropna()
    )
    assert len(test_pairs) >= 100
    assert rmse(test_pairs) <= 0.9 * rmse((actual, mean) for actual, _ in test_pairs)


def test_view_predictions_cover_all_new_videos_without_counter_leakage(messy):
    videos = messy.read("videos")
    counter_cols = ("view_count", "like_count", "favorite_count", "comment_count")
    masked_videos = videos.withColumns(
        {name: when(expr(EARLIER), col(name)) for name in counter_cols}
    )
    predictions = collect_sorted_rows(counters.predict_views(videos, 2024))
    sql = "SELECT video_id, if(view_count >= 0, ln(1 + view_count), NULL) FROM videos"
    expected = sorted(fetch_sql_rows(f"{sql} WHERE {LATER}", messy.location))
    assert (
        [row[:2] for row in predictions]
        == [pytest.approx(row) for row in expected]
        != []
    )
    assert all(math.isfinite(row[2]) for row in predictions)
    masked_predictions = [
        row[2]
        for row in collect_sorted_rows(counters.predict_views(masked_videos, 2024))
    ]
    assert masked_predictions == pytest.approx([row[2] for row in predictions])


def test_like_estimates_halve_mean_baseline_rmse(spark, data_dir):
    sql = f"""SELECT avg(ln(1 + like_count)) FROM videos
              WHERE {EARLIER} AND view_count >= 0 AND like_count >= 0"""
    [(mean,)] = fetch_sql_rows(sql, data_dir)
    estimates = queries.estimate_hidden_likes(spark, data_dir).where("role = 'test'")
    test_pairs = np.log1p(
        collect_sorted_rows(estimates.select("like_count", "estimated_likes"))
    )
    assert len(test_pairs) >= 100
    assert rmse(test_pairs) <= 0.5 * rmse((actual, mean) for actual, _ in test_pairs)


def test_like_estimates_cover_hidden_and_test_videos_without_label_leakage(messy):
    videos = messy.read("videos")
    estimates = collect_sorted_rows(counters.estimate_likes(videos, 2024))
    sql = f"""SELECT video_id, if(like_count IS NULL, 'hidden', 'test'), like_count FROM videos
              WHERE view_count >= 0 AND (like_count IS NULL OR like_count >= 0 AND {LATER})"""
    assert [row[:3] for row in estimates] == sorted(fetch_sql_rows(sql, messy.location))
    assert all(0 <= row[3] < math.inf for row in estimates)
    perturbed_videos = videos.withColumn(
        "like_count", expr(f"like_count * IF({LATER}, 2, 1)")
    )
    perturbed_estimates = [
        row[3]
        for row in collect_sorted_rows(counters.estimate_likes(perturbed_videos, 2024))
    ]
    assert perturbed_estimates == pytest.approx([row[3] for row in estimates])


def test_segments_have_low_inertia_and_are_ordered_by_views(spark, data_dir):
    segmented = collect_sorted_rows(queries.segment_channels(spark, data_dir))
    labels = np.array([row[4] for row in segmented])
    points = np.array([row[1:4] for row in segmented])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.5 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.9
    assert centroids[0, 1] < centroids[3, 1] < centroids[5, 1]


def test_segment_features_exclude_invalid_videos(spark, messy_dir):
    sql = """SELECT channel_id, ln(1 + count(*)), avg(ln(1 + view_count)), avg(ln(1 + duration))
             FROM videos JOIN channels USING (channel_id)
             WHERE view_count >= 0 AND duration >= 0 GROUP BY channel_id"""
    expected = [pytest.approx(row) for row in sorted(fetch_sql_rows(sql, messy_dir))]
    assert [
        row[:4]
        for row in collect_sorted_rows(queries.segment_channels(spark, messy_dir))
    ] == expected


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    seen = get_channels_by_author(data_dir, EARLIER)
    held_out = get_channels_by_author(data_dir, LATER)
    audience_sizes = Counter(
        channel for channels in seen.values() for channel in channels
    )
    popular_channels = sorted(
        audience_sizes, key=lambda channel: (-audience_sizes[channel], channel)
    )
    recommended = collect_ranked_lists(queries.recommend_channels(spark, data_dir))
    test_authors = [author for author in held_out if author in seen]
    hits = sum(
        bool(held_out[author] & set(recommended[author])) for author in test_authors
    )
    baseline_hits = sum(
        bool(
            held_out[author]
            & set([c for c in popular_channels if c not in seen[author]][:5])
        )
        for author in test_authors
    )
    assert hits > 2 * baseline_hits


def test_recommendations_are_independent_of_partitioning(spark, messy_dir, monkeypatch):
    expected = collect_sorted_rows(queries.recommend_channels(spark, messy_dir))
    monkeypatch.setattr(recommendations, "OFFERS_PER_STRIPE", 2)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            collect_sorted_rows(queries.recommend_channels(spark, messy_dir))
            == expected
            != []
        )


def test_each_author_gets_five_unseen_channels_or_all_remaining(spark, messy_dir):
    seen = get_channels_by_author(messy_dir, EARLIER)
    known_channels = set().union(*seen.values())
    recommended = collect_ranked_lists(queries.recommend_channels(spark, messy_dir))
    assert set(recommended) <= set(seen)
    for author, seen_channels in seen.items():
        assert set(recommended[author]) <= known_channels - seen_channels
        assert len(recommended[author]) == min(5, len(known_channels - seen_channels))


def test_tag_suggestions_beat_most_frequent_baseline(spark, data_dir):
    tag_counts = Counter(
        fetch_sql_rows(f"SELECT tag FROM ({VIDEO_TAGS}) WHERE {EARLIER}", data_dir)
    )
    top_tags = {tag for (tag,), _ in tag_counts.most_common(3)}
    test_tags_sql = f"SELECT video_id, tag FROM ({VIDEO_TAGS}) WHERE {LATER}"
    actual_tags = group_values_by_key(fetch_sql_rows(test_tags_sql, data_dir))
    suggestions = collect_ranked_lists(queries.suggest_video_tags(spark, data_dir))
    hits = sum(
        len(tags & set(suggestions[video_id])) for video_id, tags in actual_tags.items()
    )
    assert hits >= 1.3 * sum(len(tags & top_tags) for tags in actual_tags.values())


def test_new_and_untagged_videos_get_three_known_tags_without_label_leakage(messy):
    videos = messy.read("videos")
    suggestions = collect_ranked_lists(tagging.suggest_tags(videos, 2024))
    target_videos_sql = f"""SELECT video_id FROM videos
                 WHERE {LATER} OR video_id NOT IN (SELECT video_id FROM ({VIDEO_TAGS}))"""
    known_tags = fetch_sql_rows(
        f"SELECT tag FROM ({VIDEO_TAGS}) WHERE {EARLIER}", messy.location
    )
    assert set(suggestions) == {
        video_id for (video_id,) in fetch_sql_rows(target_videos_sql, messy.location)
    }
    assert all(
        len(tags) == 3 and all((tag,) in known_tags for tag in tags)
        for tags in suggestions.values()
    )
    masked_videos = videos.withColumn("tags", expr(f"IF({LATER}, NULL, tags)"))
    assert (
        collect_ranked_lists(tagging.suggest_tags(masked_videos, 2024)) == suggestions
    )


def test_topics_separate_channels_with_different_vocabularies(spark, tmp_path):
    vocabularies = ["oven dough yeast crust", "chord guitar riff tempo"]
    texts = [f"The <b>{vocabulary}</b> &amp;" for vocabulary in vocabularies]
    comments = [
        {"comment_id": f"m{n}", "video_id": f"v{n % 8}", "comment_text": texts[n % 2]}
        for n in range(200)
    ]
    data_dir = write_tables(
        tmp_path,
        channels=[{"channel_id": f"c{n}"} for n in range(9)],
        videos=[{"video_id": f"v{n}", "channel_id": f"c{n}"} for n in range(9)],
        video_comments=[*comments, {"comment_id": "silent", "video_id": "v8"}],
    )
    tables = read_tables(spark, data_dir, "video_comments", "videos", "channels")
    topic_shares = collect_sorted_rows(topics.comment_topics(*tables, n_topics=2))
    top_words = {
        channel: set(words.split()[:4])
        for channel, _, share, words in topic_shares
        if share > 0.9
    }
    assert top_words == {f"c{n}": set(vocabularies[n % 2].split()) for n in range(8)}
    assert [share for channel, _, share, _ in topic_shares if channel == "c8"] == [
        0.5,
        0.5,
    ]


def test_finds_topic_with_low_document_frequency_in_large_vocabulary(spark):
    """Three channels share four words, while 24,000 other words each appear in four channels."""
    common_words_expr = (
        "array_join(transform(sequence(0, 23999), n -> concat('word', n)), ' ')"
    )
    text_expr = f"IF(id < 3, repeat('oven dough yeast crust ', 50), {common_words_expr}) AS comment_text"
    comments = spark.range(7).selectExpr("id AS video_id", text_expr)
    videos = spark.range(7).selectExpr("id AS video_id", "id AS channel_id")
    dominant_topics = collect_sorted_rows(
        topics.comment_topics(comments, videos, videos, n_topics=4).where("share > 0.5")
    )
    top_words = [
        set(words.split()[:4])
        for channel, _, _, words in dominant_topics
        if channel < 3
    ]
    assert top_words == [{"oven", "dough", "yeast", "crust"}] * 3


def test_topics_are_deterministic_and_leave_no_cached_rdds(spark):
    text_expr = "concat('word', id % 7, ' word', id % 11) AS comment_text"
    comments = spark.range(60).selectExpr("id % 20 AS video_id", text_expr)
    videos = spark.range(20).selectExpr("id AS video_id", "id AS channel_id")
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    first_run, second_run = (
        collect_sorted_rows(topics.comment_topics(comments, videos, videos, 3))
        for _ in range(2)
    )
    assert [row[2] for row in first_run] == pytest.approx(
        [row[2] for row in second_run], abs=1e-10
    )
    assert set(get_cached_rdds()) <= cached_before


def test_topics_align_with_genres_in_channel_names(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    topic_shares = queries.comment_topics(spark, data_dir).toPandas()
    assert topic_shares.groupby("channel_id").share.sum().to_numpy() == pytest.approx(1)
    commented_channels_sql = """SELECT DISTINCT channel_id
                   FROM video_comments JOIN videos USING (video_id)
                   JOIN channels USING (channel_id)"""
    assert set(zip(topic_shares.channel_id)) == set(
        fetch_sql_rows(commented_channels_sql, data_dir)
    )
    genres_sql = "SELECT channel_id, split_part(channel_name, ' ', 3) FROM channels"
    dominant_topics = topic_shares.loc[
        topic_shares.groupby("channel_id").share.idxmax()
    ]
    genres = dominant_topics.channel_id.map(dict(fetch_sql_rows(genres_sql, data_dir)))
    majority_counts = genres.groupby(dominant_topics.topic).agg(
        lambda group: group.value_counts().max()
    )
    assert majority_counts.sum() > 2 * genres.value_counts().max()


@pytest.mark.parametrize("query", discover_queries("models").values())
def test_models_handle_empty_and_single_row_training_data(spark, tmp_path, query):
    assert collect_sorted_rows(query(spark, write_tables(tmp_path / "none"))) == []
    train_date = datetime(2020, 1, 1)
    metrics = {"view_count": 5, "like_count": 1, "duration": 9}
    comment = {
        "comment_author": "",
        "comment_text": "hello",
        "comment_published_at": train_date,
    }
    data_dir = write_tables(
        tmp_path / "one",
        channels=[{"channel_id": "c"}],
        videos=[
            {
                "video_id": "old",
                "channel_id": "c",
                "published_at": train_date,
                "tags": ["t"],
                **metrics,
            },
            {"video_id": "new", "published_at": datetime(2024, 1, 1), "view_count": 5},
        ],
        video_comments=[{"comment_id": "m", "video_id": "old", **comment}],
    )
    result = collect_sorted_rows(query(spark, data_dir))
    assert all(
        math.isfinite(value)
        for row in result
        for value in row
        if isinstance(value, float)
    )
