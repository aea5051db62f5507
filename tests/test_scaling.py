"""Tests that query plans scale: pushdown and pruning, JVM-only execution and skew handling."""

import re

import pytest
from pyspark.sql.functions import explode, lit

from channelmill.analytics import queries, questions, videos
from channelmill.operators import queries as steps
from channelmill.operators.groups import join_aggregate
from channelmill.operators.overlap import find_overlapping_pairs, with_member_frequency
from channelmill.registry import discover_queries
from tests.support import collect_sorted_rows, settings

# Make Spark plan a few thousand rows the same way it would plan terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


@pytest.fixture
def hot_video(spark):
    """Return comments, videos and channels, skewed so one video has a third of the comments."""
    start_ts = "TIMESTAMP_NTZ '2024-01-01'"
    return (
        spark.range(0, 60_000, 1, 8).selectExpr(
            "IF(id % 3 = 0, 0, id % 500) AS video_id",
            "md5(string(id)) AS comment_text",
            f"{start_ts} + make_dt_interval(0, 0, hash(id) % 99999) AS comment_published_at",
        ),
        spark.range(500).selectExpr(
            "id AS video_id",
            "id % 50 AS channel_id",
            "'' AS video_name",
            f"{start_ts} AS published_at",
        ),
        spark.range(50).selectExpr("id AS channel_id", "'' AS channel_name"),
    )


@pytest.mark.parametrize("package", ["operators", "analytics"])
def test_plans_have_no_python_udfs_or_cartesian_joins(spark, data_root, package):
    for name, query in discover_queries(package).items():
        plan = get_physical_plan(query(spark, str(data_root / "sf0.001")))
        assert not re.search(
            "Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan
        ), name


def test_year_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(queries.videos_in_year(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(published_at,2022-01-01T00:00), LessThan(published_at,2023"
        in plan
    )
    assert "video_description" not in plan


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (
            steps.skip_known_channels,
            ["channel_description", "video_details", "comment_details"],
        ),
        (steps.browse_playlists, ["video_description", "comment_text"]),
        (steps.page_completeness, ["channelTitle", "itemCount"]),
        (steps.list_calls_to_retry, ["textDisplay", "viewCount"]),
        (queries.video_view_growth, ["description", "thumbnails"]),
        (queries.most_commented_channel, ["comment_text", "video_name"]),
    ],
)
def test_scans_prune_unused_columns(spark, sample_dir, query, unread):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", get_physical_plan(query(spark, sample_dir)))
    )
    assert read_schemas and not [name for name in unread if name in read_schemas]


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        queries.most_viewed_videos(spark, sample_dir)
    )
    per_channel_plan = get_physical_plan(
        queries.top_videos_per_channel(spark, sample_dir)
    )
    assert re.search(r"WindowGroupLimit .* 3, Partial", per_channel_plan)


def test_hot_key_triggers_skew_join(hot_video):
    comments, videos_df, channels = hot_video
    comment_counts = comments.groupBy("video_id").count()
    for result in (
        questions.comment_listing(comments, videos_df, channels),
        videos.compute_comment_delay(comments, videos_df),
        join_aggregate(comments, comment_counts, "video_id"),
    ):
        assert "SortMergeJoin(skew=true)" in get_final_plan(result)


def test_members_common_to_all_sets_do_not_cause_join_explosion(spark):
    """A self-join on the four common members would produce twenty billion rows."""
    common_memberships = spark.range(100_000).withColumn(
        "member", explode(lit([1, 2, 3, 4]))
    )
    rare_memberships = spark.range(2).withColumn("member", lit(5))
    memberships = with_member_frequency(common_memberships.union(rare_memberships))
    assert collect_sorted_rows(find_overlapping_pairs(memberships, min_shared=5)) == [
        (0, 1, 5, 5, 5)
    ]
