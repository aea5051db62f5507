"""Tests that sketch estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from channelmill.analytics import queries, sketches
from channelmill.analytics.duckdb_sql import AUTHORED_COMMENTS
from channelmill.sources.tables import ParquetTable
from tests.support import collect_sorted_rows, fetch_sql_rows, write_tables


@pytest.fixture(params=["large", "messy", "empty"])
def data_dir(request, data_root, messy_dir, tmp_path):
    dataset_dirs = {"large": str(data_root / "sf0.1"), "messy": messy_dir}
    return dataset_dirs.get(request.param) or write_tables(tmp_path)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_channel_audience_is_within_error_bounds(spark, data_dir):
    sql = f"""SELECT channel_id, count(*), count(DISTINCT comment_author)
              FROM ({AUTHORED_COMMENTS}) GROUP BY ALL ORDER BY ALL"""
    expected = [
        (channel, n_comments, approx_count(n_authors))
        for channel, n_comments, n_authors in fetch_sql_rows(sql, data_dir)
    ]
    assert (
        collect_sorted_rows(queries.approx_channel_audience(spark, data_dir))
        == expected
    )


def test_empty_string_counts_as_author(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        channels=[{"channel_id": "c"}],
        videos=[{"video_id": "v", "channel_id": "c"}],
        video_comments=[{"comment_id": "m", "video_id": "v", "comment_author": ""}],
    )
    assert collect_sorted_rows(queries.approx_channel_audience(spark, data_dir)) == [
        ("c", 1, 1)
    ]


def test_rolling_reach_can_be_recomputed_from_stored_sketches(
    spark, data_dir, tmp_path
):
    sql = """
        WITH dated AS (
            SELECT date_trunc('month', comment_published_at)::DATE AS start, comment_author
            FROM video_comments WHERE start IS NOT NULL AND comment_author IS NOT NULL)
        SELECT start, count(*), count(DISTINCT comment_author),
               (SELECT count(DISTINCT comment_author) FROM dated
                WHERE start BETWEEN own.start - INTERVAL 11 MONTH AND own.start)
        FROM dated own GROUP BY start ORDER BY start"""
    expected = [
        (*exact, approx_count(monthly), approx_count(rolling))
        for *exact, monthly, rolling in fetch_sql_rows(sql, data_dir)
    ]
    sketch_table = ParquetTable(
        spark, str(tmp_path / "sketches"), sketches.MONTHLY_SKETCH_SCHEMA
    )
    assert (
        collect_sorted_rows(
            queries.approx_rolling_reach(spark, data_dir, sketch_table.location)
        )
        == expected
    )
    assert (
        collect_sorted_rows(sketches.estimate_rolling_reach(sketch_table.read()))
        == expected
    )


def test_view_quantiles_are_within_rank_error_bounds(spark, data_dir):
    sql = """SELECT year(published_at) AS year, list(view_count ORDER BY view_count) FROM videos
             WHERE year IS NOT NULL AND view_count IS NOT NULL GROUP BY year"""
    views_by_year = dict(fetch_sql_rows(sql, data_dir))
    quantile_rows = collect_sorted_rows(queries.approx_view_quantiles(spark, data_dir))
    assert [row[:2] for row in quantile_rows] == [
        (year, len(views_by_year[year])) for year in sorted(views_by_year)
    ]
    for year, n_videos, *estimates in quantile_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(views_by_year[year], estimate),
                bisect_right(views_by_year[year], estimate),
            )
            assert any(
                abs(rank + 1 - quantile * n_videos) <= 0.002 * n_videos + 1
                for rank in ranks
            )


def test_heavy_commenters_match_exact_counts(spark, data_dir):
    sql = """SELECT comment_author, count(*) AS n FROM video_comments
             WHERE comment_author IS NOT NULL GROUP BY comment_author
             QUALIFY n * 1000 >= sum(n) OVER () ORDER BY ALL"""
    assert collect_sorted_rows(
        queries.approx_heavy_commenters(spark, data_dir)
    ) == fetch_sql_rows(sql, data_dir)
