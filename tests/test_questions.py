"""Tests for the ten questions on a small warehouse with duplicate names, nulls and orphan rows."""

from datetime import datetime

import pytest

from channelmill.analytics.duckdb_sql import CHANNELS_BY_VIDEO_COUNT, VIDEOS_BY_LIKES
from channelmill.plans import menu
from channelmill.sources.catalog import Catalog
from tests.support import collect_rows, settings, fetch_sql_rows, write_tables

NEW_YEAR = datetime(2022, 1, 1)
MIDSUMMER = datetime(2022, 6, 15, 12)
LAST_SECOND_OF_2022 = datetime(2022, 12, 31, 23, 59, 59)

CHANNELS = [
    ("channel_id", "channel_name", "channel_views", "total_videos"),
    ("c1", "Alpha", 1000, 3),
    ("c2", "Beta", 5000, 1),
    ("c3", "Alpha", 200, 2),
    ("c4", "Gamma", None, None),
    ("c5", "Delta", 50, 0),
]
VIDEOS = [
    ("video_id", "channel_id", "video_name", "published_at", "like_count", "duration"),
    ("v1", "c1", "A1", NEW_YEAR, 10, 60),
    ("v2", "c1", "A2", datetime(2021, 12, 31, 23, 59, 59), None, 121),
    ("v3", "c2", "B1", LAST_SECOND_OF_2022, 30, 0),
    ("v4", "c3", "C1", MIDSUMMER, 30, 300),
    ("v5", "c4", "G1", datetime(2023, 1, 1), 0, 45),
    ("v6", "c9", "X1", datetime(2022, 3, 3), 99, 10),
]
COMMENTS = [
    ("comment_id", "video_id", "comment_text"),
    ("m1", "v1", "t1"),
    ("m2", "v1", None),
    ("m3", "v3", "t3"),
    ("m4", "v3", "t3"),
    ("m5", "v3", "t3"),
    ("m6", "v4", "t6"),
    ("m7", "v4", ""),
    ("m8", "v6", "t8"),
    ("m9", "v9", "t9"),
]

EXPECTED_ORDERED_ROWS = {
    2: [("Gamma", None), ("Alpha", 3), ("Alpha", 2), ("Beta", 1), ("Delta", 0)],
    3: [
        (5000, "Beta", "B1"),
        (1000, "Alpha", "A1"),
        (1000, "Alpha", "A2"),
        (200, "Alpha", "C1"),
    ],
    5: [
        ("B1", "Beta", 30),
        ("C1", "Alpha", 30),
        ("A1", "Alpha", 10),
        ("G1", "Gamma", 0),
    ],
    10: [("Alpha", 4)],
}
EXPECTED_UNORDERED_ROWS = {
    1: [
        ("A1", "c1"),
        ("A2", "c1"),
        ("B1", "c2"),
        ("C1", "c3"),
        ("G1", "c4"),
        ("X1", "c9"),
    ],
    4: [
        *[("Alpha", "A1", "t1"), ("Alpha", "C1", "t6"), ("Alpha", "C1", "")],
        *[("Beta", "B1", "t3")] * 3,
    ],
    6: [(10, "A1"), (None, "A2"), (30, "B1"), (30, "C1"), (0, "G1"), (99, "X1")],
    7: [
        ("Alpha", 1000),
        ("Beta", 5000),
        ("Alpha", 200),
        ("Gamma", None),
        ("Delta", 50),
    ],
    8: [
        ("A1", NEW_YEAR, "Alpha"),
        ("B1", LAST_SECOND_OF_2022, "Beta"),
        ("C1", MIDSUMMER, "Alpha"),
    ],
    9: [("Alpha", "160.3333"), ("Beta", "0.0000"), ("Gamma", "45.0000")],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    tables = {"channels": CHANNELS, "videos": VIDEOS, "video_comments": COMMENTS}
    records_by_table = {
        name: [dict(zip(header, row)) for row in rows]
        for name, (header, *rows) in tables.items()
    }
    return Catalog(
        spark, write_tables(tmp_path_factory.mktemp("warehouse"), **records_by_table)
    )


@pytest.mark.parametrize("number", EXPECTED_ORDERED_ROWS)
def test_ordered_results(warehouse, number):
    assert collect_rows(menu.ask(warehouse, number)) == EXPECTED_ORDERED_ROWS[number]


@pytest.mark.parametrize("number", EXPECTED_UNORDERED_ROWS)
def test_unordered_results(warehouse, number):
    actual = collect_rows(menu.ask(warehouse, number))
    assert sorted(actual, key=repr) == sorted(EXPECTED_UNORDERED_ROWS[number], key=repr)


def test_unknown_question_raises_before_any_write(warehouse, tmp_path):
    with pytest.raises(ValueError, match="no question 11"):
        menu.write_reports(warehouse, str(tmp_path), [1, 11])
    assert not list(tmp_path.iterdir())


def test_reports_preserve_row_order_across_files(spark, sample_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        reports = menu.write_reports(Catalog(spark, sample_dir), str(tmp_path), [2, 5])
    for number, sql in {2: CHANNELS_BY_VIDEO_COUNT, 5: VIDEOS_BY_LIKES}.items():
        assert len(reports[number].read().inputFiles()) > 1
        assert collect_rows(menu.read_in_order(reports[number])) == fetch_sql_rows(
            sql, sample_dir
        )
