"""A menu of ten predefined analytics questions, with results written as report tables."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from channelmill.analytics import questions
from channelmill.session import map_concurrently
from channelmill.sources.catalog import Catalog
from channelmill.sources.tables import ParquetTable, get_schema_ddl


@dataclass(frozen=True)
class Question:
    """A question's title, its query function and that function's input tables."""

    title: str
    answer: Callable[..., DataFrame]
    tables: tuple[str, ...]


_VIDEOS, _CHANNELS = ("videos",), ("channels",)
_VIDEOS_AND_CHANNELS = (*_VIDEOS, *_CHANNELS)
_COMMENTS_VIDEOS_AND_CHANNELS = ("video_comments", *_VIDEOS_AND_CHANNELS)

MENU = {
    1: Question(
        "Every video with its channel's id", questions.video_channel_ids, _VIDEOS
    ),
    2: Question(
        "Channels by their number of videos",
        questions.channels_by_video_count,
        _CHANNELS,
    ),
    3: Question(
        "Ten videos of the most viewed channels",
        questions.videos_of_top_channels,
        _VIDEOS_AND_CHANNELS,
    ),
    4: Question(
        "Every comment with its video and channel",
        questions.comment_listing,
        _COMMENTS_VIDEOS_AND_CHANNELS,
    ),
    5: Question(
        "Videos by their likes", questions.videos_by_likes, _VIDEOS_AND_CHANNELS
    ),
    6: Question("The likes of every video", questions.video_likes, _VIDEOS),
    7: Question("The views of every channel", questions.channel_views, _CHANNELS),
    8: Question(
        f"The videos of {questions.DEFAULT_YEAR}",
        questions.videos_in_year,
        _VIDEOS_AND_CHANNELS,
    ),
    9: Question(
        "Mean video duration per channel name",
        questions.avg_duration,
        _VIDEOS_AND_CHANNELS,
    ),
    10: Question(
        "The channel name with the most comments",
        questions.most_commented_channel,
        _COMMENTS_VIDEOS_AND_CHANNELS,
    ),
}


def ask(warehouse: Catalog, question_no: int) -> DataFrame:
    """Return the query result for the given menu question."""
    if question_no not in MENU:
        raise ValueError(
            f"there is no question {question_no!r}; choose from 1 to {len(MENU)}"
        )
    question = MENU[question_no]
    return question.answer(*map(warehouse.read, question.tables))


def write_reports(
    warehouse: Catalog, location: str, question_numbers: Iterable[int] = MENU
) -> dict[int, ParquetTable]:
    """Write the result of each selected question (default: all) to its own table under `location`.

    An unknown question number raises `ValueError` before anything is written.
    """
    results = {number: ask(warehouse, number) for number in question_numbers}
    reports = {
        number: ParquetTable(
            warehouse.spark, f"{location}/question_{number}", get_schema_ddl(df)
        )
        for number, df in results.items()
    }
    map_concurrently(
        warehouse.spark,
        lambda number: reports[number].replace(results[number]),
        results,
    )
    return reports


def read_in_order(report: ParquetTable) -> DataFrame:
    """Read a report's rows in write order; an unsorted scan reads the largest file first."""
    return report.read().orderBy("_metadata.file_name", "_metadata.row_index")
