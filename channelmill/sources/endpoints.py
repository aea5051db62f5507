"""Definitions of the five API endpoints: JSON field paths, pagination and item limits."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from channelmill.entities import CHANNELS, COMMENTS, FIELD_KINDS, PLAYLISTS, VIDEOS

# A response is one page of a listing. Redelivered pages are exact duplicates with the same key.
LISTING_KEY = ["batch_id", "request_id"]
PAGE_KEY = [*LISTING_KEY, "page_no"]

ENVELOPE_SCHEMA = (
    "batch_id bigint, request_id string, page_no int, page_token string, error string, "
    "fetched_at timestamp_ntz, landed_at timestamp_ntz"
)

# API error codes that jobs handle specially.
QUOTA_EXCEEDED = "quotaExceeded"
COMMENTS_DISABLED = "commentsDisabled"

COMMENTS_PER_VIDEO = 50


def _nested_type(leaf_types: Mapping[str, str]) -> str:
    """Build a nested struct DDL type from a mapping of dotted paths to leaf types."""
    children: dict[str, dict[str, str]] = defaultdict(dict)
    for path, leaf_type in leaf_types.items():
        name, _, subpath = path.partition(".")
        children[name][subpath] = leaf_type
    types = {
        name: subtree.get("") or _nested_type(subtree)
        for name, subtree in children.items()
    }
    return "struct<{}>".format(
        ", ".join(f"`{name}`: {dtype}" for name, dtype in types.items())
    )


@dataclass(frozen=True, eq=False)
class Endpoint:
    """Describes how records are extracted from the responses of one endpoint.

    Attributes:
        table: Name of the table of landed responses.
        paths: Dotted path of each record field within a response item.
        optional: Fields that may be missing from a record.
        paged: Whether pages after the first are read.
        item_limit: Maximum number of items read per page, or None for no limit.
        subject_field: Set if a response describes the requested id itself. This field is
            populated with that id, and the response yields records only if it has at least one
            item and every item is complete.
    """

    table: str
    paths: Mapping[str, str]
    optional: tuple[str, ...] = ()
    paged: bool = False
    item_limit: int | None = None
    subject_field: str | None = None

    @property
    def required(self) -> list[str]:
        return [name for name in self.paths if name not in self.optional]

    @property
    def key(self) -> str:
        return self.subject_field or next(iter(self.paths))

    @property
    def schema(self) -> str:
        """The landed response schema. Counters are strings, so quoted and bare numbers parse."""
        item_type = _nested_type(
            {path: FIELD_KINDS[name].raw_type for name, path in self.paths.items()}
        )
        return f"{ENVELOPE_SCHEMA}, response struct<nextPageToken: string, items: array<{item_type}>>"


# The paths below follow the structure of the API's JSON responses.
CHANNEL_ENDPOINT = Endpoint(
    table="channel_responses",
    paths={
        "channel_name": "snippet.title",
        "channel_description": "snippet.description",
        "channel_views": "statistics.viewCount",
        "total_videos": "statistics.videoCount",
        "playlist_id": "contentDetails.relatedPlaylists.uploads",
    },
    subject_field="channel_id",
)

UPLOAD_ENDPOINT = Endpoint(
    table="upload_responses",
    paths={"video_id": "snippet.resourceId.videoId"},
    paged=True,
)

PLAYLIST_ENDPOINT = Endpoint(
    table="playlist_responses",
    paths={
        "playlist_id": "id",
        "title": "snippet.title",
        "channel_id": "snippet.channelId",
        "channel_name": "snippet.channelTitle",
        "published_at": "snippet.publishedAt",
        "video_count": "contentDetails.itemCount",
    },
    paged=True,
)

VIDEO_ENDPOINT = Endpoint(
    table="video_responses",
    paths={
        "video_id": "id",
        "channel_id": "snippet.channelId",
        "video_name": "snippet.title",
        "video_description": "snippet.description",
        "tags": "snippet.tags",
        "published_at": "snippet.publishedAt",
        "view_count": "statistics.viewCount",
        "like_count": "statistics.likeCount",
        "favorite_count": "statistics.favoriteCount",
        "comment_count": "statistics.commentCount",
        "duration": "contentDetails.duration",
        "thumbnail": "snippet.thumbnails.default.url",
        "caption_status": "contentDetails.caption",
    },
    optional=("tags", "like_count", "favorite_count", "comment_count"),
)

COMMENT_ENDPOINT = Endpoint(
    table="comment_responses",
    paths={
        "comment_id": "snippet.topLevelComment.id",
        "comment_text": "snippet.topLevelComment.snippet.textDisplay",
        "comment_author": "snippet.topLevelComment.snippet.authorDisplayName",
        "comment_published_at": "snippet.topLevelComment.snippet.publishedAt",
        "video_id": "snippet.topLevelComment.snippet.videoId",
    },
    item_limit=COMMENTS_PER_VIDEO,
)

ENDPOINTS = (
    CHANNEL_ENDPOINT,
    UPLOAD_ENDPOINT,
    PLAYLIST_ENDPOINT,
    VIDEO_ENDPOINT,
    COMMENT_ENDPOINT,
)

ENDPOINT_BY_ENTITY = {
    CHANNELS: CHANNEL_ENDPOINT,
    PLAYLISTS: PLAYLIST_ENDPOINT,
    VIDEOS: VIDEO_ENDPOINT,
    COMMENTS: COMMENT_ENDPOINT,
}

Responses = Mapping[Endpoint, DataFrame]
