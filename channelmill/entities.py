"""The four kinds of record. One description of each drives documents, loads and exports."""

from dataclasses import dataclass
from enum import Enum, auto

MAX_LABEL_LENGTH = 255


class FieldKind(Enum):
    """What a field holds. A label is text of at most `LABEL_LIMIT` characters."""

    LABEL = auto()
    TEXT = auto()
    TAGS = auto()
    COUNTER = auto()
    TIME = auto()
    DURATION = auto()

    @property
    def raw_type(self) -> str:
        """The type in responses and documents, where nothing is converted yet."""
        return "array<string>" if self is FieldKind.TAGS else "string"

    @property
    def table_type(self) -> str:
        """The type in the warehouse."""
        converted = {
            FieldKind.COUNTER: "bigint",
            FieldKind.DURATION: "bigint",
            FieldKind.TIME: "timestamp_ntz",
        }
        return converted.get(self, self.raw_type)


@dataclass(frozen=True, eq=False)
class Entity:
    """A kind of record: its warehouse table, its document section and its fields, key first."""

    table: str
    section: str
    name_field: str
    fields: dict[str, FieldKind]

    @property
    def key(self) -> str:
        return next(iter(self.fields))

    @property
    def record_type(self) -> str:
        """The struct type of a raw record in a document."""
        fields = ", ".join(
            f"{name}: {kind.raw_type}" for name, kind in self.fields.items()
        )
        return f"struct<{fields}>"

    @property
    def table_schema(self) -> str:
        return ", ".join(
            f"{name} {kind.table_type}" for name, kind in self.fields.items()
        )

    def fields_of(self, kind: FieldKind) -> list[str]:
        return [name for name, own_kind in self.fields.items() if own_kind is kind]

    def first_of(self, kind: FieldKind) -> str | None:
        """The leading field of a kind, which stands for the entity in mixed listings."""
        return next(iter(self.fields_of(kind)), None)


CHANNELS = Entity(
    table="channels",
    section="channel_information",
    name_field="channel_name",
    fields={
        "channel_id": FieldKind.LABEL,
        "channel_name": FieldKind.LABEL,
        "channel_views": FieldKind.COUNTER,
        "channel_description": FieldKind.TEXT,
        "total_videos": FieldKind.COUNTER,
        "playlist_id": FieldKind.LABEL,
    },
)

PLAYLISTS = Entity(
    table="playlists",
    section="playlist_information",
    name_field="title",
    fields={
        "playlist_id": FieldKind.LABEL,
        "title": FieldKind.LABEL,
        "channel_id": FieldKind.LABEL,
        "channel_name": FieldKind.LABEL,
        "published_at": FieldKind.TIME,
        "video_count": FieldKind.COUNTER,
    },
)

VIDEOS = Entity(
    table="videos",
    section="video_details",
    name_field="video_name",
    fields={
        "video_id": FieldKind.LABEL,
        "channel_id": FieldKind.LABEL,
        "video_name": FieldKind.LABEL,
        "video_description": FieldKind.TEXT,
        "tags": FieldKind.TAGS,
        "published_at": FieldKind.TIME,
        "view_count": FieldKind.COUNTER,
        "like_count": FieldKind.COUNTER,
        "favorite_count": FieldKind.COUNTER,
        "comment_count": FieldKind.COUNTER,
        "duration": FieldKind.DURATION,
        "thumbnail": FieldKind.LABEL,
        "caption_status": FieldKind.LABEL,
    },
)

COMMENTS = Entity(
    table="video_comments",
    section="comment_details",
    name_field="comment_author",
    fields={
        "comment_id": FieldKind.LABEL,
        "comment_text": FieldKind.TEXT,
        "comment_author": FieldKind.LABEL,
        "comment_published_at": FieldKind.TIME,
        "video_id": FieldKind.LABEL,
    },
)

ENTITIES = (CHANNELS, PLAYLISTS, VIDEOS, COMMENTS)

FIELD_KINDS = {
    name: kind for entity in ENTITIES for name, kind in entity.fields.items()
}

# The short names that commands and count columns such as `n_comments` use.
ENTITIES_BY_NOUN = {
    "channels": CHANNELS,
    "playlists": PLAYLISTS,
    "videos": VIDEOS,
    "comments": COMMENTS,
}
