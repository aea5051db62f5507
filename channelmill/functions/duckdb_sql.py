"""DuckDB SQL equivalents of the type conversions and validation rules, for use in tests.

They share no regexes or column lists with the Spark code, so a bug in either causes a mismatch.
"""


def counter(text: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '[+-]?\\d+')
                    THEN try_cast(trim({text}, ' ') AS BIGINT) END"""


def time(text: str) -> str:
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    return rf"""CASE WHEN regexp_full_match(trim({text}, ' '), '\d{{4}}-\d\d-\d\d([T ]{time_pattern})?')
                          AND NOT starts_with(trim({text}, ' '), '0000')
                     THEN try_cast(regexp_extract(trim({text}, ' '), '^.{{10,19}}(\.\d{{1,6}})?')
                                   AS TIMESTAMP) END"""


def seconds(text: str) -> str:
    prefix = rf"regexp_extract({text}, '^P(\d+W)?(\d+D)?T(\d+H)?(\d+M)?(\d+S)?')"
    terms = " + ".join(
        rf"try_cast('0' || regexp_extract({prefix}, '(\d+){unit}', 1) AS BIGINT)::HUGEINT * {unit_seconds}"
        for unit, unit_seconds in {
            "W": 604800,
            "D": 86400,
            "H": 3600,
            "M": 60,
            "S": 1,
        }.items()
    )
    return f"""CASE WHEN {text} = 'P0D' THEN 0
                    WHEN {prefix} <> '' THEN try_cast({terms} AS BIGINT) END"""


TAGS_TEXT = r"""
    '{' || array_to_string(list_transform(tags, lambda tag: CASE
        WHEN tag IS NULL THEN 'NULL'
        WHEN tag = '' OR lower(tag) = 'null' OR regexp_matches(tag, '[,{}"\\[:space:]]')
            THEN '"' || replace(replace(tag, '\', '\\'), '"', '\"') || '"'
        ELSE tag END), ',') || '}'"""

JOINED_TAGS = "array_to_string(list_filter(tags, lambda tag: tag IS NOT NULL), '|')"

PRIMARY_KEYS = {
    "channels": "channel_id",
    "playlists": "playlist_id",
    "videos": "video_id",
    "video_comments": "comment_id",
}
LENGTH_LIMITED_COLUMNS = {
    "channels": ["channel_id", "channel_name", "playlist_id"],
    "playlists": ["playlist_id", "title", "channel_id", "channel_name"],
    "videos": ["video_id", "channel_id", "video_name", "thumbnail", "caption_status"],
    "video_comments": ["comment_id", "comment_author", "video_id"],
}
COUNTER_COLUMNS = {
    "channels": ["channel_views", "total_videos"],
    "playlists": ["video_count"],
    "videos": ["view_count", "like_count", "favorite_count", "comment_count"],
    "video_comments": [],
}
TIMESTAMP_COLUMNS = {
    "channels": [],
    "playlists": ["published_at"],
    "videos": ["published_at"],
    "video_comments": ["comment_published_at"],
}


def checked(table: str, source_sql: str) -> str:
    """Build SQL that casts a table's raw columns and adds a `reject_reason`."""

    def any_of(conditions: list[str]) -> str:
        return " OR ".join(conditions) or "false"

    casts = {name: counter(f"raw.{name}") for name in COUNTER_COLUMNS[table]}
    casts |= {name: time(f"raw.{name}") for name in TIMESTAMP_COLUMNS[table]}
    cast_failed = {
        name: f"(raw.{name} IS NOT NULL AND {expr} IS NULL)"
        for name, expr in casts.items()
    }
    if table == "videos":
        casts["duration"] = seconds("raw.duration")
    return f"""
        SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in casts.items())}),
            CASE WHEN {casts.get("duration", "0")} IS NULL THEN 'bad_duration'
                 WHEN {PRIMARY_KEYS[table]} IS NULL THEN 'null_key'
                 WHEN {any_of([f"length({name}) > 255" for name in LENGTH_LIMITED_COLUMNS[table]])} THEN 'too_long'
                 WHEN {any_of([cast_failed[name] for name in COUNTER_COLUMNS[table]])} THEN 'bad_integer'
                 WHEN {any_of([cast_failed[name] for name in TIMESTAMP_COLUMNS[table]])} THEN 'bad_timestamp'
            END AS reject_reason
        FROM ({source_sql}) raw"""


def valid(table: str, source_sql: str) -> str:
    return f"SELECT * FROM ({checked(table, source_sql)}) WHERE reject_reason IS NULL"


def build_first_valid_sql(table: str, source_sql: str, order_by: str) -> str:
    """Build SQL that selects the first valid record for each primary key."""
    return f"""{valid(table, source_sql)}
        QUALIFY row_number() OVER (PARTITION BY {PRIMARY_KEYS[table]} ORDER BY {order_by}) = 1"""
