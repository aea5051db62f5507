"""DuckDB SQL equivalents of this package's queries, used as reference implementations in tests."""

from collections.abc import Iterable

from channelmill.functions.duckdb_sql import (
    COUNTER_COLUMNS,
    JOINED_TAGS,
    TAGS_TEXT,
    TIMESTAMP_COLUMNS,
    counter,
    seconds,
    time,
)

SECTIONS = {
    "channels": "channel_information",
    "playlists": "playlist_information",
    "videos": "video_details",
    "video_comments": "comment_details",
}


def union_all(statements: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def stored(table: str, documents: str = "channel_documents") -> str:
    """Return SQL that unnests the records of the document section corresponding to `table`."""
    return f"""
        SELECT doc_no, batch_id, source_channel_id, pos, record.*
        FROM (SELECT doc_no, batch_id, source_channel_id, unnest({SECTIONS[table]}) AS record,
                     (generate_subscripts({SECTIONS[table]}, 1) - 1)::INT AS pos
              FROM {documents})
        WHERE record IS NOT NULL"""


def _unnest_items_sql(table: str) -> str:
    return f"""(
        SELECT batch_id, request_id, page_no, fetched_at, landed_at, unnest(response.items) AS item,
               (generate_subscripts(response.items, 1) - 1)::INT AS pos
        FROM (SELECT DISTINCT * FROM {table} WHERE error IS NULL))"""


_CHANNEL_ITEMS = f"""
    SELECT * EXCLUDE (item), request_id AS channel_id, item.snippet.title AS channel_name,
           item.snippet.description AS channel_description,
           item.statistics.viewCount AS channel_views, item.statistics.videoCount AS total_videos,
           item.contentDetails.relatedPlaylists.uploads AS playlist_id
    FROM {_unnest_items_sql("channel_responses")} WHERE page_no = 0"""

CHANNEL_RECORDS = f"""
    SELECT * FROM ({_CHANNEL_ITEMS})
    ANTI JOIN (SELECT batch_id, request_id FROM ({_CHANNEL_ITEMS})
               WHERE channel_name || channel_description || channel_views || total_videos
                     || playlist_id IS NULL) USING (batch_id, request_id)"""

UPLOAD_RECORDS = f"""
    SELECT * EXCLUDE (item), item.snippet.resourceId.videoId AS video_id
    FROM {_unnest_items_sql("upload_responses")} WHERE video_id IS NOT NULL"""

PLAYLIST_RECORDS = f"""
    SELECT * EXCLUDE (item), item.id AS playlist_id, item.snippet.title AS title,
           item.snippet.channelId AS channel_id, item.snippet.channelTitle AS channel_name,
           item.snippet.publishedAt AS published_at, item.contentDetails.itemCount AS video_count
    FROM {_unnest_items_sql("playlist_responses")}
    WHERE playlist_id || title || channel_id || channel_name || published_at || video_count
          IS NOT NULL"""

VIDEO_RECORDS = f"""
    SELECT * EXCLUDE (item), item.id AS video_id, item.snippet.channelId AS channel_id,
           item.snippet.title AS video_name, item.snippet.description AS video_description,
           item.snippet.tags AS tags, item.snippet.publishedAt AS published_at,
           item.statistics.viewCount AS view_count, item.statistics.likeCount AS like_count,
           item.statistics.favoriteCount AS favorite_count,
           item.statistics.commentCount AS comment_count, item.contentDetails.duration AS duration,
           item.snippet.thumbnails."default".url AS thumbnail,
           item.contentDetails.caption AS caption_status
    FROM {_unnest_items_sql("video_responses")}
    WHERE page_no = 0
      AND video_id || channel_id || video_name || video_description || published_at || view_count
          || duration || thumbnail || caption_status IS NOT NULL"""

COMMENT_RECORDS = f"""
    SELECT * EXCLUDE (item), item.snippet.topLevelComment.id AS comment_id,
           item.snippet.topLevelComment.snippet.textDisplay AS comment_text,
           item.snippet.topLevelComment.snippet.authorDisplayName AS comment_author,
           item.snippet.topLevelComment.snippet.publishedAt AS comment_published_at,
           item.snippet.topLevelComment.snippet.videoId AS video_id
    FROM {_unnest_items_sql("comment_responses")}
    WHERE page_no = 0 AND pos < 50
      AND comment_id || comment_text || comment_author || comment_published_at || video_id
          IS NOT NULL"""

EXTRACT_CHANNELS = f"""
    SELECT batch_id, channel_id, pos, channel_name, channel_description, channel_views,
           total_videos, playlist_id
    FROM ({CHANNEL_RECORDS})"""

EXTRACT_PLAYLISTS = (
    f"SELECT * EXCLUDE (fetched_at, landed_at) FROM ({PLAYLIST_RECORDS})"
)

EXTRACT_VIDEOS = f"""
    SELECT * EXCLUDE (page_no, fetched_at, landed_at) REPLACE ({JOINED_TAGS} AS tags)
    FROM ({VIDEO_RECORDS})"""

EXTRACT_COMMENTS = (
    f"SELECT * EXCLUDE (page_no, fetched_at, landed_at) FROM ({COMMENT_RECORDS})"
)

CAP_COMMENTS_PER_VIDEO = f"""
    SELECT batch_id, request_id AS video_id, count(pos) AS n_landed,
           count(pos) FILTER (page_no = 0 AND pos < 50) AS n_kept, n_landed - n_kept AS n_cut
    FROM (SELECT DISTINCT batch_id, request_id FROM comment_responses WHERE error IS NULL)
    LEFT JOIN {_unnest_items_sql("comment_responses")} USING (batch_id, request_id)
    GROUP BY batch_id, request_id"""

RESOLVE_UPLOADS_PLAYLIST = f"""
    SELECT batch_id, request_id AS channel_id,
           item.contentDetails.relatedPlaylists.uploads AS playlist_id
    FROM {_unnest_items_sql("channel_responses")} WHERE page_no = 0 AND pos = 0 AND playlist_id IS NOT NULL"""

LIST_VIDEO_IDS = f"""
    SELECT c.batch_id, channel_id,
           row_number() OVER (PARTITION BY c.batch_id, channel_id ORDER BY page_no, pos) - 1 AS seq,
           playlist_id, video_id
    FROM ({RESOLVE_UPLOADS_PLAYLIST}) c
    JOIN ({UPLOAD_RECORDS}) u ON u.batch_id = c.batch_id AND u.request_id = c.playlist_id"""

_PAGES = union_all(
    f"""SELECT DISTINCT '{table}' AS endpoint, batch_id, request_id, page_no, page_token,
               error IS NULL AS good, response.nextPageToken AS next_token,
               len(response.items) AS n_items
        FROM {table}"""
    for table in ("upload_responses", "playlist_responses")
)

_NEXT_PAGE_CONDITION = """(a.endpoint, a.batch_id, a.request_id) = (b.endpoint, b.batch_id, b.request_id)
               AND a.next_token = b.page_token"""

PAGE_COMPLETENESS = f"""
    WITH landed AS ({_PAGES})
    SELECT endpoint, batch_id, request_id,
           count(*) FILTER (good) AS n_pages, count(*) FILTER (NOT good) AS n_failed,
           coalesce(sum(n_items) FILTER (good), 0)::BIGINT AS n_items,
           count(*) FILTER (dangles) AS n_dangling,
           bool_or(good AND page_no = 0) AND n_dangling = 0 AS complete
    FROM (SELECT *, good AND next_token IS NOT NULL
                    AND NOT EXISTS (FROM landed b WHERE b.good AND {_NEXT_PAGE_CONDITION}) AS dangles
          FROM landed a)
    GROUP BY endpoint, batch_id, request_id"""

FOLLOW_PAGE_TOKENS = f"""
    WITH RECURSIVE landed AS (
        SELECT *, count(*) OVER (PARTITION BY endpoint, batch_id, request_id) AS n_pages
        FROM ({_PAGES}) WHERE good),
    walk AS (
        SELECT *, 0 AS hops FROM landed WHERE page_no = 0
        UNION
        SELECT b.*, hops + 1 FROM walk a JOIN landed b ON {_NEXT_PAGE_CONDITION} WHERE hops < a.n_pages),
    placed AS (
        SELECT landed.*, min(hops) AS hops
        FROM landed LEFT JOIN walk USING (endpoint, batch_id, request_id, page_no) GROUP BY ALL)
    SELECT endpoint, batch_id, request_id, page_no, hops,
           EXISTS (FROM placed b WHERE {_NEXT_PAGE_CONDITION} AND b.hops <= a.hops) AS loops_back
    FROM placed a"""

LIST_CALLS_TO_RETRY = union_all(
    f"""SELECT DISTINCT u.batch_id, video_id, '{table}' AS endpoint,
               coalesce(r.error, 'missing') AS cause,
               (SELECT min(batch_id) FROM {table} later
                WHERE later.request_id = u.video_id AND later.batch_id > u.batch_id
                  AND later.page_no = 0 AND later.error IS NULL) AS recovered_batch_id
        FROM ({UPLOAD_RECORDS}) u
        LEFT JOIN {table} r
               ON r.batch_id = u.batch_id AND r.request_id = u.video_id AND r.page_no = 0
        WHERE r.request_id IS NULL OR r.error <> 'commentsDisabled'"""
    for table in ("video_responses", "comment_responses")
)

LIST_CHANNEL_IDS = f"""
    SELECT DISTINCT channel_id FROM ({stored("channels")}) WHERE channel_id IS NOT NULL"""

SKIP_KNOWN_CHANNELS = f"""
    SELECT channel_id, count(*) AS n_requests, channel_id IN ({LIST_CHANNEL_IDS}) AS known
    FROM job_requests WHERE kind = 'harvest' AND channel_id IS NOT NULL GROUP BY channel_id"""

LIST_CHANNEL_NAMES = f"""
    SELECT channel_name, count(*) AS n_records, count(DISTINCT doc_no) AS n_documents,
           count(DISTINCT channel_id) AS n_channel_ids
    FROM ({stored("channels")}) WHERE channel_name IS NOT NULL GROUP BY channel_name"""

SCAN_DOCUMENTS = """
    SELECT doc_no, batch_id, source_channel_id,
           coalesce(list_count(channel_information), 0) AS n_channels,
           coalesce(list_count(playlist_information), 0) AS n_playlists,
           coalesce(list_count(video_details), 0) AS n_videos,
           coalesce(list_count(comment_details), 0) AS n_comments
    FROM channel_documents"""

FILTER_DOCUMENTS_BY_NAME = f"""
    SELECT DISTINCT channel_name, sizes.* EXCLUDE (n_channels)
    FROM ({stored("channels")}) JOIN ({SCAN_DOCUMENTS}) sizes USING (doc_no)
    WHERE channel_name IN (SELECT channel_name FROM job_requests WHERE kind = 'migrate')"""

_BROWSE_COLUMNS = "* EXCLUDE (batch_id, source_channel_id)"

BROWSE_CHANNELS = f"SELECT {_BROWSE_COLUMNS} FROM ({stored('channels')})"
BROWSE_PLAYLISTS = f"SELECT {_BROWSE_COLUMNS} FROM ({stored('playlists')})"
BROWSE_VIDEOS = f"SELECT {_BROWSE_COLUMNS} REPLACE ({JOINED_TAGS} AS tags) FROM ({stored('videos')})"
BROWSE_COMMENTS = f"SELECT {_BROWSE_COLUMNS} FROM ({stored('video_comments')})"

EXPORTED_OBJECTS = """
    SELECT line_no, document
    FROM (SELECT line_no, CASE WHEN json_valid(line_text) THEN line_text END AS document
          FROM document_exports)
    WHERE json_type(document) = 'OBJECT'"""


def _exported_section_sql(section: str, old_name: str, *fields: str | None) -> str:
    names = ("record_key", "record_name", "counter_text", "time_text")
    values = (
        f"(element ->> '{field}')" if field else "NULL::VARCHAR" for field in fields
    )
    columns = ", ".join(f"{value} AS {name}" for value, name in zip(values, names))
    return f"""
        WITH sections AS (
            SELECT line_no,
                   CASE WHEN json_type(document, '{section}') <> 'NULL' THEN document -> '{section}'
                        ELSE document -> '{old_name}' END AS content,
                   CASE json_type(content) WHEN 'ARRAY' THEN json_extract(content, '$[*]')
                        WHEN 'OBJECT' THEN [content] END AS elements
            FROM ({EXPORTED_OBJECTS}))
        SELECT line_no, '{section}' AS section, pos, {columns}
        FROM (SELECT line_no, unnest(elements) AS element,
                     (generate_subscripts(elements, 1) - 1)::INT AS pos FROM sections)
        WHERE json_type(element) = 'OBJECT'"""


_SUMMARY_FIELDS = {
    "Channel_information": ("channel_id", "channel_name", "channel_views", None),
    "Playlist_Information": ("playlist_id", "title", "video_count", "published_at"),
    "Video_Details": ("video_id", "video_name", "view_count", "published_at"),
    "Comment_Details": ("comment_id", "comment_author", None, "comment_published_at"),
}

NORMALIZE_DOCUMENTS = union_all(
    _exported_section_sql(old_name.lower(), old_name, *fields)
    for old_name, fields in _SUMMARY_FIELDS.items()
)

NORMALIZE_DURATIONS = f"""
    SELECT doc_no, pos, video_id, duration AS duration_text, {seconds("duration")} AS seconds,
           seconds IS NULL AS failed
    FROM ({stored("videos")})"""

CAST_COUNTERS = union_all(
    f"""SELECT doc_no, '{SECTIONS[table]}' AS section, pos, '{name}' AS field_name,
               {name} AS raw_text, {counter(name)} AS counter,
               raw_text IS NOT NULL AND counter IS NULL AS failed
        FROM ({stored(table)})"""
    for table, names in COUNTER_COLUMNS.items()
    for name in names
)

CAST_TIMESTAMPS = union_all(
    f"""SELECT doc_no, '{SECTIONS[table]}' AS section, pos, raw_text,
               {time("raw_text")} AS published_at,
               raw_text IS NOT NULL AND published_at IS NULL AS failed
        FROM (SELECT doc_no, pos, {name} AS raw_text FROM ({stored(table)}))"""
    for table, names in TIMESTAMP_COLUMNS.items()
    for name in names
)

FLATTEN_TAGS = f"SELECT video_id, {TAGS_TEXT} AS tags_text FROM videos"
