"""DuckDB reference SQL over the stored tables, used by tests to verify this package's queries."""

from channelmill.analytics import duckdb_sql as answers
from channelmill.functions.duckdb_sql import (
    JOINED_TAGS,
    PRIMARY_KEYS,
    LENGTH_LIMITED_COLUMNS,
    TAGS_TEXT,
    TIMESTAMP_COLUMNS,
    checked,
    build_first_valid_sql,
    valid,
)
from channelmill.operators.duckdb_sql import (
    CHANNEL_RECORDS,
    COMMENT_RECORDS,
    EXPORTED_OBJECTS,
    FILTER_DOCUMENTS_BY_NAME,
    LIST_CHANNEL_IDS,
    NORMALIZE_DOCUMENTS,
    PAGE_COMPLETENESS,
    PLAYLIST_RECORDS,
    SCAN_DOCUMENTS,
    SECTIONS,
    UPLOAD_RECORDS,
    VIDEO_RECORDS,
    stored,
    union_all,
)

_RECORDS = {
    "channels": CHANNEL_RECORDS,
    "playlists": PLAYLIST_RECORDS,
    "videos": VIDEO_RECORDS,
    "video_comments": COMMENT_RECORDS,
}

_FETCHED_CHANNELS = f"""
    SELECT batch_id, channel_id AS source_channel_id, playlist_id AS uploads
    FROM ({CHANNEL_RECORDS}) WHERE pos = 0"""

_SECTION_COUNTS = """
    count(*) FILTER (section = 'channel_information') AS n_channels,
    count(*) FILTER (section = 'playlist_information') AS n_playlists,
    count(*) FILTER (section = 'video_details') AS n_videos,
    count(*) FILTER (section = 'comment_details') AS n_comments"""

_SECTION_SUMS = "sum(COLUMNS('^n_'))::BIGINT"


def _nested_section_sql(table: str) -> str:
    """Build SQL for one section's records in each fetched channel's document, indexed by `place`."""
    calls_sql = f"SELECT *, source_channel_id AS request_id, 0 AS turn FROM ({_FETCHED_CHANNELS})"
    if table in ("videos", "video_comments"):
        calls_sql = f"""
            SELECT f.*, video_id AS request_id, (page_no, pos) AS turn FROM ({_FETCHED_CHANNELS}) f
            JOIN ({UPLOAD_RECORDS}) u ON u.batch_id = f.batch_id AND u.request_id = f.uploads"""
    return f"""
        SELECT *, row_number() OVER (PARTITION BY batch_id, source_channel_id
                                     ORDER BY turn, page_no, pos)::INT - 1 AS place
        FROM ({calls_sql}) JOIN ({_RECORDS[table]}) USING (batch_id, request_id)"""


_COMPLETE_FETCHES = f"""
    WITH complete AS (FROM ({PAGE_COMPLETENESS}) WHERE complete)
    SELECT f.* FROM ({_FETCHED_CHANNELS}) f
    JOIN complete u ON (u.endpoint, u.batch_id, u.request_id)
                       = ('upload_responses', f.batch_id, f.uploads)
    JOIN complete p ON (p.endpoint, p.batch_id, p.request_id)
                       = ('playlist_responses', f.batch_id, f.source_channel_id)"""


def _outcomes_sql(known_ids_sql: str) -> str:
    return f"""
        WITH asked AS (
            SELECT DISTINCT batch_id, channel_id AS source_channel_id FROM job_requests
            WHERE kind = 'harvest' AND channel_id IS NOT NULL),
        whole AS (FROM ({_COMPLETE_FETCHES}) JOIN asked USING (batch_id, source_channel_id))
        SELECT batch_id, source_channel_id,
               CASE WHEN source_channel_id IN ({known_ids_sql}) OR first_whole < batch_id THEN 'known'
                    WHEN first_whole = batch_id THEN 'stored' ELSE 'failed' END AS outcome
        FROM asked
        LEFT JOIN (SELECT source_channel_id, min(batch_id) AS first_whole FROM whole GROUP BY ALL)
             USING (source_channel_id)"""


def new_rows_sql(table: str, records_sql: str, order_by: str) -> str:
    """Build SQL for the typed rows inserted into `table` by loading raw records in the given order."""
    return f"""
        FROM ({build_first_valid_sql(table, records_sql, order_by)})
        WHERE {PRIMARY_KEYS[table]} NOT IN (SELECT {PRIMARY_KEYS[table]} FROM {table})"""


def _migrated_rows_sql(table: str, documents: str = "channel_documents") -> str:
    return new_rows_sql(table, stored(table, documents), "batch_id, doc_no, pos")


def _load_report_sql(table: str, records_sql: str, inserted_sql: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, n_records, n_inserted,
               n_records - n_inserted - n_rejected AS n_duplicate, n_rejected
        FROM (SELECT count(*) AS n_records, count(reject_reason) AS n_rejected,
                     (SELECT count(*) FROM ({inserted_sql})) AS n_inserted
              FROM ({checked(table, records_sql)}))"""


def _loaded_table_sql(table: str) -> str:
    return f"""
        SELECT *, false AS inserted FROM {table}
        UNION ALL BY NAME
        SELECT * EXCLUDE (doc_no, batch_id, source_channel_id, pos, reject_reason), true AS inserted
        FROM ({_migrated_rows_sql(table)})"""


NEST_DOCUMENTS = union_all(
    f"""SELECT batch_id, source_channel_id, '{section}' AS section, place AS pos,
               {PRIMARY_KEYS[table]} AS record_key
        FROM ({_nested_section_sql(table)})""" for table, section in SECTIONS.items()
)

_NESTED_SIZES = f"""
    SELECT batch_id, source_channel_id, {_SECTION_COUNTS} FROM ({NEST_DOCUMENTS}) GROUP BY ALL"""

HARVEST_CHANNELS = f"""
    SELECT o.batch_id, o.source_channel_id AS channel_id, outcome, channel_name, n_playlists,
           n_videos, n_comments
    FROM ({_outcomes_sql(LIST_CHANNEL_IDS)}) o
    LEFT JOIN (SELECT s.*, channel_name, 'stored' AS outcome FROM ({_NESTED_SIZES}) s
               JOIN ({CHANNEL_RECORDS}) c
                 ON (c.batch_id, c.channel_id, c.pos) = (s.batch_id, s.source_channel_id, 0))
         USING (batch_id, source_channel_id, outcome)"""

HARVEST_BY_CHANNEL_ID = f"""
    WITH newest AS (
        SELECT source_channel_id, max(batch_id) AS batch_id FROM ({_COMPLETE_FETCHES})
        WHERE source_channel_id NOT IN ({LIST_CHANNEL_IDS}) GROUP BY ALL)
    SELECT channel_id,
           CASE WHEN channel_id IN ({LIST_CHANNEL_IDS}) THEN 'known'
                WHEN batch_id IS NOT NULL THEN 'stored'
                WHEN channel_id IN (SELECT request_id FROM channel_responses) THEN 'failed'
                ELSE 'not_landed' END AS outcome,
           batch_id, channel_name, n_playlists, n_videos, n_comments
    FROM (SELECT DISTINCT channel_id FROM job_requests
          WHERE kind = 'harvest' AND channel_id IS NOT NULL)
    LEFT JOIN (SELECT s.*, channel_id, channel_name
               FROM ({_NESTED_SIZES}) s JOIN newest USING (batch_id, source_channel_id)
               JOIN ({CHANNEL_RECORDS}) c
                 ON (c.batch_id, c.channel_id, c.pos) = (s.batch_id, s.source_channel_id, 0))
         USING (channel_id)"""

_RECORD_NAMES = {
    "playlists": "title",
    "videos": "video_name",
    "video_comments": "comment_author",
}

TOP_UP_KNOWN_CHANNELS = union_all(
    f"""WITH of_known AS (FROM ({_nested_section_sql(table)}) WHERE source_channel_id IN ({LIST_CHANNEL_IDS}))
        SELECT '{SECTIONS[table]}' AS section, {PRIMARY_KEYS[table]} AS record_key, batch_id,
               source_channel_id, {name} AS record_name
        FROM ({build_first_valid_sql(table, "FROM of_known", "batch_id, source_channel_id, place")})
        ANTI JOIN ({valid(table, stored(table))}) USING ({PRIMARY_KEYS[table]})"""
    for table, name in _RECORD_NAMES.items()
)

HARVEST_RESTART = f"""
    SELECT batch_id, source_channel_id, count(*) AS n_documents, {_SECTION_SUMS}
    FROM (({SCAN_DOCUMENTS}) UNION ALL BY NAME
          (FROM ({_NESTED_SIZES}) JOIN ({_outcomes_sql(LIST_CHANNEL_IDS)})
           USING (batch_id, source_channel_id) WHERE outcome = 'stored'))
    GROUP BY batch_id, source_channel_id"""

APPEND_DOCUMENTS = f"""
    SELECT batch_id, count(*) AS n_documents, max(doc_no) AS last_doc_no, {_SECTION_SUMS}
    FROM (({SCAN_DOCUMENTS}) UNION ALL BY NAME
          (SELECT *, (SELECT coalesce(max(doc_no), 0) FROM channel_documents)
                     + row_number() OVER (ORDER BY batch_id, source_channel_id) AS doc_no
           FROM ({_NESTED_SIZES})))
    GROUP BY batch_id"""

IMPORT_EXPORTED_DOCUMENTS = f"""
    SELECT line_no, if(n_channels IS NULL, 'quarantined', 'imported') AS outcome,
           source_channel_id, n_channels, n_playlists, n_videos, n_comments
    FROM document_exports
    LEFT JOIN (SELECT line_no, {_SECTION_COUNTS},
                      first(record_key ORDER BY pos) FILTER (section = 'channel_information')
                          AS source_channel_id
               FROM ({EXPORTED_OBJECTS}) LEFT JOIN ({NORMALIZE_DOCUMENTS}) USING (line_no)
               GROUP BY line_no) USING (line_no)"""

_STORED_VALUES = union_all(f"""SELECT doc_no, '{section}' AS section,
               row_number() OVER (PARTITION BY doc_no ORDER BY pos)::INT - 1 AS seq,
               array_to_string(list_transform(
                   [*COLUMNS(* EXCLUDE (doc_no, batch_id, source_channel_id, pos))],
                   lambda field: coalesce(field, '<null>')), '|') AS record_values
        FROM (SELECT * {f"REPLACE ({TAGS_TEXT} AS tags)" if table == "videos" else ""}
              FROM ({stored(table)}))""" for table, section in SECTIONS.items())

EXPORT_DOCUMENTS = f"""
    SELECT doc_no, batch_id, source_channel_id, coalesce(section, 'none') AS section,
           coalesce(seq, 0) AS seq, record_values
    FROM channel_documents LEFT JOIN ({_STORED_VALUES}) USING (doc_no)"""

CREATE_TABLES = union_all(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS n_rows,
               count(DISTINCT {key}) AS n_keys
        FROM {table}""" for table, key in PRIMARY_KEYS.items()
)

LOAD_CHANNELS = _loaded_table_sql("channels")
LOAD_PLAYLISTS = _loaded_table_sql("playlists")
LOAD_VIDEOS = (
    f"SELECT * REPLACE ({JOINED_TAGS} AS tags) FROM ({_loaded_table_sql('videos')})"
)
LOAD_COMMENTS = _loaded_table_sql("video_comments")

INSERT_IF_ABSENT = union_all(
    f"""SELECT '{table}' AS table_name, {key} AS record_key, batch_id, doc_no, pos
        FROM ({_migrated_rows_sql(table)})""" for table, key in PRIMARY_KEYS.items()
)

REJECT_INVALID_RECORDS = union_all(
    f"""SELECT doc_no, '{section}' AS section, pos, {PRIMARY_KEYS[table]} AS record_key, reject_reason
        FROM ({checked(table, stored(table))}) WHERE reject_reason IS NOT NULL"""
    for table, section in SECTIONS.items()
)

_DOCUMENTS_MATCHING_NAMES = f"""(
    FROM channel_documents WHERE doc_no IN (SELECT doc_no FROM ({FILTER_DOCUMENTS_BY_NAME})))"""

MIGRATE_NAMED_CHANNELS = union_all(
    f"""SELECT *, n_inserted + (SELECT count(*) FROM {table}) AS n_rows_after
        FROM ({_load_report_sql(table, stored(table, _DOCUMENTS_MATCHING_NAMES), _migrated_rows_sql(table, _DOCUMENTS_MATCHING_NAMES))})"""
    for table in PRIMARY_KEYS
)

MIGRATE_RESTART = union_all(
    f"""SELECT '{table}' AS table_name, n_before AS n_rows_before,
               if(table_name IN ('channels', 'playlists'), n_after, n_before) AS n_rows_at_stop,
               n_after AS n_rows_after_restart, n_after AS n_rows_after_rerun, n_after AS n_keys
        FROM (SELECT count(*) AS n_before,
                     count(*) + (SELECT count(*) FROM ({_migrated_rows_sql(table)})) AS n_after
              FROM {table})""" for table in PRIMARY_KEYS
)


def _direct_load_sql(table: str) -> str:
    rows_sql = build_first_valid_sql(
        table, _RECORDS[table], "batch_id, request_id, page_no, pos"
    )
    timestamp_expr = next(iter(TIMESTAMP_COLUMNS[table]), "NULL::TIMESTAMP")
    return f"""
        SELECT *, (SELECT max({timestamp_expr}) FROM ({rows_sql})) AS last_published_at
        FROM ({_load_report_sql(table, _RECORDS[table], rows_sql)})"""


LOAD_RESPONSES_DIRECTLY = union_all(map(_direct_load_sql, PRIMARY_KEYS))


def _harvest_and_load_cte(table: str) -> str:
    records_sql = f"FROM ({_nested_section_sql(table)}) JOIN harvested USING (batch_id, source_channel_id)"
    return f"new_{table} AS ({build_first_valid_sql(table, records_sql, 'batch_id, source_channel_id, place')})"


HARVEST_TO_ANSWERS = f"""
    WITH harvested AS (FROM ({_outcomes_sql("SELECT '' WHERE false")}) WHERE outcome = 'stored'),
    {", ".join(map(_harvest_and_load_cte, PRIMARY_KEYS))}
    SELECT channel_id, channel_name, channel_views, n_playlists, n_videos, n_videos_2022,
           avg_duration, n_comments
    FROM new_channels c,
         LATERAL (SELECT count(*) AS n_playlists FROM new_playlists
                  WHERE channel_id = c.channel_id),
         LATERAL (SELECT count(*) AS n_videos, avg(duration) AS avg_duration,
                         count(*) FILTER (year(published_at) = 2022) AS n_videos_2022
                  FROM new_videos WHERE channel_id = c.channel_id),
         LATERAL (SELECT count(*) AS n_comments
                  FROM new_video_comments JOIN new_videos USING (video_id)
                  WHERE channel_id = c.channel_id)"""

_MENU_QUERIES = [
    answers.VIDEO_CHANNEL_IDS,
    answers.CHANNELS_BY_VIDEO_COUNT,
    answers.VIDEOS_OF_TOP_CHANNELS,
    answers.COMMENT_LISTING,
    answers.VIDEOS_BY_LIKES,
    answers.VIDEO_LIKES,
    answers.CHANNEL_VIEWS,
    answers.VIDEOS_IN_YEAR,
    answers.AVG_DURATION,
    answers.MOST_COMMENTED_CHANNEL,
]

ANSWER_QUESTION_MENU = union_all(
    f"SELECT {number} AS question_no, count(*) AS n_rows FROM ({query})"
    for number, query in enumerate(_MENU_QUERIES, start=1)
)

_EXPORTED_COLUMNS = {
    "channels": "channel_name, channel_description, channel_views, NULL::TIMESTAMP, NULL::VARCHAR",
    "playlists": "title, NULL, video_count, published_at, NULL",
    "videos": f"video_name, video_description, view_count, published_at, {TAGS_TEXT}",
    "video_comments": "comment_author, comment_text, NULL, comment_published_at, NULL",
}

_EXPORTED_ROWS = union_all(
    f"""SELECT '{table}', {PRIMARY_KEYS[table]}, {columns} FROM {table}
        WHERE greatest({", ".join(f"length({name})" for name in LENGTH_LIMITED_COLUMNS[table])}) <= 255"""
    for table, columns in _EXPORTED_COLUMNS.items()
)

EXPORT_TO_DATABASE = f"""
    SELECT * FROM ({_EXPORTED_ROWS})
    exported (table_name, record_key, record_name, record_text, counter, published_at, tags_text)"""

_VIDEO_COUNTERS = (
    "struct_pack(view_count, like_count, favorite_count, comment_count) AS counters"
)

REFRESH_VIDEO_COUNTERS = f"""
    SELECT video_id, if(kept.counters IS NULL, fresh.video_name, kept.video_name) AS video_name,
           unnest(coalesce(fresh.counters, kept.counters)),
           CASE WHEN kept.counters IS NULL THEN 'inserted'
                WHEN coalesce(fresh.counters, kept.counters) IS DISTINCT FROM kept.counters
                    THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM (SELECT video_id, video_name, {_VIDEO_COUNTERS} FROM videos) kept
    FULL JOIN (SELECT video_id, video_name, {_VIDEO_COUNTERS}
               FROM ({build_first_valid_sql("videos", VIDEO_RECORDS, "batch_id DESC, request_id, pos")})
              ) fresh USING (video_id)"""

PURGE_VANISHED_VIDEOS = """
    SELECT video_id, coalesce(is_empty, false) AS purged,
           if(purged, n_comments, 0) AS n_comments_removed,
           if(purged, 0, n_comments) AS n_comments_left
    FROM (SELECT video_id, count(comment_id) AS n_comments
          FROM videos LEFT JOIN video_comments USING (video_id) GROUP BY video_id)
    LEFT JOIN (SELECT request_id AS video_id, coalesce(len(response.items), 0) = 0 AS is_empty
               FROM video_responses WHERE page_no = 0 AND error IS NULL
               QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY batch_id DESC) = 1)
         USING (video_id)"""

COMPACT_DOCUMENT_STORE = union_all(
    f"""SELECT source_channel_id, '{section}' AS section, {PRIMARY_KEYS[table]} AS record_key, doc_no, pos,
               count(*) OVER versions AS n_versions
        FROM ({stored(table)}) WHERE source_channel_id IS NOT NULL AND record_key IS NOT NULL
        WINDOW versions AS (PARTITION BY source_channel_id, {PRIMARY_KEYS[table]})
        QUALIFY row_number() OVER (versions ORDER BY batch_id DESC, doc_no DESC, pos DESC) = 1"""
    for table, section in SECTIONS.items()
)
