"""DuckDB reference SQL over the stored tables, which tests compare with this package's queries."""

from channelmill.functions.duckdb_sql import PRIMARY_KEYS, valid
from channelmill.operators.duckdb_sql import (
    CHANNEL_RECORDS,
    COMMENT_RECORDS,
    LIST_CHANNEL_IDS,
    stored,
    union_all,
)
from channelmill.plans.duckdb_sql import new_rows_sql

STREAM_NEW_CHANNEL_REQUESTS = f"""
    SELECT channel_id, request_no, batch_id, requested_at FROM job_requests
    WHERE kind = 'harvest' AND channel_id IS NOT NULL AND channel_id NOT IN ({LIST_CHANNEL_IDS})
    QUALIFY request_no = min(request_no) OVER (PARTITION BY channel_id)"""

STREAM_MIGRATE_DOCUMENTS = union_all(
    f"""SELECT '{table}' AS table_name, {PRIMARY_KEYS[table]} AS record_key, doc_no, pos,
               {name} AS record_name
        FROM ({new_rows_sql(table, stored(table), "doc_no, pos")})"""
    for table, name in zip(
        PRIMARY_KEYS, ("channel_name", "title", "video_name", "comment_author")
    )
)

STREAM_LOAD_COMMENTS = f"""
    SELECT comment_id, comment_text, comment_author, comment_published_at, video_id, batch_id
    FROM ({new_rows_sql("video_comments", COMMENT_RECORDS, "landed_at, batch_id, request_id, pos")})"""

STREAM_LATEST_CHANNEL_STATS = f"""
    SELECT channel_id, channel_name, channel_views, total_videos, fetched_at
    FROM ({valid("channels", CHANNEL_RECORDS)}) WHERE pos = 0
    QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at DESC, batch_id DESC) = 1
"""

STREAM_HOURLY_ERRORS = union_all(
    f"""SELECT '{resource}_responses' AS endpoint, date_trunc('hour', fetched_at) AS hour_start,
               count(*) AS n_responses, count(error) AS n_failed,
               count(*) FILTER (error = 'quotaExceeded') AS n_quota,
               count(*) FILTER (landed_at - fetched_at > INTERVAL 1 HOUR) AS n_late
        FROM (SELECT DISTINCT * EXCLUDE (response) FROM {resource}_responses) GROUP BY hour_start"""
    for resource in ("channel", "upload", "playlist", "video", "comment")
)

STREAM_LISTING_PROGRESS = """
    WITH landed AS (
        SELECT DISTINCT batch_id, request_id, page_no, page_token, landed_at, error IS NULL AS good,
               response.nextPageToken AS next_token, len(response.items) AS n_items
        FROM upload_responses),
    states AS (
        SELECT *, bool_or(good AND page_no = 0) OVER so_far
                  AND list_has_all(list(page_token) FILTER (good) OVER so_far,
                                   list(next_token) FILTER (good) OVER so_far) AS complete
        FROM landed WINDOW so_far AS (PARTITION BY batch_id, request_id ORDER BY landed_at))
    SELECT batch_id, request_id, count(*) FILTER (good) AS n_pages,
           coalesce(sum(n_items) FILTER (good), 0)::BIGINT AS n_items,
           min(landed_at) FILTER (complete) AS completed_at
    FROM states GROUP BY batch_id, request_id"""

STREAM_PAIR_VIDEO_RESPONSES = """
    SELECT DISTINCT v.batch_id, v.request_id AS video_id, v.fetched_at AS video_fetched_at,
           c.fetched_at AS comments_fetched_at, n_threads
    FROM video_responses v
    LEFT JOIN (SELECT *, least(coalesce(len(response.items), 0), 50)::INT AS n_threads
               FROM comment_responses WHERE page_no = 0 AND error IS NULL) c
           ON c.batch_id = v.batch_id AND c.request_id = v.request_id
          AND c.fetched_at BETWEEN v.fetched_at AND v.fetched_at + INTERVAL 1 HOUR
    WHERE v.page_no = 0 AND v.error IS NULL"""
