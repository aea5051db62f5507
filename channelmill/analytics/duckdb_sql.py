"""What this package's queries return, in DuckDB SQL over the stored tables. Tests compare them."""

from channelmill.functions.duckdb_sql import (
    PRIMARY_KEYS,
    counter,
    build_first_valid_sql,
    valid,
)
from channelmill.operators.duckdb_sql import CHANNEL_RECORDS, stored, union_all

_CHANNEL_VIDEOS = "videos JOIN channels USING (channel_id)"
_CHANNEL_COMMENTS = f"{_CHANNEL_VIDEOS} JOIN video_comments USING (video_id)"

_LIKE_RATE = """
    CASE WHEN sum(view_count) FILTER (like_count IS NOT NULL) > 0
         THEN sum(like_count) FILTER (view_count IS NOT NULL)
              / sum(view_count) FILTER (like_count IS NOT NULL) END"""

VIDEO_CHANNEL_IDS = "SELECT video_name, channel_id FROM videos"

CHANNELS_BY_VIDEO_COUNT = """
    SELECT channel_name, total_videos FROM channels
    ORDER BY total_videos DESC NULLS FIRST, channel_id"""

VIDEOS_OF_TOP_CHANNELS = f"""
    SELECT channel_views, channel_name, video_name FROM {_CHANNEL_VIDEOS}
    WHERE channel_views IS NOT NULL ORDER BY channel_views DESC, video_id LIMIT 10"""

COMMENT_LISTING = f"""
    SELECT channel_name, video_name, comment_text FROM {_CHANNEL_COMMENTS}
    WHERE comment_text IS NOT NULL"""

VIDEOS_BY_LIKES = f"""
    SELECT video_name, channel_name, like_count FROM {_CHANNEL_VIDEOS}
    WHERE like_count IS NOT NULL ORDER BY like_count DESC, video_id"""

VIDEO_LIKES = "SELECT like_count, video_name FROM videos"

CHANNEL_VIEWS = "SELECT channel_name, channel_views FROM channels"

VIDEOS_IN_YEAR = f"""
    SELECT video_name, published_at, channel_name FROM {_CHANNEL_VIDEOS}
    WHERE year(published_at) = 2022"""

AVG_DURATION = f"""
    SELECT channel_name,
           (sign(total) * ((abs(total) * 20000 + n) // (2 * n)) * 0.0001)::VARCHAR AS avg_duration
    FROM (SELECT channel_name, sum(duration) AS total, count(duration) AS n
          FROM {_CHANNEL_VIDEOS} GROUP BY channel_name)"""

MOST_COMMENTED_CHANNEL = f"""
    SELECT channel_name, count(*) AS num_comments FROM {_CHANNEL_COMMENTS}
    GROUP BY channel_name ORDER BY num_comments DESC, channel_name NULLS FIRST LIMIT 1"""

VIDEOS_WITH_CHANNEL_NAMES = f"""
    SELECT video_id, video_name, channel_id, channel_name FROM {_CHANNEL_VIDEOS}"""


def _build_top_ten_sql(column: str) -> str:
    return f"""
        SELECT video_id, row_number() OVER (ORDER BY {column} DESC, video_id)::INT AS place,
               video_name, channel_name, {column}
        FROM {_CHANNEL_VIDEOS} WHERE {column} IS NOT NULL QUALIFY place <= 10"""


MOST_VIEWED_VIDEOS = _build_top_ten_sql("view_count")
MOST_LIKED_VIDEOS = _build_top_ten_sql("like_count")
MOST_COMMENTED_VIDEOS = _build_top_ten_sql("comment_count")

TOP_VIDEOS_PER_CHANNEL = f"""
    SELECT channel_id, row_number() OVER (own ORDER BY view_count DESC, video_id)::INT AS place,
           video_id, video_name, view_count,
           CASE WHEN sum(view_count) OVER own > 0
                THEN view_count / sum(view_count) OVER own END AS view_share
    FROM {_CHANNEL_VIDEOS} WHERE view_count IS NOT NULL
    WINDOW own AS (PARTITION BY channel_id) QUALIFY place <= 3"""

COMMENTS_PER_VIDEO = f"""
    SELECT video_id, video_name, channel_name, count(comment_id) AS n_comments
    FROM {_CHANNEL_VIDEOS} LEFT JOIN video_comments USING (video_id) GROUP BY ALL"""

COMMENT_DELAY = """
    SELECT video_id, count(*) FILTER (delay < 0) AS n_early,
           count(*) FILTER (delay >= 0) AS n_comments,
           count(*) FILTER (delay >= 0 AND delay < 24) AS n_first_day,
           min(delay) FILTER (delay >= 0) AS first_delay_hours,
           median(delay) FILTER (delay >= 0) AS median_delay_hours
    FROM (SELECT video_id, (epoch_us(comment_published_at) - epoch_us(published_at)) / 36e8 AS delay
          FROM video_comments JOIN videos USING (video_id))
    WHERE delay IS NOT NULL GROUP BY video_id"""

ENGAGEMENT_BY_DURATION = f"""
    SELECT coalesce(published, 'all') AS publication_year, coalesce(band, 'all') AS duration_band,
           count(*) AS n_videos, count(*) FILTER (caption_status = 'true') AS n_captioned,
           avg(view_count) AS avg_views, {_LIKE_RATE} AS like_rate
    FROM (SELECT *, coalesce(year(published_at)::VARCHAR, 'unknown') AS published,
                 CASE WHEN duration <= 60 THEN 'short' WHEN duration <= 1200 THEN 'medium'
                      WHEN duration > 1200 THEN 'long' ELSE 'unknown' END AS band
          FROM videos)
    GROUP BY CUBE (published, band)"""

LIKES_PER_CHANNEL = f"""
    SELECT channel_id, channel_name, sum(like_count)::BIGINT AS total_likes, count(*) AS n_videos,
           count(*) - count(like_count) AS n_hidden
    FROM {_CHANNEL_VIDEOS} GROUP BY ALL"""

AVG_DURATION_BY_CHANNEL_ID = f"""
    SELECT channel_id, channel_name, count(duration) AS n_timed, avg(duration) AS avg_duration
    FROM {_CHANNEL_VIDEOS} GROUP BY ALL"""

CHANNELS_ACTIVE_IN_YEAR = f"""
    SELECT DISTINCT channel_id, channel_name FROM {_CHANNEL_VIDEOS}
    WHERE year(published_at) = 2022"""

CHANNEL_SCORECARD = f"""
    SELECT channel_id, channel_name, n_playlists, n_videos, n_comments, n_commenters, total_views,
           like_rate, last_published_at
    FROM channels c,
         LATERAL (SELECT count(*) AS n_playlists FROM playlists WHERE channel_id = c.channel_id),
         LATERAL (SELECT count(*) AS n_videos, sum(view_count)::BIGINT AS total_views,
                         {_LIKE_RATE} AS like_rate, max(published_at) AS last_published_at
                  FROM videos WHERE channel_id = c.channel_id),
         LATERAL (SELECT count(*) AS n_comments, count(DISTINCT comment_author) AS n_commenters
                  FROM video_comments JOIN videos USING (video_id)
                  WHERE channel_id = c.channel_id)"""

MONTHLY_CHANNEL_ACTIVITY = f"""
    WITH months AS (
        SELECT channel_id, date_trunc('month', moment)::DATE AS month_start,
               count(*) FILTER (is_video) AS n_videos, count(*) FILTER (NOT is_video) AS n_comments
        FROM (SELECT channel_id, published_at AS moment, true AS is_video FROM {_CHANNEL_VIDEOS}
              UNION ALL SELECT channel_id, comment_published_at, false FROM {_CHANNEL_COMMENTS})
        WHERE moment IS NOT NULL GROUP BY ALL)
    SELECT m.*,
           (sum(m.n_videos) OVER (PARTITION BY m.channel_id ORDER BY m.month_start))::BIGINT
               AS videos_to_date,
           m.n_comments - coalesce(earlier.n_comments, 0) AS comment_change
    FROM months m LEFT JOIN months earlier
      ON earlier.channel_id = m.channel_id
     AND earlier.month_start + INTERVAL 1 MONTH = m.month_start"""

UPLOAD_CADENCE = f"""
    WITH uploads AS (
        SELECT channel_id, date_trunc('week', published_at)::DATE AS monday,
               (epoch_us(published_at) - lag(epoch_us(published_at))
                    OVER (PARTITION BY channel_id ORDER BY published_at)) / 864e8 AS gap,
               monday - 7 * dense_rank() OVER (PARTITION BY channel_id ORDER BY monday)::INT AS run
        FROM {_CHANNEL_VIDEOS} WHERE published_at IS NOT NULL)
    SELECT channel_id, count(*) AS n_videos, median(gap) AS median_gap_days,
           max(gap) AS longest_gap_days, max(n_weeks)::INT AS longest_streak_weeks
    FROM (SELECT *, count(DISTINCT monday) OVER (PARTITION BY channel_id, run) AS n_weeks
          FROM uploads)
    GROUP BY channel_id HAVING n_videos >= 2"""

VIDEO_TAGS = """
    SELECT DISTINCT video_id, channel_id, view_count, published_at,
           lower(trim(raw_tag, ' ')) AS tag
    FROM (SELECT *, unnest(tags) AS raw_tag FROM videos) WHERE tag <> ''"""

TAG_PERFORMANCE = f"""
    SELECT tag, count(*) AS n_videos, count(DISTINCT channel_id) AS n_channels,
           sum(view_count)::BIGINT AS total_views, median(view_count::DOUBLE) AS median_views
    FROM ({VIDEO_TAGS}) GROUP BY tag"""

TAG_PAIRS = f"""
    WITH uses AS (SELECT *, count(*) OVER (PARTITION BY tag) AS n FROM ({VIDEO_TAGS}))
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_videos,
           count(*) * (SELECT count(DISTINCT video_id) FROM uses) / (a.n * b.n) AS lift
    FROM uses a JOIN uses b ON a.video_id = b.video_id AND a.tag < b.tag
    GROUP BY a.tag, b.tag, a.n, b.n HAVING n_videos >= 3"""

AUTHORED_COMMENTS = f"""
    SELECT channel_id, video_comments.* FROM {_CHANNEL_COMMENTS} WHERE comment_author IS NOT NULL"""

_AUTHOR_ACTIVITY = f"""
    SELECT channel_id, comment_author, count(*) AS n_comments FROM ({AUTHORED_COMMENTS})
    GROUP BY ALL"""

COMMENT_SPAM_CAMPAIGNS = f"""
    SELECT comment_author, comment_text, count(*) AS n_comments,
           count(DISTINCT video_id) AS n_videos, count(DISTINCT channel_id) AS n_channels,
           min(comment_published_at) AS first_at, max(comment_published_at) AS last_at
    FROM ({AUTHORED_COMMENTS}) WHERE comment_text IS NOT NULL GROUP BY ALL HAVING n_channels >= 3"""

COMMENTER_RETENTION = f"""
    WITH dated AS (
        SELECT *, date_trunc('month', min(comment_published_at) OVER (
                      PARTITION BY channel_id, comment_author))::DATE AS cohort_month
        FROM ({AUTHORED_COMMENTS}) WHERE comment_published_at IS NOT NULL),
    cohorts AS (
        SELECT channel_id, cohort_month, count(DISTINCT comment_author) AS cohort_size
        FROM dated GROUP BY ALL)
    SELECT channel_id, cohort_month,
           date_diff('month', cohort_month, comment_published_at)::INT AS months_since,
           count(DISTINCT comment_author) AS n_active, cohort_size,
           n_active / cohort_size AS retention
    FROM dated JOIN cohorts USING (channel_id, cohort_month)
    GROUP BY channel_id, cohort_month, months_since, cohort_size"""

AUDIENCE_OVERLAP = f"""
    WITH audiences AS (SELECT *, count(*) OVER (PARTITION BY channel_id) AS n FROM ({_AUTHOR_ACTIVITY}))
    SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS n_shared,
           n_shared / (a.n + b.n - n_shared) AS jaccard
    FROM audiences a
    JOIN audiences b ON a.comment_author = b.comment_author AND a.channel_id < b.channel_id
    GROUP BY a.channel_id, b.channel_id, a.n, b.n HAVING n_shared >= 5"""

AUDIENCE_COMPONENTS = f"""
    WITH RECURSIVE regulars AS (FROM ({_AUTHOR_ACTIVITY}) WHERE n_comments >= 2),
    labels (channel_id, group_id) AS (
        SELECT channel_id, channel_id FROM channels
        UNION
        SELECT channel_id, min(group_id)
        FROM (SELECT comment_author, min(group_id) AS group_id
              FROM labels JOIN regulars USING (channel_id) GROUP BY comment_author)
        JOIN regulars USING (comment_author) GROUP BY channel_id)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT channel_id, min(group_id) AS group_id FROM labels GROUP BY channel_id)"""

CHANNEL_INFLUENCE = f"""
    WITH RECURSIVE links AS (
        SELECT channel_id, comment_author, count(DISTINCT channel_id) OVER () AS n_channels,
               n_comments / sum(n_comments) OVER (PARTITION BY channel_id) AS to_author,
               n_comments / sum(n_comments) OVER (PARTITION BY comment_author) AS to_channel
        FROM ({_AUTHOR_ACTIVITY})),
    walk (step, channel_id, influence) AS (
        SELECT DISTINCT 0, channel_id, 1 / n_channels FROM links
        UNION ALL
        SELECT step + 1, channel_id, 0.15 / n_channels + 0.85 * sum(at_author * to_channel)
        FROM (SELECT step, comment_author, sum(influence * to_author) AS at_author
              FROM walk JOIN links USING (channel_id) WHERE step < 10 GROUP BY ALL)
        JOIN links USING (comment_author) GROUP BY step, channel_id, n_channels)
    SELECT channel_id, influence FROM walk WHERE step = 10"""


def _build_pending_count_sql(table: str) -> str:
    key = PRIMARY_KEYS[table]
    return f"""(
        SELECT count(DISTINCT {key}) FROM ({valid(table, stored(table))}) records
        WHERE records.source_channel_id = d.source_channel_id
          AND {key} NOT IN (SELECT {key} FROM {table}))"""


MIGRATION_BACKLOG = f"""
    SELECT *, {_build_pending_count_sql("channels")} AS pending_channels,
           {_build_pending_count_sql("playlists")} AS pending_playlists, {_build_pending_count_sql("videos")} AS pending_videos,
           {_build_pending_count_sql("video_comments")} AS pending_comments
    FROM (SELECT source_channel_id, count(*) AS n_documents, max(batch_id) AS last_batch_id
          FROM channel_documents WHERE source_channel_id IS NOT NULL GROUP BY ALL) d"""


def _build_stale_columns_sql(table: str) -> str:
    key = PRIMARY_KEYS[table]
    newest = f"""
        SELECT * EXCLUDE (doc_no, batch_id, source_channel_id, pos, reject_reason)
        FROM ({build_first_valid_sql(table, stored(table), "batch_id DESC, doc_no DESC, pos DESC")})"""
    kept, fresh = (
        f"""UNPIVOT (SELECT {key}, to_json([COLUMNS(* EXCLUDE ({key}))]) AS "\\0" FROM ({rows}))
            ON COLUMNS(* EXCLUDE ({key})) INTO NAME column_name VALUE content"""
        for rows in (f"FROM {table}", newest)
    )
    return f"""
        SELECT '{table}' AS table_name, column_name, count({key}) AS n_compared,
               count(*) FILTER (kept.content <> fresh.content) AS n_stale
        FROM (DESCRIBE {table})
        LEFT JOIN (({kept}) kept JOIN ({fresh}) fresh USING ({key}, column_name))
             USING (column_name)
        WHERE column_name <> '{key}' GROUP BY column_name"""


STALE_COLUMNS = union_all(map(_build_stale_columns_sql, PRIMARY_KEYS))

ORPHAN_AUDIT = f"""
    FROM (
        SELECT table_name, record_key, parent_id,
               CASE WHEN parent_id IS NULL THEN 'null_parent'
                    WHEN parent_id NOT IN (SELECT channel_id FROM channels) THEN 'missing_parent'
               END AS problem
        FROM (SELECT 'playlists' AS table_name, playlist_id AS record_key, channel_id AS parent_id
              FROM playlists UNION ALL SELECT 'videos', video_id, channel_id FROM videos)
        UNION ALL
        SELECT 'video_comments', comment_id, video_id,
               CASE WHEN video_id IS NULL THEN 'null_parent'
                    WHEN video_id NOT IN (SELECT video_id FROM videos) THEN 'missing_parent'
                    WHEN video_id NOT IN (SELECT video_id FROM {_CHANNEL_VIDEOS})
                        THEN 'orphan_parent' END
        FROM video_comments)
    WHERE problem IS NOT NULL"""

HARVEST_COVERAGE = """
    SELECT channel_id, total_videos AS reported_videos, count(video_id) AS stored_videos,
           total_videos - stored_videos AS missing_videos,
           coalesce(sum(comment_count), 0)::BIGINT AS reported_comments,
           coalesce(sum(n_stored), 0)::BIGINT AS stored_comments,
           count(*) FILTER (n_stored < comment_count) AS n_short_videos,
           CASE WHEN reported_comments > 0
                THEN stored_comments / reported_comments END AS comment_coverage
    FROM channels
    LEFT JOIN (SELECT video_id, channel_id, comment_count, count(comment_id) AS n_stored
               FROM videos LEFT JOIN video_comments USING (video_id) GROUP BY ALL)
         USING (channel_id)
    GROUP BY channel_id, total_videos"""

CHANNEL_NAME_HISTORY = f"""
    WITH sightings AS (
        SELECT channel_id, batch_id, min(channel_name) AS channel_name
        FROM (({stored("channels")}) UNION ALL BY NAME ({CHANNEL_RECORDS}))
        WHERE channel_id IS NOT NULL AND channel_name IS NOT NULL GROUP BY ALL),
    changes AS (
        FROM sightings
        QUALIFY channel_name IS DISTINCT FROM
                lag(channel_name) OVER (PARTITION BY channel_id ORDER BY batch_id))
    SELECT channel_id, (row_number() OVER own)::INT AS version_no, channel_name,
           batch_id AS from_batch_id, lead(batch_id) OVER own AS to_batch_id
    FROM changes WINDOW own AS (PARTITION BY channel_id ORDER BY batch_id)"""

VIDEO_VIEW_GROWTH = f"""
    WITH snapshots AS (
        SELECT DISTINCT request_id, batch_id, epoch_us(fetched_at) AS micros,
               {counter("response.items[1].statistics.viewCount")} AS views
        FROM video_responses WHERE page_no = 0 AND error IS NULL AND views IS NOT NULL)
    SELECT b.request_id AS video_id, b.batch_id, a.batch_id AS previous_batch_id,
           b.views AS view_count, try_cast(b.views::HUGEINT - a.views AS BIGINT) AS views_gained,
           CASE WHEN b.micros > a.micros
                THEN views_gained / ((b.micros - a.micros) / 864e8) END AS views_per_day
    FROM snapshots b
    ASOF JOIN snapshots a ON a.request_id = b.request_id AND b.batch_id > a.batch_id"""
