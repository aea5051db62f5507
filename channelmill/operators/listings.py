"""Paginated listings: extract their contents, check completeness, and find calls to retry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lit,
    posexplode,
    when,
)

from channelmill.functions.numbers import array_size_or_zero
from channelmill.functions.times import MICROS_PER_MINUTE, epoch_micros
from channelmill.operators.extraction import (
    filter_eligible_pages,
    explode_records,
    filter_successful_pages,
    item_count,
)
from channelmill.operators.frames import union_all
from channelmill.operators.graphs import shortest_path_lengths
from channelmill.operators.groups import join_aggregate, with_offsets
from channelmill.sources.endpoints import (
    CHANNEL_ENDPOINT,
    COMMENT_ENDPOINT,
    COMMENTS_DISABLED,
    LISTING_KEY,
    PAGE_KEY,
    UPLOAD_ENDPOINT,
    VIDEO_ENDPOINT,
    Endpoint,
    Responses,
)

ENDPOINT_LISTING_KEY = ["endpoint", *LISTING_KEY]
PAGES_PER_BLOCK = 256


def extract_uploads_playlists(channel_responses: DataFrame) -> DataFrame:
    """Return each fetched channel's uploads playlist id, taken from the first response item."""
    playlist_id_expr = f"get(response.items.{CHANNEL_ENDPOINT.paths['playlist_id']}, 0)"
    return (
        filter_successful_pages(channel_responses, CHANNEL_ENDPOINT)
        .selectExpr(
            "batch_id", "request_id AS channel_id", f"{playlist_id_expr} AS playlist_id"
        )
        .where("playlist_id IS NOT NULL")
        .distinct()
    )


def extract_video_ids(
    channel_responses: DataFrame, upload_responses: DataFrame
) -> DataFrame:
    """Return each channel's uploaded video ids across all landed pages, with a 0-based `seq`."""
    video_ids = array_compact(f"response.items.{UPLOAD_ENDPOINT.paths['video_id']}")
    pages = (
        filter_successful_pages(upload_responses, UPLOAD_ENDPOINT)
        .select(*PAGE_KEY, video_ids.alias("ids"))
        .distinct()
    )
    block = floor(col("page_no") / PAGES_PER_BLOCK)
    return (
        with_offsets(
            pages, LISTING_KEY, block, ["page_no"], array_size_or_zero(col("ids"))
        )
        .withColumnRenamed("request_id", "playlist_id")
        .join(extract_uploads_playlists(channel_responses), ["batch_id", "playlist_id"])
        .select("*", posexplode("ids").alias("pos", "video_id"))
        .selectExpr(
            "batch_id", "channel_id", "offset + pos AS seq", "playlist_id", "video_id"
        )
    )


def page_headers(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the metadata of each landed page, without its items. Failed pages get null tokens."""
    is_successful = isnull("error")
    return responses.select(
        lit(endpoint.table).alias("endpoint"),
        *PAGE_KEY,
        is_successful.alias("good"),
        when(is_successful, col("page_token")).alias("page_token"),
        when(is_successful, col("response.nextPageToken")).alias("next_token"),
        item_count(endpoint).alias("n_items"),
        "landed_at",
    )


def _group_by_token(pages: DataFrame) -> DataFrame:
    """Aggregate, per listing and token, the pages that have it as `page_token` or `next_token`.

    Unpivoting both token columns and grouping replaces a self-join with a single pass that
    supports partial aggregation. Pages without a `page_token` are grouped under null.
    """
    is_next_token = col("asks")
    is_successful_page = ~is_next_token & col("good")
    return (
        pages.selectExpr(
            "*", "stack(2, page_token, false, next_token, true) AS (token, asks)"
        )
        .where("token IS NOT NULL OR NOT asks")
        .groupBy(*ENDPOINT_LISTING_KEY, "token")
        .agg(
            count_if(is_successful_page).alias("n_pages"),
            count_if(~col("good")).alias("n_failed"),
            F.sum(when(is_successful_page, col("n_items")).otherwise(0)).alias(
                "n_items"
            ),
            count_if(is_next_token).alias("n_asking"),
            _first_landed_at(is_next_token).alias("asked_at"),
            _first_landed_at(is_successful_page).alias("answered_at"),
            _first_landed_at(is_successful_page & (col("page_no") == 0)).alias(
                "started_at"
            ),
        )
    )


def _first_landed_at(condition: Column) -> Column:
    return F.min(when(condition, col("landed_at")))


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def check_completeness(pages: DataFrame) -> DataFrame:
    """Check that each listing has its first page and every page referenced by a `next_token`.

    `pages` must be the deduplicated output of `page_headers`.
    """
    n_dangling = F.sum(when(col("n_pages") == 0, col("n_asking")).otherwise(0))
    return (
        _group_by_token(pages)
        .groupBy(*ENDPOINT_LISTING_KEY)
        .agg(
            *_sum_columns("n_pages", "n_failed", "n_items"),
            n_dangling.alias("n_dangling"),
            ((count("started_at") > 0) & (n_dangling == 0)).alias("complete"),
        )
    )


def progress(pages: DataFrame) -> DataFrame:
    """Return each listing's page and item counts, and when it first became complete, if ever.

    Tracks a running count of pending pages, starting at 1 for the first page. A token is pending
    from when it is first referenced until its page lands. The listing is complete at a count of 0.
    """
    deltas_expr = """stack(3,
        started_at, -1,
        IF(is_awaited, asked_at, NULL), 1,
        IF(is_awaited, answered_at, NULL), -1) AS (landed_at, change)"""
    token_stats = _group_by_token(pages)
    pending_deltas = (
        token_stats.withColumn(
            "is_awaited", expr("n_pages = 0 OR asked_at < answered_at")
        )
        .selectExpr(*ENDPOINT_LISTING_KEY, deltas_expr)
        .where("landed_at IS NOT NULL")
        .groupBy(*ENDPOINT_LISTING_KEY, "landed_at")
        .agg(*_sum_columns("change"))
    )
    minute_bucket = floor(epoch_micros(col("landed_at")) / MICROS_PER_MINUTE)
    completion_times = (
        with_offsets(
            pending_deltas,
            ENDPOINT_LISTING_KEY,
            minute_bucket,
            ["landed_at"],
            col("change"),
        )
        .groupBy(*ENDPOINT_LISTING_KEY)
        .agg(_first_landed_at(expr("1 + offset + change = 0")).alias("completed_at"))
    )
    listing_counts = token_stats.groupBy(*ENDPOINT_LISTING_KEY).agg(
        *_sum_columns("n_pages", "n_items")
    )
    return listing_counts.join(completion_times, ENDPOINT_LISTING_KEY, "left")


def resolve_token_chains(pages: DataFrame) -> DataFrame:
    """Return each successful page's `hops` from its listing's first page and a `loops_back` flag.

    The graph search uses tokens as vertices and pages as edges, which avoids a many-to-many join
    between pages that share a token. `hops` is null for unreachable pages.
    """
    successful_pages = pages.where("good")
    edges = successful_pages.where(
        "next_token IS NOT NULL AND (page_no = 0 OR page_token IS NOT NULL)"
    )
    token_distances = shortest_path_lengths(
        edges.selectExpr(
            *ENDPOINT_LISTING_KEY,
            "CASE WHEN page_no <> 0 THEN page_token END AS source",
            "next_token AS target",
        ),
        scope=ENDPOINT_LISTING_KEY,
    )
    pages_with_hops = successful_pages.join(
        token_distances.withColumnRenamed("target", "page_token"),
        [*ENDPOINT_LISTING_KEY, "page_token"],
        "left",
    ).withColumn("hops", expr("CASE WHEN page_no = 0 THEN 0 ELSE steps END"))
    min_hops_by_token = (
        pages_with_hops.where("page_token IS NOT NULL")
        .groupBy(*ENDPOINT_LISTING_KEY, col("page_token").alias("next_token"))
        .agg(F.min("hops").alias("next_hops"))
    )
    return join_aggregate(
        pages_with_hops,
        min_hops_by_token,
        [*ENDPOINT_LISTING_KEY, "next_token"],
        "left",
    ).selectExpr(
        "endpoint",
        *PAGE_KEY,
        "hops",
        "coalesce(next_hops <= hops, false) AS loops_back",
    )


def find_calls_to_retry(responses: Responses) -> DataFrame:
    """Return the failed or missing video and comment calls for listed videos.

    `cause` is the error or 'missing', and `recovered_batch_id` is the next batch in which the same
    call succeeded. A comments-disabled response does not count as a failure.
    """
    per_video_endpoints = (VIDEO_ENDPOINT, COMMENT_ENDPOINT)
    expected_calls = explode_records(
        responses[UPLOAD_ENDPOINT], UPLOAD_ENDPOINT
    ).select(
        "batch_id",
        "video_id",
        explode(lit([endpoint.table for endpoint in per_video_endpoints])).alias(
            "endpoint"
        ),
        lit(False).alias("landed"),
    )
    landed_calls = [
        filter_eligible_pages(responses[endpoint], endpoint).select(
            "batch_id",
            col("request_id").alias("video_id"),
            lit(endpoint.table).alias("endpoint"),
            lit(True).alias("landed"),
            "error",
        )
        for endpoint in per_video_endpoints
    ]
    call_statuses = (
        union_all([expected_calls, *landed_calls])
        .groupBy("batch_id", "video_id", "endpoint")
        .agg(
            bool_or(~col("landed")).alias("needed"),
            bool_or(expr("landed AND error IS NULL")).alias("succeeded"),
            F.max("error").alias("error"),
        )
    )
    # The aggregation leaves one row per call and batch, which bounds the window partition size.
    latest_first_window = Window.partitionBy("video_id", "endpoint").orderBy(
        desc("batch_id")
    )
    recovered_batch_id = F.min(when(col("succeeded"), col("batch_id"))).over(
        latest_first_window
    )
    return (
        call_statuses.withColumns(
            {
                "cause": coalesce("error", lit("missing")),
                "recovered_batch_id": recovered_batch_id,
            }
        )
        .where(col("needed") & ~col("succeeded") & (col("cause") != COMMENTS_DISABLED))
        .select("batch_id", "video_id", "endpoint", "cause", "recovered_batch_id")
    )
