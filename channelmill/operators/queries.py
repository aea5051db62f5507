"""Standalone extraction, document and conversion queries over the tables in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from channelmill.entities import (
    CHANNELS,
    COMMENTS,
    ENTITIES,
    PLAYLISTS,
    VIDEOS,
    Entity,
    FieldKind,
)
from channelmill.functions.conversions import parse_counter, parse_duration, parse_time
from channelmill.operators import documents, extraction, listings, requests
from channelmill.operators.frames import union_all
from channelmill.sources.catalog import (
    DOCUMENTS,
    EXPORTS,
    REQUESTS,
    Catalog,
    read_tables,
)
from channelmill.sources.endpoints import (
    CHANNEL_ENDPOINT,
    COMMENT_ENDPOINT,
    PLAYLIST_ENDPOINT,
    UPLOAD_ENDPOINT,
    VIDEO_ENDPOINT,
    Endpoint,
)
from channelmill.sources.exports import parse_export_lines


def _extract(
    spark: SparkSession, data_dir: str, endpoint: Endpoint, log_dir: str | None
) -> DataFrame:
    """Extract an endpoint's records, writing rejects to `log_dir` or a temporary directory."""
    responses = Catalog(spark, data_dir).read(endpoint.table)
    log_catalog = Catalog(spark, log_dir) if log_dir else Catalog.temporary(spark)
    log_catalog.record_rejects(
        endpoint.table, extraction.extract_rejects(responses, endpoint)
    )
    return extraction.extract_records(responses, endpoint)


def _read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = Catalog(spark, data_dir).responses([UPLOAD_ENDPOINT, PLAYLIST_ENDPOINT])
    headers = (
        listings.page_headers(df, endpoint) for endpoint, df in responses.items()
    )
    return union_all(headers).distinct()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).read(DOCUMENTS)


def _browse(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    records = documents.explode_section(_read_documents(spark, data_dir), entity)
    return records.select("doc_no", "pos", *entity.fields)


def _cast_failed(parsed_column: str) -> Column:
    return isnotnull("raw_text") & isnull(parsed_column)


def extract_channels(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Extract raw channel records. A response with any malformed item is rejected entirely."""
    records = _extract(spark, data_dir, CHANNEL_ENDPOINT, log_dir)
    return records.select("batch_id", "channel_id", "pos", *CHANNEL_ENDPOINT.paths)


def extract_playlists(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Extract raw playlist records from all response pages."""
    return _extract(spark, data_dir, PLAYLIST_ENDPOINT, log_dir)


def extract_comments(
    spark: SparkSession, data_dir: str, log_dir: str | None = None
) -> DataFrame:
    """Extract raw top-level comments from the first 50 items of each video's first page."""
    return _extract(spark, data_dir, COMMENT_ENDPOINT, log_dir).drop("page_no")


def cap_comments_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each video's landed comment threads that fall within the harvest limit of 50."""
    responses = Catalog(spark, data_dir).read(COMMENT_ENDPOINT.table)
    item_counts = extraction.count_items_within_limit(responses, COMMENT_ENDPOINT)
    return item_counts.withColumnRenamed("request_id", "video_id")


def resolve_uploads_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads playlist id of each fetched channel."""
    return listings.extract_uploads_playlists(
        Catalog(spark, data_dir).read(CHANNEL_ENDPOINT.table)
    )


def list_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched channel's video ids across all landed pages, with sequence numbers."""
    tables = read_tables(spark, data_dir, CHANNEL_ENDPOINT.table, UPLOAD_ENDPOINT.table)
    return listings.extract_video_ids(*tables)


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all pages of each uploads and playlist listing have landed."""
    return listings.check_completeness(_read_listing_pages(spark, data_dir))


def follow_page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's hop count from the first page, identifying unreachable pages and cycles."""
    return listings.resolve_token_chains(_read_listing_pages(spark, data_dir))


def list_calls_to_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video and comment calls that need to be retried for listed videos."""
    endpoints = [UPLOAD_ENDPOINT, VIDEO_ENDPOINT, COMMENT_ENDPOINT]
    return listings.find_calls_to_retry(Catalog(spark, data_dir).responses(endpoints))


def skip_known_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested channel id, flagged if a harvest would skip it as already stored."""
    return requests.summarize_requested_channels(
        *read_tables(spark, data_dir, REQUESTS, DOCUMENTS)
    )


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored document with its record count per section."""
    return documents.document_sizes(_read_documents(spark, data_dir))


def list_channel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel ids in the document store."""
    return documents.stored_channel_ids(_read_documents(spark, data_dir))


def list_channel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel names available for migration, with the number of channels per name."""
    return documents.stored_channel_names(_read_documents(spark, data_dir))


def filter_documents_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents matching each name requested for migration, with their record counts."""
    requests_df, documents_df = read_tables(spark, data_dir, REQUESTS, DOCUMENTS)
    return (
        documents.match_channel_names(
            documents_df, requests.get_names_to_migrate(requests_df)
        )
        .join(documents.document_sizes(documents_df), "doc_no")
        .select(
            "channel_name",
            *documents.DOCUMENT_COLUMNS,
            "n_playlists",
            "n_videos",
            "n_comments"
        )
    )


def browse_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw channel records in the document store."""
    records = _browse(spark, data_dir, CHANNELS)
    return records.select("doc_no", "pos", "channel_id", *CHANNEL_ENDPOINT.paths)


def browse_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw playlist records in the document store."""
    return _browse(spark, data_dir, PLAYLISTS)


def browse_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw comment records in the document store."""
    return _browse(spark, data_dir, COMMENTS)


def normalize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten exported documents into each record's key, name, first counter and timestamp."""

    def summarize_section(entity: Entity) -> Column:
        def summarize_record(record: Column, pos: Column) -> Column:
            field_mapping = {
                "record_key": entity.key,
                "record_name": entity.name_field,
                "counter_text": entity.first_of(FieldKind.COUNTER),
                "time_text": entity.first_of(FieldKind.TIME),
            }
            value_columns = (
                (record[field] if field else lit(None).cast("string")).alias(name)
                for name, field in field_mapping.items()
            )
            position_columns = lit(entity.section).alias("section"), pos.alias("pos")
            return when(record.isNotNull(), struct(*position_columns, *value_columns))

        return transform(entity.section, summarize_record)

    parsed_exports = parse_export_lines(Catalog(spark, data_dir).read(EXPORTS))
    records = inline(concat(*map(summarize_section, ENTITIES)))
    return parsed_exports.select("line_no", records).where("section IS NOT NULL")


def normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every stored video's ISO 8601 duration to seconds, flagging failures."""
    return (
        documents.explode_section(_read_documents(spark, data_dir), VIDEOS)
        .select("doc_no", "pos", "video_id", col("duration").alias("duration_text"))
        .withColumn("seconds", parse_duration(col("duration_text")))
        .withColumn("failed", isnull("seconds"))
    )


def cast_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every stored counter to a 64-bit integer, flagging failures."""

    def unpivot_counters(entity: Entity) -> list[Column]:
        names = entity.fields_of(FieldKind.COUNTER)
        pairs = (
            struct(lit(n).alias("field_name"), col(n).alias("raw_text")) for n in names
        )
        return [inline(array(*pairs))]

    entities_with_counters = [CHANNELS, PLAYLISTS, VIDEOS]
    return (
        documents.explode_sections(
            _read_documents(spark, data_dir), unpivot_counters, entities_with_counters
        )
        .withColumn("counter", parse_counter(col("raw_text")))
        .withColumn("failed", _cast_failed("counter"))
    )


def cast_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every stored publication time to a timestamp without time zone, flagging failures."""

    def select_raw_time(entity: Entity) -> list[Column]:
        return [col(entity.first_of(FieldKind.TIME)).alias("raw_text")]

    return (
        documents.explode_sections(
            _read_documents(spark, data_dir),
            select_raw_time,
            [PLAYLISTS, VIDEOS, COMMENTS],
        )
        .withColumn("published_at", parse_time(col("raw_text")))
        .withColumn("failed", _cast_failed("published_at"))
    )
