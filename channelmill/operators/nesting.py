"""Build nested channel documents by joining each channel's records and collecting them in order."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, lit, posexplode, struct

from channelmill.entities import COMMENTS, ENTITIES, VIDEOS, Entity
from channelmill.operators.documents import DOCUMENT_COLUMNS
from channelmill.operators.extraction import explode_records, extract_record_arrays
from channelmill.operators.frames import union_all
from channelmill.sources.endpoints import (
    CHANNEL_ENDPOINT,
    COMMENT_ENDPOINT,
    ENDPOINT_BY_ENTITY,
    LISTING_KEY,
    PLAYLIST_ENDPOINT,
    UPLOAD_ENDPOINT,
    VIDEO_ENDPOINT,
    Endpoint,
    Responses,
)
from channelmill.sources.scratch import materialize

# Approximate record limit per stored row. Larger documents are split across multiple rows.
RECORDS_PER_ROW = 100_000
LISTED_IDS_PER_BLOCK = 100
POSITIONS_PER_BLOCK = 2_000

SECTIONS = [entity.section for entity in ENTITIES]


def extract_fetched_channels(channel_responses: DataFrame) -> DataFrame:
    """Return each batch's channels that have a record, with the first record's uploads playlist."""
    first_records = explode_records(channel_responses, CHANNEL_ENDPOINT).where(
        "pos = 0"
    )
    return first_records.select("batch_id", "channel_id", "playlist_id").distinct()


def map_document_calls(
    channels: DataFrame, upload_responses: DataFrame
) -> dict[Endpoint, DataFrame]:
    """Map each endpoint to the `request_id`s needed to build each document.

    `channels` is the output of `extract_fetched_channels` plus a `doc_no`. Video and comment calls
    include the video id's position in the uploads listing; duplicate ids produce duplicate calls.
    """
    documents = channels.withColumnRenamed("channel_id", "source_channel_id")
    channel_calls = documents.select(
        *DOCUMENT_COLUMNS, col("source_channel_id").alias("request_id")
    )
    upload_calls = documents.select(
        *DOCUMENT_COLUMNS, col("playlist_id").alias("request_id")
    )
    listed_videos = upload_calls.join(
        extract_record_arrays(upload_responses, UPLOAD_ENDPOINT), LISTING_KEY
    ).select(
        *DOCUMENT_COLUMNS,
        col("page_no").alias("listed_page"),
        posexplode("records.video_id").alias("listed_pos", "request_id"),
    )
    video_calls = materialize(listed_videos, "listed-videos")
    return {
        CHANNEL_ENDPOINT: channel_calls,
        UPLOAD_ENDPOINT: upload_calls,
        PLAYLIST_ENDPOINT: channel_calls,
        VIDEO_ENDPOINT: video_calls,
        COMMENT_ENDPOINT: video_calls,
    }


def nest_documents(
    calls: Mapping[Endpoint, DataFrame],
    responses: Responses,
    records_per_row: int = RECORDS_PER_ROW,
) -> DataFrame:
    """Build documents from the output of `map_document_calls`, with raw records in fetch order."""
    return pack_documents(
        materialize(build_document_fragments(calls, responses), "pieces"),
        records_per_row,
    )


def build_document_fragments(
    calls: Mapping[Endpoint, DataFrame], responses: Responses
) -> DataFrame:
    """Join each call to its response records, producing fragments for `pack_documents`."""
    fragments = []
    for entity, endpoint in ENDPOINT_BY_ENTITY.items():
        call_records = calls[endpoint].join(
            extract_record_arrays(responses[endpoint], endpoint), LISTING_KEY
        )
        # Order videos and comments by the uploads listing, and other sections by page number.
        uses_upload_order = entity in (VIDEOS, COMMENTS)
        page_expr, pos_expr = (
            ("listed_page", "listed_pos") if uses_upload_order else ("page_no", "0")
        )
        fragments.append(
            call_records.selectExpr(
                *DOCUMENT_COLUMNS,
                f"struct({page_expr} AS page, {pos_expr} DIV {LISTED_IDS_PER_BLOCK} AS run) AS block",
                f"{pos_expr} AS place",
                f"n_records AS n_{entity.section}",
                f"records AS {entity.section}",
            )
        )
    return union_all(fragments)


def to_fragments(records: DataFrame, entity: Entity) -> DataFrame:
    """Convert stored records to fragments for `pack_documents`, preserving their stored order."""
    block = struct(
        "batch_id", "doc_no", floor(col("pos") / POSITIONS_PER_BLOCK).alias("run")
    )
    return records.select(
        *DOCUMENT_COLUMNS,
        block.alias("block"),
        col("pos").alias("place"),
        lit(1).alias(f"n_{entity.section}"),
        array(struct(*entity.fields)).alias(entity.section),
    )


def pack_documents(
    fragments: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Aggregate document fragments into document store rows.

    A fragment has the document columns, an array of records in a column named after its section,
    and the array's length in `n_<section>`. Fragments are ordered by `block`, then `place`.

    Records can be arbitrarily skewed by channel, so documents are split into rows before records
    are collected, and no task holds much more than `records_per_row` records. Splits occur only at
    block boundaries, so block size must be bounded. The lengths are scanned before the records, so
    `fragments` should be read from materialized tables.
    """

    def collect_section(section: str) -> Column:
        fragment_expr = f"IF({section} IS NULL, NULL, struct(block, place, {section}))"
        return expr(
            f"flatten(sort_array(collect_list({fragment_expr})).{section}) AS {section}"
        )

    return (
        fragments.join(
            _find_overflow_blocks(fragments, records_per_row),
            ["doc_no", "block"],
            "left",
        )
        .groupBy(*DOCUMENT_COLUMNS, "row_no")
        .agg(*map(collect_section, SECTIONS), F.min("starts").alias("continues_at"))
        .drop("row_no")
    )


def _find_overflow_blocks(fragments: DataFrame, records_per_row: int) -> DataFrame:
    """Return the row number and start offsets of blocks that overflow their document's first row.

    Overflow is rare, so per-document totals are checked first. Materializing the result gives it
    size statistics, which lets Spark broadcast it instead of shuffling the fragments again.
    """
    block_sizes = fragments.groupBy("doc_no", "block").agg(
        *(expr(f"zeroifnull(sum(n_{section})) AS {section}") for section in SECTIONS)
    )
    running_window = "OVER (PARTITION BY doc_no ORDER BY block)"
    start_offsets = block_sizes.selectExpr(
        "doc_no",
        "block",
        *(f"int(sum({name}) {running_window} - {name}) AS {name}" for name in SECTIONS),
    )
    blocks = start_offsets.selectExpr(
        "doc_no",
        "block",
        f"(0L + {' + '.join(SECTIONS)}) DIV {records_per_row:d} AS row_no",
        f"struct({', '.join(SECTIONS)}) AS starts",
    )
    n_records_expr = " + ".join(f"zeroifnull(sum(n_{section}))" for section in SECTIONS)
    document_totals = fragments.groupBy("doc_no").agg(
        expr(f"{n_records_expr} AS n_records")
    )
    if document_totals.where(col("n_records") >= records_per_row).isEmpty():
        return blocks.limit(0)
    return materialize(blocks.where("row_no > 0"), "overflow")
