"""Dry runs of the batch jobs over the tables in `data_dir`.

Each job runs in full against a temporary copy of the tables it modifies, and the result is read
back from its output.
"""

from contextlib import suppress
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from channelmill.entities import (
    CHANNELS,
    COMMENTS,
    ENTITIES,
    ENTITIES_BY_NOUN,
    PLAYLISTS,
    VIDEOS,
    Entity,
    FieldKind,
)
from channelmill.operators.documents import (
    DOCUMENT_COLUMNS,
    explode_sections,
    document_sizes,
    explode_numbered_records,
    explode_section,
)
from channelmill.operators.frames import create_literal_df, union_all
from channelmill.operators.requests import filter_harvest_requests, get_names_to_migrate
from channelmill.operators.validation import validate_records, select_rejects
from channelmill.plans import harvest, load, maintenance, menu
from channelmill.plans.full_run import harvest_and_answer
from channelmill.plans.top_up import TOP_UP_ENTITIES, top_up
from channelmill.session import map_concurrently
from channelmill.sources.catalog import (
    DOCUMENTS,
    EXPORTS,
    REQUESTS,
    WAREHOUSE_TABLES,
    Catalog,
    quarantine_table_name,
    rejects_table_name,
)
from channelmill.sources.endpoints import ENDPOINT_BY_ENTITY, VIDEO_ENDPOINT
from channelmill.sources.scratch import create_scratch_folder
from channelmill.sources.tables import ParquetTable

SECTION_SIZE_COLUMNS = [f"n_{noun}" for noun in ENTITIES_BY_NOUN]


def _first_field_of_kind(entity: Entity, kind: FieldKind, data_type: str) -> Column:
    """Return the entity's first field of the given kind, or a typed null if it has none."""
    name = entity.first_of(kind)
    return col(name) if name else lit(None).cast(data_type)


def _section_totals() -> list[Column]:
    return [F.sum(size_col).alias(size_col) for size_col in SECTION_SIZE_COLUMNS]


def _with_new_documents(outcomes: DataFrame, store: Catalog) -> DataFrame:
    """Join harvest outcomes to the channel name and section sizes of each newly stored document."""
    first_new_doc_no = outcomes.agg(F.min("doc_no")).first()[0]
    new_documents = store.read(DOCUMENTS).where(col("doc_no") >= first_new_doc_no)
    name_expr = (
        f"IF(continues_at IS NULL, get({CHANNELS.section}, 0).channel_name, NULL)"
    )
    summaries = (
        document_sizes(
            new_documents.withColumn("channel_name", expr(name_expr)), "channel_name"
        )
        .groupBy("batch_id", "doc_no")
        .agg(F.max("channel_name").alias("channel_name"), *_section_totals())
    )
    return outcomes.join(summaries, ["batch_id", "doc_no"], "left")


class _FailingTable(ParquetTable):
    def publish(self, write_id: str) -> None:
        raise InterruptedError(write_id)


class _FailingStore(Catalog):
    """A catalog that simulates a crash after document files are written but before the commit."""

    def table(self, name: str) -> ParquetTable:
        table = super().table(name)
        return _FailingTable(**vars(table)) if name == DOCUMENTS else table


def harvest_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest all requests and return each outcome, with the name and sizes of any new document."""
    source = Catalog(spark, data_dir)
    store = source.working_copy(DOCUMENTS)
    outcomes = harvest.harvest(source.read(REQUESTS), source.responses(), store)
    summary = _with_new_documents(outcomes, store)
    return summary.select(
        "batch_id", "channel_id", "outcome", "channel_name", *SECTION_SIZE_COLUMNS[1:]
    )


def harvest_by_channel_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest each requested id from its latest complete fetch and summarize the outcome."""
    source = Catalog(spark, data_dir)
    store = source.working_copy(DOCUMENTS)
    outcomes = harvest.harvest_ids(
        filter_harvest_requests(source.read(REQUESTS)), source.responses(), store
    )
    summary = _with_new_documents(outcomes, store)
    return summary.select(
        "channel_id", "outcome", "batch_id", "channel_name", *SECTION_SIZE_COLUMNS[1:]
    )


def top_up_known_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new records for already stored channels and return the records added."""
    source = Catalog(spark, data_dir)

    def output_columns(entity: Entity) -> list[Column | str]:
        key = col(entity.key)
        name = col(entity.name_field)
        return [
            key.alias("record_key"),
            "batch_id",
            "source_channel_id",
            name.alias("record_name"),
        ]

    appended = top_up(source.responses(), source.working_copy(DOCUMENTS))
    return explode_sections(appended, output_columns, TOP_UP_ENTITIES).drop(
        "doc_no", "pos"
    )


def harvest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a harvest mid-write, restart it, rerun it, and return stored counts per channel.

    Half of the new documents are committed first. The rest are written but still uncommitted when
    the job fails.
    """
    source = Catalog(spark, data_dir)
    store = source.working_copy(DOCUMENTS)
    requests = source.read(REQUESTS)
    responses = source.responses()
    next(harvest.harvest_incrementally(requests, responses, store, steps=2), None)
    with suppress(InterruptedError):
        harvest.harvest(requests, responses, _FailingStore(spark, store.location))
    harvest.harvest(requests, responses, store)
    harvest.harvest(requests, responses, store)
    return (
        document_sizes(store.read(DOCUMENTS))
        .groupBy("batch_id", "source_channel_id")
        .agg(count("*").alias("n_documents"), *_section_totals())
    )


def nest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a document per fetched channel, requested or not, and list record keys by position."""
    store = Catalog.temporary(spark)
    harvest.store_all_fetched(Catalog(spark, data_dir).responses(), store)
    records = explode_sections(
        store.read(DOCUMENTS),
        lambda entity: [
            "batch_id",
            "source_channel_id",
            col(entity.key).alias("record_key"),
        ],
    )
    return records.select(
        "batch_id", "source_channel_id", "section", "pos", "record_key"
    )


def append_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a document per fetched channel, even if already stored, and return counts by batch."""
    source = Catalog(spark, data_dir)
    store = source.working_copy(DOCUMENTS)
    harvest.store_all_fetched(source.responses(), store)
    return (
        document_sizes(store.read(DOCUMENTS))
        .groupBy("batch_id")
        .agg(
            count("*").alias("n_documents"),
            F.max("doc_no").alias("last_doc_no"),
            *_section_totals(),
        )
    )


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the four tables, rerun the creation, and return key and row counts."""
    warehouse = Catalog.temporary(spark)
    load.create_tables(warehouse)
    Catalog(spark, data_dir).copy_to(warehouse, *WAREHOUSE_TABLES)
    load.create_tables(warehouse)
    return union_all(
        warehouse.read(entity.table).select(
            lit(entity.table).alias("table_name"),
            lit(entity.key).alias("key_column"),
            count("*").alias("n_rows"),
            count_distinct(entity.key).alias("n_keys"),
        )
        for entity in ENTITIES
    )


def reject_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log stored records that fail warehouse validation and return each position and reason."""
    documents = Catalog(spark, data_dir).read(DOCUMENTS)
    rejects_catalog = Catalog.temporary(spark)

    def log_rejects(entity: Entity) -> DataFrame:
        validated = validate_records(explode_section(documents, entity), entity)
        rejects_catalog.record_rejects(entity.table, select_rejects(validated, entity))
        section = lit(entity.section).alias("section")
        return rejects_catalog.read(rejects_table_name(entity.table)).select(
            "origin.doc_no", section, "origin.pos", "record_key", "reject_reason"
        )

    return union_all(map_concurrently(spark, log_rejects, ENTITIES))


def load_responses_directly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new warehouse directly from the responses and return a load report per table."""
    warehouse = Catalog.temporary(spark)
    responses = Catalog(spark, data_dir).responses(ENDPOINT_BY_ENTITY.values())
    reports = load.reports_to_df(spark, load.load_responses(responses, warehouse))
    publish_times = union_all(
        warehouse.read(entity.table).select(
            lit(entity.table).alias("table_name"),
            _first_field_of_kind(entity, FieldKind.TIME, "timestamp_ntz").alias(
                "published_at"
            ),
        )
        for entity in ENTITIES
    )
    last_published = (
        publish_times.where("published_at IS NOT NULL")
        .groupBy("table_name")
        .agg(F.max("published_at").alias("last_published_at"))
    )
    return reports.drop("n_rows_after").join(last_published, "table_name", "left")


def harvest_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end on an empty catalog and summarize each loaded channel."""
    source = Catalog(spark, data_dir)
    target = Catalog.temporary(spark)
    return harvest_and_answer(source.read(REQUESTS), source.responses(), target, target)


def answer_question_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for each of the ten questions and return their row counts."""
    reports = menu.write_reports(
        Catalog(spark, data_dir), create_scratch_folder(spark, "reports")
    )
    return union_all(
        report.read().select(
            lit(question_no).alias("question_no"), count("*").alias("n_rows")
        )
        for question_no, report in reports.items()
    )


def refresh_video_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest counters into the video table and return them with each video's outcome."""
    source = Catalog(spark, data_dir)
    warehouse = source.working_copy(VIDEOS.table)
    maintenance.refresh_counters(source.read(VIDEO_ENDPOINT.table), warehouse)
    counters = struct(*maintenance.VIDEO_COUNTERS)
    previous_counters = source.read(VIDEOS.table).select(
        "video_id", counters.alias("before")
    )
    outcome = (
        when(isnull("before"), "inserted")
        .when(col("before") == counters, "unchanged")
        .otherwise("updated")
    )
    return (
        warehouse.read(VIDEOS.table)
        .join(previous_counters, "video_id", "left")
        .select(
            "video_id",
            "video_name",
            *maintenance.VIDEO_COUNTERS,
            outcome.alias("outcome"),
        )
    )


def purge_vanished_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge videos deleted upstream and return each video's purge status and comment counts."""
    source = Catalog(spark, data_dir)
    warehouse = source.working_copy(VIDEOS.table, COMMENTS.table)
    maintenance.purge_deleted_videos(source.read(VIDEO_ENDPOINT.table), warehouse)

    def count_comments(catalog: Catalog, count_col: str) -> DataFrame:
        return (
            catalog.read(COMMENTS.table)
            .groupBy("video_id")
            .agg(count("*").alias(count_col))
        )

    remaining_videos = warehouse.read(VIDEOS.table).selectExpr(
        "video_id", "true AS kept"
    )
    return (
        source.read(VIDEOS.table)
        .join(remaining_videos, "video_id", "left")
        .join(count_comments(source, "before"), "video_id", "left")
        .join(count_comments(warehouse, "after"), "video_id", "left")
        .fillna({"before": 0, "after": 0})
        .selectExpr(
            "video_id",
            "kept IS NULL AS purged",
            "before - after AS n_comments_removed",
            "after AS n_comments_left",
        )
    )


def compact_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact to one document per channel and return each retained record's origin and versions."""
    return maintenance.compact_documents(
        Catalog(spark, data_dir), Catalog.temporary(spark)
    )
