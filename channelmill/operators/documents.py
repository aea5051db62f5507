"""Transformations that extract records, record counts and channels from channel documents."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from channelmill.entities import CHANNELS, ENTITIES, ENTITIES_BY_NOUN, Entity
from channelmill.functions.numbers import array_size_or_zero
from channelmill.operators.frames import union_all
from channelmill.operators.groups import join_aggregate, with_offsets
from channelmill.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_no", "batch_id", "source_channel_id"]


def explode_section(documents: DataFrame, entity: Entity) -> DataFrame:
    """Explode a section into one row per record, with document columns, `pos` and raw fields."""
    pos = f"coalesce(continues_at.{entity.section}, 0) + index AS pos"
    return (
        documents.selectExpr(
            *DOCUMENT_COLUMNS,
            "continues_at",
            f"posexplode({entity.section}) AS (index, record)",
        )
        .where("record IS NOT NULL")
        .selectExpr(*DOCUMENT_COLUMNS, pos, "record.*")
    )


def explode_sections(
    documents: DataFrame,
    get_columns: Callable[[Entity], Iterable[Column | str]],
    entities: Iterable[Entity] = ENTITIES,
) -> DataFrame:
    """Explode and union sections, selecting doc_no, section, pos and `get_columns(entity)`."""
    return union_all(
        explode_section(documents, entity).select(
            "doc_no", lit(entity.section).alias("section"), "pos", *get_columns(entity)
        )
        for entity in entities
    )


def explode_numbered_records(
    documents: DataFrame, get_columns: Callable[[Entity], Iterable[Column | str]]
) -> DataFrame:
    """Explode all records, numbering each section's records with a gapless, zero-based `seq`.

    Each row has the document columns, `section`, `seq` and `get_columns(entity)`. An empty document
    yields one row with nulls in the other columns. Null elements are removed within each stored
    row and the row's start offsets are recomputed, which avoids shuffling the records.
    """
    sections = {entity.section: array_compact(entity.section) for entity in ENTITIES}
    compacted = documents.withColumns(
        {**sections, "stored_row": struct("doc_no", "continues_at")}
    )
    row_offsets = _compute_row_offsets(compacted)
    reindexed = (
        compacted.join(row_offsets, "stored_row", "left")
        .withColumn("document", coalesce("document", struct(*DOCUMENT_COLUMNS)))
        .select("document.*", col("starts").alias("continues_at"), *sections)
    )
    records = explode_sections(
        reindexed, lambda entity: [*DOCUMENT_COLUMNS[1:], *get_columns(entity)]
    )
    empty_documents = row_offsets.where("stored_row IS NULL").select("document.*")
    return union_all([records.withColumnRenamed("pos", "seq"), empty_documents])


def _compute_row_offsets(df: DataFrame) -> DataFrame:
    """Compute per-section start offsets for each non-empty `stored_row` of a multi-row `document`.

    Empty documents are also included, with a null `stored_row`. Both cases are rare. The result is
    materialized so that Spark knows its size and can join it without shuffling the documents.
    """
    section_sizes = (
        struct(
            lit(entity.section).alias("section"),
            zeroifnull(f"continues_at.{entity.section}").alias("pos"),
            array_size_or_zero(col(entity.section)).alias("size"),
        )
        for entity in ENTITIES
    )
    sizes = materialize(
        df.withColumns(
            {"document": struct(*DOCUMENT_COLUMNS), "parts": array(*section_sizes)}
        )
        .select("doc_no", "document", "stored_row", "parts")
        .withColumn("n_rows", count("*").over(Window.partitionBy("doc_no")))
        .where("n_rows > 1 OR array_max(parts.size) = 0"),
        "row-sizes",
    )
    non_empty = sizes.select("doc_no", "stored_row", inline("parts")).where("size > 0")
    section_offsets = with_offsets(
        non_empty, ["doc_no", "section"], col("pos"), ["stored_row"], non_empty.size
    )
    offset_exprs = (
        f"int(max(IF(section = '{e.section}', offset, 0))) AS {e.section}"
        for e in ENTITIES
    )
    row_offsets = (
        section_offsets.join(
            sizes.select("doc_no", "document").distinct(), "doc_no", "right"
        )
        .groupBy("document", "stored_row")
        .agg(struct(*map(expr, offset_exprs)).alias("starts"))
    )
    return materialize(row_offsets, "row-starts")


def next_doc_no(documents: DataFrame) -> int:
    return (documents.agg(F.max("doc_no")).first()[0] or 0) + 1


def document_sizes(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per document, with `extra_columns` and the record count of each section."""
    return documents.groupBy(*DOCUMENT_COLUMNS, *extra_columns).agg(
        *(
            F.sum(array_size_or_zero(array_compact(entity.section))).alias(f"n_{noun}")
            for noun, entity in ENTITIES_BY_NOUN.items()
        )
    )


def _select_channel_field(documents: DataFrame, field: str) -> DataFrame:
    """Select the non-null values of one channel record field without reading the other fields."""
    values = explode(f"{CHANNELS.section}.{field}").alias(field)
    return documents.select("doc_no", values).where(isnotnull(field))


def stored_channel_ids(documents: DataFrame) -> DataFrame:
    """Return the distinct channel ids in the documents' channel sections."""
    return (
        _select_channel_field(documents, "channel_id").select("channel_id").distinct()
    )


def stored_channel_names(documents: DataFrame) -> DataFrame:
    """Return the names available for migration, with their record, document and channel counts."""
    return (
        explode_section(documents, CHANNELS)
        .where("channel_name IS NOT NULL")
        .groupBy("channel_name")
        .agg(
            count("*").alias("n_records"),
            count_distinct("doc_no").alias("n_documents"),
            count_distinct("channel_id").alias("n_channel_ids"),
        )
    )


def match_channel_names(documents: DataFrame, names: DataFrame) -> DataFrame:
    """Return the distinct (doc_no, channel_name) pairs whose channel name is in `names`."""
    doc_names = _select_channel_field(documents, "channel_name").distinct()
    return join_aggregate(
        doc_names, names.select("channel_name").distinct(), "channel_name", "left_semi"
    )


def filter_by_channel_names(documents: DataFrame, names: DataFrame) -> DataFrame:
    """Return the full documents that have a channel record whose `channel_name` is in `names`.

    The matching document numbers are materialized first so that Spark knows their size when it
    plans the join. This avoids shuffling the entire document store to select a few channels.
    """
    matched = materialize(
        match_channel_names(documents, names).select("doc_no"), "chosen-documents"
    )
    return documents.join(matched, "doc_no", "left_semi")
