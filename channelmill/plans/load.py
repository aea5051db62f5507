"""Insert-only loading of raw records into the warehouse, keeping the first valid record per key."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, zeroifnull

from channelmill.entities import ENTITIES, Entity
from channelmill.operators.extraction import ITEM_KEY, extract_records, extract_rejects
from channelmill.operators.frames import create_literal_df
from channelmill.operators.groups import find_conflicting_keys, first_per_key
from channelmill.operators.validation import (
    select_valid,
    validate_records,
    select_rejects,
)
from channelmill.session import cached, map_concurrently, run_concurrently
from channelmill.sources.catalog import WAREHOUSE_TABLES, Catalog
from channelmill.sources.endpoints import ENDPOINT_BY_ENTITY, Responses


class LoadReport(NamedTuple):
    """Record counts for one table's load. Each outcome is counted independently."""

    table_name: str
    n_records: int
    n_inserted: int
    n_duplicate: int
    n_rejected: int
    n_rows_after: int

    @property
    def n_rows_before(self) -> int:
        """The table's row count before the load."""
        return self.n_rows_after - self.n_inserted


def reports_to_df(spark: SparkSession, reports: Iterable[LoadReport]) -> DataFrame:
    count_fields = (f"{name} bigint" for name in LoadReport._fields[1:])
    return create_literal_df(
        spark, reports, ", ".join(["table_name string", *count_fields])
    )


def create_tables(warehouse: Catalog) -> None:
    """Create the four typed warehouse tables if they do not exist, preserving existing rows."""
    map_concurrently(
        warehouse.spark, lambda name: warehouse.table(name).create(), WAREHOUSE_TABLES
    )


def rows_to_insert(
    valid: DataFrame, existing: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first valid record for each primary key that is not already in `existing`."""
    return first_per_key(valid, [key], order_by).join(
        existing.select(key), key, "left_anti"
    )


def insert_records(
    warehouse: Catalog, entity: Entity, records: DataFrame, order_by: Sequence[str]
) -> None:
    """Insert valid records with new keys and record the rejects.

    Validation runs before deduplication, so an invalid record never blocks a later valid one.
    Existing rows are never updated, so it is safe to repeat all or part of a load.
    """
    with _stage_records(warehouse, entity, records) as staged:
        new_rows = rows_to_insert(
            staged.valid, staged.stored_keys, entity.key, order_by
        )
        warehouse.table(entity.table).append(new_rows)


def load_records(
    warehouse: Catalog, entity: Entity, records: DataFrame, order_by: Sequence[str]
) -> LoadReport:
    """Insert records like `insert_records` and return a report of the outcome counts.

    If the counts do not reconcile, a row was lost or duplicated. The table's row count is read
    from its existing files and the files written by this load. Keys are compared first, so a load
    with no new keys shuffles no records and skips the write.
    """
    table = warehouse.table(entity.table)
    with ExitStack() as stack:
        staged, n_before = run_concurrently(
            table.spark,
            lambda: stack.enter_context(_stage_records(warehouse, entity, records)),
            table.read(missing_ok=True).count,
        )
        # Spark cannot tell that the files are empty and would scan them for the incoming keys.
        stored_keys = staged.stored_keys if n_before else staged.stored_keys.limit(0)
        duplicate_keys = _find_duplicate_keys(staged.valid, stored_keys, entity.key)
        if n_before:
            stored_keys = stack.enter_context(cached(duplicate_keys)).where(
                "n_known > 0"
            )
        totals = (zeroifnull(F.sum(name)) for name in ("n_duplicate", "n_known"))
        n_duplicate, n_known = duplicate_keys.agg(*totals).first()

        if n_before and n_known + staged.n_rejected == staged.n_records:
            n_inserted = 0
        else:
            write = table.append(
                rows_to_insert(staged.valid, stored_keys, entity.key, order_by)
            )
            n_inserted = table.rows_of([write]).count()
    outcome_counts = n_inserted, n_duplicate, staged.n_rejected
    return LoadReport(
        entity.table, staged.n_records, *outcome_counts, n_before + n_inserted
    )


def _find_duplicate_keys(valid: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur more than once across the valid records and existing rows.

    `n_duplicate` is the key's number of occurrences minus one. `n_known` is its number of incoming
    records if the key is already stored, and 0 otherwise.
    """
    all_keys = valid.selectExpr(key, "true AS is_record").union(
        existing.selectExpr(key, "false")
    )
    return (
        all_keys.groupBy(key)
        .agg(count("*").alias("n_claims"), count_if("is_record").alias("n_records"))
        .where("n_claims > 1")
        .selectExpr(
            key,
            "n_claims - 1 AS n_duplicate",
            "IF(n_claims > n_records, n_records, 0) AS n_known",
        )
    )


class _StagedRecords(NamedTuple):
    n_records: int
    n_rejected: int
    valid: DataFrame
    stored_keys: DataFrame


@contextmanager
def _stage_records(
    warehouse: Catalog, entity: Entity, records: DataFrame
) -> Iterator[_StagedRecords]:
    """Validate the records and record the rejects. Results stay cached until the context exits."""
    with cached(validate_records(records, entity)) as validated:
        n_records, n_rejected = validated.agg(
            count("*"), count("reject_reason")
        ).first()
        if n_rejected:
            warehouse.record_rejects(entity.table, select_rejects(validated, entity))
        valid = select_valid(validated)
        existing = warehouse.read(entity.table, missing_ok=True)
        stored_keys = find_conflicting_keys(existing, valid, [entity.key], n_records)
        yield _StagedRecords(n_records, n_rejected, valid, stored_keys)


def load_responses(responses: Responses, warehouse: Catalog) -> list[LoadReport]:
    """Load all records directly from the landed responses, without building documents first."""

    def load_entity(entity: Entity) -> LoadReport:
        endpoint = ENDPOINT_BY_ENTITY[entity]
        warehouse.record_rejects(
            endpoint.table, extract_rejects(responses[endpoint], endpoint)
        )
        return load_records(
            warehouse, entity, extract_records(responses[endpoint], endpoint), ITEM_KEY
        )

    create_tables(warehouse)
    return map_concurrently(warehouse.spark, load_entity, ENTITIES)
