"""Flatten API responses into records. Values stay raw strings and are only checked for nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, least, lit, when

from channelmill.operators.validation import as_json, origin_struct
from channelmill.sources.endpoints import LISTING_KEY, PAGE_KEY, Endpoint

ITEM_KEY = [*PAGE_KEY, "pos"]


def filter_eligible_pages(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return all pages if the endpoint is paginated, else only page 0. Failed pages are kept."""
    return responses if endpoint.paged else responses.where("page_no = 0")


def filter_successful_pages(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    return filter_eligible_pages(responses, endpoint).where("error IS NULL")


def item_count(endpoint: Endpoint) -> Column:
    """Count a response's items, returning 0 if it is empty or failed. Reads one leaf column."""
    leaf_path = next(iter(endpoint.paths.values()))
    size = f"CASE WHEN error IS NULL THEN array_size(response.items.{leaf_path}) END"
    return expr(f"coalesce({size}, 0)")


def count_items_within_limit(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Count the items per listing that landed, are within the extraction limit, and exceed it."""
    is_eligible = lit(endpoint.paged) | (col("page_no") == 0)
    n_kept = when(is_eligible, least("n_items", lit(endpoint.item_limit))).otherwise(0)
    return (
        responses.where("error IS NULL")
        .select(*PAGE_KEY, item_count(endpoint).alias("n_items"))
        .distinct()
        .groupBy(*LISTING_KEY)
        .agg(F.sum("n_items").alias("n_landed"), F.sum(n_kept).alias("n_kept"))
        .withColumn("n_cut", col("n_landed") - col("n_kept"))
    )


def _items_expr(endpoint: Endpoint) -> str:
    limit = endpoint.item_limit
    return f"slice(response.items, 1, {limit})" if limit else "response.items"


def _has_required_fields(endpoint: Endpoint, item: str) -> str:
    return " AND ".join(
        f"{item}.{endpoint.paths[name]} IS NOT NULL" for name in endpoint.required
    )


def _is_invalid_response(endpoint: Endpoint) -> str:
    """Return a SQL predicate for whether an invalid item invalidates the entire response."""
    if not endpoint.subject_field:
        return "false"
    return f"exists(response.items, other -> NOT ({_has_required_fields(endpoint, 'other')}))"


def _fields(endpoint: Endpoint) -> list[str]:
    subject = (
        [f"request_id AS {endpoint.subject_field}"] if endpoint.subject_field else []
    )
    return [
        *subject,
        *(f"item.{path} AS {name}" for name, path in endpoint.paths.items()),
    ]


def explode_records(
    responses: DataFrame, endpoint: Endpoint, *extra_columns: str
) -> DataFrame:
    """Explode responses into records, with the item key and `extra_columns` from the envelope.

    Redelivered responses are not deduplicated, so this needs no shuffle and supports streaming.
    Use it when a downstream step removes or tolerates duplicates.
    """
    return (
        filter_successful_pages(responses, endpoint)
        .where(f"NOT {_is_invalid_response(endpoint)}")
        .selectExpr(
            *PAGE_KEY,
            *extra_columns,
            f"posexplode({_items_expr(endpoint)}) AS (pos, item)",
        )
        .where(_has_required_fields(endpoint, "item"))
        .selectExpr(*ITEM_KEY, *extra_columns, *_fields(endpoint))
    )


def extract_records(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row per record, deduplicating redelivered responses."""
    return explode_records(responses, endpoint).distinct()


def extract_record_arrays(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return one row per non-empty response, with an ordered `records` array and `n_records`.

    Joining and shuffling one array per response is much cheaper than using one row per record.
    """
    valid_items = f"filter({_items_expr(endpoint)}, item -> {_has_required_fields(endpoint, 'item')})"
    records = f"transform(whole, item -> struct({', '.join(_fields(endpoint))}))"
    return (
        filter_successful_pages(responses, endpoint)
        .where(
            f"array_size(response.items) > 0 AND NOT {_is_invalid_response(endpoint)}"
        )
        .selectExpr(*PAGE_KEY, f"{valid_items} AS whole")
        .selectExpr(
            *PAGE_KEY, f"{records} AS records", "array_size(whole) AS n_records"
        )
        .distinct()
    )


def extract_rejects(responses: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Return the items and responses that `extract_records` rejects, in the rejects table schema.

    Item-level reasons are 'missing_<field>', 'null_item' and 'voided_response'. Response-level
    reasons are 'failed_response' and 'no_items'; their origin has no `pos`.
    """
    pages = filter_eligible_pages(responses, endpoint).withColumn(
        "void", expr(_is_invalid_response(endpoint))
    )
    items = pages.selectExpr(
        *PAGE_KEY,
        "error",
        "void",
        f"posexplode_outer(CASE WHEN error IS NULL THEN {_items_expr(endpoint)} END) AS (pos, item)",
    )
    null_checks = (
        f"WHEN {name} IS NULL THEN 'missing_{name}'" for name in endpoint.required
    )
    reason = f"""CASE WHEN error IS NOT NULL THEN 'failed_response'
                      WHEN pos IS NULL THEN {"'no_items'" if endpoint.subject_field else "NULL"}
                      WHEN item IS NULL THEN 'null_item' {" ".join(null_checks)}
                      WHEN void THEN 'voided_response' END"""
    raw_record = when(isnull("pos"), as_json(["error"])).otherwise(
        as_json(endpoint.paths)
    )
    return (
        items.selectExpr("*", *_fields(endpoint))
        .withColumn("reject_reason", expr(reason))
        .where("reject_reason IS NOT NULL")
        .select(
            lit(endpoint.table).alias("table_name"),
            origin_struct(items),
            col(endpoint.key).alias("record_key"),
            "reject_reason",
            raw_record.alias("raw_record"),
        )
        .distinct()
    )
