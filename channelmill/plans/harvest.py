"""Build and store one document per new channel from harvest requests and landed responses."""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, isnull, when

from channelmill.operators.documents import next_doc_no
from channelmill.operators.extraction import extract_rejects
from channelmill.operators.groups import first_per_key, with_row_numbers
from channelmill.operators.listings import check_completeness, page_headers
from channelmill.operators.nesting import (
    map_document_calls,
    build_document_fragments,
    extract_fetched_channels,
    pack_documents,
)
from channelmill.operators.requests import filter_harvest_requests, with_known_flag
from channelmill.session import run_concurrently
from channelmill.sources.catalog import DOCUMENTS, FAILED_REQUESTS, Catalog
from channelmill.sources.endpoints import (
    CHANNEL_ENDPOINT,
    ENDPOINTS,
    LISTING_KEY,
    PLAYLIST_ENDPOINT,
    UPLOAD_ENDPOINT,
    Endpoint,
    Responses,
)
from channelmill.sources.scratch import materialize

REQUEST_KEY = ["batch_id", "channel_id"]

BatchRange = tuple[int | None, int | None]


class _HarvestPlan(NamedTuple):
    """Request outcomes, the channels `ready` to store (with `doc_no`) and their batch range."""

    outcomes: DataFrame
    ready: DataFrame
    batches: BatchRange


def harvest(requests: DataFrame, responses: Responses, store: Catalog) -> DataFrame:
    """Store a document for each requested channel that is new and has a complete fetch.

    Returns each distinct request's `outcome` ('known', 'stored' or 'failed'), with the `reason`
    for a failure and the `doc_no` of a new document. Failed requests and rejected items are also
    recorded in the store's catalog.
    """
    outcomes, ready, batch_range = _plan_harvest(requests, responses, store)
    _store_documents(ready, batch_range, responses, store)
    return outcomes.join(
        ready.select(*REQUEST_KEY, "doc_no"), REQUEST_KEY, "left"
    ).drop("playlist_id")


def harvest_ids(
    channel_ids: DataFrame, responses: Responses, store: Catalog
) -> DataFrame:
    """Store a document for each new `channel_id`, using its latest complete fetch.

    Returns each distinct id's `outcome` ('known', 'stored', 'failed' or 'not_landed'), with the
    `batch_id` and `doc_no` of a new document, or the `reason` the latest fetch is unusable.
    Ids that are neither known nor stored are also recorded as failed requests in the store's catalog.
    """
    requested_ids = channel_ids.select("channel_id").dropna().distinct()
    calls = responses[CHANNEL_ENDPOINT].select(*LISTING_KEY).toDF(*REQUEST_KEY)
    fetches = _with_fetch_status(
        calls.join(requested_ids, "channel_id", "left_semi").distinct(), responses
    )
    preferred_fetches = first_per_key(
        fetches, ["channel_id"], [isnotnull("problem"), desc("batch_id")]
    )
    outcome = """CASE WHEN known THEN 'known' WHEN batch_id IS NULL THEN 'not_landed'
                      WHEN problem IS NULL THEN 'stored' ELSE 'failed' END AS outcome"""
    reason = "CASE outcome WHEN 'failed' THEN problem WHEN 'not_landed' THEN outcome END AS reason"
    outcomes = (
        with_known_flag(requested_ids, store.read(DOCUMENTS, missing_ok=True))
        .join(preferred_fetches, "channel_id", "left")
        .selectExpr(*REQUEST_KEY, "playlist_id", outcome, reason)
    )
    outcomes, ready, batch_range = _finalize_plan(outcomes, store)
    _store_documents(ready, batch_range, responses, store)
    return (
        outcomes.drop("batch_id").join(ready, "channel_id", "left").drop("playlist_id")
    )


def harvest_incrementally(
    requests: DataFrame, responses: Responses, store: Catalog, steps: int
) -> Iterator[int]:
    """Harvest a large backlog in ascending batch order, split into `steps` roughly equal chunks.

    Yields the cumulative number of documents stored after each step. Later runs skip channels
    that are already stored, so an interrupted run can be resumed by running it again.
    """
    ready = _plan_harvest(requests, responses, store).ready
    first_doc_no, n_documents = ready.agg(F.min("doc_no"), count("*")).first()
    chunk_size = max(1, ceil(n_documents / steps))
    for n_stored in range(0, n_documents, chunk_size):
        chunk = ready.where(
            (col("doc_no") - first_doc_no - n_stored).between(0, chunk_size - 1)
        )
        _store_documents(chunk, _batch_range(chunk), responses, store)
        yield min(n_stored + chunk_size, n_documents)


def store_all_fetched(responses: Responses, store: Catalog) -> None:
    """Append a document for every channel fetch, even if unrequested, already known or incomplete.

    Use this to re-harvest known channels, then compact the store to merge the versions.
    Unlike `harvest`, this is not idempotent: a rerun appends every document again.
    """
    first_doc_no = next_doc_no(store.read(DOCUMENTS, missing_ok=True))
    ready = with_row_numbers(
        extract_fetched_channels(responses[CHANNEL_ENDPOINT]),
        REQUEST_KEY,
        "doc_no",
        first_doc_no,
    )
    _store_documents(ready, _batch_range(ready), responses, store)


def resolve_request_outcomes(
    requests: DataFrame, responses: Responses, documents: DataFrame
) -> DataFrame:
    """Compute all request outcomes at once, as if the batches were harvested sequentially."""
    requested = with_known_flag(
        filter_harvest_requests(requests).select(*REQUEST_KEY).distinct(), documents
    )
    # A channel has at most one row per batch here, which bounds the window partition size.
    first_complete_batch = F.min(when(isnull("problem"), col("batch_id"))).over(
        Window.partitionBy("channel_id")
    )
    outcome = (
        when(col("known") | (first_complete_batch < col("batch_id")), "known")
        .when(isnull("problem"), "stored")
        .otherwise("failed")
    )
    reason = when(col("outcome") == "failed", col("problem")).alias("reason")
    outcomes = _with_fetch_status(requested, responses).withColumn("outcome", outcome)
    return outcomes.select(*REQUEST_KEY, "playlist_id", "outcome", reason)


def _with_fetch_status(fetches: DataFrame, responses: Responses) -> DataFrame:
    """Add each fetch's uploads `playlist_id` and a `problem` column, null if the fetch is complete."""

    def get_completeness_flags(
        endpoint: Endpoint, id_col: str, flag_col: str
    ) -> DataFrame:
        # Redelivered pages would inflate a listing's counts, but cannot make it complete.
        listings = check_completeness(page_headers(responses[endpoint], endpoint))
        return listings.select(*LISTING_KEY, "complete").toDF(
            "batch_id", id_col, flag_col
        )

    problem = expr("""CASE WHEN playlist_id IS NULL THEN 'no_channel_record'
                WHEN has_uploads IS NOT TRUE THEN 'incomplete_uploads'
                WHEN has_playlists IS NOT TRUE THEN 'incomplete_playlists' END""")
    upload_flags = get_completeness_flags(UPLOAD_ENDPOINT, "playlist_id", "has_uploads")
    return (
        fetches.join(
            extract_fetched_channels(responses[CHANNEL_ENDPOINT]), REQUEST_KEY, "left"
        )
        .join(
            get_completeness_flags(PLAYLIST_ENDPOINT, "channel_id", "has_playlists"),
            REQUEST_KEY,
            "left",
        )
        .join(upload_flags, ["batch_id", "playlist_id"], "left")
        .withColumn("problem", problem)
    )


def _plan_harvest(
    requests: DataFrame, responses: Responses, store: Catalog
) -> _HarvestPlan:
    responses_in_range = _filter_by_batch_range(
        responses, _batch_range(filter_harvest_requests(requests))
    )
    documents = store.read(DOCUMENTS, missing_ok=True)
    return _finalize_plan(
        resolve_request_outcomes(requests, responses_in_range, documents), store
    )


def _finalize_plan(outcomes: DataFrame, store: Catalog) -> _HarvestPlan:
    """Record failures not yet logged and assign `doc_no` to new documents by batch and channel."""
    outcomes, first_doc_no = run_concurrently(
        store.spark,
        lambda: materialize(outcomes, "outcomes"),
        lambda: next_doc_no(store.read(DOCUMENTS, missing_ok=True)),
    )
    failures_table = store.table(FAILED_REQUESTS)
    failed = outcomes.where("reason IS NOT NULL").select(*REQUEST_KEY, "reason")
    to_store = outcomes.where("outcome = 'stored'").select(*REQUEST_KEY, "playlist_id")
    ready, batch_range, _ = run_concurrently(
        store.spark,
        lambda: with_row_numbers(to_store, REQUEST_KEY, "doc_no", first_doc_no),
        lambda: _batch_range(to_store),
        lambda: failures_table.append(
            failed.subtract(failures_table.read(missing_ok=True))
        ),
    )
    return _HarvestPlan(outcomes, ready, batch_range)


def _batch_range(df: DataFrame) -> BatchRange:
    return tuple(df.agg(F.min("batch_id"), F.max("batch_id")).first())


def _filter_by_batch_range(responses: Responses, batch_range: BatchRange) -> Responses:
    """Filter each endpoint's responses to a batch range to avoid scanning the full history."""
    in_range = col("batch_id").between(*batch_range)
    return {endpoint: df.where(in_range) for endpoint, df in responses.items()}


def _store_documents(
    ready: DataFrame, batch_range: BatchRange, responses: Responses, store: Catalog
) -> None:
    """Record rejected items, then publish the documents. Once published, a rerun skips both."""
    table = store.table(DOCUMENTS)
    if None in batch_range:
        table.create()
        return
    responses = _filter_by_batch_range(responses, batch_range)
    calls = map_document_calls(ready, responses[UPLOAD_ENDPOINT])
    fragments = build_document_fragments(calls, responses)

    def stage_documents() -> str:
        return table.stage(pack_documents(materialize(fragments, "pieces")))

    def record_endpoint_rejects(endpoint: Endpoint) -> None:
        rejects = extract_rejects(responses[endpoint], endpoint).select("*", "origin.*")
        store.record_rejects(
            endpoint.table, rejects.join(calls[endpoint], LISTING_KEY, "left_semi")
        )

    reject_tasks = [
        partial(record_endpoint_rejects, endpoint) for endpoint in ENDPOINTS
    ]
    staged_write, *_ = run_concurrently(store.spark, stage_documents, *reject_tasks)
    table.publish(staged_write)
