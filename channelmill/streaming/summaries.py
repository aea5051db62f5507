"""Incrementally maintained tables whose update cost scales with the micro-batch, not history."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from channelmill.operators.frames import union_all
from channelmill.operators.groups import (
    find_conflicting_keys,
    first_per_key,
    prefilter_by_keys,
)
from channelmill.session import cached
from channelmill.sources.endpoints import PAGE_KEY, Endpoint
from channelmill.sources.tables import ParquetTable, create_empty_df, get_schema_ddl
from channelmill.streaming.runtime import stream_tables

RESPONSE_KEY = ["endpoint", *PAGE_KEY]


class UpsertTable:
    """A merge-on-read table: upserts append to a log, and reads return the latest row per key.

    The latest row is the one with the highest values in `version_columns`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        version_columns: Sequence[str] = ("increment",),
    ):
        self._log = ParquetTable(spark, location, f"{schema}, increment bigint")
        self._key = list(key)
        self._version = version_columns

    def upsert(self, df: DataFrame, epoch_id: int) -> None:
        """Upsert `df`, which has one row per key. Rewriting the same micro-batch is idempotent."""
        self._log.append(df.withColumn("increment", lit(epoch_id).cast("bigint")))

    def add(self, deltas: DataFrame, epoch_id: int, max_keys: int) -> None:
        """Add `deltas` to the totals of up to `max_keys` keys, unless the epoch is already applied."""
        log_df = self._log.read(missing_ok=True)
        if log_df.where(col("increment") == epoch_id).isEmpty():
            candidates_df = prefilter_by_keys(log_df, deltas, self._key, max_keys)
            current_df = self._latest(
                candidates_df.join(deltas, self._key, "left_semi")
            )
            totals = (
                F.sum(name).alias(name) for name in deltas.drop(*self._key).columns
            )
            self.upsert(
                union_all([current_df, deltas]).groupBy(*self._key).agg(*totals),
                epoch_id,
            )

    def read(self) -> DataFrame:
        return self._latest(self._log.read(missing_ok=True)).drop("increment")

    def compact(self) -> None:
        """Rewrite the log without superseded rows. The job writing the table must be stopped."""
        self._log.replace(self._latest(self._log.read(missing_ok=True)))

    def _latest(self, log_df: DataFrame) -> DataFrame:
        return first_per_key(log_df, self._key, [*map(desc, self._version)])


@dataclass(frozen=True)
class IncrementalSummary:
    """An aggregation that counts each response exactly once, despite late or duplicate arrivals.

    No watermark can safely expire a response, so Spark's state store would grow without bound.
    Responses are recorded in a ledger table partitioned by period instead. Each micro-batch reads
    only the affected partitions and aggregates only the keys that have new facts.

    Attributes:
        endpoints: The endpoints whose response streams are consumed.
        facts: Projects responses to narrow rows with `endpoint`, the page key, `period` and `key`.
        period: The ledger's partition column. All facts for a key must have the same value.
        key: The summary's primary key columns.
        summarize: Aggregates all facts for a set of keys into summary rows.
        schema: The summary's schema.
        additive: Whether all metrics are sums. If so, only new facts are aggregated, and the
            results are added to the existing totals.
    """

    endpoints: Sequence[Endpoint]
    facts: Callable[[DataFrame, Endpoint], DataFrame]
    period: str
    key: list[str]
    summarize: Callable[[DataFrame], DataFrame]
    schema: str
    additive: bool = False

    def table(self, spark: SparkSession, location: str) -> UpsertTable:
        return UpsertTable(spark, f"{location}/summary", self.schema, self.key)

    def compact(self, spark: SparkSession, location: str) -> None:
        """Compact the small writes of the summary and its ledger. The job must be stopped."""
        self._ledger(spark, location).consolidate()
        self.table(spark, location).compact()

    def job(self, responses: Sequence[ParquetTable], location: str) -> DataStreamWriter:
        """Build a job that streams one table per endpoint and writes only under `location`."""
        ledger = self._ledger(responses[0].spark, location)
        summary = self.table(responses[0].spark, location)

        def process_batch(epoch_id: int, *batch_dfs: DataFrame) -> None:
            with cached(
                union_all(map(self.facts, batch_dfs, self.endpoints))
            ) as facts_df:
                periods = dict(facts_df.groupBy(self.period).count().collect())
                n_facts = sum(periods.values())
                history_df = ledger.read(missing_ok=True).where(
                    col(self.period).isin(*periods)
                )
                seen_df = find_conflicting_keys(
                    history_df, facts_df, RESPONSE_KEY, n_facts
                )
                write_id = ledger.stage(
                    facts_df.distinct().join(seen_df, RESPONSE_KEY, "left_anti")
                )
            new_df = ledger.rows_of([write_id])
            if self.additive:
                summary.add(self.summarize(new_df), epoch_id, n_facts)
            else:
                prior_df = prefilter_by_keys(history_df, new_df, self.key, n_facts)
                prior_df = prior_df.join(
                    new_df.select(*self.key).distinct(), self.key, "left_semi"
                )
                summary.upsert(self.summarize(new_df.unionByName(prior_df)), epoch_id)
            # Commit the ledger last so that a retried micro-batch sees the same facts as new.
            ledger.publish(write_id)

        return stream_tables(responses, process_batch, f"{location}/checkpoint")

    def _ledger(self, spark: SparkSession, location: str) -> ParquetTable:
        endpoint = self.endpoints[0]
        schema = get_schema_ddl(
            self.facts(create_empty_df(spark, endpoint.schema), endpoint)
        )
        return ParquetTable(spark, f"{location}/ledger", schema, [self.period])
