"""Backfill a streaming job from stored tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from channelmill.operators.frames import union_all
from channelmill.session import map_concurrently
from channelmill.sources.catalog import Catalog
from channelmill.streaming.runtime import drain


def replay(
    source: Catalog,
    names: list[str],
    arrival: Column,
    job: Callable[..., DataStreamWriter],
    increments: int = 3,
) -> None:
    """Replay all rows of the named tables, unmodified, through a job in numeric `arrival` order.

    The rows are split into `increments` batches of roughly equal size. For each batch the job is
    rebuilt with one input table per name, drained and stopped, so it resumes only from its
    checkpoint.
    """
    staging = Catalog.temporary(source.spark)
    source_dfs = {
        name: source.read(name).withColumn("arrival", arrival) for name in names
    }
    arrivals_df = union_all(df.select("arrival") for df in source_dfs.values())
    quantiles = [(index + 1) / increments for index in range(increments)]
    bounds = arrivals_df.agg(percentile_approx("arrival", quantiles)).first()[0] or []
    batch_index = sum(
        ((col("arrival") > bound).cast("int") for bound in bounds[:-1]), lit(0)
    )

    def append_batch(index: int, name: str) -> None:
        staging.table(name).append(source_dfs[name].where(batch_index == index))

    for index in range(increments):
        map_concurrently(source.spark, partial(append_batch, index), names)
        drain(job(*map(staging.table, names)))
