"""Per-key operations that stay parallel under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    xxhash64,
)

from channelmill.sources.scratch import materialize

# Maximum number of key hashes (eight bytes each) to broadcast when prefiltering a stored table.
BROADCAST_HASH_LIMIT = 1_000_000

# Number of log-scale blocks per factor of e in the initial histogram for the median.
MEDIAN_BLOCKS_PER_E_FOLD = 64

# Split factor for a median block that has too many distinct values to sort in a single task.
MEDIAN_SPLIT = 1_024
MEDIAN_BLOCK_ROWS = 100_000


def top_k_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per key, with their 1-based rank in `place`.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most `k` rows
    per key regardless of its input size.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("place", rank).where(col("place") <= k)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    return top_k_per_key(rows, key, order, 1).drop("place")


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate while allowing skewed partitions to be split.

    Adaptive query execution only splits a skewed partition if both join sides come directly from a
    shuffle. An aggregate is already partitioned by the join key and would not be reshuffled,
    leaving a hot key in a single task, so the rebalance hint forces a shuffle.
    """
    return rows.join(aggregated.hint("rebalance"), key, how)


def prefilter_by_keys(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], n_incoming: int
) -> DataFrame:
    """Return a superset of the existing rows whose key appears in `incoming`.

    If the row count `n_incoming` is small enough, the key hashes are broadcast to filter the table
    during the scan, before any join shuffles it.
    """
    if n_incoming > BROADCAST_HASH_LIMIT:
        return existing
    hashes = incoming.select(xxhash64(*key).alias("_hash"))
    return existing.join(broadcast(hashes), xxhash64(*key) == col("_hash"), "left_semi")


def find_conflicting_keys(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], n_incoming: int
) -> DataFrame:
    """Return the existing keys that may conflict with `incoming`, for use in an anti-join.

    The keys are prefiltered because an anti-join can only broadcast the existing (right) side,
    however large it is.
    """
    return prefilter_by_keys(existing, incoming, key, n_incoming).select(*key)


def with_offsets(
    rows: DataFrame,
    key: Sequence[str],
    block: Column,
    order: Sequence[str],
    size: Column,
) -> DataFrame:
    """Add `offset`, the cumulative `size` of the preceding rows with the same key.

    `block` must be non-null and non-decreasing in `order`. Rows are only sorted within a block;
    the window over an entire key processes just one total per block.
    """
    blocked = rows.withColumns({"_block": block, "_size": size})
    block_key = [*key, "_block"]
    cumulative_size = F.sum("_size").over(Window.partitionBy(*key).orderBy("_block"))
    block_offsets = (
        blocked.groupBy(*block_key)
        .agg(F.sum("_size").alias("_size"))
        .select(*block_key, (cumulative_size - col("_size")).alias("_start"))
    )
    window = (
        Window.partitionBy(*block_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("_start") + F.sum("_size").over(window) - col("_size")
    return blocked.join(block_offsets, block_key).select(
        *rows.columns, offset.alias("offset")
    )


def with_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers in a total `order` without moving all rows to one partition.

    Each sorted partition is numbered independently. Only one summary row per partition is collected
    to the driver, to compute the offsets that make the numbers consecutive across partitions.
    """
    ordered = rows.orderBy(*order).withColumns(
        {"_partition": spark_partition_id(), "_id": monotonically_increasing_id()}
    )
    ordered = materialize(ordered, "numbered")
    partitions = sorted(
        ordered.groupBy("_partition").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partitions[-1][0] + 1 if partitions else 1)
    for partition, min_id, n_rows in partitions:
        offsets[partition] = first - min_id
        first += n_rows
    row_number = expr(f"_id + array({', '.join(map(str, offsets))})[_partition]")
    return ordered.select(*rows.columns, row_number.alias(name))


def exact_median(counts: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """Compute the exact `median` per key from the frequency (`weight`) of each integer `value`.

    Spark's built-in median holds all of a key's values in one task's memory. This version first
    builds a log-scale histogram, which covers all 64-bit integers in a few thousand blocks. The
    block containing the median is split by range until it is small enough to rank its values.
    """
    magnitude = signum(value) * log1p(F.abs(col(value).cast("double")))
    block = coalesce(floor(magnitude * MEDIAN_BLOCKS_PER_E_FOLD), lit(0))
    values = counts.select(key, block, value, weight).toDF(
        "key", "block", "value", "weight"
    )
    block_key = ["key", "block"]
    block_aggs = [
        F.sum("weight").alias("weight"),
        count("*").alias("n_rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]
    blocks = (
        values.groupBy(*block_key)
        .agg(*block_aggs)
        .withColumns(
            {"before": lit(0), "total": F.sum("weight").over(Window.partitionBy("key"))}
        )
    )
    while True:
        median_blocks = materialize(
            _holding_the_middle(blocks, ["key"], "block"), "middle-blocks"
        )
        values = values.select(*block_key, "value", "weight").join(
            median_blocks.drop("weight"), block_key
        )
        if median_blocks.where(col("n_rows") > MEDIAN_BLOCK_ROWS).isEmpty():
            median_values = _holding_the_middle(values, block_key, "value")
            return median_values.groupBy("key").agg(avg("value")).toDF(key, "median")
        sub_block = expr(
            f"value - (value - low) % ((high - low) DIV {MEDIAN_SPLIT} + 1)"
        )
        values = materialize(values.withColumn("block", sub_block), "middle-values")
        blocks = values.groupBy(*block_key, "before", "total").agg(*block_aggs)
        blocks = blocks.withColumn(
            "before", F.min("before").over(Window.partitionBy("key"))
        )


def _holding_the_middle(rows: DataFrame, within: list[str], order: str) -> DataFrame:
    """Return the one or two rows containing the median, with the cumulative weight `before` each."""
    cumulative = col("before") + F.sum("weight").over(
        Window.partitionBy(*within).orderBy(order)
    )
    ranked = rows.withColumn("before", cumulative - col("weight"))
    return ranked.where(
        "weight > 0 AND total BETWEEN 2 * before AND 2 * (before + weight)"
    )
