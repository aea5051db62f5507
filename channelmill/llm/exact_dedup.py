"""Exact deduplication with an extendible hash index, using only built-in Spark functions.

The index (Fagin, Nievergelt, Pippenger and Strong, 1979) is stored as two tables in shared storage.
Its directory maps a hash prefix to a bucket, so each bucket covers a key range. The task that
processes a bucket chains texts with the same hash and compares their bytes, so hash collisions
never affect the result. Splitting a bucket cannot separate duplicates, so they spill to overflow
pages that are processed independently, and only one copy of a text per page is compared again.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lag,
    length,
    lit,
    regexp_replace,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from channelmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    hash_bucket,
    doc_id,
    document_key,
    text_or_empty,
)
from channelmill.sources.scratch import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
HASH_BITS = 62
BUCKET_CAPACITY = 64

# The directory is broadcast, so it is capped at 2**MAX_DEPTH slots. If a corpus would fill more
# than a quarter of them, the bucket capacity is increased instead.
MAX_DEPTH = 21


@dataclass(frozen=True)
class HashIndex:
    """Extendible hash index with 2**depth `directory` slots and one `entries` row per input row."""

    depth: int
    directory: DataFrame
    entries: DataFrame


def find_exact_duplicates(
    docs: DataFrame, bucket_capacity: int = BUCKET_CAPACITY, hash_bits: int = HASH_BITS
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Returns one row per input row: `doc_id`, the group's `keep_id`, `group_size`, `kept`,
    `text_sha256` (of the text without whitespace) and the document key columns. The row with the
    most code points is kept, with ties broken by the smallest id, nulls last.

    Null text is treated as empty. Duplicate rows are all counted, and only one row per group is
    `kept`. Texts are compared in full, other columns are ignored, and empty input produces empty
    output. `bucket_capacity` and `hash_bits` do not affect the result.
    """
    entries = build_index(docs, bucket_capacity, hash_bits).entries
    page_group_keys = ["hash", "page", "link"]
    priority = struct(
        (-col("n_chars")).alias("brevity"), *DOCUMENT_KEY_COLUMNS, "page", "doc_id"
    )
    page_groups = entries.groupBy(*page_group_keys).agg(
        count("*").alias("n_rows"),
        F.min(priority).alias("best"),
        F.max("bytes").alias("bytes"),
    )
    # A per-page group is complete unless its bucket overflowed. In that case, merge groups by bytes.
    text_window = Window.partitionBy(
        "hash", "bytes", when(isnull("bytes"), col("link"))
    )
    groups = page_groups.select(
        *page_group_keys,
        F.sum("n_rows").over(text_window).alias("group_size"),
        F.min("best").over(text_window).alias("best"),
    )
    return entries.join(groups, page_group_keys).select(
        "doc_id",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        (col("leads") & (col("page") == col("best.page"))).alias("kept"),
        "text_sha256",
        *DOCUMENT_KEY_COLUMNS,
    )


def build_index(
    docs: DataFrame, bucket_capacity: int = BUCKET_CAPACITY, hash_bits: int = HASH_BITS
) -> HashIndex:
    """Build and materialise the hash index. Texts are read twice and shuffled once, by bucket and page.

    `link` is the position of an entry's text in the collision chain for its hash and page. `leads`
    marks the top-ranked entry of each link, which retains the text's `bytes` if the bucket has
    other pages to compare against.
    """
    hashed_docs = docs.select(
        doc_id(),
        *document_key(),
        length(text_or_empty()).alias("n_chars"),
        regexp_replace(text_or_empty(), WHITE_SPACE, "").cast("binary").alias("bytes"),
    ).withColumn("hash", shiftrightunsigned(xxhash64("bytes"), 64 - hash_bits))
    depth, directory = _build_hash_directory(
        hashed_docs.select("hash"), bucket_capacity, hash_bits
    )

    chain_window = Window.partitionBy("bucket", "page", "hash").orderBy(
        "bytes", desc("n_chars"), *DOCUMENT_KEY_COLUMNS
    )
    cumulative_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    entries = (
        hashed_docs.withColumn("slot", shiftright("hash", hash_bits - depth))
        .join(broadcast(directory), "slot", "left")
        .withColumn("page", hash_bucket(col("n_pages"), *DOCUMENT_KEY_COLUMNS))
        .repartition("bucket", "page")
        .withColumn("leads", ~lag("bytes").over(chain_window).eqNullSafe(col("bytes")))
        .select(
            "bucket",
            "page",
            "hash",
            count_if("leads").over(cumulative_window).alias("link"),
            "leads",
            when(col("leads") & (col("n_pages") > 1), col("bytes")).alias("bytes"),
            sha2("bytes", 256).alias("text_sha256"),
            "n_chars",
            "doc_id",
            *DOCUMENT_KEY_COLUMNS,
        )
    )
    return HashIndex(depth, directory, materialize(entries, "hash-index"))


def _build_hash_directory(
    hashes: DataFrame, capacity: int, hash_bits: int
) -> tuple[int, DataFrame]:
    """Return the global depth and the directory of `slot`, `bucket`, `local_depth` and `n_pages`.

    Bucket splits do not depend on insertion order, so the keys under every hash prefix are counted
    up front and all splits are applied in one batch.
    """
    depth_limit = min(MAX_DEPTH, hash_bits)
    prefix_counts = materialize(
        hashes.groupBy(shiftright("hash", hash_bits - depth_limit).alias("cell"))
        .agg(count_distinct("hash").alias("n_keys"), count("*").alias("n_rows"))
        .withColumn("local_depth", explode(sequence(lit(0), lit(depth_limit))))
        .groupBy(
            "local_depth",
            expr(f"cell >> ({depth_limit} - local_depth)").alias("prefix"),
        )
        .agg(F.sum("n_keys").alias("n_keys"), F.sum("n_rows").alias("n_rows")),
        "bucket-loads",
    )
    max_keys_by_depth = dict(
        prefix_counts.groupBy("local_depth").max("n_keys").collect()
    )
    capacity = max(capacity, ceil(4 * max_keys_by_depth.get(0, 0) / 2**MAX_DEPTH))

    # Double the directory while any bucket at the global depth exceeds its capacity.
    depth = 0
    while depth < depth_limit and max_keys_by_depth.get(depth, 0) > capacity:
        depth += 1

    split_buckets = prefix_counts.where(
        (col("n_keys") > capacity) & (col("local_depth") < depth)
    )
    child_buckets = split_buckets.selectExpr(
        "local_depth + 1", "explode(array(2 * prefix, 2 * prefix + 1))"
    )
    root_bucket = hashes.sparkSession.range(1, numPartitions=1).selectExpr("0", "id")
    join_keys = ["local_depth", "prefix"]
    buckets = (
        root_bucket.union(child_buckets)
        .toDF(*join_keys)
        .join(split_buckets, join_keys, "left_anti")
    )

    def first_slot(prefix: str) -> Column:
        return expr(f"({prefix}) << ({depth} - local_depth)")

    directory = buckets.join(prefix_counts, join_keys, "left").select(
        explode(sequence(first_slot("prefix"), first_slot("prefix + 1") - 1)).alias(
            "slot"
        ),
        first_slot("prefix").alias("bucket"),
        "local_depth",
        F.ceil(coalesce("n_rows", lit(1)) / (2 * capacity)).alias("n_pages"),
    )
    return depth, materialize(directory, "hash-directory")
