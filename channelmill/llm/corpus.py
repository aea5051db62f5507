"""Shared helpers for the corpus schema: a nullable integer `doc_id` and a nullable `text`.

Ids need not be unique, so documents are identified by a composite key of id and text digest, and
are ordered by that key with null ids last. Rows with the same key are duplicates of the same
document.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

DOCUMENT_KEY_COLUMNS = ["id", "digest"]
MAX_ID = 2**63 - 1


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, which Python splits and lowercases by ASCII rules only."""
    return text_or_empty().cast("binary").alias("text")


def document_key() -> list[Column]:
    """Return the two non-null column expressions for `DOCUMENT_KEY_COLUMNS`."""
    return [
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("id"),
        xxhash64(isnull("doc_id"), isnull("text"), text_or_empty()).alias("digest"),
    ]


def filter_documents_by_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose key is in `keys_df`, deduplicated by key and with all columns."""
    keyed_df = docs_df.select(*document_key(), struct("*").alias("row"))
    return (
        keyed_df.join(keys_df, DOCUMENT_KEY_COLUMNS, "left_semi")
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .select("row.*")
    )


def compute_num_groups(spark: SparkSession, n_rows: int, rows_per_group: int) -> int:
    """Choose a number of hash groups so that each fits in a task and no task is left idle."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_parallelism = min(4 * n_partitions, 64 * n_rows // rows_per_group)
    return max(1, ceil(n_rows / rows_per_group), min_parallelism)


def hash_bucket(n_groups: Column | int, *columns: Column | str) -> Column:
    """Hash `columns` to a bucket in the range `[0, n_groups)`."""
    return pmod(xxhash64(*columns), lit(n_groups).cast("long"))


def explode_tiles(
    is_left: Column, hash_key: Column | str, n_left: Column, n_right: Column
) -> Column:
    """Replicate a row across cross-join tiles so each left-right pair shares exactly one tile."""
    grid_row = hash_bucket(n_left, hash_key)
    grid_col = hash_bucket(n_right, hash_key)
    row_tiles = sequence(grid_row * n_right, (grid_row + 1) * n_right - 1)
    col_tiles = sequence(grid_col, n_left * n_right - 1, n_right)
    return explode(when(is_left, row_tiles).otherwise(col_tiles))
