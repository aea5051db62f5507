"""Find near-duplicate embeddings with sorted random-hyperplane LSH (Charikar, STOC 2002).

Each pass sorts all vectors by an LSH key, which tends to place similar vectors close together, and
compares each vector with a bounded window of its successors. Buckets (vectors sharing a key prefix)
that are larger than a window are compared exhaustively, so recall does not depend on the data
distribution. The verified links from all passes form connected components. A window cannot cover
a large component, so the links within each component are then counted exactly.
"""

from collections.abc import Iterator
from math import acos, ceil, cos, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from channelmill.llm.arrays import to_list_array, lengths_to_offsets
from channelmill.llm.components import LINK_SCHEMA, UnionFind, find_component_roots
from channelmill.llm.corpus import hash_bucket, explode_tiles
from channelmill.operators.groups import join_aggregate, with_row_numbers
from channelmill.sources.scratch import materialize

COSINE_THRESHOLD = 0.9
WINDOW_SIZE = 512
TARGET_RECALL = 0.995
KEY_BITS = 64
WINDOWS_PER_BLOCK = 4
TILE_SIZE = 1024


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    window: int = WINDOW_SIZE,
    recall: float = TARGET_RECALL,
    tile_size: int = TILE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows into connected components, linking those with cosine similarity >= `threshold`.

    Returns one row per input row: `vec_id`, `n_links` (number of links to other rows),
    `component_id` (smallest id in the component) and `kept` (whether the row has that id).
    Similarities are computed in double precision. The number of passes is chosen so that an
    isolated pair at the threshold is found with probability `recall`, even in a dense cluster.
    More similar pairs are found with higher probability, and there are no false positives.

    An `embedding` that is null, empty or zero, or has a null or non-finite element, is never
    linked, and vectors of different dimensions are never linked to each other. Identical vectors
    and duplicate rows are linked like any others. A row with a null id counts as a link, but is
    kept only if all ids in its component are null. Other columns are ignored, and empty input
    produces empty output.
    """
    rows = vectors.select(col("vec_id").cast("long"), "embedding")
    is_valid = coalesce(_is_finite_nonzero("embedding"), lit(False))
    distinct_vectors = materialize(
        rows.where(is_valid)
        .groupBy("embedding")
        .agg(count("*").alias("n_copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id()),
        "vectors",
    )
    n_vectors = distinct_vectors.count()
    keys = compute_lsh_keys(
        distinct_vectors, compute_num_passes(n_vectors, threshold, window, recall), seed
    )
    roots = find_component_roots(
        find_window_links(distinct_vectors, keys, threshold, window)
    )
    bucket_slices = slice_oversized_buckets(
        keys, roots, compute_prefix_bits(n_vectors, window), window, tile_size
    )
    extra_links = materialize(
        bucket_links(distinct_vectors, bucket_slices, threshold), "bucket-links"
    )
    if not extra_links.isEmpty():
        roots = find_component_roots(extra_links.union(roots))
    membership = roots.union(roots.select("root", "root").distinct())
    members = _resolve_component_members(
        distinct_vectors.join(membership, "node"), threshold, tile_size
    )
    vector_stats = distinct_vectors.join(members, "node", "left").select(
        "embedding",
        (coalesce("n_near", "n_copies") - 1).alias("n_links"),
        coalesce("component_id", "first_id").alias("component_id"),
    )
    return (
        rows.where(is_valid)
        .join(vector_stats, "embedding")
        .select("vec_id", "n_links", "component_id")
        .union(rows.where(~is_valid).select("vec_id", lit(0), "vec_id"))
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def compute_prefix_bits(n_vectors: int, window: int) -> int:
    """Return the key prefix length, in bits, at which the average bucket fits in one window."""
    return ceil(log2(max(n_vectors / window, 2)))


def compute_num_passes(
    n_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Return the number of LSH passes needed to reach `recall` for a pair at `threshold`.

    A pair that shares a bucket in a pass is always found, regardless of the bucket's size.
    """
    collision_prob = min(
        (1 - acos(threshold) / pi) ** compute_prefix_bits(n_vectors, window), recall
    )
    return ceil(log(1 - recall) / log(1 - collision_prob))


def compute_lsh_keys(
    distinct_vectors: DataFrame, n_passes: int, seed: int
) -> DataFrame:
    """Compute the random-hyperplane LSH `key` of each `node` for each `pass`."""

    @arrow_udf("array<long>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        keys = np.empty((len(embeddings), n_passes), np.int64)
        for row_indices, unit_vectors in _normalize_by_dimension(embeddings):
            for pass_idx in range(n_passes):
                rng = np.random.default_rng([seed, pass_idx])
                planes = rng.normal(size=(unit_vectors.shape[1], KEY_BITS))
                keys[row_indices, pass_idx] = (
                    np.packbits(unit_vectors @ planes > 0, axis=1).view(">i8").ravel()
                )
        return to_list_array(keys.ravel(), n_passes * np.arange(len(keys) + 1))

    keys = distinct_vectors.select(
        "node",
        size("embedding").alias("length"),
        F.hash("embedding").alias("content"),
        posexplode(hash_embeddings("embedding")).alias("pass", "key"),
    )
    return materialize(keys, "sort-keys")


def find_window_links(
    distinct_vectors: DataFrame, keys: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return links that connect the similar vectors within a sliding window over the sorted keys.

    Only the keys go through the global sort; the vectors are joined in afterwards.
    """

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        unit_vectors = _l2_normalize_rows(block["embedding"])
        union_find = UnionFind(block["node"].to_numpy())
        step = max(1, window // 4)
        for start in range(0, len(unit_vectors), step):
            cosines = (
                unit_vectors[start : start + step]
                @ unit_vectors[start : start + step + window].T
            )
            a, b = np.divmod(np.flatnonzero(cosines >= threshold), cosines.shape[1])
            in_window = (a < b) & (b - a <= window)
            union_find.join(start + a[in_window], start + b[in_window])
        return union_find.links()

    sort_cols = ["length", "pass", "key", F.hash("content", "pass")]
    ranked = with_row_numbers(keys, sort_cols, "rank", first=0)

    # Consecutive blocks overlap by one window, so pairs that cross a block boundary are not missed.
    block_size = WINDOWS_PER_BLOCK * window
    block_ids = expr(
        f"explode(sequence(greatest(rank - {window}, 0) DIV {block_size}, rank DIV {block_size}))"
    )
    return (
        ranked.select("node", "length", "pass", "rank", block_ids.alias("block"))
        .join(distinct_vectors.select("node", "embedding"), "node")
        .groupBy("length", "pass", "block")
        .applyInArrow(compare_block, LINK_SCHEMA)
    )


def slice_oversized_buckets(
    keys: DataFrame, roots: DataFrame, prefix_bits: int, window: int, tile_size: int
) -> DataFrame:
    """Hash-partition each `bucket` larger than a window into slices of about `tile_size` nodes.

    A row's `slice` must be compared with the first `n_met` slices of its bucket. Rows with the same
    `root` are already connected, so if the bucket's largest component exceeds `tile_size`, it gets
    dedicated trailing slices that are not compared with each other.
    """
    prefix = shiftrightunsigned("key", KEY_BITS - prefix_bits).alias("prefix")
    bucketed_nodes = keys.join(roots, "node", "left").select(
        "node",
        coalesce("root", "node").alias("root"),
        struct("length", "pass", prefix).alias("bucket"),
    )
    large_component = when(col("count") > tile_size, struct("count", "root"))
    largest_size = zeroifnull("largest.count")
    buckets = (
        bucketed_nodes.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("n_rows"), F.max(large_component).alias("largest"))
        .where(col("n_rows") > window + 1)
        .select(
            "bucket",
            col("largest.root").alias("root_apart"),
            F.ceil(largest_size / tile_size).alias("n_apart"),
            F.ceil((col("n_rows") - largest_size) / tile_size).alias("n_mixed"),
        )
        .where("n_mixed > 0")
    )
    in_largest = col("root") == col("root_apart")
    n_mixed = col("n_mixed")
    slice_id = when(
        in_largest, n_mixed + hash_bucket(col("n_apart"), "node")
    ).otherwise(hash_bucket(n_mixed, "node"))
    n_slices_to_compare = when(in_largest, n_mixed).otherwise(n_mixed + col("n_apart"))
    return join_aggregate(
        bucketed_nodes, materialize(buckets, "crowded-buckets"), "bucket"
    ).select(
        "node",
        "root",
        "bucket",
        slice_id.alias("slice"),
        n_slices_to_compare.alias("n_met"),
    )


def bucket_links(
    distinct_vectors: DataFrame, bucket_slices: DataFrame, threshold: float
) -> DataFrame:
    """Link the component roots of all similar vectors within each oversized bucket.

    `bucket_slices` comes from `slice_oversized_buckets`. Each tile compares one pair of slices.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        unit_vectors = _l2_normalize_rows(tile["embedding"])
        union_find = UnionFind(tile["root"].to_numpy())
        slice_ids = tile["slice"].to_numpy()
        left, right = (
            np.flatnonzero(slice_ids == tile[side][0].as_py())
            for side in ("low", "high")
        )
        a, b = np.nonzero(unit_vectors[left] @ unit_vectors[right].T >= threshold)
        union_find.join(left[a], right[b])
        return union_find.links()

    low = least("slice", "met").alias("low")
    high = greatest("slice", "met").alias("high")
    return (
        bucket_slices.join(distinct_vectors.select("node", "embedding"), "node")
        .withColumn("met", explode(sequence(lit(0), col("n_met") - 1)))
        .select("bucket", low, high, "slice", "root", "embedding")
        .groupBy("bucket", "low", "high")
        .applyInArrow(compare_tile, LINK_SCHEMA)
    )


def _resolve_component_members(
    members: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return each `node` with its `component_id` and `n_near`, its neighbour count including itself.

    Core members lie within half the threshold angle of their component's centroid. By the triangle
    inequality they are all linked to each other, so a tight cluster of any size needs no pairwise
    comparisons. Non-core members are compared with the whole component, tile by tile.
    """

    def count_neighbours(tile: pa.Table) -> pa.Table:
        is_query, is_core, n_copies = (
            tile[name].to_numpy() for name in ("asks", "core", "n_copies")
        )
        unit_vectors = _l2_normalize_rows(tile["embedding"])
        n_neighbours = np.zeros(len(tile), np.int64)
        is_similar = unit_vectors[is_query] @ unit_vectors[~is_query].T >= threshold
        n_neighbours[is_query] = is_similar @ n_copies[~is_query]
        n_neighbours[~is_query] = (n_copies[is_query] @ is_similar) * is_core[~is_query]
        return pa.table({"node": tile["node"], "n_near": n_neighbours}).filter(
            n_neighbours > 0
        )

    members = materialize(_with_core_flag(members, threshold), "members")
    component_stats = members.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        F.sum(when(col("core"), col("n_copies"))).alias("n_core"),
        F.ceil(count_if(~col("core")) / tile_size).alias("n_left"),
        F.ceil(count("*") / tile_size).alias("n_right"),
    )
    members = join_aggregate(members, component_stats, "root")
    tile_counts = (
        members.where("n_left > 0")
        .withColumn("asks", explode(array_distinct(array(lit(False), ~col("core")))))
        .withColumn(
            "tile", explode_tiles(col("asks"), "node", col("n_left"), col("n_right"))
        )
        .groupBy("root", "tile")
        .applyInArrow(count_neighbours, "node long, n_near long")
    )
    return (
        members.selectExpr("node", "IF(core, n_core, 0) AS n_near", "component_id")
        .unionByName(tile_counts, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("n_near").alias("n_near"), F.min("component_id").alias("component_id")
        )
    )


def _with_core_flag(members: DataFrame, threshold: float) -> DataFrame:
    @arrow_udf("array<double>")
    def normalize(embeddings: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(embeddings.value_lengths().to_numpy())
        values = np.empty(offsets[-1])
        for row_indices, unit_vectors in _normalize_by_dimension(embeddings):
            values[offsets[row_indices, None] + np.arange(unit_vectors.shape[1])] = (
                unit_vectors
            )
        return to_list_array(values, offsets)

    def dot(a: str, b: str) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
        )

    members = materialize(
        members.withColumn("unit", normalize("embedding")), "directions"
    )
    centroids = (
        members.select("root", posexplode("unit"))
        .groupBy("root", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("root")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("centre"))
        .withColumn(
            "least", (cos(acos(threshold) / 2) + 1e-9) * sqrt(dot("centre", "centre"))
        )
    )
    is_core = (dot("unit", "centre") > col("least")).alias("core")
    return join_aggregate(members, centroids, "root").select(
        *members.drop("unit").columns, is_core
    )


def _is_finite_nonzero(column: str) -> Column:
    is_finite = forall(column, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(column, lambda value: value != 0)


def _normalize_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct embedding dimension."""
    dims = embeddings.value_lengths().to_numpy()
    for dim in np.unique(dims):
        row_indices = np.flatnonzero(dims == dim)
        yield row_indices, _l2_normalize_rows(embeddings.take(row_indices))


def _l2_normalize_rows(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix of L2-normalised rows.

    Rows are first scaled by their maximum absolute value to avoid overflow and underflow.
    """
    values = pa.chunked_array(embeddings).combine_chunks().flatten().to_numpy()
    matrix = values.astype(np.float64).reshape(len(embeddings), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
