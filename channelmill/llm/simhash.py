"""Near-duplicate text detection using SimHash fingerprints and exact Hamming distance search."""

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_if,
    greatest,
    lit,
    lower,
    lpad,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from channelmill.llm.arrays import iter_bounded_slices, concat_ranges, iter_text_slices
from channelmill.llm.components import (
    LINK_SCHEMA,
    UnionFind,
    find_component_roots,
    with_component_min,
)
from channelmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    hash_bucket,
    doc_id,
    document_key,
    compute_num_groups,
    text_bytes,
    explode_tiles,
)
from channelmill.llm.pigeonhole import (
    N_BITS,
    ProbePlan,
    unpack_bits,
    count_balanced_probes,
    partition_bits,
    partition_count,
    split_partition,
    compute_distance_distribution,
)
from channelmill.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Skewed buckets with more index or probe entries than this are verified in tiles of this size.
TILE_SIZE = 1024
ENTRIES_PER_GROUP = 100_000
PAIRS_AT_ONCE = 500_000


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within `max_distance` bits.

    Returns one row per input row: `doc_id`, the `fingerprint` as 16 hex digits, `component_id` (the
    smallest id in the group), `kept` (whether it is the group's first document), and the document
    key columns. The search is exact regardless of `tile_size`.

    Null text or text without words has fingerprint zero and is linked like any other. Duplicate
    rows get identical results. Null ids sort last, so `component_id` is null only if the group has
    no other id. Texts are never truncated, other columns are ignored, and empty input yields empty
    output.
    """
    fingerprinted = materialize(
        docs.select(
            doc_id(), *document_key(), fingerprint(shingle_words).alias("node")
        ),
        "fingerprints",
    )
    distinct_fingerprints = materialize(
        fingerprinted.select("node").distinct(), "distinct-fingerprints"
    )
    roots = find_component_roots(
        find_hamming_links(distinct_fingerprints, max_distance, tile_size)
    )
    with_sort_key = fingerprinted.withColumn(
        "document", struct(*DOCUMENT_KEY_COLUMNS, "doc_id")
    )
    return with_component_min(with_sort_key, roots, "document").select(
        "doc_id",
        lower(lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        col("smallest.doc_id").alias("component_id"),
        (col("document") == col("smallest")).alias("kept"),
        *DOCUMENT_KEY_COLUMNS,
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of `text`: the bits set in more than half of its word shingle hashes.

    Only ASCII letters are lowercased. A text shorter than `shingle_words` words is a single shingle.
    """

    def hash_shingles(text: bytes) -> list[int]:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        return list(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)))

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for rows in iter_text_slices(texts):
            fingerprints[rows] = _compute_majority_bits(
                [hash_shingles(t) for t in texts[rows].to_pylist()]
            )
        return pa.array(fingerprints)

    return compute_fingerprints(text_bytes())


def _compute_majority_bits(hashes: list[list[int]]) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, counted with one histogram per byte."""
    n_hashes = np.array([len(text_hashes) for text_hashes in hashes])
    hash_bytes = (
        np.fromiter(chain.from_iterable(hashes), "<u8").view(np.uint8).reshape(-1, 8)
    )
    bin_offsets = np.repeat(256 * np.arange(len(n_hashes)), n_hashes)
    byte_to_bits = unpack_bits(np.arange(256))[:, :8].astype(np.float64)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(n_hashes)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hash_bytes.T
    ]
    majority = 2 * np.hstack(bit_counts) > n_hashes[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def find_hamming_links(
    distinct_fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges giving the same connected components as all `node` pairs within the distance."""
    plan = plan_probes(distinct_fingerprints, max_distance)

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition, is_probe, signatures, nodes in plan.signatures(
                batch["node"].to_numpy()
            ):
                constants = [
                    pa.repeat(value, len(nodes)) for value in (partition, is_probe)
                ]
                names = ["partition", "probes", "signature", "node"]
                yield pa.record_batch([*constants, signatures, nodes], names)

    entries = distinct_fingerprints.mapInArrow(
        generate_signatures, "partition long, probes boolean, signature long, node long"
    ).select(xxhash64("partition", "signature").alias("bucket"), "probes", "node")
    skewed_buckets = materialize(
        entries.groupBy("bucket")
        .agg(
            ceil(count_if("probes") / tile_size).alias("n_left"),
            ceil(count_if(~col("probes")) / tile_size).alias("n_right"),
        )
        .where("n_left > 1 OR n_right > 1"),
        "crowded-buckets",
    )
    tile_counts = [greatest(side, lit(1)) for side in ("n_left", "n_right")]
    tiled = (
        entries.join(skewed_buckets, "bucket", "left")
        .withColumn("tile", explode_tiles(col("probes"), "node", *tile_counts))
        .select(xxhash64("bucket", "tile").alias("bucket"), "probes", "node")
    )
    entries_per_fingerprint = len(plan.partitions) + count_balanced_probes(
        len(plan.partitions), max_distance
    )
    n_entries = plan.n_fingerprints * entries_per_fingerprint
    n_groups = compute_num_groups(
        distinct_fingerprints.sparkSession, n_entries, ENTRIES_PER_GROUP
    )
    groups = tiled.withColumn("group", hash_bucket(n_groups, "bucket")).groupBy("group")
    return groups.applyInArrow(
        lambda group: _verify_candidates(group, max_distance), LINK_SCHEMA
    )


def _verify_candidates(entries: pa.Table, max_distance: int) -> pa.Table:
    """Compare each probe with the fingerprints indexed in its bucket and link the matches."""
    bucket, is_probe, node = (
        entries[name].to_numpy() for name in ("bucket", "probes", "node")
    )
    probe_rows = np.flatnonzero(is_probe)
    index_rows = np.flatnonzero(~is_probe)
    index_rows = index_rows[np.argsort(bucket[index_rows])]
    bucket_starts = np.searchsorted(bucket[index_rows], bucket[probe_rows], "left")
    n_candidates = (
        np.searchsorted(bucket[index_rows], bucket[probe_rows], "right") - bucket_starts
    )
    union_find = UnionFind(node)
    for chunk in iter_bounded_slices(n_candidates, PAIRS_AT_ONCE):
        left = np.repeat(probe_rows[chunk], n_candidates[chunk])
        right = index_rows[concat_ranges(bucket_starts[chunk], n_candidates[chunk])]
        is_match = (
            np.bitwise_count((node[left] ^ node[right]).view(np.uint64)) <= max_distance
        )
        union_find.join(left[is_match], right[is_match])
    return union_find.links()


def plan_probes(distinct_fingerprints: DataFrame, max_distance: int) -> ProbePlan:
    """Build a probe plan from statistics over all fingerprints.

    Only fixed-size aggregates are collected to the driver: bit co-occurrence counts and histograms.
    """

    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrence = np.zeros((N_BITS, N_BITS))
        for batch in batches:
            bits = unpack_bits(batch["node"].to_numpy()).astype(np.float64)
            cooccurrence += bits.T @ bits
        cells = np.flatnonzero(cooccurrence)
        yield pa.record_batch({"cell": cells, "n": cooccurrence.ravel()[cells]})

    n_fingerprints = distinct_fingerprints.count()
    partial_counts = distinct_fingerprints.mapInArrow(
        count_bit_pairs, "cell long, n double"
    )
    totals = partial_counts.groupBy("cell").sum("n").toArrow()
    cooccurrence = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), N_BITS**2)
    n_partitions = partition_count(n_fingerprints, max_distance)
    partitions = partition_bits(
        cooccurrence.reshape(N_BITS, N_BITS), n_fingerprints, n_partitions
    )

    def build_stack_row(piece: np.ndarray) -> str:
        bit_exprs = (
            f"(int(getbit(node, {bit})) << {shift})" for shift, bit in enumerate(piece)
        )
        return f"{piece[0]}, {' | '.join(bit_exprs)}"

    stack_rows = [
        build_stack_row(piece)
        for partition in partitions
        for piece in split_partition(partition)
    ]
    stacked = distinct_fingerprints.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (piece, value)"
    )
    first_bit, value, count = map(
        np.asarray, stacked.groupBy("piece", "value").count().toArrow()
    )

    def compute_piece_distribution(piece: np.ndarray) -> np.ndarray:
        in_piece = first_bit == piece[0]
        histogram = np.bincount(value[in_piece], count[in_piece], 2 ** len(piece))
        return compute_distance_distribution(histogram, max_distance)

    distributions = [
        [compute_piece_distribution(piece) for piece in split_partition(partition)]
        for partition in partitions
    ]
    return ProbePlan(partitions, distributions, n_fingerprints, max_distance)
