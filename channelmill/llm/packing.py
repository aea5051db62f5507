"""Pack tokenised documents into training sequences with few splits and little padding.

Each document fills as many full sequences as possible; the remainder is its tail. The histogram of
tail lengths defines a cutting-stock problem, and tails are assigned to the resulting patterns in
order of length. Tails are split further only if they pack poorly, for example when all of them are
just over half a sequence long.
"""

from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
)

from channelmill.llm.arrays import (
    iter_bounded_slices,
    split_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from channelmill.llm.byte_bpe import ByteBPE
from channelmill.llm.corpus import doc_id, text_bytes
from channelmill.llm.cutting_stock import Pattern, solve_cutting_stock
from channelmill.operators.groups import with_row_numbers
from channelmill.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
EOS_ID = 0
MAX_PADDING = 0.01

# Number of buckets for tail lengths, which determines the size of the linear program.
LENGTH_CLASSES = 256

# Each distinct word is encoded once per batch, so batches are as large as task memory allows.
BATCH_BYTES = 16 * 2**20
TOKENS_PER_OUTPUT_BATCH = 2**20

_PIECE_KEY = ["task", "serial"]
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary, "
    "task long, serial long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBPE,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_ID,
    length_classes: int = LENGTH_CLASSES,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenise each document, append `eos_id`, split it into pieces and assign them to sequences.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's `doc_tokens`
    tokens, `token_ids` as little-endian uint32, and its `sequence_id` and `offset`. The pieces of a
    sequence are contiguous from offset 0 and total at most `sequence_length` tokens. Allowing for
    one extra sequence, the padding ratio is at most `max_padding`; at 1, tails are never split.

    Null or empty text yields only the EOS token. Every row is packed separately, including
    duplicates and rows with a null id. Tails of equal length are assigned in `doc_id` order. Texts
    are never truncated, other columns are ignored, and empty input yields empty output.
    """
    pieces = materialize(
        _chunk_documents(docs, tokenizer, sequence_length, eos_id), "pieces"
    )
    full_pieces, tails = (pieces.where(f"length {op} {sequence_length}") for op in "=<")

    histogram = dict(pieces.groupBy("length").count().collect())
    max_tail_length, plan = plan_tail_packing(
        histogram, sequence_length, length_classes, max_padding
    )
    sliced_ids = expr("substring(token_ids, 4 * skip + 1, 4 * length)")
    packed_tails = tails.drop("length").join(
        _assign_tail_slots(tails, max_tail_length, plan), _PIECE_KEY
    )
    packed_tails = packed_tails.withColumns(
        {"start": col("start") + col("skip"), "token_ids": sliced_ids}
    )

    # Full pieces take the sequence ids after the plan's. The global window sees only one row per
    # input partition.
    preceding_count = F.sum("count").over(Window.orderBy("task")) - col("count")
    task_offsets = (
        full_pieces.groupBy("task")
        .count()
        .select("task", (plan.total() + preceding_count).alias("first"))
    )
    full_sequences = full_pieces.join(broadcast(task_offsets), "task").withColumns(
        {"sequence_id": col("first") + col("serial"), "offset": lit(0).cast("long")}
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "token_ids",
        "sequence_id",
        "offset",
    ]
    return packed_tails.select(columns).union(full_sequences.select(columns))


def plan_tail_packing(
    histogram: dict[int, int],
    sequence_length: int,
    length_classes: int,
    max_padding: float,
) -> tuple[int, Counter[Pattern]]:
    """Return the maximum tail length, halved until `max_padding` is met, and the packing plan."""
    n_tokens = sum(length * count for length, count in histogram.items())
    n_full = histogram.get(sequence_length, 0)
    max_tail_length = sequence_length
    while True:
        bucket_width = ceil(max_tail_length / length_classes)
        demand = Counter[int]()
        capacity = sequence_length // bucket_width
        for length in histogram.keys() - {sequence_length}:
            for offset in range(0, length, max_tail_length):
                size = ceil(min(max_tail_length, length - offset) / bucket_width)
                demand[min(size, capacity)] += histogram[length]
        plan = solve_cutting_stock(demand, capacity)
        token_capacity = (n_full + plan.total() - 1) * sequence_length
        if n_tokens >= (1 - max_padding) * token_capacity or max_tail_length == 1:
            return max_tail_length, plan
        max_tail_length //= 2


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = EOS_ID
) -> DataFrame:
    """Return one row per sequence: padded `token_ids` and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(concatenated, 4 * sequence_length, lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", padded, "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "token_ids", "doc_ids", "lengths")
    )


def _chunk_documents(
    docs: DataFrame, tokenizer: ByteBPE, sequence_length: int, eos_id: int
) -> DataFrame:
    """Split documents into pieces. `serial` numbers full pieces and tails separately per task."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        n_full = 0
        n_tails = 0
        for batch in split_batches(batches, BATCH_BYTES):
            encoded = tokenizer.encode(batch["text"])
            n_ids = encoded.value_lengths().to_numpy().astype(np.int64)
            for rows in iter_bounded_slices(n_ids, TOKENS_PER_OUTPUT_BATCH):
                ids = np.insert(encoded[rows].flatten(), np.cumsum(n_ids[rows]), eos_id)
                doc_tokens = n_ids[rows] + 1
                n_pieces = -(-doc_tokens // sequence_length)
                doc_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
                start = sequence_length * concat_ranges(
                    np.zeros_like(n_pieces), n_pieces
                )
                length = np.minimum(doc_tokens[doc_indices] - start, sequence_length)
                is_full = length == sequence_length
                serial = np.where(
                    is_full, n_full + np.cumsum(is_full), n_tails + np.cumsum(~is_full)
                )
                n_full = n_full + is_full.sum()
                n_tails = n_tails + (~is_full).sum()
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_tokens[doc_indices],
                        "token_ids": split_bytes(
                            ids.astype("<u4"), 4 * lengths_to_offsets(length)
                        ),
                        "task": np.full(len(doc_indices), partition_id),
                        "serial": serial - 1,
                    }
                )

    return docs.select(doc_id(), text_bytes()).mapInArrow(chunk_batches, _PIECE_SCHEMA)


def _assign_tail_slots(
    tails: DataFrame, max_tail_length: int, plan: Counter[Pattern]
) -> DataFrame:
    """Assign the n-th longest tail segment to the n-th largest slot, without sorting token data."""
    pattern_offsets = lengths_to_offsets(np.array(list(plan.values()), np.int64))
    slot_runs = sorted(
        (-size, first_sequence_id, n_sequences)
        for (pattern, n_sequences), first_sequence_id in zip(
            plan.items(), pattern_offsets
        )
        for size in pattern
    )
    _, first_sequence_id, n_slots = np.array(slot_runs, np.int64).reshape(-1, 3).T
    first_rank = lengths_to_offsets(n_slots)

    @arrow_udf("long")
    def lookup_sequence_id(ranks: pa.Array) -> pa.Array:
        run_index = np.searchsorted(first_rank, ranks, "right") - 1
        return pa.array(
            first_sequence_id[run_index] + ranks.to_numpy() - first_rank[run_index]
        )

    segment_start = explode(
        sequence(lit(0), col("length") - 1, lit(max_tail_length))
    ).alias("skip")
    segments = tails.select("doc_id", *_PIECE_KEY, "length", segment_start)
    segments = segments.withColumn(
        "length", expr(f"least(length - skip, {max_tail_length})")
    )
    sort_keys = [desc("length"), "doc_id", *_PIECE_KEY, "skip"]
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("rank")
    )
    return (
        with_row_numbers(segments, sort_keys, "rank", first=0)
        .withColumn("sequence_id", lookup_sequence_id("rank"))
        .withColumn("offset", cumulative_length - col("length"))
        .drop("doc_id", "rank")
    )
