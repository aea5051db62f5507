"""Convert conversations into chat training examples, one per participant's perspective.

The chosen participant takes the assistant role and everyone else becomes a named user. The loss
mask covers the assistant's content and its end-of-turn token:

    <|im_start|>user name=ada\\nHello<|im_end|>\\n<|im_start|>assistant\\nHi<|im_end|>\\n
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    isnull,
    length,
    lit,
    min_by,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from channelmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from channelmill.llm.byte_bpe import ByteBPE
from channelmill.llm.corpus import text_or_empty
from channelmill.operators.groups import join_aggregate, with_row_numbers
from channelmill.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"
TURNS_PER_PART = 512
BATCH_BYTES = 4 * 2**20

_MASK_SCHEMA = "loss_spans array<struct<start long, end long>>, token_ids array<int>, loss_mask array<boolean>"


def rotate_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return `messages` and their rendered `text` for each `conv_id`, `part` and `perspective`.

    `turns_df` must have `conv_id`, `turn`, `text` and `speaker_col`. Every speaker except `system`
    is a participant. To bound row size, conversations are split into parts of `turns_per_part`
    turns, numbered from 0. Each part is rendered for every participant in the whole conversation.
    Later parts are prefixed with the leading system turns of the first part, which do not count
    towards the limit, and include no other earlier turns.

    Turns are ordered by `turn` (nulls last), then by speaker and text hash. A null speaker becomes
    `unknown`, null text becomes empty, and rows with a null `conv_id` form one conversation.
    Duplicate rows are deduplicated. A system-only conversation has a null `perspective`. Text is
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    speaker = coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
        "speaker"
    )
    sort_key = struct(
        "conv_id", isnull("turn"), "turn", speaker, xxhash64(text_or_empty())
    )
    keyed_df = turns_df.select(
        sort_key.alias("place"), speaker, text_or_empty().alias("content")
    )
    overflow_df = _assign_overflow_parts(keyed_df.select("place"), turns_per_part)
    parts_df = _group_turns_by_part(keyed_df, overflow_df).withColumn(
        "conversation", struct("conv_id")
    )
    prefixed_turns = when(col("part") > 0, concat("opening", "turns")).otherwise(
        col("turns")
    )
    speakers = coalesce("speakers", array_distinct("turns.speaker"))
    return (
        parts_df.join(
            _get_conversation_context(keyed_df, overflow_df), "conversation", "left"
        )
        .withColumn("turns", prefixed_turns)
        .withColumn("perspective", explode_outer(array_remove(speakers, SYSTEM)))
        .select(
            "conv_id",
            "part",
            "perspective",
            transform("turns", _build_message).alias("messages"),
        )
        .withColumn("text", array_join(transform("messages", _render_message), ""))
    )


def _group_turns_by_part(keyed_df: DataFrame, overflow_df: DataFrame) -> DataFrame:
    """Collect a sorted, deduplicated `turns` array for each `conv_id` and `part`."""
    return (
        keyed_df.join(overflow_df, "place", "left")
        .groupBy(
            col("place.conv_id").alias("conv_id"), zeroifnull("part").alias("part")
        )
        .agg(sort_array(collect_set(struct(*keyed_df.columns))).alias("turns"))
    )


def _get_conversation_context(keyed_df: DataFrame, overflow_df: DataFrame) -> DataFrame:
    """Return the `opening` system turns and all `speakers` of each multi-part `conversation`."""
    multipart_ids_df = overflow_df.select("place.conv_id").distinct()
    multipart_df = keyed_df.join(
        multipart_ids_df, col("place.conv_id").eqNullSafe(col("conv_id")), "left_semi"
    )
    is_non_system = transform("turns", lambda turn: turn["speaker"] != SYSTEM)
    opening = F.slice(
        "turns", 1, array_position(array_append(is_non_system, True), True) - 1
    )
    speakers = array_distinct(flatten(collect_set(array_distinct("turns.speaker"))))
    context_df = (
        _group_turns_by_part(multipart_df, overflow_df)
        .groupBy(struct("conv_id").alias("conversation"))
        .agg(min_by(opening, "part").alias("opening"), speakers.alias("speakers"))
    )
    return materialize(context_df, "shared-by-parts")


def _assign_overflow_parts(keys_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return the `part` for each turn key (`place`) beyond the first part of its conversation.

    Few turns overflow. Materialising the result gives Spark its size, so it can use a broadcast
    join and avoid shuffling the text.
    """
    numbered_df = with_row_numbers(keys_df.distinct(), ["place"], "number")
    numbered_df = numbered_df.withColumn("conversation", struct("place.conv_id"))
    first_turns_df = numbered_df.groupBy("conversation").agg(
        F.min("number").alias("first")
    )
    part_expr = f"(number - first) DIV {turns_per_part:d} AS part"
    parts_df = join_aggregate(numbered_df, first_turns_df, "conversation").selectExpr(
        "place", part_expr
    )
    return materialize(parts_df.where("part > 0"), "later-parts")


def _build_message(turn: Column) -> Column:
    """Build a message struct from a turn, sanitising the name to prevent header injection."""
    role = when(turn["speaker"] == SYSTEM, SYSTEM)
    role = role.when(turn["speaker"] == col("perspective"), "assistant").otherwise(
        "user"
    )
    name = when(
        role == "user", regexp_replace(turn["speaker"], r"[^\p{L}\p{N}_.@-]", "_")
    )
    return struct(
        role.alias("role"), name.alias("name"), turn["content"].alias("content")
    )


def _render_header(message: Column) -> Column:
    return concat(concat_ws(" name=", message["role"], message["name"]), lit("\n"))


def _render_message(message: Column) -> Column:
    return concat(
        lit(TURN_START),
        _render_header(message),
        message["content"],
        lit(f"{TURN_END}\n"),
    )


def with_loss_masks(examples_df: DataFrame, tokenizer: ByteBPE) -> DataFrame:
    """Replace `messages` with `loss_spans` (code point offsets), `token_ids` and `loss_mask`.

    The start and end markers use the first two ids after the vocabulary. Headers and content are
    tokenised separately, so no token crosses a mask boundary. A marker that appears inside a turn
    is encoded as ordinary text.
    """
    start_id = tokenizer.n_ids
    end_id = tokenizer.n_ids + 1

    def mask_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        header, content, is_assistant, header_len, content_len = (
            batch["messages"].flatten().flatten()
        )
        is_assistant, header_len, content_len = map(
            np.asarray, (is_assistant, header_len, content_len)
        )
        row_offsets = lengths_to_offsets(batch["messages"].value_lengths().to_numpy())

        turn_offsets = lengths_to_offsets(
            len(TURN_START) + header_len + content_len + len(TURN_END) + 1
        )
        ends = (
            turn_offsets[1:]
            - 1
            - np.repeat(turn_offsets[row_offsets[:-1]], np.diff(row_offsets))
        )
        spans = [(ends - len(TURN_END) - content_len)[is_assistant], ends[is_assistant]]
        spans = pa.StructArray.from_arrays(spans, ["start", "end"])

        header, content = tokenizer.encode(header), tokenizer.encode(content)
        header_len, content_len = (
            ids.value_lengths().to_numpy() for ids in (header, content)
        )
        turn_offsets = lengths_to_offsets(header_len + content_len + 3)
        content_starts = turn_offsets[:-1] + 1 + header_len
        ids = np.full(turn_offsets[-1], tokenizer.ranks[b"\n"], np.int32)
        loss_mask = np.zeros(turn_offsets[-1], bool)
        ids[turn_offsets[:-1]], ids[content_starts + content_len] = start_id, end_id
        ids[concat_ranges(turn_offsets[:-1] + 1, header_len)] = header.flatten()
        ids[concat_ranges(content_starts, content_len)] = content.flatten()
        loss_mask[
            concat_ranges(content_starts[is_assistant], content_len[is_assistant] + 1)
        ] = True
        return (
            batch.drop_columns("messages")
            .append_column(
                "loss_spans",
                to_list_array(spans, lengths_to_offsets(is_assistant)[row_offsets]),
            )
            .append_column("token_ids", to_list_array(ids, turn_offsets[row_offsets]))
            .append_column(
                "loss_mask", to_list_array(loss_mask, turn_offsets[row_offsets])
            )
        )

    def mask_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(mask_batch, split_batches(batches, BATCH_BYTES))

    def segment_message(message: Column) -> Column:
        texts = [_render_header(message), message["content"]]
        return struct(*texts, message["role"] == "assistant", *map(length, texts))

    schema = StructType(
        [*examples_df.drop("messages").schema, *StructType.fromDDL(_MASK_SCHEMA)]
    )
    segmented_df = examples_df.withColumn(
        "messages", transform("messages", segment_message)
    )
    return segmented_df.mapInArrow(mask_partition, schema)
