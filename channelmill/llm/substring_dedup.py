"""Remove substrings that already occurred earlier in the corpus, using one FM-index per shard.

Searching every document in every shard would be quadratic, so the corpus is partitioned by content.
The anchor (minimizer) of a window of words is the minimum hash of its n-grams, and adjacent windows
with the same anchor form a passage. Identical windows have identical anchors, so a passage only
needs to be searched in its anchor's shard, and can be skipped if its anchor is unique. Hashes are
only used for partitioning: duplicates are confirmed by comparing the words themselves.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    decode,
    explode,
    lit,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from channelmill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    find_true_runs,
)
from channelmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    hash_bucket,
    document_key,
    compute_num_groups,
)
from channelmill.llm.fm_index import FMIndex
from channelmill.sources.scratch import materialize

WINDOW_WORDS = 20
PASSAGES_PER_SHARD = 12_000

# An anchor with more passages than this is treated as a skewed key and spread across shards.
COMMON_ANCHOR = 200

_PHRASE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_WINDOWS = "id long, digest long, start int, n_windows int"
_CLEANED = "text binary, n_words long, n_removed long, removed array<struct<start long, end long>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    passages_per_shard: int = PASSAGES_PER_SHARD,
    skew_threshold: int = COMMON_ANCHOR,
) -> DataFrame:
    """Remove every sequence of `window` words that also starts at an earlier position in the input.

    Words are split on ASCII whitespace. Earlier means in a document with a smaller id, or at a
    smaller offset in the same one. Returns one row per row of `docs`: `doc_id`, the remaining
    `text` with its formatting preserved, `n_words`, `n_removed`, the `removed` spans as word
    offsets, and an `others` struct of the non-text input columns, whatever their names.
    `passages_per_shard` and `skew_threshold` only affect performance.

    Null texts stay null and have zero words. Duplicate rows count as one document and get identical
    results. Different texts with the same id are ordered by digest, and null ids sort last. Texts
    are never truncated, and empty input gives empty output.
    """
    other_columns = struct("*").dropFields("text").alias("others")
    texts = docs.select(
        *document_key(), col("text").cast("string").cast("binary"), other_columns
    )
    texts = texts.toDF(*DOCUMENT_KEY_COLUMNS, "text", "others")

    passages = _build_anchored_passages(texts.drop("others"), window)
    duplicate_anchors = materialize(
        passages.groupBy("anchor").count().where("count > 1"), "anchors"
    )
    is_skewed = (col("count") > skew_threshold).alias("common")
    candidates = passages.join(duplicate_anchors.select("anchor", is_skewed), "anchor")
    candidates = materialize(candidates, "suspects")
    skewed = candidates.where("common")

    # All three joins with `texts` use the same columns, so Spark shuffles the texts only once.
    search_input = _with_words(
        texts, candidates.where("NOT common"), window
    ).unionByName(
        _deduplicate_skewed_windows(_with_words(texts, skewed, window), window),
        allowMissingColumns=True,
    )
    n_passages = candidates.agg(
        count_if(~col("common")) + count_if("common") * 2
    ).first()[0]
    n_shards = compute_num_groups(docs.sparkSession, n_passages, passages_per_shard)
    duplicate_flags = (
        search_input.withColumn("anchor", hash_bucket(n_shards, "anchor"))
        .groupBy("anchor")
        .applyInArrow(
            lambda shard: _search(shard, window), f"{_WINDOWS}, repeated boolean"
        )
        .unionByName(
            skewed.selectExpr(
                *DOCUMENT_KEY_COLUMNS, "start", "n_windows", "true AS repeated"
            )
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_set(struct("start", "n_windows", "repeated")).alias("verdicts"))
    )
    cleaned = texts.join(duplicate_flags, DOCUMENT_KEY_COLUMNS, "left").mapInArrow(
        lambda batches: (
            _remove_duplicate_windows(batch, window) for batch in split_batches(batches)
        ),
        StructType.fromDDL(_CLEANED).add(texts.schema["others"]),
    )
    return cleaned.selectExpr(
        "bigint(others.doc_id) AS doc_id", "string(text) AS text", *cleaned.columns[1:]
    )


def _build_anchored_passages(texts: DataFrame, window: int) -> DataFrame:
    """Group each document's windows into runs whose `anchor` comes from the same n-gram."""
    ngram_size = max(1, 2 * window // 5)

    def compute_anchors(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = [text.split() for text in batch["text"].fill_null(b"").to_pylist()]
        n_words = np.array([len(doc_words) for doc_words in words])
        n_windows = np.maximum(n_words - window + 1, 0)
        if not n_windows.any():
            return
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
        )
        ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
        for offset in range(ngram_size):
            ngram_hashes = (
                ngram_hashes + word_hashes[offset : offset + len(ngram_hashes)]
            ) * _PHRASE_MULTIPLIER
        min_hashes = ngram_hashes[: len(word_hashes) - window + 1].copy()
        for offset in range(1, window - ngram_size + 1):
            np.minimum(
                min_hashes,
                ngram_hashes[offset : offset + len(min_hashes)],
                out=min_hashes,
            )

        # A run ends when a smaller n-gram hash enters the window or the current minimum leaves it.
        is_run_start = np.append(
            True,
            (min_hashes[1:] != min_hashes[:-1])
            | (min_hashes == ngram_hashes[: len(min_hashes)])[:-1],
        )
        word_offsets = lengths_to_offsets(n_words)[:-1]
        is_run_start[word_offsets[n_windows > 0]] = True
        window_starts = concat_ranges(word_offsets, n_windows)
        run_starts = np.flatnonzero(is_run_start[window_starts])
        row_indices = (
            np.searchsorted(word_offsets, window_starts[run_starts], "right") - 1
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS
                },
                "start": (window_starts[run_starts] - word_offsets[row_indices]).astype(
                    np.int32
                ),
                "n_windows": np.diff(run_starts, append=len(window_starts)).astype(
                    np.int32
                ),
                "anchor": min_hashes[window_starts[run_starts]].view(np.int64),
            }
        )

    return texts.mapInArrow(
        lambda batches: chain.from_iterable(
            map(compute_anchors, split_batches(batches))
        ),
        f"{_WINDOWS}, anchor long",
    )


def _with_words(texts: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """Return the passages with a `words` column holding their words joined by single spaces."""

    def extract_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = [text.split() for text in batch["text"].to_pylist()]
        row_indices = pc.list_parent_indices(batch["passages"])
        anchor, start, n_windows = batch["passages"].flatten().flatten()
        spans = zip(
            *(column.to_numpy().tolist() for column in (row_indices, start, n_windows))
        )
        passage_texts = [
            b" ".join(words[row][offset : offset + n + window - 1])
            for row, offset, n in spans
        ]
        columns = {
            "start": start,
            "anchor": anchor,
            "words": pa.array(passage_texts, pa.binary()),
        }
        return pa.record_batch(
            {name: batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS}
            | columns
        )

    doc_passages = collect_set(struct("anchor", "start", "n_windows")).alias("passages")
    return texts.join(
        passages.groupBy(*DOCUMENT_KEY_COLUMNS).agg(doc_passages), DOCUMENT_KEY_COLUMNS
    ).mapInArrow(
        lambda batches: map(extract_words, split_batches(batches)),
        "id long, digest long, start int, anchor long, words binary",
    )


def _deduplicate_skewed_windows(passages: DataFrame, window: int) -> DataFrame:
    """Deduplicate the windows of skewed anchors, whose passages would not fit in a single shard.

    Keeps the first occurrence of each distinct window and assigns it a shard by hashing all its
    words. Later occurrences are known duplicates, so only the first needs to be searched.
    """

    def keep_first_occurrences(df: DataFrame) -> DataFrame:
        first_occurrence = F.min(struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("first")
        return df.groupBy("words").agg(first_occurrence).select("first.*", "words")

    windows = (
        keep_first_occurrences(passages)
        .withColumn("words", split(decode("words", "ISO-8859-1"), " "))
        .withColumn("skip", explode(sequence(lit(0), size("words") - window)))
        .selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "start + skip AS start",
            f"encode(array_join(slice(words, skip + 1, {window}), ' '), 'ISO-8859-1') AS words",
        )
    )
    return keep_first_occurrences(windows).withColumns(
        {"anchor": xxhash64("words"), "common": lit(True)}
    )


def _search(shard: pa.Table, window: int) -> pa.Table:
    """Return the runs of duplicate windows in a shard.

    Windows of skewed anchors are marked as duplicates by default, so they are only returned when
    they are not duplicates.
    """
    shard = shard.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY_COLUMNS, "start")]
    )
    ids, digests, starts = (
        shard[name].to_numpy() for name in (*DOCUMENT_KEY_COLUMNS, "start")
    )
    doc_indices = lengths_to_offsets(
        (ids[1:] != ids[:-1]) | (digests[1:] != digests[:-1])
    )
    passages = shard["words"].combine_chunks()
    n_windows, is_duplicate = _find_duplicate_windows(
        passages, (doc_indices << 32) + starts, window
    )

    row_indices = np.repeat(np.arange(len(shard)), n_windows)
    window_starts = concat_ranges(starts, n_windows)
    output_windows = np.flatnonzero(
        is_duplicate != shard["common"].fill_null(False).to_numpy()[row_indices]
    )
    run_starts = np.flatnonzero(
        np.diff(output_windows + row_indices[output_windows], prepend=-2) > 1
    )
    first_windows = output_windows[run_starts]
    return pa.table(
        {
            "id": ids[row_indices[first_windows]],
            "digest": digests[row_indices[first_windows]],
            "start": window_starts[first_windows].astype(np.int32),
            "n_windows": np.diff(run_starts, append=len(output_windows)).astype(
                np.int32
            ),
            "repeated": is_duplicate[first_windows],
        }
    )


def _find_duplicate_windows(
    passages: pa.Array, positions: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window count of each passage and a duplicate flag for each window.

    A window is a duplicate if its matching statistic is at least `window`. Passages must be sorted
    by `positions`. The first occurrence of each passage is indexed, the first and second are
    queried against the index, and later occurrences reuse the result of the second.
    """
    encoded = passages.dictionary_encode()
    words = pc.split_pattern(encoded.dictionary, b" ")
    passage_ids = encoded.indices.to_numpy()
    symbols = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    symbol_offsets = words.offsets.to_numpy()[passage_ids]
    lengths = words.value_lengths().to_numpy()[passage_ids].astype(np.int64)

    def gather_sequences(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_lengths = lengths[rows]
        return (
            symbols[concat_ranges(symbol_offsets[rows], row_lengths)],
            concat_ranges(positions[rows], row_lengths),
            row_lengths,
        )

    is_duplicate_passage = np.diff(np.maximum.accumulate(passage_ids), prepend=-1) == 0
    query_keys = 2 * passage_ids + is_duplicate_passage
    _, query_rows, row_to_query = np.unique(
        query_keys, return_index=True, return_inverse=True
    )
    index = FMIndex(*gather_sequences(~is_duplicate_passage))
    match_lengths = index.matching_statistics(*gather_sequences(query_rows), window)
    n_windows = lengths - window + 1
    match_offsets = lengths_to_offsets(lengths[query_rows])[row_to_query]
    return n_windows, match_lengths[concat_ranges(match_offsets, n_windows)] >= window


def _remove_duplicate_windows(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Remove the windows flagged as duplicates in each document's `verdicts`.

    Words are indexed across the whole batch, with a gap after each text to keep spans separate.
    """
    texts = batch["text"].to_pylist()
    n_words = np.array([len((text or b"").split()) for text in texts])
    word_offsets = lengths_to_offsets(n_words + 1)
    start, n_windows, repeated = map(np.asarray, batch["verdicts"].flatten().flatten())
    start = start + word_offsets[pc.list_parent_indices(batch["verdicts"]).to_numpy()]
    is_duplicate = np.zeros(word_offsets[-1], bool)
    for flag in (True, False):
        is_duplicate[
            concat_ranges(start[repeated == flag], n_windows[repeated == flag])
        ] = flag
    span_starts, span_ends = find_true_runs(is_duplicate)
    is_duplicate[concat_ranges(span_starts, span_ends - span_starts + window - 1)] = (
        True
    )

    span_starts, span_ends = find_true_runs(is_duplicate)
    span_offsets = np.searchsorted(span_starts, word_offsets)
    span_starts, span_ends = np.array([span_starts, span_ends]) - np.repeat(
        word_offsets[:-1], np.diff(span_offsets)
    )
    for row in np.flatnonzero(np.diff(span_offsets)):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        texts[row] = _remove_spans(
            texts[row], span_starts[row_spans], span_ends[row_spans]
        )
    spans = pa.StructArray.from_arrays([span_starts, span_ends], ["start", "end"])
    return pa.record_batch(
        {
            "text": pa.array(texts, pa.binary()),
            "n_words": n_words,
            "n_removed": np.diff(
                lengths_to_offsets(span_ends - span_starts)[span_offsets]
            ),
            "removed": to_list_array(spans, span_offsets),
            "others": batch["others"],
        }
    )


def _remove_spans(text: bytes, span_starts: np.ndarray, span_ends: np.ndarray) -> bytes:
    """Remove the given word spans from the text, along with their trailing whitespace."""
    word_starts, _ = find_true_runs(_IS_WORD_BYTE.take(np.frombuffer(text, np.uint8)))
    byte_offsets = np.append(word_starts, len(text))
    retained_ranges = zip(
        [0, *byte_offsets[span_ends]], [*byte_offsets[span_starts], len(text)]
    )
    cleaned = b"".join(text[start:end] for start, end in retained_ranges)
    return cleaned.rstrip() if span_ends[-1] == len(word_starts) else cleaned
