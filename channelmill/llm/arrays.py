"""Helpers for processing ragged data in Arrow batches as flat arrays with offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the text, so process batches in slices this size.
SLICE_BYTES = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def iter_bounded_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds `target_size` by at most one item."""
    if len(sizes):
        boundaries = (
            np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // target_size)) + 1
        )
        yield from (
            slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(sizes)])
        )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `target_bytes`. A per-row overhead makes empty texts count too."""
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, target_bytes
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` in its `text` column."""
    for batch in batches:
        yield from (
            batch[rows] for rows in iter_text_slices(batch["text"], target_bytes)
        )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and each text's offset into them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def dictionary_encode_words(
    data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> tuple[pa.Array, pa.ListArray]:
    """Split texts at `is_word_start` and return the distinct words and each text's word indices."""
    boundaries = np.append(is_word_start, True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    words = split_bytes(data, boundaries).dictionary_encode()
    return words.dictionary, to_list_array(
        words.indices, np.searchsorted(boundaries, offsets)
    )


def expand_word_indices(
    word_indices: pa.ListArray, word_tokens: pa.ListArray
) -> pa.ListArray:
    """Replace each word index with that word's tokens, returning one flat list per text."""
    expanded = word_tokens.take(word_indices.values)
    return to_list_array(
        expanded.values, expanded.offsets.to_numpy()[word_indices.offsets.to_numpy()]
    )
