"""Encode and decode texts with a SentencePiece vocabulary using shared-prefix Viterbi search.

Pieces never cross word boundaries, so each word can be segmented independently. The distinct words
of a batch are sorted, which is equivalent to a depth-first traversal of their trie, and each word
reuses the forward scores of the prefix it shares with the previous word.

A unigram model scores the pieces and allows any transition between them. A BPE model's scores are
merge ranks, which are not additive. Instead they constrain which pieces may be adjacent, leaving
exactly one valid path. In both cases the ids match those of the reference SentencePiece encoder.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from channelmill.llm.arrays import (
    to_list_array,
    iter_bounded_slices,
    split_bytes,
    dictionary_encode_words,
    flatten_to_bytes,
    split_batches,
    expand_word_indices,
    iter_text_slices,
)
from channelmill.llm.byte_bpe import get_tokenizer_path
from channelmill.llm.corpus import doc_id, text_bytes
from channelmill.llm.merge_order import MergeOrder

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"

# Out-of-vocabulary characters use byte fallback and score this much below the lowest piece score.
FALLBACK_PENALTY = 10.0

# Each distinct word is encoded once per batch, so batches are as large as task memory allows.
BATCH_BYTES = 16 * 2**20
TOKENS_PER_SLICE = 2**20


@dataclass
class PieceModel:
    """A SentencePiece vocabulary: `pieces` maps text to (id, score), `surfaces` maps id to bytes.

    The word boundary marker is stored as a space. A literal marker character in the input is
    therefore encoded with byte fallback, so text that contains it round-trips correctly.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    surfaces: list[bytes]
    is_bpe: bool = False

    @classmethod
    def from_file(cls, path: str | None = None) -> "PieceModel":
        """Load a model, which must have byte fallback, a dummy prefix and no other normalisation."""
        processor = SentencePieceProcessor(
            model_file=path or get_tokenizer_path(DEFAULT_MODEL)
        )
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        sample = "A  ﬁ\t"
        preserves_input = processor.normalize(sample) == f" {sample}".replace(
            " ", WORD_BOUNDARY_MARKER
        )
        if not (preserves_input and all(map(processor.is_byte, byte_ids))):
            raise ValueError(f"{path} normalises its input or has no byte fallback")
        pieces, surfaces = {}, [b""] * len(processor)
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        for piece_id in range(len(processor)):
            if not any(is_special(piece_id) for is_special in special_checks):
                piece = processor.id_to_piece(piece_id).replace(
                    WORD_BOUNDARY_MARKER, " "
                )
                pieces[piece] = piece_id, processor.get_score(piece_id)
                surfaces[piece_id] = piece.encode()
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError(f"{path} has pieces that reach over the start of a word")
        return cls(pieces, byte_ids, surfaces, _is_bpe(processor))

    @cached_property
    def _merge_order(self) -> MergeOrder:
        return MergeOrder({piece: score for piece, (_, score) in self.pieces.items()})

    @cached_property
    def _piece_trie(self) -> dict:
        """A character trie of nested dicts. The empty key holds the piece ending at that node."""
        trie: dict = {}
        for piece, (piece_id, score) in self.pieces.items():
            node = trie
            for character in piece:
                node = node.setdefault(character, {})
            node[""] = (piece_id,), 0.0 if self.is_bpe else score, piece
        return trie

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the ids of each word's best segmentation, preferring the longer last piece on ties.

        The lattice holds one state per character: the best score so far, the ids ending there (in
        reverse order), a backpointer to their start state, their text, and the active trie matches.
        """
        trie, previous_word = self._piece_trie, ""
        may_follow = (
            self._merge_order.may_follow if self.is_bpe else lambda left, right: True
        )
        fallback_score = (
            min(score for _, score in self.pieces.values()) - FALLBACK_PENALTY
        )
        lattice = [(0.0, (), None, "", [])]
        lattice[0][4].append((trie, lattice[0]))
        for word in sorted_words:
            prefix_length = 0
            for current_char, previous_char in zip(word, previous_word):
                if current_char != previous_char:
                    break
                prefix_length += 1
            del lattice[prefix_length + 1 :]
            state, previous_word = lattice[-1], word
            for character in word[prefix_length:]:
                best_score, active_matches = -np.inf, []
                for node, origin in state[4]:
                    if node := node.get(character):
                        active_matches.append((node, origin))
                        piece = node.get("")
                        if (
                            piece
                            and origin[0] + piece[1] > best_score
                            and may_follow(origin[3], piece[2])
                        ):
                            best_score, backpointer, (ids, _, text) = (
                                origin[0] + piece[1],
                                origin,
                                piece,
                            )
                if state[0] + fallback_score > best_score:
                    char_bytes = character.encode(errors="surrogateescape")
                    ids = [self.byte_ids[byte] for byte in reversed(char_bytes)]
                    best_score = state[0] + fallback_score
                    backpointer = state
                    text = character
                state = (best_score, ids, backpointer, text, active_matches)
                active_matches.append((trie, state[:4]))
                lattice.append(state)
            reversed_ids = []
            while state:
                reversed_ids += state[1]
                state = state[2]
            yield reversed_ids[::-1]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a binary array of non-null texts into lists of token ids."""
        data, offsets = flatten_to_bytes(texts)
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets[1:] += np.cumsum(has_text)
        is_word_start = data == ord(" ")
        is_word_start[1:] &= data[:-1] != ord(" ")
        words, word_indices = dictionary_encode_words(data, offsets, is_word_start)

        order = pc.sort_indices(words).to_numpy()
        sorted_words = (
            word.decode(errors="surrogateescape")
            for word in words.take(order).to_pylist()
        )
        ids, id_offsets = [], [0]
        for word_ids in self.segment(sorted_words):
            ids += word_ids
            id_offsets.append(len(ids))
        encoded_words = to_list_array(np.array(ids, np.int32), np.array(id_offsets))
        return expand_word_indices(word_indices, encoded_words.take(np.argsort(order)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode non-null lists of token ids to bytes, skipping control, null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            len(self.surfaces),
        )
        data, byte_offsets = flatten_to_bytes(self._surface_array.take(flat_ids))
        offsets = ids.offsets.to_numpy()
        texts = split_bytes(data, byte_offsets[offsets - offsets[0]])
        without_prefix = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_prefix, texts)

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array([*self.surfaces, b""], pa.large_binary())


def _is_bpe(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model by trying n-best encoding, which only unigram models support."""
    try:
        return not processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, and whether they decode to the text (`round_trip`).

    Null or empty text yields no ids. Every row is encoded separately, including duplicates and rows
    with a null id. Texts and words are never truncated, other columns are ignored, and empty input
    yields empty output. No shuffle is required.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            ids = model.encode(batch["text"])
            for rows in iter_text_slices(batch["text"]):
                round_trips = pc.equal(model.decode(ids[rows]), batch["text"][rows])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "token_ids": ids[rows],
                        "round_trip": round_trips,
                    }
                )

    schema = "doc_id long, token_ids array<int>, round_trip boolean"
    return docs.select(doc_id(), text_bytes()).mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's `doc_id` and the `text` decoded from its `token_ids`.

    A null list decodes to an empty string. Invalid UTF-8 becomes the replacement character.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["token_ids"]
            for rows in iter_bounded_slices(
                ids.value_lengths().to_numpy(), TOKENS_PER_SLICE
            ):
                texts = model.decode(ids[rows]).cast(pa.binary())
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], "text": texts})

    ids = coalesce(col("token_ids").cast("array<long>"), array()).alias("token_ids")
    decoded = encoded.select(doc_id(), ids).mapInArrow(
        decode_batches, "doc_id long, text binary"
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))
