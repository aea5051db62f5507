"""A batched byte-level BPE tokenizer that encodes each distinct word once per batch."""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from channelmill.llm.arrays import (
    to_list_array,
    dictionary_encode_words,
    flatten_to_bytes,
    expand_word_indices,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level BPE pre-tokenisation regex. Long whitespace runs are matched in chunks, since matching
# one character at a time would overflow the regex engine's stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{128})*\s+(?!\S)|\s+"

# Bytes that map to themselves in the byte-to-Unicode encoding used by vocabulary files.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Texts are always split at a space like this one, so the separator cannot occur inside a word.
_WORD_SEPARATOR = "! !"


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass
class ByteBPE:
    """A tokenizer loaded from a `tokenizers` file, small enough to serialise in task closures.

    Token ids match those of `tokenizers`, except that special tokens are encoded as ordinary text.
    """

    ranks: dict[bytes, int]
    n_ids: int

    @classmethod
    def from_file(cls, path: str | None = None) -> "ByteBPE":
        spec = json.loads(
            Path(path or get_tokenizer_path(DEFAULT_VOCABULARY)).read_bytes()
        )
        pre_tokenizer = spec["pre_tokenizer"] or {}
        is_plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
        )
        if spec["normalizer"] or not is_plain:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        remapped_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        unicode_to_byte = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
        special_ids = {token["id"] for token in spec["added_tokens"]}
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in spec["model"]["vocab"].items()
            if token_id not in special_ids
        }
        return cls(ranks, max(*ranks.values(), *special_ids) + 1)

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={_WORD_SEPARATOR: self.n_ids},
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null UTF-8 texts as token ids, replacing invalid bytes with U+FFFD."""
        data, offsets = flatten_to_bytes(texts)
        # It is safe to split before a space adjacent to a visible ASCII character: no token
        # crosses that boundary.
        is_visible = (data > 0x20) & (data < 0x7F)
        next_is_visible = np.roll(is_visible, -1)
        next_is_visible[offsets[offsets > 0] - 1] = False
        is_word_start = (data == 0x20) & (np.roll(is_visible, 1) | next_is_visible)
        words, word_indices = dictionary_encode_words(data, offsets, is_word_start)

        joined = (
            _WORD_SEPARATOR.encode()
            .join([b"", *words.to_pylist(), b""])
            .decode(errors="replace")
        )
        ids = self._merger.encode_to_numpy(
            joined, allowed_special="all", disallowed_special=()
        )
        sep_idx = np.flatnonzero(ids == self.n_ids)
        word_tokens = to_list_array(
            np.delete(ids, sep_idx).view(np.int32), sep_idx - np.arange(len(sep_idx))
        )
        return expand_word_indices(word_indices, word_tokens)
