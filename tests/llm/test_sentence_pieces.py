"""Tests that segmentation matches SentencePiece, is unaffected by prefix reuse, and round-trips."""

from dataclasses import replace
from functools import cache
from itertools import pairwise, product
from pathlib import Path
from struct import pack

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from channelmill.llm import queries
from channelmill.llm.byte_bpe import get_tokenizer_path
from channelmill.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceModel,
    decode_documents,
    encode_documents,
)
from tests.llm.corpora import create_corpus_df, sort_rows, edge_case_documents
from tests.support import create_df, collect_sorted_rows

model = cache(PieceModel.from_file)


@cache
def bpe_library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(DEFAULT_MODEL))


@cache
def unigram_library():
    """Load the default pieces and scores as a unigram model, so SentencePiece uses Viterbi search."""
    unigram_type_override = bytes([0x12, 0x02, 0x18, 0x01])
    model_proto = Path(get_tokenizer_path(DEFAULT_MODEL)).read_bytes()
    return SentencePieceProcessor(model_proto=model_proto + unigram_type_override)


def enumerate_segmentations(word):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in model().pieces:
            yield from (
                [model().pieces[word[:end]], *rest]
                for rest in enumerate_segmentations(word[end:])
            )


def greedy_bpe_merge(word, scores):
    symbols = list(word)
    while True:
        pairs = [a + b for a, b in pairwise(symbols)]
        merges = [
            (-scores[pair], index) for index, pair in enumerate(pairs) if pair in scores
        ]
        if not merges:
            return symbols
        _, index = min(merges)
        symbols[index : index + 2] = [pairs[index]]


@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-4, 0)),
    st.lists(st.text("ab", min_size=1, max_size=14)),
)
@settings(deadline=None, max_examples=300)
def test_bpe_segmentation_matches_greedy_merging_for_any_ranks(merges, words):
    scores = {"a": -9, "b": -9, **merges}
    pieces = {piece: (n, score) for n, (piece, score) in enumerate(scores.items())}
    segmentations = PieceModel(pieces, [], [], is_bpe=True).segment(sorted(words))
    for word, ids in zip(sorted(words), segmentations, strict=True):
        assert ids == [pieces[piece][0] for piece in greedy_bpe_merge(word, scores)]


@given(st.lists(st.text(st.characters(codec="utf-8")) | st.text(" \n=-aeht0é")))
@settings(deadline=None)
def test_encoding_matches_sentencepiece_for_text_without_word_boundary_marker(texts):
    texts = [text.replace("▁", "") for text in texts]
    token_ids = model().encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == list(map(bpe_library().encode, texts))


def test_unigram_model_selects_highest_scoring_segmentation():
    words = sorted(
        " " + "".join(w) for n in range(1, 6) for w in product("then", repeat=n)
    )
    scores = dict(model().pieces.values())
    for word, ids in zip(
        words, replace(model(), is_bpe=False).segment(words), strict=True
    ):
        best_score = max(
            sum(score for _, score in pieces)
            for pieces in enumerate_segmentations(word)
        )
        assert sum(map(scores.get, ids)) == best_score


@given(st.lists(st.text("ab é😀\n", max_size=8)))
@settings(deadline=None)
def test_shared_prefixes_do_not_affect_segmentation(words):
    expected = [next(model().segment([word])) for word in sorted(words)]
    assert list(model().segment(sorted(words))) == expected


@given(st.lists(st.text() | st.text(" ▁a\n")))
@settings(deadline=None)
def test_text_round_trips_through_model_and_sentencepiece_decoders(texts):
    ids = model().encode(pa.array(texts, pa.string()))
    assert model().decode(ids).to_pylist() == [text.encode() for text in texts]
    assert list(map(unigram_library().decode, ids.to_pylist())) == texts


def test_edge_case_documents_round_trip(spark):
    encoded_df = encode_documents(
        create_corpus_df(spark, edge_case_documents()), model()
    )
    assert collect_sorted_rows(encoded_df.select("round_trip").distinct()) == [(True,)]
    expected = sort_rows(
        [(doc_id, text or "") for doc_id, text in edge_case_documents()]
    )
    assert collect_sorted_rows(decode_documents(encoded_df, model())) == expected


def test_decode_skips_control_null_and_out_of_range_ids(spark):
    word_id = model().pieces[" the"][0]
    lead_byte_id = model().byte_ids[0xC3]
    token_ids = [None, [1, word_id, None, -5, 10**9], [lead_byte_id]]
    encoded_df = create_df(spark, doc_id=[1, 2, 3], token_ids=token_ids)
    assert collect_sorted_rows(decode_documents(encoded_df, model())) == [
        (1, ""),
        (2, "the"),
        (3, "�"),
    ]


def test_rejects_model_with_normalization(tmp_path):
    remove_extra_whitespace_override = bytes([0x1A, 0x02, 0x20, 0x01])
    model_proto = Path(get_tokenizer_path(DEFAULT_MODEL)).read_bytes()
    (tmp_path / "model").write_bytes(model_proto + remove_extra_whitespace_override)
    with pytest.raises(ValueError, match="normalises"):
        PieceModel.from_file(str(tmp_path / "model"))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            decode_documents(
                encode_documents(create_corpus_df(spark, []), model()), model()
            )
        )
        == []
    )


def test_query_matches_sentencepiece_ids(spark, data_root):
    data_dir = data_root / "sf0.01"
    reference = bpe_library()
    texts = (
        pq.read_table(data_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = collect_sorted_rows(queries.sentence_piece_ids(spark, str(data_dir)))
    for (_, ids, round_trip, n_tokens), reference_ids in zip(
        rows, reference.encode(texts), strict=True
    ):
        assert round_trip and n_tokens == len(ids) and list(ids) == reference_ids


def test_unigram_model_scores_at_least_as_high_as_sentencepiece(data_root):
    """SentencePiece sums scores over the whole text in float32, so its result can be suboptimal."""
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    token_ids = replace(model(), is_bpe=False).encode(pa.array(texts))
    reference = unigram_library()
    for ids, reference_ids in zip(
        token_ids.to_pylist(), reference.encode(texts), strict=True
    ):
        assert sum(reference.get_score(ids)) >= sum(reference.get_score(reference_ids))


def test_unigram_encoding_of_single_words_matches_sentencepiece(data_root, tmp_path):
    """Raise the score of whitespace-only pieces from -1e9, which would swamp float32 precision."""
    model_proto = (
        unigram_library()
        .serialized_model_proto()
        .replace(pack("<f", -1e9), pack("<f", -4e4))
    )
    (tmp_path / "model").write_bytes(model_proto)
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    words = sorted(set(" ".join(texts).split()))
    token_ids = PieceModel.from_file(str(tmp_path / "model")).encode(pa.array(words))
    assert token_ids.to_pylist() == SentencePieceProcessor(
        model_proto=model_proto
    ).encode(words)
