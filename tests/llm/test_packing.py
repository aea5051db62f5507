"""Tests that every token is packed exactly once, with low padding and near-optimal patterns."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from channelmill.llm import queries
from channelmill.llm.byte_bpe import DEFAULT_VOCABULARY, ByteBPE, get_tokenizer_path
from channelmill.llm.cutting_stock import (
    solve_cutting_stock,
    solve_pricing_problem,
    solve_lp_relaxation,
)
from channelmill.llm.packing import (
    assemble_sequences,
    pack_documents,
    plan_tail_packing,
)
from tests.llm.corpora import create_corpus_df, edge_case_documents
from tests.support import collect_sorted_rows

EDGE_CASE_CHARS = [
    " ",
    " ",
    "\n",
    " ",
    " ",
    "\x1c",
    "\x85",
    "!",
    "'",
    "s",
    "a",
    "é",
    "7",
    "😀",
]
TEXTS = st.lists(st.text() | st.text(st.sampled_from(EDGE_CASE_CHARS)))

load_batch_tokenizer = cache(ByteBPE.from_file)
load_reference_tokenizer = cache(
    lambda: Tokenizer.from_file(get_tokenizer_path(DEFAULT_VOCABULARY))
)


def library_ids(text):
    tokenizer = load_reference_tokenizer()
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(TEXTS)
@example(["! ", "a\n ", "b"])
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    token_ids = load_batch_tokenizer().encode(pa.array(["skipped", *texts])[1:])
    assert token_ids.to_pylist() == list(map(library_ids, texts))


def test_encodes_long_runs_of_repeated_characters():
    texts = [
        *(" " * n + "a" for n in (128, 129, 130, 257)),
        "\n" * 1_100_000 + "x" * 100_000,
    ]
    assert load_batch_tokenizer().encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBPE.from_file(get_tokenizer_path("word_bpe_49k.json"))


def test_pricing_problem_finds_max_value_pattern_containing_each_size():
    sizes = np.array([9, 6, 4, 3])
    prices = np.random.default_rng(1).random(4)
    feasible = np.array([p for p in product(range(7), repeat=4) if p @ sizes <= 20])
    max_values = [(feasible[feasible[:, n] > 0] @ prices).max() for n in range(4)]
    patterns = solve_pricing_problem(sizes, prices, 20)
    assert (
        patterns @ prices == pytest.approx(max_values)
        and (patterns @ sizes <= 20).all()
    )


def test_lp_relaxation_reaches_known_optimum():
    """Solve the paper-roll cutting stock example from chapter 13 of Chvatal's Linear Programming."""
    demand = {45: 97, 36: 610, 31: 395, 14: 211}
    _, amounts = solve_lp_relaxation(
        np.array(list(demand)), np.array(list(demand.values())), 100
    )
    assert amounts.sum() == pytest.approx(452.25, rel=1e-4)
    assert solve_cutting_stock(demand, 100).total() == 453


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**11)))
@settings(deadline=None)
def test_every_item_has_a_slot_at_least_its_size(demand):
    plan = solve_cutting_stock(demand, 40)
    slots = Counter()
    for pattern, amount in plan.items():
        assert 0 < sum(pattern) <= 40
        for size in pattern:
            slots[size] += amount
    surplus = np.cumsum(
        [slots[size] - demand.get(size, 0) for size in range(40, 0, -1)]
    )
    assert (surplus >= 0).all()


def reference_pack_sequences(pieces_df, sequence_length):
    token_counts = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces_df.select("sequence_id", "offset", "length")
    ):
        assert (
            offset == token_counts[sequence_id]
            and 0 < length <= sequence_length - offset
        )
        token_counts[sequence_id] += length
    return token_counts


@pytest.mark.parametrize(
    ("sequence_length", "length_classes"), [(1024, 256), (50, 7), (1, 256)]
)
def test_edge_case_documents_round_trip_through_sequences(
    spark, sequence_length, length_classes
):
    documents = [
        row
        for row in edge_case_documents()
        if len(row[1] or "") < 500 * sequence_length
    ]
    docs = create_corpus_df(spark, documents)
    pieces_df = pack_documents(
        docs, load_batch_tokenizer(), sequence_length, 0, length_classes, 1
    )
    token_counts = reference_pack_sequences(pieces_df, sequence_length)
    sequences = assemble_sequences(pieces_df, sequence_length, pad_id=7).drop(
        "doc_ids", "lengths"
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids in collect_sorted_rows(sequences)
    }
    for sequence_id, ids in sequences.items():
        assert ids[token_counts[sequence_id] :] == [7] * (
            sequence_length - token_counts[sequence_id]
        )

    expected = Counter(
        (doc_id, start, len(ids), *ids[start : start + sequence_length])
        for doc_id, ids in (
            (doc_id, [*library_ids(text), 0]) for doc_id, text in documents
        )
        for start in range(0, len(ids), sequence_length)
    )
    assert expected == Counter(
        (doc_id, start, n_tokens, *sequences[sequence_id][offset : offset + length])
        for doc_id, start, length, n_tokens, _, sequence_id, offset in collect_sorted_rows(
            pieces_df
        )
    )


@pytest.mark.parametrize(
    "lengths", [[600], [1], [3, 1023], range(513, 700), range(340, 400)]
)
def test_tail_packing_limits_padding_for_hard_to_pack_lengths(lengths):
    _, plan = plan_tail_packing(
        dict.fromkeys(lengths, 10**6), 1024, 256, max_padding=0.01
    )
    assert (
        0.99 * 1024 * (plan.total() - 1) <= 10**6 * sum(lengths) <= 1024 * plan.total()
    )


def test_splits_documents_too_long_to_share_a_sequence(spark):
    text = " the cat" * 300
    ids = np.array([*library_ids(text), 0], "<u4").tobytes()
    pieces_df = pack_documents(
        create_corpus_df(spark, [(n, text) for n in range(100)]), load_batch_tokenizer()
    )
    assert len(reference_pack_sequences(pieces_df, 1024)) <= 60
    reassembled = defaultdict(bytes)
    for doc_id, start, token_ids in collect_sorted_rows(
        pieces_df.select("doc_id", "start", "token_ids")
    ):
        assert 4 * start == len(reassembled[doc_id])
        reassembled[doc_id] += token_ids
    assert reassembled == dict.fromkeys(range(100), ids)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            pack_documents(create_corpus_df(spark, []), load_batch_tokenizer())
        )
        == []
    )


def test_query_packs_all_tokens_with_under_one_percent_padding(spark, sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ids = {
        row["doc_id"]: np.array([*library_ids(row["text"]), 0], "<u4")
        for row in documents
    }
    pieces_df = queries.packed_pieces(spark, sample_dir)
    for doc_id, start, length, checksum, doc_tokens, _, _ in collect_sorted_rows(
        pieces_df
    ):
        assert checksum == zlib.crc32(ids[doc_id][start : start + length])
        assert doc_tokens == len(ids[doc_id])
    token_counts = reference_pack_sequences(pieces_df, 1024)
    assert (
        sum(map(len, ids.values()))
        == sum(token_counts.values())
        > 0.99 * 1024 * len(token_counts)
    )
