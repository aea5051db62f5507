"""Test the FM-index and sharded substring deduplication against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from channelmill.llm import duckdb_sql, queries, substring_dedup
from channelmill.llm.fm_index import FMIndex, WaveletTree
from channelmill.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_documents,
    get_executed_plan,
    random_text,
    query_documents,
)
from tests.support import collect_sorted_rows

PASSAGES = st.lists(
    st.lists(st.integers(0, 2), min_size=1, max_size=25), min_size=1, max_size=6
)


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(1)
    _, symbols, counts = np.unique(
        rng.zipf(1.5, 20_000), return_inverse=True, return_counts=True
    )
    tree = WaveletTree(symbols)
    query_symbols = rng.integers(0, len(counts), 500)
    positions = rng.integers(0, 20_001, (2, 500))
    expected = [
        [(symbols[:end] == s).sum() for s, end in zip(query_symbols, ends)]
        for ends in positions
    ]
    assert tree.rank(query_symbols, positions).tolist() == expected
    entropy = -(counts * np.log2(counts / len(symbols))).sum()
    assert (
        8 * tree.words.nbytes
        < entropy + len(symbols)
        < len(symbols) * np.log2(len(counts))
    )


@given(PASSAGES, PASSAGES, st.integers(0, 60))
@settings(deadline=None)
def test_matching_statistics_match_brute_force(
    indexed_passages, query_passages, query_offset
):
    def get_suffixes(passages):
        return [
            passage[start:] for passage in passages for start in range(len(passage))
        ]

    def flatten(passages, offset):
        symbols = np.concatenate(passages)
        return (
            symbols,
            offset + np.arange(len(symbols)),
            np.array(list(map(len, passages))),
        )

    def common_prefix_length(a, b):
        return max(n for n in range(min(len(a), len(b)) + 1) if a[:n] == b[:n])

    indexed_passages = [*indexed_passages, [0, 1, 2]]
    expected = [
        max(
            (
                common_prefix_length(suffix, other)
                for other in get_suffixes(indexed_passages)[:position]
            ),
            default=0,
        )
        for position, suffix in enumerate(get_suffixes(query_passages), query_offset)
    ]
    actual = FMIndex(*flatten(indexed_passages, 0)).matching_statistics(
        *flatten(query_passages, query_offset)
    )
    assert actual.tolist() == expected


def brute_force_dedup(documents, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(documents), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        results[doc_id, text] = (doc_id, len(words), len(removed), remaining_words)
    return sorted((results[document] for document in documents), key=repr)


@pytest.mark.parametrize(
    ("window", "passages_per_shard", "common_anchor"),
    [(20, 12_000, 200), (20, 50, 3), (6, 200, 8)],
)
def test_dedup_matches_brute_force(spark, window, passages_per_shard, common_anchor):
    rng = random.Random(2)
    shared_passages = [random_text(rng, n) for n in (9, 19, 20, 21, 55, 120)]
    documents = [
        *edge_case_documents(),
        *(
            (n, " \n".join(rng.choices([*shared_passages, random_text(rng, 15)], k=4)))
            for n in range(40)
        ),
        *((n, random_text(rng, 60, "a").replace("aaa", "a")) for n in range(40, 50)),
        *((50, "z " * 21), (51, "y " * 20), (52, "é b ÿ " * 300)),
    ]
    deduped_df = remove_duplicate_substrings(
        create_corpus_df(spark, documents), window, passages_per_shard, common_anchor
    )
    actual = [
        (doc_id, n_words, n_removed, (text or "").encode().split())
        for doc_id, text, n_words, n_removed in collect_sorted_rows(
            deduped_df.drop("removed", "others")
        )
    ]
    assert sorted(actual, key=repr) == brute_force_dedup(documents, window)


def test_dedup_preserves_whitespace_and_extra_columns(spark):
    documents = [
        (1, " a b\tc\n"),
        (2, "x\ny  a b c z\n\nw"),
        (3, "v a b c\n"),
        (4, None),
    ]
    docs_df = create_corpus_df(spark, documents)
    deduped_df = remove_duplicate_substrings(docs_df, window=3)
    result_df = deduped_df.select(
        "doc_id", "text", "removed.start", "removed.end", "others.id"
    )
    assert collect_sorted_rows(result_df) == [
        (1, " a b\tc\n", [], [], "extra"),
        (2, "x\ny  z\n\nw", [2], [5], "extra"),
        (3, "v", [1], [4], "extra"),
        (4, None, [], [], "extra"),
    ]


def test_phrase_in_every_document_does_not_skew_shards(spark, monkeypatch):
    def bounded_search(shard, window, search=substring_dedup._search):
        if len(shard) > 1_000:
            raise MemoryError(len(shard))
        return search(shard, window)

    rng = random.Random(3)
    phrase = random_text(rng, 25)
    texts = (
        f"{random_text(rng, 20)} a{n} {phrase} b{n} {random_text(rng, 20)}"
        for n in range(1_200)
    )
    documents = list(enumerate(texts))
    monkeypatch.setattr(substring_dedup, "_search", bounded_search)
    deduped_df = remove_duplicate_substrings(
        create_corpus_df(spark, documents), passages_per_shard=500
    )
    assert collect_sorted_rows(deduped_df.groupBy("n_removed").count()) == [
        (0, 1),
        (25, 1_199),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(remove_duplicate_substrings(create_corpus_df(spark, [])))
        == []
    )


def test_query_matches_reference_sql_and_reuses_text_shuffle(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = queries.repeated_passages(session, sample_dir)
    assert collect_sorted_rows(result_df) == query_documents(
        duckdb_sql.REPEATED_PASSAGES, sample_dir
    )
    reused_exchanges = [
        line
        for line in get_executed_plan(result_df).splitlines()
        if "ReusedExchange" in line
    ]
    assert any("text#" in line for line in reused_exchanges)
