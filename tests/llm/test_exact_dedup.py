"""Tests that exact deduplication matches grouping by text despite collisions and bucket splits."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from unittest.mock import Mock

import pytest
from xxhash import xxh64_intdigest

from channelmill.llm import duckdb_sql, exact_dedup, queries
from channelmill.llm.exact_dedup import build_index, find_exact_duplicates
from tests.llm.corpora import (
    create_corpus_df,
    sort_rows,
    edge_case_documents,
    get_executed_plan,
    random_text,
    query_documents,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(documents):
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[b"".join((text or "").encode().split())].append(
            (doc_id, len(text or ""))
        )
    expected = []
    for normalized, members in groups.items():
        members.sort(key=lambda member: (-member[1], member[0] is None, member[0] or 0))
        for rank, (doc_id, _) in enumerate(members):
            expected += [
                (
                    doc_id,
                    members[0][0],
                    len(members),
                    not rank,
                    sha256(normalized).hexdigest(),
                )
            ]
    return sort_rows(expected)


@pytest.mark.parametrize(
    ("bucket_capacity", "hash_bits"), [(64, 62), (2, 62), (500, 2), (2, 3)]
)
def test_groups_are_exact_despite_hash_collisions(spark, bucket_capacity, hash_bits):
    rng = random.Random(1)
    documents = [
        *edge_case_documents(),
        *(
            (n, random_text(rng, 2, "a b  ").replace(" ", rng.choice(" \n\t")))
            for n in range(200)
        ),
        *((n, "the same " + " " * (n % 3)) for n in range(200, 300)),
        *((300, "😀 😀"), (301, "😀  😀"), (302, "a b"), (303, "ab"), (304, "Ab")),
    ]
    result_df = find_exact_duplicates(
        create_corpus_df(spark, documents), bucket_capacity, hash_bits
    )
    assert collect_sorted_rows(result_df.drop("id", "digest")) == brute_force_dedup(
        documents
    )


def test_directory_matches_sequential_extendible_hashing(spark):
    texts = [f"text{n}" for n in range(300)]
    capacity = 8
    depth, directory = 0, [{"depth": 0, "keys": set()}]
    for key in (xxh64_intdigest(text.encode(), 42) for text in texts):
        directory[key >> (64 - depth)]["keys"].add(key)
        while len((full_bucket := directory[key >> (64 - depth)])["keys"]) > capacity:
            if full_bucket["depth"] == depth:
                depth, directory = depth + 1, [
                    bucket for bucket in directory for _ in "01"
                ]
            bit = full_bucket["depth"] + 1
            split_keys = [
                {k for k in full_bucket["keys"] if k >> (64 - bit) & 1 == bit_value}
                for bit_value in (0, 1)
            ]
            split_buckets = [{"depth": bit, "keys": keys} for keys in split_keys]
            directory = [
                (
                    split_buckets[slot >> (depth - bit) & 1]
                    if bucket is full_bucket
                    else bucket
                )
                for slot, bucket in enumerate(directory)
            ]
    index = build_index(create_corpus_df(spark, list(enumerate(texts))), capacity)
    assert index.depth == depth
    expected = [(slot, bucket["depth"]) for slot, bucket in enumerate(directory)]
    assert (
        collect_sorted_rows(index.directory.select("slot", "local_depth")) == expected
    )


def test_hot_key_is_spread_across_pages(spark):
    text_expr = "IF(id % 3 = 0, 'hot', string(id)) AS text"
    docs = spark.range(6_000).selectExpr("id AS doc_id", text_expr)
    page_sizes = Counter(
        collect_sorted_rows(build_index(docs).entries.select("bucket", "page"))
    )
    assert (
        page_sizes.total() == 6_000
        and max(page_sizes.values()) < 3 * exact_dedup.BUCKET_CAPACITY
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_exact_duplicates(create_corpus_df(spark, []))) == []


def test_query_matches_duckdb_without_python_udfs(spark, sample_dir, monkeypatch):
    materialize_spy = Mock(wraps=exact_dedup.materialize)
    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    result_df = queries.exact_copies(spark, sample_dir)
    assert collect_sorted_rows(result_df) == query_documents(
        duckdb_sql.EXACT_COPIES, sample_dir
    )
    for df in [result_df, *(call.args[0] for call in materialize_spy.call_args_list)]:
        assert not re.search("Python|Pandas|Arrow|RDD", get_executed_plan(df))
