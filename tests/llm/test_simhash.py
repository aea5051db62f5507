"""Tests that SimHash fingerprints match a reference and probing finds every brute-force pair."""

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from channelmill.llm import pigeonhole, simhash
from channelmill.llm.components import find_component_roots
from tests.llm.corpora import (
    create_corpus_df,
    reference_components,
    sort_rows,
    edge_case_documents,
    random_text,
)
from tests.support import create_df, collect_sorted_rows


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        words[n : n + 3] for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_near_duplicate_groups(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return reference_components(len(fingerprints), edges)


def test_groups_match_all_pairs_comparison(spark):
    rng = random.Random(1)
    documents = [
        *edge_case_documents(),
        (1, "Two Words"),
        (2, "two\nwords"),
        (3, "É"),
        (4, "é"),
    ]
    for _ in range(6):
        words = random_text(rng, 400).split()
        for _ in range(10):
            words[rng.randrange(400)] = "changed"
            documents.append((rng.randrange(1_000, 10**9), " ".join(words)))
    fingerprints = [reference_simhash(text) for _, text in documents]
    groups = find_near_duplicate_groups(fingerprints, 3)
    expected = []
    for (doc_id, _), fingerprint, group in zip(documents, fingerprints, groups):
        min_doc_id = min(documents[n][0] for n in group if documents[n][0] is not None)
        expected.append(
            (doc_id, f"{fingerprint:016x}", min_doc_id, doc_id == min_doc_id)
        )
    assert any(len({fingerprints[n] for n in group}) > 2 for group in groups)
    result_df = simhash.find_simhash_duplicates(create_corpus_df(spark, documents))
    assert collect_sorted_rows(result_df.drop("id", "digest")) == sort_rows(expected)


@pytest.mark.parametrize(
    ("n_partitions", "distance", "tile_size"), [(4, 3, 16), (2, 3, 1024), (3, 5, 64)]
)
def test_components_match_brute_force_for_skewed_fingerprints(
    spark, monkeypatch, n_partitions, distance, tile_size
):
    rng = random.Random(2)
    fingerprints = {
        rng.getrandbits(64) & rng.choice([2**20 - 1, -1]) for _ in range(300)
    }
    while len(fingerprints) < 900:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
        )
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    nodes = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    expected_roots = [
        min(nodes[n] for n in group)
        for group in find_near_duplicate_groups(nodes, distance)
    ]

    monkeypatch.setattr(simhash, "partition_count", lambda *_: n_partitions)
    roots_df = find_component_roots(
        simhash.find_hamming_links(create_df(spark, node=nodes), distance, tile_size)
    )
    assert collect_sorted_rows(roots_df) == sorted(
        pair for pair in zip(nodes, expected_roots) if pair[0] != pair[1]
    )


def test_correlated_bits_are_grouped_and_their_partition_is_skipped(spark):
    rng = np.random.default_rng(3)
    mask = 0x1111111111111111
    nodes = rng.integers(-(2**63), 2**63, 5_000) & ~mask | mask * rng.integers(
        0, 2, 5_000
    )
    plan = simhash.plan_probes(create_df(spark, node=nodes), max_distance=3)
    assert sorted(plan.partitions[0]) == list(range(0, 64, 4))
    thresholds = plan.thresholds(nodes)
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(4).random((3, 5, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(5), repeat=3) if sum(allocation) == 4
    ]
    for query, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        best_allocation = min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, query].sum(),
        )
        assert tuple(thresholds + 1) == best_allocation


def test_distance_distribution_matches_brute_force():
    histogram = np.random.default_rng(5).integers(0, 9, 32)
    distances = np.bitwise_count(np.arange(32)[:, None] ^ np.arange(32))
    expected = [(distances == d) @ histogram / histogram.sum() for d in range(4)]
    assert pigeonhole.compute_distance_distribution(histogram, 3) == pytest.approx(
        np.array(expected)
    )


def test_bit_partition_count_decreases_with_corpus_size():
    assert [pigeonhole.partition_count(n, 3) for n in (10**5, 10**7, 10**10)] == [
        4,
        3,
        2,
    ]


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(6).sample(range(10**6), 300)
    edges = list(zip(nodes, nodes[1:]))
    links_df = create_df(
        spark, node=list(map(max, edges)), parent=list(map(min, edges))
    )
    assert collect_sorted_rows(find_component_roots(links_df, links_per_group=40)) == [
        (n, min(nodes)) for n in sorted(nodes)[1:]
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            simhash.find_simhash_duplicates(create_corpus_df(spark, []))
        )
        == []
    )
