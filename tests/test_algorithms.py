"""Test the distributed algorithms against brute force on inputs that exercise their hot-key paths."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor

from channelmill.operators import graphs, groups, overlap
from channelmill.operators.overlap import find_overlapping_pairs, with_member_frequency
from tests.support import collect_sorted_rows, settings


@pytest.mark.parametrize("block_rows", [100_000, 3])
def test_exact_median(spark, monkeypatch, block_rows):
    monkeypatch.setattr(groups, "MEDIAN_BLOCK_ROWS", block_rows)
    monkeypatch.setattr(groups, "MEDIAN_SPLIT", 4)
    rng = random.Random(1)
    values_by_key = {
        "one": [5],
        "two blocks": [1, 10**6],
        "extremes": [-(2**63), 0, 2**63 - 1],
        "all equal": [7] * 6,
        "one block": [10**9 + rng.randrange(50) for _ in range(200)],
        **{
            f"random {n}": [
                int(rng.gauss(0, 1) * 10 ** rng.randrange(9)) for _ in range(n)
            ]
            for n in range(2, 40)
        },
    }
    counts = [
        (key, *pair)
        for key, values in values_by_key.items()
        for pair in Counter(values).items()
    ]
    zero_weight_rows = [("two blocks", 500, 0), ("none", 1, 0)]
    df = spark.createDataFrame(
        counts + zero_weight_rows, "total string, block bigint, before bigint"
    )
    expected = [
        (key, statistics.median(values))
        for key, values in sorted(values_by_key.items())
    ]
    assert (
        collect_sorted_rows(groups.exact_median(df, "total", "block", "before"))
        == expected
    )


def test_exact_median_does_not_rank_clustered_values_in_one_task(spark, monkeypatch):
    """Use a million delays, in microseconds, clustered in a one-week range at about three years."""
    ranking_spy = Mock(wraps=groups._holding_the_middle)
    monkeypatch.setattr(groups, "_holding_the_middle", ranking_spy)
    delays_df = spark.range(10**6).selectExpr(
        "0 key", "94608e9::long + 604800 * id delay", "1 n"
    )
    median = 94_608e9 + 604_800 * 499_999.5
    assert collect_sorted_rows(groups.exact_median(delays_df, "key", "delay", "n")) == [
        (0, median)
    ]
    assert (
        max(call.args[0].count() for call in ranking_spy.call_args_list)
        <= 2 * groups.MEDIAN_SPLIT
    )


def test_offsets_accumulate_across_blocks(spark):
    sizes_by_key = {"a": [3, 0, 2, 5, 1, 0, 4], "b": [1]}
    rows = [
        (key, 2 * n - 4, size)
        for key, sizes in sizes_by_key.items()
        for n, size in enumerate(sizes)
    ]
    df = spark.createDataFrame(rows[::-1], "key string, page int, n int")
    result_df = groups.with_offsets(
        df, ["key"], floor(col("page") / 5), ["page"], col("n")
    )
    assert [row[3] for row in collect_sorted_rows(result_df)] == [
        *accumulate(sizes_by_key["a"][:-1], initial=0),
        0,
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = groups.with_row_numbers(
            spark.range(500), [desc("id")], "number", first=7
        )
    assert collect_sorted_rows(numbered_df) == [(n, 506 - n) for n in range(500)]


@pytest.mark.parametrize("n_offered", [3, groups.BROADCAST_HASH_LIMIT + 1])
def test_finds_conflicting_keys_with_and_without_broadcast(spark, n_offered):
    incoming_df = spark.range(8, 11)
    conflicts_df = groups.find_conflicting_keys(
        spark.range(10), incoming_df, ["id"], n_offered
    )
    assert collect_sorted_rows(incoming_df.join(conflicts_df, "id", "left_anti")) == [
        (10,)
    ]


def bfs_distances(edges):
    distances, frontier = {}, {None}
    while frontier := {b for a, b in edges if a in frontier} - set(distances):
        distances |= dict.fromkeys(frontier, max(distances.values(), default=0) + 1)
    return distances


def test_shortest_path_lengths_match_bfs_on_random_graphs(spark):
    rng = random.Random(2)
    nodes = list("abcdefghijkl")
    sources = [None, *nodes]
    edges_by_graph = {
        graph: [(rng.choice(sources), rng.choice(nodes)) for _ in range(5 + graph // 8)]
        for graph in range(200)
    }
    rows = [(graph, *edge) for graph, edges in edges_by_graph.items() for edge in edges]
    edges_df = spark.createDataFrame(rows, "graph int, source string, target string")
    expected = [
        (graph, *node_distance)
        for graph, edges in edges_by_graph.items()
        for node_distance in bfs_distances(edges).items()
    ]
    assert collect_sorted_rows(
        graphs.shortest_path_lengths(edges_df, ["graph"])
    ) == sorted(expected)


def test_shortest_paths_converge_quickly_on_long_chain_with_cycle(spark, monkeypatch):
    materialize_spy = Mock(wraps=graphs.materialize)
    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    chain = [(None, "0"), *((str(n), str(n + 1)) for n in range(999)), ("999", "500")]
    edges_df = spark.createDataFrame(chain, "source string, target string")
    assert dict(collect_sorted_rows(graphs.shortest_path_lengths(edges_df, []))) == {
        str(n): n + 1 for n in range(1000)
    }
    assert materialize_spy.call_count < 20


def test_connected_components(spark):
    rng = random.Random(3)
    edges = [
        *((n, n + 1) for n in range(300)),
        *((400, n) for n in range(400, 600)),
        *((rng.randrange(700, 900), rng.randrange(900, 1100)) for _ in range(220)),
    ]
    expected = []
    for edge in map(set, edges):
        overlapping = [group for group in expected if group & edge]
        expected = [group for group in expected if not group & edge] + [
            edge.union(*overlapping)
        ]
    nodes_by_component = defaultdict(list)
    edges_df = spark.createDataFrame(edges, ["a", "b"])
    for node, component in collect_sorted_rows(graphs.connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(map(sorted, expected))


def test_sharded_bipartite_walk_matches_power_iteration(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_SHARD", 4)
    weights = np.random.default_rng(4).poisson(0.4, (12, 30))
    weights[0, :] += 1
    weights[:, 0] += 1
    edges = [(int(n), int(h), int(weights[n, h])) for n, h in np.argwhere(weights)]
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)) @ (
        weights / weights.sum(axis=0)
    ).T
    expected = np.full(12, 1 / 12)
    for _ in range(3):
        expected = 0.2 / 12 + 0.8 * expected @ transition_matrix
    edges_df = spark.createDataFrame(edges, ["node", "hub", "weight"])
    scores = collect_sorted_rows(
        graphs.bipartite_walk(edges_df, iterations=3, damping=0.8)
    )
    assert [score for _, score in scores] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("min_shared", "tile_size"), [(1, 5), (3, 2), (5, 6), (3, 100)]
)
def test_overlapping_pairs(spark, min_shared, tile_size):
    rng = random.Random(5)
    member_probabilities = [1.0, 0.9, 0.6, 0.5, 0.5, 0.4, 0.4, *[0.1] * 60]
    sets = [
        {
            m
            for m, probability in enumerate(member_probabilities)
            if rng.random() < probability
        }
        for _ in range(40)
    ]
    memberships = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(range(40), 2)
        if len(sets[a] & sets[b]) >= min_shared
    ]
    memberships_df = with_member_frequency(spark.createDataFrame(memberships))
    assert (
        expected
        and collect_sorted_rows(
            find_overlapping_pairs(memberships_df, min_shared, tile_size)
        )
        == expected
    )


def test_ineligible_sets_are_pruned_before_pair_generation(spark, monkeypatch):
    pair_generation_spy = Mock(wraps=overlap._meetings)
    monkeypatch.setattr(overlap, "_meetings", pair_generation_spy)
    members_expr = "explode(array(id % 200, 200 + id % 200, 1000 + id, 30000 + id))"
    memberships_df = with_member_frequency(
        spark.range(20_000).selectExpr("id", members_expr)
    )
    assert (
        collect_sorted_rows(find_overlapping_pairs(memberships_df, min_shared=3)) == []
    )
    assert pair_generation_spy.call_args.args[0].isEmpty()
