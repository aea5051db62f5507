"""Tests that projection passes find nearly all brute-force links, with no false positives."""

import numpy as np
import pyarrow as pa
import pytest

from channelmill.llm import queries
from channelmill.llm.embedding_dedup import (
    find_embedding_duplicates,
    compute_num_passes,
)
from tests.llm.corpora import reference_components, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows


def table(spark, ids, vectors):
    embeddings = pa.array(list(vectors), pa.list_(pa.float64()))
    return with_conflicting_columns(
        create_df(spark, vec_id=pa.array(ids, pa.int64()), embedding=embeddings)
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_components_larger_than_window_are_complete_with_exact_link_counts(spark):
    rng = np.random.default_rng(1)
    centres = normalize_vectors(rng.normal(size=(300, 32)))
    tight, loose = (np.tile(centres[n], (150, 1)) for n in (0, 1))
    tight = make_vectors_at_cosine(rng, tight, 0.995)
    loose = make_vectors_at_cosine(rng, loose, rng.uniform(0.93, 1, (150, 1)))
    vectors = rng.permutation(
        np.vstack([centres, tight, loose, loose[:20], 3 * centres[5:9]])
    )
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    groups = reference_components(len(vectors), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum() - 1, min(group), n == min(group))
        for n, group in enumerate(groups)
    ]
    vectors_df = table(spark, range(len(vectors)), vectors)
    result_df = find_embedding_duplicates(vectors_df, window=16, tile_size=40)
    assert collect_sorted_rows(result_df) == expected


def test_recalls_isolated_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    originals = normalize_vectors(rng.normal(size=(3_000, 64)))
    above = make_vectors_at_cosine(rng, originals[:500], 0.9001)
    below = make_vectors_at_cosine(rng, originals[500:900], 0.8999)
    vectors_df = table(spark, range(3_900), np.vstack([originals, above, below]))
    duplicates = collect_sorted_rows(
        find_embedding_duplicates(vectors_df, window=32).where("NOT kept")
    )
    assert all(
        vec_id == 3_000 + component_id < 3_500 and n_links == 1
        for vec_id, n_links, component_id, _ in duplicates
    )
    assert len(duplicates) >= 0.98 * 500


def test_recalls_isolated_pairs_inside_large_dense_cluster(spark):
    rng = np.random.default_rng(3)
    background = normalize_vectors(rng.normal(size=(4_000, 64)))
    cluster = make_vectors_at_cosine(rng, np.tile(background[0], (1_500, 1)), 0.89)
    vectors = np.vstack(
        [background, cluster, make_vectors_at_cosine(rng, cluster[:500], 0.901)]
    )
    adjacency = vectors @ vectors.T >= 0.9
    vectors_df = table(spark, range(len(vectors)), vectors)
    rows = collect_sorted_rows(
        find_embedding_duplicates(vectors_df, window=8, tile_size=100)
    )
    _, n_links, component_ids, _ = np.array(rows).T
    a, b = np.nonzero(np.triu(adjacency, 1))
    n_recalled = int((component_ids[a] == component_ids[b]).sum())
    n_pairs = len(a)
    assert n_recalled >= 0.99 * n_pairs
    assert (
        n_links
        == (adjacency & (component_ids[:, None] == component_ids)).sum(axis=1) - 1
    ).all()
    groups = reference_components(len(vectors), np.argwhere(adjacency).tolist())
    assert all(
        component_id in group for component_id, group in zip(component_ids, groups)
    )


def test_vector_linked_to_single_member_joins_large_component(spark):
    rng = np.random.default_rng(4)
    centre = normalize_vectors(rng.normal(size=(1, 64)))
    orthogonal = make_vectors_at_cosine(rng, np.tile(centre, (600, 1)), 0)
    group = np.cos(0.25) * centre + np.sin(0.25) * orthogonal
    outliers = np.cos(0.6) * centre + np.sin(0.6) * orthogonal[:100]
    vectors = np.vstack([group, outliers])
    n_links = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    result_df = find_embedding_duplicates(
        table(spark, range(700), vectors), window=2, tile_size=40
    )
    assert collect_sorted_rows(result_df) == [
        (n, n_links[n], 0, n == 0) for n in range(700)
    ]


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        *[None, [0.0, -0.0], [nan, 1.0]] * 2,
        [],
        [1.0, None],
        [inf, 1.0],
    ]
    valid_vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1e200, 1e199],
        [1e-200, 0.0],
        [1.0, 0.0, 0.0],
        [0.0, 1.0],
    ]
    ids = [*range(9), 20, 20, None, 21, 22, None]
    result_df = find_embedding_duplicates(
        table(spark, ids, invalid_vectors + valid_vectors)
    )
    assert collect_sorted_rows(result_df) == [
        *((None, 0, None, True), (None, 3, 20, False)),
        *((n, 0, n, True) for n in range(9)),
        *((20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False), (22, 0, 22, True)),
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.9, 1.0])
def test_num_passes_is_non_decreasing_in_vector_count(threshold):
    counts = [
        compute_num_passes(n, threshold, 512, 0.995) for n in (0, 10**3, 10**6, 10**9)
    ]
    assert counts == sorted(counts) and counts[0] >= 1


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_embedding_duplicates(table(spark, [], []))) == []


def test_query_returns_one_row_per_vector(spark, sample_dir):
    result_df = queries.embedding_groups(spark, sample_dir)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    ids_df = spark.read.parquet(f"{sample_dir}/embeddings.parquet").select("vec_id")
    assert collect_sorted_rows(result_df.select("vec_id")) == collect_sorted_rows(
        ids_df
    )
