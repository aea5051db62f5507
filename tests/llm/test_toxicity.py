"""Test exact nearest-neighbour search and kNN toxicity scoring, including on held-out documents.

The insults in these tests are made-up words.
"""

import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from channelmill.llm import block_max, queries
from channelmill.llm.arrays import lengths_to_offsets
from channelmill.llm.block_max import BlockMaxIndex, SparseRows
from channelmill.llm.neighbour_votes import Calibration
from channelmill.llm.toxicity import score_toxicity
from tests.llm.corpora import create_corpus_df, edge_case_documents, random_text
from tests.support import create_df, collect_sorted_rows


def to_sparse_rows(dense):
    return SparseRows(
        lengths_to_offsets((dense > 0).sum(axis=1)),
        dense.nonzero()[1],
        dense[dense > 0],
    )


def create_labels_df(spark, ids, toxic):
    return create_df(
        spark, doc_id=pa.array(ids, pa.int64()), toxic=pa.array(toxic, pa.int32())
    )


@pytest.mark.parametrize(
    ("n_rows", "block_size"), [(300, 8), (300, 64), (3, 64), (0, 64)]
)
def test_index_search_matches_brute_force_including_ties(n_rows, block_size):
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 4, (n_rows + 90, 40)) / 4
    index_vectors, query_vectors = np.split(
        weights * (rng.random(weights.shape) < 0.08), [n_rows]
    )
    neighbours, products = BlockMaxIndex(
        to_sparse_rows(index_vectors), 40, block_size
    ).search(to_sparse_rows(query_vectors), k=5)
    for query_idx, exact_products in enumerate(query_vectors @ index_vectors.T):
        top_k = [
            row
            for row in np.argsort(-exact_products, kind="stable")[:5]
            if exact_products[row] > 0
        ]
        assert neighbours[query_idx].tolist() == top_k + [-1] * (5 - len(top_k))
        assert (
            products[query_idx, : len(top_k)].tolist() == exact_products[top_k].tolist()
        )


def test_search_prunes_blocks_that_cannot_contain_a_neighbour(monkeypatch):
    vectors = np.column_stack([np.repeat(np.eye(50), 8, axis=0), np.full(400, 0.1)])
    products_spy = Mock(wraps=block_max._products)
    monkeypatch.setattr(block_max, "_products", products_spy)
    BlockMaxIndex(to_sparse_rows(vectors), 51, block_size=8).search(
        to_sparse_rows(vectors), k=5
    )
    assert products_spy.call_count == 2


def test_calibration_corrects_overconfident_votes():
    rng = np.random.default_rng(2)
    vote_shares = rng.choice([0.0, 1.0], 4_000)
    labels = (rng.random(4_000) < 0.2 + 0.5 * vote_shares).astype(int)
    calibration = Calibration.fit(vote_shares, labels)
    assert calibration(np.array([0.0, 1.0])) == pytest.approx([0.2, 0.7], abs=0.03)


def test_held_out_precision_recall_and_calibration(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores_df = queries.toxicity_scores(spark, str(data_dir))
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = scores_df.where("held_out").join(labels_df, "doc_id")
    toxic, predicted, score = np.array(
        collect_sorted_rows(held_out_df.select("toxic", "predicted", "score"))
    ).T
    assert scores_df.count() == 10_000
    assert (
        toxic @ predicted >= 0.97 * predicted.sum()
        and toxic @ predicted >= 0.88 * toxic.sum()
    )
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.01)


def test_scoring_uses_tf_idf_cosine_similarity_and_handles_edge_cases(spark):
    rng = random.Random(3)
    insults = ["Grobnak!", "“zilch”, zilch", "grobnak zilch"]
    examples = [
        (n, f"{random_text(rng, 30)} {insults[n % 3] if n < 30 else ''}")
        for n in range(120)
    ]
    query_docs = [
        (200, f"{random_text(rng, 9_000)} GROBNAK zilch zilch"),
        (201, random_text(rng, 30)),
    ]
    documents = [*examples, *query_docs, *edge_case_documents()]
    edge_case_labels = [(0, 0), (None, 1), (201, None), (905, 0), (7_777, 1)]
    labels_df = create_labels_df(
        spark, *zip(*((n, int(n < 30)) for n in range(120)), *edge_case_labels)
    )
    scored_rows = score_toxicity(
        create_corpus_df(spark, documents), labels_df
    ).collect()
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len(documents) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score >= 0.7} == {*range(30), 200}
    assert sorted(rows_by_id[200].terms) == ["grobna*", "grobnak", "zilch"]

    def tf_idf_vector(text):
        term_counts = map(text.lower().count, ["grobna", "grobnak", "zilch"])
        counts = np.array([*term_counts, text.count(" ") + 1])
        idf = 1 + np.log(
            (len(documents) + 1) / (np.array([21, 21, 21, len(documents)]) + 1)
        )
        weights = np.where(counts, 1 + np.log(counts.clip(1)), 0) * idf
        return weights / np.linalg.norm(weights)

    cosines = {
        doc_id: tf_idf_vector(text) @ tf_idf_vector(query_docs[0][1])
        for doc_id, text in examples
    }
    neighbours = rows_by_id[200].neighbours
    assert (
        neighbours[0].cosine == pytest.approx(max(cosines.values()))
        and neighbours[0].toxic == 1
    )
    assert all(
        neighbour.cosine == pytest.approx(cosines[neighbour.doc_id])
        for neighbour in neighbours
    )


@pytest.mark.parametrize("toxic", [[], [0], [1, 1]])
def test_scoring_handles_few_or_no_labels(spark, toxic):
    docs_df = create_corpus_df(spark, [(0, "some words"), (1, None), (2, "more words")])
    scores = collect_sorted_rows(
        score_toxicity(
            docs_df, create_labels_df(spark, range(len(toxic)), toxic)
        ).select("score")
    )
    assert len(scores) == 3 and all((score > 0.5) == any(toxic) for (score,) in scores)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            score_toxicity(
                create_corpus_df(spark, []), create_labels_df(spark, [1], [1])
            )
        )
        == []
    )
