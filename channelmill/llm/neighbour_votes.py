"""A calibrated k-nearest-neighbour classifier over term counts, using TF-IDF cosine similarity."""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc

from channelmill.llm.arrays import split_bytes
from channelmill.llm.block_max import BlockMaxIndex, SparseRows

# Added to every cosine distance so that an exact match gets a large but finite weight.
MIN_DISTANCE = 0.01
QUERY_BATCH_SIZE = 1_000


def compute_tfidf_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequency."""
    _, row_indices = counts.entries_of(np.arange(len(counts)))
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    norms = np.sqrt(np.bincount(row_indices, weights**2))
    return SparseRows(counts.offsets, counts.terms, weights / norms[row_indices])


def deduplicate_rows(rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct row's first occurrence, and the inverse mapping.

    Distinct rows are sorted by content, so rows that share terms land in the same index blocks.
    """
    entries = np.column_stack([rows.terms, rows.weights]).astype(">f8")
    ranks = pc.rank(
        split_bytes(entries.view(np.uint8), 16 * rows.offsets), tiebreaker="dense"
    )
    return np.unique(ranks, return_index=True, return_inverse=True)[1:]


@dataclass(frozen=True)
class KnnPredictions:
    """Per-query results: weighted positive `share`, nearest `examples` and their `cosines`."""

    share: np.ndarray
    examples: np.ndarray
    cosines: np.ndarray


class KnnClassifier:
    """A k-NN classifier. Duplicate vectors form one neighbour that votes with their mean label."""

    def __init__(self, counts: SparseRows, labels: np.ndarray, idf: np.ndarray, k: int):
        vectors = compute_tfidf_vectors(counts, idf)
        unique_indices, neighbour_ids = deduplicate_rows(vectors)
        self.index = BlockMaxIndex(vectors.take(unique_indices), len(idf))
        self.shares = np.bincount(neighbour_ids, labels) / np.bincount(neighbour_ids)
        self.idf, self.k = idf, k
        # Represent each neighbour by its first example that has the majority label.
        order = np.lexsort(
            (labels != (self.shares >= 0.5)[neighbour_ids], neighbour_ids)
        )
        self.shown = order[np.unique(neighbour_ids[order], return_index=True)[1]]

    def vote(self, counts: SparseRows) -> KnnPredictions:
        """Predict from the `k` nearest neighbours, weighted by inverse squared distance."""
        vectors = compute_tfidf_vectors(counts, self.idf)
        unique_indices, inverse = deduplicate_rows(vectors)
        batches = np.array_split(
            unique_indices, len(unique_indices) // QUERY_BATCH_SIZE + 1
        )
        results = (self.index.search(vectors.take(batch), self.k) for batch in batches)
        nearest, cosines = map(np.vstack, zip(*results))
        weights = (nearest >= 0) / (1 - cosines + MIN_DISTANCE) ** 2
        positive_weight = (weights * np.append(self.shares, 0)[nearest]).sum(axis=1)
        share = positive_weight / np.maximum(weights.sum(axis=1), 1e-12)
        return KnnPredictions(
            share[inverse],
            np.append(self.shown, -1)[nearest][inverse],
            cosines[inverse],
        )


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: logistic regression on the log-odds of the positive vote share."""

    coefficients: np.ndarray

    @classmethod
    def fit(cls, shares: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit the coefficients. A weak prior keeps the mapping near identity given few labels."""
        n_positive = labels.sum()
        n_negative = (1 - labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        features = cls._features(shares)
        prior = np.array([1.0, 0.0])
        # Scale steps by an upper bound on the Hessian of the loss, so they never overshoot.
        preconditioner = np.linalg.inv(features.T @ features / 4 + np.eye(2))
        coefficients = prior
        for _ in range(2_000):
            errors = _sigmoid(features @ coefficients) - targets
            coefficients = coefficients - preconditioner @ (
                features.T @ errors + coefficients - prior
            )
        return cls(np.maximum(coefficients, [0, -np.inf]))

    def __call__(self, shares: np.ndarray) -> np.ndarray:
        return _sigmoid(self._features(shares) @ self.coefficients)

    @staticmethod
    def _features(shares: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.log((shares + 0.01) / (1.01 - shares)), np.ones(len(shares))]
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))
