"""Exact k-NN search over sparse vectors using a block-max index (Ding and Suel, SIGIR 2011)."""

from dataclasses import dataclass

import numpy as np

from channelmill.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 64


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with row `offsets`, column indices in `terms` and positive `weights`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def entries_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry indices of `rows` and, for each entry, its row's position in `rows`."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return concat_ranges(self.offsets[rows], lengths), np.repeat(
            np.arange(len(rows)), lengths
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        entries, row_idx = self.entries_of(rows)
        offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(rows)))
        return SparseRows(offsets, self.terms[entries], self.weights[entries])

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Filter entries by a boolean mask, preserving all rows."""
        return SparseRows(
            lengths_to_offsets(mask)[self.offsets], self.terms[mask], self.weights[mask]
        )


class BlockMaxIndex:
    """An inverted index with posting lists split into aligned blocks that store their max weight.

    The dot product of a query with the block maxima is an upper bound on the score of any row in
    that block. Blocks are scored in descending order of upper bound, until the bound falls below
    the current k-th best score.
    """

    def __init__(self, rows: SparseRows, n_terms: int, block_size: int = BLOCK_SIZE):
        self.block_size = block_size
        self.n_blocks = -(-len(rows) // block_size)
        _, row_idx = rows.entries_of(np.arange(len(rows)))
        list_key = rows.terms.astype(np.int64) * self.n_blocks + row_idx // block_size
        order = np.argsort(list_key, kind="stable")
        self.list_keys, list_starts = np.unique(list_key[order], return_index=True)
        weights = rows.weights[order]
        self.postings = SparseRows(
            np.append(list_starts, len(order)), row_idx[order] % block_size, weights
        )
        self.maxima = SparseRows(
            np.searchsorted(self.list_keys, np.arange(n_terms + 1) * self.n_blocks),
            self.list_keys % max(self.n_blocks, 1),
            np.maximum.reduceat(weights, list_starts),
        )

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows by positive dot product for each query, and their scores.

        Ties go to the lower row index. Fewer than `k` matches are padded with row -1 and score 0.
        """
        entries, query_idx = queries.entries_of(np.arange(len(queries)))
        upper_bounds = _products(
            self.maxima,
            queries.terms,
            query_idx,
            queries.weights,
            (len(queries), self.n_blocks),
        )
        top_rows = np.full((len(queries), k), -1)
        top_scores = np.zeros((len(queries), k))
        active = np.arange(len(queries))
        for blocks in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            bound = upper_bounds[active, blocks[active]]
            active = active[(bound > 0) & (bound >= top_scores[active, -1])]
            if not len(active):
                break
            entries, query_idx = queries.entries_of(active)
            lookup_keys = (
                queries.terms[entries].astype(np.int64) * self.n_blocks
                + blocks[active][query_idx]
            )
            lists = np.searchsorted(self.list_keys, lookup_keys).clip(
                max=len(self.list_keys) - 1
            )
            exists = self.list_keys[lists] == lookup_keys
            weights = queries.weights[entries[exists]]
            shape = (len(active), self.block_size)
            scores = _products(
                self.postings, lists[exists], query_idx[exists], weights, shape
            )
            rows = blocks[active, None] * self.block_size + np.arange(self.block_size)
            rows = np.hstack([top_rows[active], rows])
            scores = np.hstack([top_scores[active], scores])
            top_idx = np.lexsort((rows, -scores))[:, :k]
            top_rows[active] = np.take_along_axis(rows, top_idx, axis=1)
            top_scores[active] = np.take_along_axis(scores, top_idx, axis=1)
        return top_rows, top_scores


def _products(
    table: SparseRows,
    lists: np.ndarray,
    owner: np.ndarray,
    factor: np.ndarray,
    shape: tuple,
) -> np.ndarray:
    """Select rows `lists` of `table`, scale them by `factor` and sum them grouped by `owner`."""
    entries, list_idx = table.entries_of(lists)
    flat_idx = owner[list_idx] * shape[1] + table.terms[entries]
    sums = np.bincount(
        flat_idx, table.weights[entries] * factor[list_idx], shape[0] * shape[1]
    )
    return sums.reshape(shape)
