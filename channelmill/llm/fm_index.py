"""Per-shard FM-index (Ferragina and Manzini, 2000) with search vectorised across passages."""

import numpy as np

from channelmill.llm.arrays import lengths_to_offsets, concat_ranges

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """Wavelet tree for rank queries, which count a symbol's occurrences before a given position.

    Each node splits its alphabet into halves of similar total frequency, so common symbols have
    short paths and the packed size is close to the entropy of the sequence. Symbols must cover
    the range 0 to n without gaps, with n >= 1.
    """

    def __init__(self, symbols: np.ndarray):
        self.n_below = cum_counts = lengths_to_offsets(np.bincount(symbols))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        levels, n_nodes = [], 1
        while len(low):
            median = np.searchsorted(
                cum_counts, (cum_counts[low] + cum_counts[high]) // 2
            )
            split = np.clip(median, low + 1, high - 1)
            size = cum_counts[high] - cum_counts[low]
            is_right = symbols >= np.repeat(split, size)
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            children = np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, -1)
            levels.append((split, children.reshape(2, -1).T.ravel(), size, is_right))
            symbols = np.concatenate([symbols[~is_right], symbols[is_right]])
            symbols = symbols[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            n_nodes = n_nodes + is_internal.sum()
        self.split, self.children, sizes, bits = map(np.concatenate, zip(*levels))
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_before_word = lengths_to_offsets(np.bitwise_count(self.words))
        self.first_bit = lengths_to_offsets(sizes)
        self.ones_before_node = self._ones_before(self.first_bit)

    def _ones_before(self, bit_idx: np.ndarray) -> np.ndarray:
        word_idx = bit_idx >> 6
        ones_in_word = np.bitwise_count(
            self.words.take(word_idx) & _LOW_BIT_MASKS.take(bit_idx & 63)
        )
        return self.ones_before_word.take(word_idx) + ones_in_word

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return an array whose `[i, j]` entry counts `symbols[j]` before `positions[i, j]`."""
        ranks = np.empty_like(positions)
        query_ids = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            is_right = symbols >= self.split.take(node)
            ones = self._ones_before(self.first_bit.take(node) + positions)
            ones -= self.ones_before_node.take(node)
            positions = np.where(is_right, ones, positions - ones)
            node = self.children.take(2 * node + is_right)
            if len(done := np.flatnonzero(node < 0)):
                ranks[:, query_ids.take(done)] = positions.take(done, axis=1)
                pending = np.flatnonzero(node >= 0)
                query_ids = query_ids.take(pending)
                node = node.take(pending)
                symbols = symbols.take(pending)
                positions = positions.take(pending, axis=1)
        return ranks


class FMIndex:
    """FM-index over passages of symbols 0 to n, where each symbol has a corpus position.

    The text is stored only as a wavelet tree of its Burrows-Wheeler transform. An LCP (longest
    common prefix) array is used to shorten matches that cannot be extended, and a range-minimum
    sparse table over corpus positions is used to check whether a match precedes the query text.
    """

    def __init__(self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray):
        symbol_indices = concat_ranges(lengths_to_offsets(lengths + 1)[:-1], lengths)
        text, corpus_positions = np.zeros((2, len(symbols) + len(lengths)), np.int64)
        text[symbol_indices], corpus_positions[symbol_indices] = symbols + 1, positions
        suffix_array, self.shared = _build_suffix_and_lcp_arrays(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self.enclosing = _find_lcp_intervals(self.shared)
        self.least_place = np.tile(
            corpus_positions[suffix_array], (len(text).bit_length(), 1)
        )
        for level in range(1, len(self.least_place)):
            prev_level = self.least_place[level - 1]
            half = 1 << (level - 1)
            np.minimum(
                prev_level[:-half],
                prev_level[half:],
                out=self.least_place[level, :-half],
            )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        min_length: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match from each symbol that also starts earlier in the corpus.

        Uses backward search with parent intervals (Ohlebusch, Gog and Kuegel, 2010). The search of
        a passage stops once no match of `min_length` symbols is possible, so values below
        `min_length` may be underestimates.
        """
        statistics = np.zeros(len(symbols), np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        cursor = starts + lengths - 1
        match_len = np.zeros(len(lengths), np.int64)
        interval = np.tile([[0], [len(self.shared) - 1]], len(lengths))
        while len(
            active := np.flatnonzero(
                (cursor >= starts) & (cursor - starts + 1 + match_len >= min_length)
            )
        ):
            starts = starts[active]
            cursor = cursor[active]
            match_len = match_len[active]
            interval = interval[:, active]
            symbol = symbols[cursor] + 1
            extended = self.transform.n_below[symbol] + self.transform.rank(
                symbol, interval
            )
            found = extended[0] < extended[1]
            found[found] = (
                self._earliest(*extended[:, found]) < positions[cursor[found]]
            )
            needs_parent = ~found & (match_len > 0)
            interval[:, found] = extended[:, found]
            match_len += found
            statistics[cursor[found]] = match_len[found]
            interval[:, needs_parent], match_len[needs_parent] = self._parent(
                *interval[:, needs_parent]
            )
            cursor -= ~needs_parent
        return statistics

    def _earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.log2(high - low).astype(np.int64)
        return np.minimum(
            self.least_place[level, low], self.least_place[level, high - 2**level]
        )

    def _parent(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval and the length of its common prefix."""
        boundary = np.where(self.shared[low] >= self.shared[high], low, high)
        return self.enclosing[:, boundary], self.shared[boundary]


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the LCP array by prefix doubling.

    Each 0 is treated as a unique passage terminator. The LCP array is padded with -1 at both ends.
    """
    is_terminator = text == 0
    ranks = [
        np.where(
            is_terminator, np.cumsum(is_terminator) - 1, text + is_terminator.sum() - 1
        )
    ]
    suffix_array = np.argsort(ranks[0])
    while (rank := ranks[-1]).max() < len(text) - 1:
        rank_pairs = (rank * len(text) + np.roll(rank, -(2 ** (len(ranks) - 1))))[
            suffix_array
        ]
        sort_order = np.argsort(rank_pairs, kind="stable")
        suffix_array = suffix_array[sort_order]
        ranks.append(np.empty_like(rank))
        ranks[-1][suffix_array] = lengths_to_offsets(
            np.diff(rank_pairs[sort_order]) > 0
        )
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks[:-1]))):
        lcp += (
            rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]
        ) * 2**level
    return suffix_array, np.pad(lcp, 1, constant_values=-1).astype(np.int32)


def _find_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the indices of the previous and next smaller values for each LCP entry."""
    intervals = np.zeros((2, len(lcp)), np.int32)
    for depth in np.flatnonzero(np.bincount(lcp[1:-1])):
        boundaries = np.flatnonzero(lcp == depth)
        smaller = np.flatnonzero(lcp < depth)
        next_idx = np.searchsorted(smaller, boundaries)
        intervals[:, boundaries] = smaller[next_idx - 1], smaller[next_idx]
    return intervals
