"""Probe planning for Hamming distance search over 64-bit fingerprints.

By the general pigeonhole principle (Qin et al., ICDE 2018), if the bits are split into m partitions
whose thresholds sum to d - m + 1, two fingerprints within distance d are within the threshold on
at least one partition. A threshold of -1 skips its partition. Any such allocation finds all
neighbours, so each fingerprint uses the one with the lowest estimated cost in candidates and probes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np

N_BITS = 64

# Partitions are split into pieces of at most this many bits, each with an exact value histogram.
PIECE_BITS = 16

# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 20


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    byte_matrix = np.ascontiguousarray(fingerprints).view(np.uint8).reshape(-1, 8)
    return np.unpackbits(byte_matrix, axis=1, bitorder="little")


def extract_piece_value(bits: np.ndarray, piece: np.ndarray) -> np.ndarray:
    return bits[:, piece] @ (1 << np.arange(len(piece)))


def split_partition(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, ceil(len(partition) / PIECE_BITS))


def count_probes(width: int, threshold: int) -> int:
    return sum(comb(width, n_flips) for n_flips in range(threshold + 1))


def count_balanced_probes(n_partitions: int, max_distance: int) -> int:
    """Count the probes per fingerprint when thresholds are allocated as evenly as possible."""
    allocations = np.array_split(np.arange(max_distance + 1), n_partitions)
    return sum(
        count_probes(N_BITS // n_partitions, len(allocation) - 1)
        for allocation in allocations
    )


def partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Larger inputs favour wider partitions, which need more probes but have smaller buckets.
    """

    def estimate_cost(n_partitions: int) -> float:
        bucket_size = n_fingerprints / 2 ** (N_BITS // n_partitions)
        return count_balanced_probes(n_partitions, max_distance) * (
            PROBE_COST + bucket_size
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def partition_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_partitions: int
) -> list[np.ndarray]:
    """Partition the bit positions, given the `cooccurrence` count of each pair of set bits.

    Correlated bits go to the same partition. This concentrates skew in a few partitions, which
    fingerprints with frequent values there can then skip.
    """
    joint_prob = cooccurrence / max(n_fingerprints, 1)
    covariance = joint_prob - np.outer(joint_prob.diagonal(), joint_prob.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance) / np.outer(stddev, stddev)
    np.fill_diagonal(abs_correlation, 0)
    unassigned, partitions = list(range(N_BITS)), []
    for slots in np.array_split(np.arange(N_BITS), n_partitions):
        selected = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(selected) < len(slots):
            selected.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, selected)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(selected))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds per partition and query using dynamic programming.

    `costs[p, t + 1, q]` is the cost of threshold t on partition p for query q. With this offset of
    one, a valid allocation sums to the last index of the middle axis.
    """
    n_partitions, n_options, n_queries = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        totals = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_options)
        ]
        backpointers.append(np.array([total.argmin(axis=0) for total in totals]))
        min_costs = np.array([total.min(axis=0) for total in totals])
    allocations = np.empty((n_partitions, n_queries), np.int64)
    allocations[0] = n_options - 1
    for partition in range(n_partitions - 1, 0, -1):
        allocations[partition] = backpointers[partition - 1][
            allocations[0], np.arange(n_queries)
        ]
        allocations[0] -= allocations[partition]
    return allocations - 1


def compute_distance_distribution(
    histogram: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return an array whose `[d, v]` is the fraction of values at Hamming distance d from v."""
    distribution = np.zeros((max_distance + 1, len(histogram)), np.float32)
    distribution[0] = histogram / max(histogram.sum(), 1)
    values = np.arange(len(histogram))
    for bit in range(len(histogram).bit_length() - 1):
        distribution[1:] += distribution[:-1, values ^ (1 << bit)]
    return distribution


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions, with the `compute_distance_distribution` result of each piece in `shares`."""

    partitions: list[np.ndarray]
    shares: list[list[np.ndarray]]
    n_fingerprints: int
    max_distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        bits = unpack_bits(fingerprints)
        return allocate_thresholds(
            np.array([self._costs(bits, p) for p in range(len(self.partitions))])
        )

    def signatures(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
        """Yield `(partition_index, is_probe, signatures, fingerprints)` to index or probe with."""
        for partition_index, thresholds in enumerate(self.thresholds(fingerprints)):
            masks = [1 << int(bit) for bit in self.partitions[partition_index]]
            base_signatures = fingerprints & _to_signed_int64([sum(masks)])
            yield partition_index, False, base_signatures, fingerprints
            for n_flips in range(thresholds.max() + 1):
                flip_masks = _to_signed_int64(
                    [sum(subset) for subset in combinations(masks, n_flips)]
                )
                should_probe = thresholds >= n_flips
                probes = (base_signatures[should_probe, None] ^ flip_masks).ravel()
                yield partition_index, True, probes, np.repeat(
                    fingerprints[should_probe], len(flip_masks)
                )

    def _costs(self, bits: np.ndarray, partition_index: int) -> np.ndarray:
        """Estimate the cost of each threshold from -1 upwards, assuming independent pieces."""
        partition = self.partitions[partition_index]
        distances = range(self.max_distance + 1)
        expected_counts = np.zeros((len(distances), len(bits)))
        expected_counts[0] = self.n_fingerprints
        for piece, distribution in zip(
            split_partition(partition), self.shares[partition_index]
        ):
            distance_probs = distribution[:, extract_piece_value(bits, piece)]
            expected_counts = np.array(
                [
                    (expected_counts[: d + 1] * distance_probs[d::-1]).sum(axis=0)
                    for d in distances
                ]
            )
        probe_costs = np.array(
            [[PROBE_COST * float(count_probes(len(partition), d))] for d in distances]
        )
        return np.vstack(
            [np.zeros(len(bits)), expected_counts.cumsum(axis=0) + probe_costs]
        )


def _to_signed_int64(masks: list[int]) -> np.ndarray:
    return np.array(masks, np.uint64).view(np.int64)
