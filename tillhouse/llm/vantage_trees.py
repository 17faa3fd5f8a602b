"""Task-local vantage-point trees over 64-bit fingerprints.

See Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces"
(1993). Each node partitions fingerprints by Hamming distance from a vantage point. By the triangle
inequality, that distance differs by at most `reach` for two fingerprints within `reach` of each
other. Extending the inner branch `reach` past the boundary therefore guarantees that every close
pair shares a branch, so no cross-branch comparisons are needed.

The overlap grows with `reach`, so the bits are partitioned across a forest. For example, with two
trees that each cover half the bits, a pair differing in three bits differs in at most one bit in
one of the trees.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

ALL_BITS = 2**64 - 1
LEAF_ROWS = 384
CANDIDATES = 6
SPLIT_SAMPLE_ROWS = 256
# Maximum fraction of pairwise comparisons that may remain after a split.
MAX_SPLIT_COST_RATIO = 0.95
COMPARISON_BATCH_SIZE = 1 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HammingMetric(NamedTuple):
    """Hamming distance over the bits in `mask`, with search radius `reach`."""

    mask: int
    reach: int

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count((left ^ right) & np.uint64(self.mask))


class Split(NamedTuple):
    """An internal node of a vantage-point tree."""

    metric: HammingMetric
    vantage: np.uint64
    boundary: int

    def branches(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = self.metric.distances(fingerprints, self.vantage)
        return (
            fingerprints[distances <= self.boundary + self.metric.reach],
            fingerprints[distances > self.boundary],
        )


def get_tree_metrics(
    tree_index: int, num_trees: int, max_distance: int
) -> list[HammingMetric]:
    """Return a tree's split metrics: its own bits, then all bits in case those vary too little."""
    tree_mask = sum(1 << bit for bit in range(tree_index, 64, num_trees))
    return [
        HammingMetric(tree_mask, max_distance // num_trees),
        HammingMetric(ALL_BITS, max_distance),
    ]


def choose_split(
    fingerprints: np.ndarray, metrics: Sequence[HammingMetric]
) -> Split | None:
    """Return the candidate split that minimizes comparisons, or None if the data is too dense.

    Candidate vantage points are sampled fingerprints plus an equal number of distant points.
    """
    sample = fingerprints[:: max(len(fingerprints) // SPLIT_SAMPLE_ROWS, 1)]
    sampled_points = sample[:: max(len(sample) // CANDIDATES, 1)]
    vantage_points = np.append(sampled_points, ~sampled_points * HASH_MULTIPLIER)
    for metric in metrics:
        bins = (
            metric.distances(vantage_points[:, None], sample)
            + 129 * np.arange(len(vantage_points))[:, None]
        )
        counts = np.bincount(bins.ravel(), minlength=129 * len(vantage_points)).reshape(
            -1, 129
        )
        cdf = counts.cumsum(axis=1) / len(sample)
        cost_ratios = (
            cdf[:, metric.reach : metric.reach + 64] ** 2 + (1 - cdf[:, :64]) ** 2
        )
        if cost_ratios.min() <= MAX_SPLIT_COST_RATIO:
            best_index, boundary = divmod(int(cost_ratios.argmin()), 64)
            return Split(metric, vantage_points[best_index], boundary)
    return None


def partition_into_leaves(
    fingerprints: np.ndarray,
    sample: np.ndarray,
    leaf_rows: float,
    metrics: Sequence[HammingMetric],
) -> Iterator[np.ndarray]:
    """Build a tree from `sample` and yield the fingerprints in each leaf.

    Nodes with more than `leaf_rows` sample rows are split where possible. The tree depends only on
    the sample, so tasks that share a sample partition fingerprints identically.
    """
    stack = [(fingerprints, sample)]
    while stack:
        fingerprints, sample = stack.pop()
        if len(sample) > leaf_rows and (split := choose_split(sample, metrics)):
            stack += zip(split.branches(fingerprints), split.branches(sample))
        else:
            yield fingerprints


def find_close_pairs(
    fingerprints: np.ndarray, metrics: Sequence[HammingMetric], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of fingerprint pairs within Hamming distance `max_distance`.

    Such a pair is guaranteed to be found if it is also within every metric's `reach`.
    """
    for leaf in partition_into_leaves(fingerprints, fingerprints, LEAF_ROWS, metrics):
        batch_rows = max(COMPARISON_BATCH_SIZE // len(leaf), 1)
        for start in range(0, len(leaf), batch_rows):
            remaining = leaf[start:]
            left, right = np.nonzero(
                np.bitwise_count(remaining[:batch_rows, None] ^ remaining)
                <= max_distance
            )
            if (is_pair := left < right).any():
                yield remaining[left[is_pair]], remaining[right[is_pair]]


def find_component_roots(
    fingerprints: np.ndarray, metrics: Sequence[HammingMetric], max_distance: int
) -> np.ndarray:
    """Map each fingerprint to the smallest one in its connected component of close pairs.

    `fingerprints` must be sorted and distinct.
    """
    roots = np.arange(len(fingerprints))
    for pairs in find_close_pairs(fingerprints, metrics, max_distance):
        pair_roots = roots[np.searchsorted(fingerprints, pairs)]
        while (pair_roots := pair_roots[:, pair_roots[0] != pair_roots[1]]).size:
            np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            pair_roots = roots[pair_roots]
    return fingerprints[roots]
