"""Set similarity join using packed R-trees over count vectors.

A set's tokens are hashed into buckets, and its bucket counts form a point. The overlap of two sets
is at most the sum of their element-wise minima, so the upper corners of two bounding boxes bound
the overlap of every pair of sets they contain. See Zhang et al., "A Transformation-Based Framework
for KNN Set Similarity Search" (2020).

With few buckets, large sets have nearly identical counts, so the number of buckets grows with set
size. The trees index vectors folded to the minimum number of buckets, and candidate pairs are then
compared at the highest resolution available for both.

Most trees are tiny, so many are built and traversed together, one level at a time.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from starmart.llm import ragged

FANOUT = 8

_FEWEST_GROUPS, _TOKENS_PER_GROUP = 64, 8
_PAIRS_PER_STEP = 1 << 15


class CountVectors(NamedTuple):
    """Token counts for a batch of sets, one byte per bucket. Vector lengths are powers of two."""

    counts: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: np.ndarray, offsets: np.ndarray) -> "CountVectors":
        """Build count vectors from the sets of hashed tokens delimited by ``offsets``."""
        sizes = np.diff(offsets)
        set_indices = ragged.offsets_to_row_indices(offsets)
        target_buckets = np.maximum(sizes / _TOKENS_PER_GROUP, _FEWEST_GROUPS)
        num_buckets = 1 << np.ceil(np.log2(target_buckets)).astype(np.int64)
        starts = ragged.lengths_to_offsets(num_buckets)
        counts = np.bincount(
            starts[set_indices] + (tokens & num_buckets[set_indices] - 1),
            minlength=starts[-1],
        )
        return cls(np.minimum(counts, 255).astype(np.uint8), starts, sizes)

    def folded(
        self, set_indices: np.ndarray, num_buckets: int = _FEWEST_GROUPS
    ) -> np.ndarray:
        """Fold the selected vectors to ``num_buckets`` buckets, plus one for uint8 overflow."""
        lengths = np.diff(self.offsets)[set_indices]
        rows = self.counts[
            ragged.concat_ranges(self.offsets[set_indices], lengths)
        ].reshape(-1, num_buckets)
        counts = np.add.reduceat(
            rows, ragged.lengths_to_offsets(lengths // num_buckets)[:-1], dtype=np.int64
        )
        counts = np.column_stack([counts, self.sizes[set_indices] - counts.sum(axis=1)])
        return counts.astype(np.min_scalar_type(counts.max()))

    def may_be_similar(
        self, a: np.ndarray, b: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return which pairs from the coarse filter also pass at their highest common resolution."""
        is_candidate = np.ones(len(a), bool)
        common_buckets = np.minimum(np.diff(self.offsets)[a], np.diff(self.offsets)[b])
        for num_buckets in np.unique(common_buckets[common_buckets > _FEWEST_GROUPS]):
            pairs = np.stack([a, b])[:, common_buckets == num_buckets]
            set_indices, (left, right) = np.unique(pairs, return_inverse=True)
            counts = self.folded(set_indices, num_buckets)
            overlap = np.minimum(counts[left], counts[right]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate[common_buckets == num_buckets] = is_similar(
                overlap, self.sizes[pairs].sum(axis=0), threshold
            )
        return is_candidate


class RTreeLevel(NamedTuple):
    """The bounding boxes at one R-tree level. Each leaf is a point representing a single set.

    ``corner`` holds the maximum count per bucket, ``size`` the minimum set size, and ``reach`` an
    additional upper bound on overlap. ``marks`` holds labels shared by all sets in the box, or 0.
    Boxes that share a label are never paired.
    """

    corner: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    marks: np.ndarray


def is_similar(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether the Jaccard similarity is at least ``threshold``, using exact arithmetic."""
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


class RTreeForest:
    """A collection of R-trees, one per group of points delimited by ``offsets``."""

    def __init__(self, points: RTreeLevel, offsets: np.ndarray) -> None:
        tree_ids = ragged.offsets_to_row_indices(offsets)
        # Sort by label, size, then coordinates to keep boxes tight on the most selective fields.
        self._order = np.lexsort(
            (*points.corner.T[:4], points.size, points.marks[:, 0], tree_ids)
        )
        self._levels = [RTreeLevel(*(values[self._order] for values in points))]
        self._children: list[np.ndarray] = []
        while len(tree_ids) > len(offsets) - 1:
            index_in_tree = ragged.concat_ranges(
                0, np.diff(ragged.run_offsets(tree_ids))
            )
            child_offsets = ragged.run_offsets(tree_ids, index_in_tree // FANOUT)
            self._levels.append(
                _build_parent_level(self._levels[-1], child_offsets[:-1])
            )
            self._children.append(child_offsets)
            tree_ids = tree_ids[child_offsets[:-1]]

    def join(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate point pairs for the given tree pairs. Requires ``left <= right``."""
        for a, b in self._descend(len(self._children), left, right, threshold):
            yield self._order[a[a != b]], self._order[b[a != b]]

    def _descend(
        self, height: int, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        batch_size = _PAIRS_PER_STEP if height == 0 else _PAIRS_PER_STEP // FANOUT
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            a, b = _prune_candidate_pairs(
                self._levels[height], left[batch], right[batch], threshold
            )
            if height == 0:
                yield a, b
                continue
            child_offsets = self._children[height - 1]
            right_counts = child_offsets[b + 1] - child_offsets[b]
            pair_counts = (child_offsets[a + 1] - child_offsets[a]) * right_counts
            rows, columns = np.divmod(
                ragged.concat_ranges(0, pair_counts), right_counts.repeat(pair_counts)
            )
            a = child_offsets[a].repeat(pair_counts) + rows
            b = child_offsets[b].repeat(pair_counts) + columns
            yield from self._descend(height - 1, a[a <= b], b[a <= b], threshold)


def _build_parent_level(level: RTreeLevel, child_starts: np.ndarray) -> RTreeLevel:
    min_labels = np.minimum.reduceat(level.marks, child_starts)
    return RTreeLevel(
        np.maximum.reduceat(level.corner, child_starts),
        np.minimum.reduceat(level.size, child_starts),
        np.maximum.reduceat(level.reach, child_starts),
        np.where(
            min_labels == np.maximum.reduceat(level.marks, child_starts), min_labels, 0
        ),
    )


def _prune_candidate_pairs(
    level: RTreeLevel, a: np.ndarray, b: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the box pairs that pass every filter, applying the cheapest filters first."""
    max_overlap = np.minimum(level.reach[a], level.reach[b])
    is_candidate = is_similar(max_overlap, level.size[a] + level.size[b], threshold)
    a, b = a[is_candidate], b[is_candidate]
    for labels in level.marks.T:
        left_labels = labels[a]
        is_shared = np.logical_or.reduce(
            [left_labels == other_labels[b] for other_labels in level.marks.T]
        )
        is_candidate = ~is_shared | (left_labels == 0)
        a, b = a[is_candidate], b[is_candidate]
    overlap = np.minimum(level.corner[a], level.corner[b]).sum(axis=1, dtype=np.int64)
    is_candidate = is_similar(overlap, level.size[a] + level.size[b], threshold)
    return a[is_candidate], b[is_candidate]
