"""A MinHash LSH forest (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree indexes a set by a label whose digits come from independent MinHash values, so two sets
of similarity ``s`` share a prefix of ``d`` digits with probability at least ``s ** d``. A trie is stored
as a sorted label array: sets with a given prefix form a contiguous range, found by binary search.

A label is one 64-bit integer. Searches never use a prefix shorter than ``top_depth``, so the levels
down to that depth are compressed into a single 56-bit hash, which also distinguishes the trees.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import concat_ranges
from tillhouse.llm.words import combine_hashes, mix_bits
from tillhouse.session import ship_with_tasks

ship_with_tasks(__name__)

_LOWER_LEVELS, _DIGIT_BITS = 2, 4
_MAX_TOP_DEPTH = 10


def min_hashes(elements: np.ndarray, offsets: np.ndarray, n_hashes: int) -> np.ndarray:
    """Return ``n_hashes`` rows of MinHash values, one column per set delimited by ``offsets``. Sets must be non-empty."""
    elements = elements.astype(np.uint32)
    multipliers = (
        mix_bits(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    permuted = np.empty_like(elements)
    signatures = np.empty((n_hashes, len(offsets) - 1), np.uint32)
    for multiplier, row in zip(multipliers, signatures):
        np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), offsets[:-1], out=row
        )
    return signatures.astype(np.uint64)


@dataclass(frozen=True)
class Forest:
    trees: int
    top_depth: int

    @classmethod
    def reaching(cls, recall: float, threshold: float, trees: int) -> "Forest":
        """Return the deepest forest whose shortest prefixes achieve ``recall`` for pairs exactly at ``threshold``."""
        for depth in range(_MAX_TOP_DEPTH, 0, -1):
            if (forest := cls(trees, depth)).chance(threshold, depth) >= recall:
                return forest
        raise ValueError(
            f"{trees} trees cannot reach a recall of {recall} at a similarity of {threshold}"
        )

    @property
    def depths(self) -> range:
        """The prefix lengths to search, longest first."""
        return range(self.top_depth + _LOWER_LEVELS, self.top_depth - 1, -1)

    def chance(self, similarity, depth: int):
        """Return the probability that a pair collides at ``depth`` in any tree. Accepts a number or a Column."""
        return 1 - (1 - similarity**depth) ** self.trees

    def bits_below(self, depth: int) -> int:
        """Return the number of low-order label bits outside the prefix of length ``depth``."""
        return (self.depths[0] - depth) * _DIGIT_BITS

    def labels(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the labels, with one row per set and one column per tree."""
        levels = min_hashes(elements, offsets, self.depths[0] * self.trees).reshape(
            self.depths[0], self.trees, -1
        )
        labels = combine_hashes(
            [np.arange(self.trees, dtype=np.uint64)[:, None], *levels[: self.top_depth]]
        )
        for level in levels[self.top_depth :]:
            labels = labels << _DIGIT_BITS | mix_bits(level) >> (64 - _DIGIT_BITS)
        return labels.view(np.int64).T


class Tries:
    """A prefix index over the labels of a collection of sets, covering all trees."""

    def __init__(self, forest: Forest, labels: np.ndarray):
        order = labels.argsort(axis=None)
        self._forest, self._size = forest, len(labels)
        self._labels = labels.ravel()[order]
        self._owners = order // forest.trees

    def sharing_prefix(self, labels: np.ndarray, depth: int) -> np.ndarray:
        """For each row of ``labels``, return a mask of the indexed sets sharing a length-``depth`` prefix in any tree."""
        matches = np.zeros((len(labels), self._size), bool)
        if depth in self._forest.depths:
            suffix_mask = (1 << self._forest.bits_below(depth)) - 1
            starts = self._labels.searchsorted(labels & ~suffix_mask)
            sizes = self._labels.searchsorted(labels | suffix_mask, "right") - starts
            query_indices = np.repeat(np.arange(len(labels)), sizes.sum(axis=1))
            matches[
                query_indices,
                self._owners[concat_ranges(starts.ravel(), sizes.ravel())],
            ] = True
        return matches
