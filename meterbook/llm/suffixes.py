"""Suffix and LCP arrays over word IDs, plus a union-find that tracks sorted suffix positions.

A sequence must end with a unique sentinel. Multiple texts can be concatenated if each ends with its own sentinel.
"""

from bisect import bisect
from collections.abc import Iterator
from math import inf

import numpy as np

from meterbook.llm.arrays import mark_group_starts

_BLOCK_SIZE = 512


def build_suffix_array(word_ids: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order, using prefix doubling and re-sorting only tied suffixes."""
    suffix_array = np.argsort(word_ids)
    unresolved = np.arange(len(word_ids))
    ranks = np.empty(len(word_ids), np.int64)
    keys, prefix_len = word_ids[suffix_array], 1
    while len(unresolved):
        is_group_start = mark_group_starts(keys)
        ranks[suffix_array[unresolved]] = np.maximum.accumulate(
            unresolved * is_group_start
        )
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = suffix_array[unresolved]
        keys = ranks[tied] * len(word_ids) + ranks[tied + prefix_len]
        sort_order = np.argsort(keys)
        suffix_array[unresolved], keys, prefix_len = (
            tied[sort_order],
            keys[sort_order],
            2 * prefix_len,
        )
    return suffix_array


def build_lcp_array(word_ids: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair in ``suffix_array``.

    If two adjacent suffixes are preceded by the same word, their common prefix ends at the same position as that of
    the suffix starting one word earlier. Only the remaining (irreducible) pairs are compared, which takes O(n log n)
    steps (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    left = suffix_array[:-1]
    right = suffix_array[1:]
    ends = np.arange(len(word_ids))
    is_irreducible = (word_ids[left] == word_ids[right]) & (
        word_ids[left - 1] != word_ids[right - 1]
    )
    starts = right[is_irreducible]
    distances = (left - right)[is_irreducible]
    step = 2
    while len(starts):
        window = ends[starts, None] + np.arange(step)
        mismatches = word_ids.take(window, mode="clip") != word_ids.take(
            window + distances[:, None], mode="clip"
        )
        all_match = ~mismatches.any(axis=1)
        ends[starts] += np.where(all_match, step, mismatches.argmax(axis=1))
        starts = starts[all_match]
        distances = distances[all_match]
        step = min(2 * step, 2 * len(word_ids) // max(len(starts), 1))
    return np.maximum.accumulate(ends)[right] - right


class Positions:
    """A sorted set of positions, stored in small blocks so that inserts stay cheap as the set grows."""

    __slots__ = ("blocks", "cuts", "size")

    def __init__(self, position: int):
        self.blocks = [[position]]
        self.cuts = []
        self.size = 1

    def absorb(self, other: "Positions") -> Iterator[tuple[int, int]]:
        """Merge ``other`` into this set and yield the adjacent pairs that have one position from each set."""
        incoming = [position for block in other.blocks for position in block]
        self.size += other.size
        for prev_incoming, position, next_incoming in zip(
            [-1, *incoming], incoming, [*incoming[1:], inf]
        ):
            predecessor, successor = self._add(position)
            if predecessor > prev_incoming:
                yield predecessor, position
            if successor < next_incoming:
                yield position, successor

    def _add(self, position: int) -> tuple[int, float]:
        """Insert a position and return its predecessor and successor.

        Every block except the first starts with its boundary in ``cuts``, so the predecessor is in the same block.
        """
        block_idx = bisect(self.cuts, position)
        block = self.blocks[block_idx]
        idx = bisect(block, position)
        predecessor = block[idx - 1] if idx else -1
        successor = (
            block[idx]
            if idx < len(block)
            else self.cuts[block_idx] if block_idx < len(self.cuts) else inf
        )
        block.insert(idx, position)
        if len(block) == 2 * _BLOCK_SIZE:
            self.blocks[block_idx : block_idx + 1] = (
                block[:_BLOCK_SIZE],
                block[_BLOCK_SIZE:],
            )
            self.cuts.insert(block_idx, block[_BLOCK_SIZE])
        return predecessor, successor


class SuffixUnionFind:
    """Union-find over suffixes that uses union by size and tracks each set's ``Positions``."""

    def __init__(self):
        self._parents: dict[int, int] = {}
        self._positions: dict[int, Positions] = {}

    def unite(self, left: int, right: int) -> Iterator[tuple[int, int]]:
        """Merge the sets of two suffixes and yield newly adjacent position pairs. The sets must be distinct."""
        left, right = self._root(left), self._root(right)
        larger = self._positions.pop(left, None) or Positions(left)
        smaller = self._positions.pop(right, None) or Positions(right)
        if larger.size < smaller.size:
            left, right, larger, smaller = right, left, smaller, larger
        self._parents[right], self._positions[left] = left, larger
        return larger.absorb(smaller)

    def _root(self, suffix: int) -> int:
        while suffix in self._parents:
            suffix = self._parents[suffix]
        return suffix
