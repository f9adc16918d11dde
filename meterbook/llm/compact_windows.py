"""NumPy routines for passage deduplication: compact window generation, interval joins and collision chaining."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from meterbook.llm.arrays import (
    GOLDEN_RATIO_64,
    mark_group_starts,
    expand_ranges,
    offsets_to_row_ids,
    splitmix64,
)

_LOW_32_MASK = 0xFFFFFFFF
# Break ties between equal tokens by hashed position, which keeps the Cartesian tree shallow for repetitive text.
_HASH_MULTIPLIER = GOLDEN_RATIO_64 >> 32
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


def compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray, width: int
) -> Iterator[tuple]:
    """Group each row's subsequences of ``width`` tokens by their min-hash (Feng and Deng, SIGMOD 2021).

    For each hash function, the Cartesian trees of all rows are built top-down, one level at a time, stopping at
    subtrees narrower than ``width``. A node's value is the min-hash of every subsequence that contains the node and
    lies within its subtree. Yields arrays of row index, key, node position, and the first and last start position of
    those subsequences. The key is the min-hash, adjusted so that ``key % len(multipliers)`` is the hash function index.
    """
    positions = np.arange(len(tokens)) - offsets[offsets_to_row_ids(offsets)]
    tie_breaks = (positions * _HASH_MULTIPLIER & _LOW_32_MASK).view(np.uint64)
    for hash_index, multiplier in enumerate(multipliers):
        hashes = tokens * multiplier
        keys = np.append(hashes & (_LOW_32_MASK << 32) | tie_breaks, np.uint64(0))
        rows = np.arange(len(offsets) - 1)
        bounds = np.column_stack([offsets[:-1], offsets[1:]])
        while (is_wide_enough := bounds[:, 1] - bounds[:, 0] >= width).any():
            rows = rows[is_wide_enough]
            bounds = bounds[is_wide_enough]
            row_starts = offsets[rows]
            pivot = (
                np.minimum.reduceat(keys, bounds.ravel())[::2]
                * _HASH_MULTIPLIER_INVERSE
                & _LOW_32_MASK
            ).view(np.int64)
            left, right = bounds.T - row_starts
            first = np.maximum(left, pivot - width + 1)
            last = np.minimum(pivot, right - width)
            min_hash = (hashes[row_starts + pivot] >> 2).view(np.int64)
            yield rows, min_hash - min_hash % len(
                multipliers
            ) + hash_index, pivot, first, last
            children = (
                np.column_stack([left, pivot, pivot + 1, right]) + row_starts[:, None]
            )
            rows = rows.repeat(2)
            bounds = children.reshape(-1, 2)


def join_compact_windows(
    windows: tuple[np.ndarray, ...], num_hashes: int, band_size: int
) -> Iterator[tuple]:
    """Interval-join each row's ``compact_windows`` across every combination of ``band_size`` hash functions.

    All subsequences in a joined window share those min-hashes, which are combined into the window's key.
    """
    rows, keys, positions, firsts, lasts = windows
    firsts, lasts, order = (
        (rows << 32) + firsts,
        (rows << 32) + lasts,
        np.lexsort((firsts, rows)),
    )
    indices_by_hash = [
        order[keys[order] % num_hashes == hash_index]
        for hash_index in range(num_hashes)
    ]
    for left, *others in combinations(indices_by_hash, band_size):
        key, first, last = keys[left].view(np.uint64), firsts[left], lasts[left]
        for right in others:
            match_starts = np.searchsorted(lasts[right], first)
            counts = np.maximum(
                np.searchsorted(firsts[right], last, "right") - match_starts, 0
            )
            left, key, first, last = (
                column.repeat(counts) for column in (left, key, first, last)
            )
            matched = right[expand_ranges(match_starts, counts)]
            key = splitmix64(key) + keys[matched].view(np.uint64)
            first, last = np.maximum(first, firsts[matched]), np.minimum(
                last, lasts[matched]
            )
        valid = first <= last
        yield rows[left[valid]], key[valid].view(np.int64), positions[
            left[valid]
        ], first[valid] & _LOW_32_MASK, last[valid] & _LOW_32_MASK


def chain_collisions(
    pair_ids: np.ndarray,
    diagonals: np.ndarray,
    positions: np.ndarray,
    max_drift: int,
    max_gap: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Group the hash collisions of each text pair into chains that are close in both diagonal and position.

    Returns the sort order and a boolean mask, in that order, of the collisions that start a chain.
    """
    order = np.lexsort((diagonals, pair_ids))
    bands = np.cumsum(
        mark_group_starts(pair_ids[order])
        | (np.diff(diagonals[order], prepend=0) > max_drift)
    )
    order = order[np.lexsort((positions[order], bands))]
    return order, mark_group_starts(bands) | (
        np.diff(positions[order], prepend=0) > max_gap
    )
