"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) with operations vectorized over batches of sequences.

Each sequence is represented by its prefix fingerprints. A compacted node covers the depth range (``top``, ``bottom``]
of its ``holder``, the first sequence that passes through it. Nodes are hashed by their handle, the fingerprint at the
2-fattest depth in that range. Node 0 is the root, whose range is empty.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterbook.llm.arrays import mark_group_starts, lengths_to_offsets, expand_ranges

ROOT = 0


class Expansion(NamedTuple):
    """The uncompacted trie, with one row per edge and depth.

    ``place`` is the index of the prefix's fingerprint, taken from its holder. ``parent`` is the holder of the parent
    prefix, or -1 for the root. ``saved`` is the sum of ``weight * (members - 1)`` over all prefixes in the subtree.
    """

    place: np.ndarray
    parent: np.ndarray
    members: np.ndarray
    children: np.ndarray
    leaves: np.ndarray
    saved: np.ndarray


def two_fattest(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the integer in (``low``, ``high``] with the most trailing zero bits."""
    trailing_zeros = np.frexp(low ^ high)[1] - 1
    return high >> trailing_zeros << trailing_zeros


class ZFastTrie:
    """A trie over the sequences ``fingerprints[offsets[i]:offsets[i + 1]]``, which must all be non-empty."""

    def __init__(self, fingerprints: pa.Array, offsets: np.ndarray):
        self._fingerprints = fingerprints
        self._offsets = offsets
        self._lengths = np.diff(offsets)
        self.holder = self.top = self.bottom = np.zeros(1, np.int64)
        pending = np.arange(len(self._lengths))
        while len(pending):
            pending = self._insert_batch(pending)

    def exits(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the node and depth at which each sequence ends or leaves the trie, using fat binary search."""
        handles = self._of_nodes(two_fattest(self.top[1:], self.bottom[1:]))
        node = np.full(len(rows), ROOT)
        low = np.zeros(len(rows), np.int64)
        high = self._lengths[rows]
        while len(active := np.flatnonzero(low < high)):
            probe = two_fattest(low[active], high[active])
            hit = self._node_with(handles, rows[active], probe)
            found = hit != ROOT
            node[active[found]], low[active[found]] = (
                hit[found],
                self.bottom[hit[found]],
            )
            high[active[~found]] = probe[~found] - 1

        # If a sequence exits a node above its handle, the search stops at the parent, so check the children too.
        longer = np.flatnonzero(low < self._lengths[rows])
        child = self._node_with(
            self._of_nodes(self.top[1:] + 1), rows[longer], low[longer] + 1
        )
        node[longer[child != ROOT]] = child[child != ROOT]
        return node, self._depth_within(rows, node)

    def expanded(self, weights: np.ndarray) -> tuple[Expansion, np.ndarray]:
        """Return the uncompacted trie and the row at which each sequence ends, given one weight per fingerprint."""
        extents = self._of_nodes(self.bottom[1:])
        num_nodes = len(self.holder)
        parent = np.full(num_nodes, ROOT)
        nested_nodes = np.flatnonzero(self.top)
        parent[nested_nodes] = self._node_with(
            extents, self.holder[nested_nodes], self.top[nested_nodes]
        )
        end_nodes = self._node_with(
            extents, np.arange(len(self._lengths)), self._lengths
        )
        children = np.bincount(parent[1:], minlength=num_nodes)
        members = _compute_subtree_sums(
            parent, np.bincount(end_nodes, minlength=num_nodes)
        )
        leaves = _compute_subtree_sums(parent, (children == 0).astype(np.int64))

        starts = self._offsets[self.holder] + self.top
        lengths = self.bottom - self.top
        cum_weights = lengths_to_offsets(weights)
        saved = _compute_subtree_sums(
            parent,
            (members - 1) * (cum_weights[starts + lengths] - cum_weights[starts]),
        )
        node = np.arange(num_nodes).repeat(lengths)
        position = expand_ranges(starts, lengths)
        parent_holder = np.where(parent == ROOT, -1, self.holder[parent])
        expansion = Expansion(
            position,
            parent=np.where(
                position == starts[node], parent_holder[node], self.holder[node]
            ),
            members=members[node],
            children=np.where(
                position == (starts + lengths - 1)[node], children[node], 1
            ),
            leaves=leaves[node],
            saved=saved[node]
            - (members[node] - 1) * (cum_weights[position] - cum_weights[starts[node]]),
        )
        return expansion, np.cumsum(lengths)[end_nodes] - 1

    def _insert_batch(self, rows: np.ndarray) -> np.ndarray:
        """Insert the non-conflicting sequences and return the rest for the next batch.

        When several sequences exit at the same point with the same next fingerprint, only the first becomes a leaf.
        """
        node, depth = self.exits(rows)
        splits = np.unique(
            np.append(node, np.arange(len(self.holder))) << 32
            | np.append(depth, self.bottom)
        )
        old_node = splits >> 32
        bottom = splits & 0xFFFFFFFF
        top = np.where(
            mark_group_starts(old_node), self.top[old_node], np.roll(bottom, 1)
        )

        has_suffix = depth < self._lengths[rows]
        rows, depth = rows[has_suffix], depth[has_suffix]
        branch_keys = self._at(rows, depth + 1)
        is_first = pc.index_in(branch_keys, branch_keys).to_numpy() == np.arange(
            len(rows)
        )
        self.holder = np.append(self.holder[old_node], rows[is_first])
        self.top, self.bottom = np.append(top, depth[is_first]), np.append(
            bottom, self._lengths[rows[is_first]]
        )
        return rows[~is_first]

    def _depth_within(self, rows: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Binary search within each node for the common prefix length of the sequence and the node's holder."""
        low = self.top[node]
        high = np.minimum(self.bottom[node], self._lengths[rows])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active] + 1) // 2
            row_keys = self._at(rows[active], middle)
            holder_keys = self._at(self.holder[node[active]], middle)
            matches = pc.equal(row_keys, holder_keys).to_numpy(zero_copy_only=False)
            low[active[matches]], high[active[~matches]] = (
                middle[matches],
                middle[~matches] - 1,
            )
        return low

    def _at(self, rows: np.ndarray, depths: np.ndarray) -> pa.Array:
        return self._fingerprints.take(self._offsets[rows] + depths - 1)

    def _of_nodes(self, depths: np.ndarray) -> pa.Array:
        """Return a lookup key for each non-root node: its fingerprint at the given depth."""
        return self._at(self.holder[1:], depths)

    def _node_with(
        self, keys: pa.Array, rows: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Look up the node whose key matches each sequence's prefix at the given depth, defaulting to the root."""
        return (
            pc.index_in(self._at(rows, depths), keys)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1
        )


def _compute_subtree_sums(parent: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum each node's value with those of its descendants. The root's value is left unchanged."""
    sums, ancestors = values.copy(), parent
    while (active := ancestors != ROOT).any():
        ancestors = ancestors[active]
        values = values[active]
        np.add.at(sums, ancestors, values)
        ancestors = parent[ancestors]
    return sums
