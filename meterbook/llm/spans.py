"""Vectorized merging and removal of word ranges across a batch of texts."""

import numpy as np
import pyarrow as pa

from meterbook.llm.arrays import Words, flatten_bytes, lengths_to_offsets

_LOW_32_MASK = 0xFFFFFFFF


def find_overlaps(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_depth: int = 1
) -> tuple[np.ndarray, ...]:
    """Return the group, start and end of each maximal range covered by at least ``min_depth`` intervals of a group."""
    group_offsets = groups.astype(np.int64) << 32
    start_keys = np.sort(group_offsets + starts)[min_depth - 1 :]
    end_keys = np.sort(group_offsets + ends)[: len(start_keys)]
    start_keys, end_keys = (
        start_keys[start_keys < end_keys],
        end_keys[start_keys < end_keys],
    )
    is_boundary = np.ones(len(start_keys) + 1, bool)
    is_boundary[1:-1] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_boundary[:-1]]
    end_keys = end_keys[is_boundary[1:]]
    return start_keys >> 32, start_keys & _LOW_32_MASK, end_keys & _LOW_32_MASK


def remove_word_ranges(
    texts: pa.Array,
    words: Words,
    row_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    """Remove sorted, disjoint word ranges and their trailing whitespace from the texts. Nulls are preserved."""
    byte_offsets = flatten_bytes(texts)[1]
    byte_starts = words.starts[words.offsets[row_ids] + starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[words.offsets[row_ids] + ends],
        byte_offsets[row_ids + 1],
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    data = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    byte_offsets = byte_offsets - lengths_to_offsets(
        np.bincount(row_ids, byte_ends - byte_starts, len(texts))
    )
    validity_bitmap = texts.is_valid().take(np.arange(len(texts))).buffers()[1]
    result = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(byte_offsets), pa.py_buffer(data), validity_bitmap
    )
    return result.cast(texts.type)
