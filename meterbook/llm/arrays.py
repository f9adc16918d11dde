"""Vectorised helpers shared by the operators' tasks for tokenizing and hashing Arrow string arrays.

List columns are stored as one flat array plus ``offsets``; row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

import ctypes
import sys
from collections.abc import Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Words(NamedTuple):
    """Word boundaries for a batch of texts, stored as byte ranges into ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten an Arrow list array into values and offsets. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs array into an array of row indices followed by one array per field."""
    values, offsets = flatten_lists(lists)
    return offsets_to_row_ids(offsets), *(
        field.to_numpy() for field in values.flatten()
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def nest_struct_lists(
    size: int, row_ids: np.ndarray, **fields: np.ndarray
) -> pa.ListArray:
    """Build a list-of-structs array, the inverse of ``flatten_struct_lists``. ``row_ids`` must be sorted."""
    return list_array(
        struct_array(**fields), lengths_to_offsets(np.bincount(row_ids, minlength=size))
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow string array into bytes and offsets. Null strings are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunks(
    column: pa.Array, size: int = CHUNK_BYTES, frees_memory: bool = True
) -> Iterator[slice]:
    """Yield row slices with a total weight of about ``size`` each, to keep intermediate arrays small.

    A row's weight is its byte length for strings, its element count for lists and its value for integers. With
    ``frees_memory``, unused memory is released to the OS after the last slice, since Spark reuses Python workers.
    """
    if pa.types.is_list(column.type):
        column = pc.list_value_length(column)
    weights = column if pa.types.is_integer(column.type) else pc.binary_length(column)
    starts = lengths_to_offsets(weights.fill_null(0).to_numpy())[:-1]
    yield from starmap(
        slice,
        pairwise(
            [*np.flatnonzero(mark_group_starts(starts // size)).tolist(), len(column)]
        ),
    )
    if frees_memory:
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each defining a pseudo-random permutation of well-mixed hashes."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1


def split_by_byte_class(
    data: np.ndarray,
    classes: np.ndarray,
    offsets: np.ndarray,
    breaks: np.ndarray | None = None,
) -> Words:
    """Split into words, defined as runs of bytes with the same non-zero class. ``breaks`` adds extra boundaries."""
    is_boundary = np.append(mark_group_starts(classes), True)
    is_boundary[offsets] = True
    if breaks is not None:
        is_boundary[breaks] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    return Words(
        data, starts, boundaries[word_runs + 1], np.searchsorted(starts, offsets)
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    data, offsets = flatten_bytes(texts)
    return split_by_byte_class(
        data, (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte ranges into an Arrow string array. The ranges must be sorted and disjoint."""
    bounds = np.append(np.column_stack([starts, ends]), len(data))
    with_gaps = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign each distinct pair of non-negative values a unique code, starting from 0 in order of appearance."""
    pairs = left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def uint64_windows(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Read the eight bytes at each position as a uint64, zero-padding past the end of the data."""
    return np.ndarray(
        len(data) + 1,
        f"{byte_order}u8",
        np.append(data, np.zeros(8, np.uint8)),
        strides=(1,),
    )


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    blocks = uint64_windows(data, "<")
    lengths = ends - starts
    hashes = splitmix64(
        lengths.astype(np.uint64) * GOLDEN_RATIO_64
        ^ (blocks[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        if not len(pending):
            return hashes
        next_block = (
            blocks[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = splitmix64(hashes[pending] ^ next_block)
        pending = pending[lengths[pending] > offset + 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the ASCII-lowercased words from ``split_on_whitespace``. Return the hashes and row offsets."""
    words = split_on_whitespace(texts)
    lowercased = np.frombuffer(words.data.tobytes().lower(), np.uint8)
    return hash_byte_ranges(lowercased, words.starts, words.ends), words.offsets


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash over each window of ``width`` hashes, in O(log width) passes."""
    if len(hashes) < width:
        return hashes[:0]
    rolling, span = hashes, 1
    for bit in f"{width:b}"[1:]:
        rolling = rolling[:-span] * pow(GOLDEN_RATIO_64, span, 1 << 64) + rolling[span:]
        span = 2 * span
        if bit == "1":
            rolling = rolling[:-1] * GOLDEN_RATIO_64 + hashes[span:]
            span = span + 1
    return splitmix64(rolling)


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``rolling_hashes`` of n-grams that do not cross a row boundary, and their row offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return rolling_hashes(hashes, width)[
        expand_ranges(offsets[:-1], counts)
    ], lengths_to_offsets(counts)
