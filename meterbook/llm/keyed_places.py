"""Keyed text positions: find the keys shared by multiple documents and the first occurrence of each key.

Both are computed map-side before the shuffle. However many documents share a key, its bucket receives only about
one record per batch of documents.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from meterbook.llm.arrays import mark_group_starts, iter_chunks, splitmix64
from meterbook.llm.packing import (
    BUCKET_RECORDS,
    assign_buckets,
    pack_records,
    build_records,
    unpack_records,
)

# Columns that uniquely identify a text, even when ids are duplicated.
TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]

# ``known`` marks a record whose key has already been seen in multiple documents.
POSITION_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("doc_id", "i8"),
        ("text_hash", "i8"),
        ("place", "i4"),
        ("known", "?"),
    ]
)
# A key's first position in the requesting bucket (``asker``) and its occurrence count (``places``), capped at 3.
KEY_OWNER_DTYPE = np.dtype([*POSITION_DTYPE.descr, ("places", "u1"), ("asker", "i4")])


def build_position_records(
    texts: pa.RecordBatch,
    row_idx: np.ndarray,
    dtype: np.dtype = POSITION_DTYPE,
    **fields
) -> np.ndarray:
    """Build one record per index in ``row_idx``, holding that text's key columns and the given fields."""
    return build_records(
        dtype,
        len(row_idx),
        **{name: texts[name].to_numpy()[row_idx] for name in TEXT_KEY_COLUMNS},
        **fields
    )


def hash_text_keys(records: np.ndarray) -> np.ndarray:
    """Combine each record's ``doc_id`` and ``text_hash`` into a single hash."""
    return (
        splitmix64(records["doc_id"].astype(np.uint64)).view(np.int64)
        ^ records["text_hash"]
    )


def distinct(records: np.ndarray) -> np.ndarray:
    """Deduplicate records produced by duplicate rows. The output order is independent of the input order."""
    hashes = (
        splitmix64((hash_text_keys(records) + records["key"]).view(np.uint64)).view(
            np.int64
        )
        + records["place"]
    )
    sort_order = np.argsort(hashes)
    return records.take(sort_order[mark_group_starts(hashes[sort_order])])


def partition_by_key(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack records into blocks by key for ``iter_shared_records``, salting all but the first record of a shared key."""
    records, is_first = _sort_by_key(records)
    is_salted = records["known"] & ~is_first
    return pack_records(
        records,
        assign_buckets(
            records["key"] + is_salted * hash_text_keys(records), num_buckets
        ),
    )


def iter_shared_records(
    bucket: Iterable[pa.RecordBatch],
    dtype: np.dtype = POSITION_DTYPE,
    at_once: int = 2 * BUCKET_RECORDS,
) -> Iterator[np.ndarray]:
    """Yield the records of one ``partition_by_key`` bucket whose key occurs in multiple documents.

    Records are emitted as soon as their key is known to be shared, so memory scales with the bucket's distinct keys
    rather than with the number of documents containing them.
    """
    pending = np.zeros(0, dtype)
    known_keys = np.zeros(0, np.int64)
    for blocks in bucket:
        for chunk in iter_chunks(
            blocks["records"], at_once * dtype.itemsize, frees_memory=False
        ):
            records, is_first = _sort_by_key(
                distinct(
                    np.concatenate([pending, unpack_records(blocks[chunk], dtype)])
                )
            )
            was_known = np.isin(records["key"], known_keys)
            known_keys = np.append(
                known_keys, records["key"][is_first & records["known"] & ~was_known]
            )
            is_shared = records["known"] | was_known
            pending = records.compress(~is_shared)
            yield records.compress(is_shared)


def first_holders(holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``KEY_OWNER_DTYPE`` records by key and set each to its key's first position and capped total count.

    Returns the records and a mask marking the first record of each key.
    """
    holders, is_first = _sort_by_key(holders)
    group_starts = np.flatnonzero(is_first)
    group_ids = np.cumsum(is_first) - 1
    is_min = np.ones(len(holders), bool)
    for name in (*TEXT_KEY_COLUMNS, "place"):
        group_min = np.minimum.reduceat(
            np.where(is_min, holders[name], np.iinfo(KEY_OWNER_DTYPE[name]).max),
            group_starts,
        )[group_ids]
        is_min &= holders[name] == group_min
        holders[name] = group_min
    holders["places"] = np.minimum(np.bincount(group_ids, holders["places"]), 3)[
        group_ids
    ]
    return holders, is_first


def _sort_by_key(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records sorted by key with ``known`` updated, and a mask marking the first record of each key."""
    records = records.take(np.argsort(records["key"]))
    is_first = mark_group_starts(records["key"])
    doc_ids = records["doc_id"]
    group_ids = np.cumsum(is_first) - 1
    records["known"] = (
        np.bincount(
            group_ids, records["known"] | (doc_ids != doc_ids[is_first][group_ids])
        )
        > 0
    )[group_ids]
    return records, is_first
