"""Drop postings whose key occurs only once, before they are expanded into rows.

Nearly every key in a similarity join belongs to a single node. Postings are therefore shuffled in packed blocks,
bucketed by key, and only those with a duplicate key are emitted. A key that repeats within a batch is already known to
be shared: its postings go together to a bucket salted per batch, and a single *sentinel* record represents them in the
key's unsalted bucket. This avoids skew, since that bucket gets one record per batch no matter how hot the key is.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterbook.llm.arrays import mark_group_starts, splitmix64
from meterbook.llm.packing import (
    assign_buckets,
    pack_records,
    build_records,
    unpack_records,
)

POSTING_DTYPE = np.dtype([("node", np.int64), ("key", np.int64)])
_SENTINEL_NODE = -1


def pack_postings(
    nodes: np.ndarray, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack one batch of postings into blocks for ``drop_singleton_postings``. Node IDs must be non-negative."""
    order = np.argsort(keys)
    nodes, keys = nodes[order], keys[order]
    starts, counts = _runs(keys)
    salts = np.where(
        counts > 1, splitmix64(nodes[starts].astype(np.uint64) + 1), 0
    ).view(np.int64)
    duplicate_keys = keys[starts[counts > 1]]
    postings = build_records(POSTING_DTYPE, len(keys), node=nodes, key=keys)
    sentinels = build_records(
        POSTING_DTYPE, len(duplicate_keys), node=_SENTINEL_NODE, key=duplicate_keys
    )
    partition_keys = np.concatenate([keys ^ np.repeat(salts, counts), duplicate_keys])
    return pack_records(
        np.concatenate([postings, sentinels]), assign_buckets(partition_keys, n_buckets)
    )


def drop_singleton_postings(blocks: DataFrame) -> DataFrame:
    """Return the postings (node, key) in the ``pack_postings`` blocks whose key occurs more than once."""

    def filter_bucket(bucket: pa.Table) -> pa.Table:
        records = unpack_records(bucket, POSTING_DTYPE)
        records = records.take(np.argsort(records["key"]))
        _, counts = _runs(records["key"])
        keep_mask = np.repeat(counts > 1, counts) & (records["node"] != _SENTINEL_NODE)
        return pa.table(
            {name: records[name][keep_mask] for name in POSTING_DTYPE.names}
        )

    return blocks.groupBy("bucket").applyInArrow(filter_bucket, "node long, key long")


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(mark_group_starts(keys))
    return starts, np.diff(starts, append=len(keys))
