"""Pack many small records into a few binary rows to reduce shuffle overhead.

Spark's per-row shuffle overhead far exceeds the cost of a small numeric record. Each task therefore partitions its
records (a NumPy structured array) into *buckets* and serializes each bucket's records as a binary row, or *block*.
Spark then groups the blocks by bucket. The bucket count is chosen to keep each bucket small. More buckets mean fewer
records per block, down to one in the worst case.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.llm.arrays import mark_group_starts, flatten_bytes, splitmix64

BLOCK_SCHEMA = "bucket long, records binary"
BUCKET_RECORDS = 250_000
_BLOCK_RECORDS = 4096


def estimate_bucket_count(df: DataFrame, records_per_row: Column) -> int:
    """Return a bucket count large enough for the total number of records and to give every shuffle task work."""
    total_records = df.agg(F.sum(records_per_row)).first()[0] or 0
    return max(
        ceil(total_records / BUCKET_RECORDS),
        2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash each 64-bit key to a bucket id."""
    return (splitmix64(keys.astype(np.uint64)) % num_buckets).view(np.int64)


def build_records(dtype: np.dtype, size: int, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array of ``size`` records from the given fields. Unspecified fields are zero."""
    records = np.zeros(size, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode flat values and row offsets as an Arrow binary array, which Spark copies per row rather than per value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.view(np.uint8))],
    )


def flatten_binary_array(
    column: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode an Arrow binary array into flat values and row offsets. Inverse of ``binary_array``."""
    data, offsets = flatten_bytes(column)
    return data.view(dtype), offsets // dtype.itemsize


def pack_records(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Group records by bucket id and serialize them into binary blocks."""
    indices = np.arange(len(records))
    sorted_keys = np.sort(bucket_ids.astype(np.int64) << 32 | indices)
    block_starts = np.flatnonzero(
        mark_group_starts(sorted_keys >> 32, indices // _BLOCK_RECORDS)
    )
    blocks = binary_array(
        records.take(sorted_keys & 0xFFFFFFFF), np.append(block_starts, len(records))
    )
    return pa.record_batch(
        {"bucket": sorted_keys[block_starts] >> 32, "records": blocks}
    )


def unpack_records(blocks: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Deserialize all blocks into a single read-only array of records."""
    if not len(blocks):
        return np.zeros(0, dtype)
    return flatten_binary_array(pa.table(blocks)["records"].combine_chunks(), dtype)[0]
