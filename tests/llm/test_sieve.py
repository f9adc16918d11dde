from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterbook.llm.sieve import POSTING_DTYPE, pack_postings, drop_singleton_postings
from tests.support import collect_sorted_rows


def make_posting_blocks(
    keys: np.ndarray, num_batches: int, num_buckets: int
) -> pa.Table:
    node_batches = np.array_split(np.arange(len(keys)), num_batches)
    return pa.Table.from_batches(
        [pack_postings(nodes, keys[nodes], num_buckets) for nodes in node_batches]
    )


@pytest.mark.parametrize(("batches", "buckets"), [(1, 1), (7, 5), (300, 64)])
def test_keeps_exactly_the_postings_with_shared_keys(spark, batches, buckets):
    keys = np.random.default_rng(1).integers(-2000, 2000, 3000)
    keys[::3] = 0
    key_counts = Counter(keys.tolist())
    expected = [
        (node, key) for node, key in enumerate(keys.tolist()) if key_counts[key] > 1
    ]
    assert (
        collect_sorted_rows(
            drop_singleton_postings(
                spark.createDataFrame(make_posting_blocks(keys, batches, buckets))
            )
        )
        == expected
    )


def test_hot_key_is_spread_across_buckets():
    keys = np.arange(90_000)
    keys[::3] = 0
    bucket_sizes = Counter()
    for block in make_posting_blocks(keys, 300, 30).to_pylist():
        bucket_sizes[block["bucket"]] += len(block["records"]) // POSTING_DTYPE.itemsize
    assert max(bucket_sizes.values()) < 1.5 * len(keys) / 30


def test_empty_input_produces_no_blocks():
    assert len(make_posting_blocks(np.arange(0), 1, 4)) == 0
