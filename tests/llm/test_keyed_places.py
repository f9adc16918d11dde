from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit

from meterbook.llm.keyed_places import (
    KEY_OWNER_DTYPE,
    POSITION_DTYPE,
    first_holders,
    partition_by_key,
    iter_shared_records,
)
from meterbook.llm.packing import (
    BUCKET_RECORDS,
    estimate_bucket_count,
    pack_records,
    build_records,
    unpack_records,
)


def random_position_records(
    seed: int, size: int, dtype: np.dtype = POSITION_DTYPE, **extra_fields
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    field_bounds = {
        "key": (-300, 300),
        "doc_id": (-2, 3),
        "text_hash": (-1, 1),
        "place": (0, 2),
    }
    return build_records(
        dtype,
        size,
        **{name: rng.integers(*bounds, size) for name, bounds in field_bounds.items()},
        **extra_fields,
    )


def group_by_bucket(batches: list[pa.RecordBatch]) -> dict[int, pa.Table]:
    blocks = pa.Table.from_batches(batches)
    return {
        bucket: blocks.filter(pc.field("bucket") == bucket)
        for bucket in blocks["bucket"].unique().to_pylist()
    }


@pytest.mark.parametrize("size", [0, 1, 30_000])
def test_pack_and_unpack_round_trip_records_by_bucket(size):
    records = random_position_records(1, size)
    buckets = group_by_bucket([pack_records(records, records["key"] % 3)])
    assert set(buckets) == set(records["key"] % 3)
    for bucket, blocks in buckets.items():
        assert (
            unpack_records(blocks, POSITION_DTYPE).tolist()
            == records[records["key"] % 3 == bucket].tolist()
        )


@pytest.mark.parametrize("at_once", [1, 10_000])
def test_shared_keys_match_brute_force_regardless_of_buffer_size(at_once):
    batches = [random_position_records(seed, 150) for seed in range(8)]
    doc_ids_by_key = defaultdict(set)
    positions = {record[:4] for batch in batches for record in batch.tolist()}
    for key, doc_id, *_ in positions:
        doc_ids_by_key[key].add(doc_id)
    buckets = group_by_bucket(
        [partition_by_key(batch, 5) for batch in batches]
    ).values()
    shared_chunks = [
        chunk
        for blocks in buckets
        for chunk in iter_shared_records(blocks.to_batches(), at_once=at_once)
    ]
    expected = {
        position for position in positions if len(doc_ids_by_key[position[0]]) > 1
    }
    assert (
        {record[:4] for record in np.concatenate(shared_chunks).tolist()}
        == expected
        != positions
    )


def test_hot_key_is_spread_across_all_buckets():
    records = build_records(POSITION_DTYPE, 20_000, key=7, doc_id=np.arange(20_000))
    sizes = [
        len(unpack_records(blocks, POSITION_DTYPE))
        for blocks in group_by_bucket([partition_by_key(records, 20)]).values()
    ]
    assert sum(sizes) == 20_000 and max(sizes) < 1200


def test_merged_partial_key_owners_match_global_result():
    partitions = [
        random_position_records(n, 300, KEY_OWNER_DTYPE, places=1, asker=n)
        for n in range(4)
    ]
    positions_by_key = defaultdict(list)
    for key, *position in np.concatenate(partitions)[
        ["key", "doc_id", "text_hash", "place"]
    ].tolist():
        positions_by_key[key].append(tuple(position))
    owners, _ = first_holders(
        np.concatenate(
            [records[is_first] for records, is_first in map(first_holders, partitions)]
        )
    )
    assert sorted(owners.tolist()) == sorted(
        (
            key,
            *min(positions_by_key[key]),
            len({position[0] for position in positions_by_key[key]}) > 1,
            min(len(positions_by_key[key]), 3),
            partition_id,
        )
        for partition_id, partition in enumerate(partitions)
        for key in set(partition["key"].tolist())
    )


def test_bucket_count_scales_with_record_count(spark):
    assert estimate_bucket_count(spark.range(1000), lit(BUCKET_RECORDS)) == 1000
    assert estimate_bucket_count(spark.range(0), lit(1)) > 0
