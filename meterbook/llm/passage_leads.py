"""Generate candidates for passages shared between documents, using compact windows.

Tokens are word shingles. For each hash function, a Cartesian tree groups all subsequences with the same min-hash into
one compact window, so a text has about two windows per passage length. Windows shared with another document are
interval-joined across ``min_hashes`` hash functions, and each joined window is mapped to its *owner*, the first
document that contains it.

Windows are shuffled in packed blocks, first by key and then by text. Joined windows are never shuffled: each bucket of
texts looks up the owner once per distinct key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from meterbook.llm.arrays import (
    mark_group_starts,
    iter_chunks,
    flatten_struct_lists,
    hash_ngrams,
    list_array,
    hash_multipliers,
    nest_struct_lists,
    lengths_to_offsets,
    hash_words,
)
from meterbook.llm.compact_windows import (
    chain_collisions,
    compact_windows,
    join_compact_windows,
)
from meterbook.llm.frames import materialize, settled
from meterbook.llm.keyed_places import (
    KEY_OWNER_DTYPE,
    POSITION_DTYPE,
    TEXT_KEY_COLUMNS,
    distinct,
    first_holders,
    build_position_records,
    partition_by_key,
    iter_shared_records,
    hash_text_keys,
)
from meterbook.llm.packing import (
    BLOCK_SCHEMA,
    estimate_bucket_count,
    assign_buckets,
    pack_records,
    unpack_records,
)
from meterbook.llm.spans import find_overlaps

# Key columns that identify the source (earlier) text of a pair.
SOURCE_KEY_COLUMNS = ["source_id", "source_hash"]

# A compact window: its min-hash, the position of that token, and its first and last start positions.
_WINDOW_DTYPE = np.dtype([*POSITION_DTYPE.descr, ("first", "i4"), ("last", "i4")])
# Duplicate keys within this many bytes of input are detected map-side, before the shuffle.
_COMBINED_BYTES = 8 << 20
_WINDOWS_PER_BATCH = 100_000
# Estimated bytes per word, including its space, for sizing buckets. One-byte words make a bucket 3x its target size.
_WORD_BYTES = 6


@dataclass(frozen=True)
class RepeatConfig:
    """Thresholds for repeated passages. A candidate must collide on ``min_hashes`` of the ``hashes`` hash functions.

    ``exact_pass`` also compares whole subsequences, which guarantees that no exact repeat across documents is missed.
    """

    min_words: int = 50
    similarity: float = 0.75
    shingle_words: int = 5
    hashes: int = 4
    min_hashes: int = 2
    exact_pass: bool = True

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.min_hashes <= self.hashes
        ):
            raise ValueError(
                "A passage needs at least one shingle, and a candidate at least one of the hashes"
            )

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """Minimum number of shingles, out of ``width``, that a similar passage must share."""
        return ceil(self.similarity * self.width)

    def widened(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad word ranges to fit the longest gap they can bridge, plus a fragment too short to be detected alone."""
        max_gap = (
            (end - start + self.min_words) * (1 - self.similarity) / self.similarity
        )
        padding = np.ceil(max_gap).astype(np.int64) + self.min_words
        return np.maximum(start - padding, 0), end + padding


@settled
def find_leads(texts: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Return the ranges to verify for each text that shares joined windows with another.

    ``candidates`` holds the word ranges spanned by chains of windows with the same owner, both in the text and in that
    source, padded so that verification can find their boundaries. Each has a ``diagonal`` (its alignment offset) and
    ``marks``, the positions of its min-hashes that also occur in other documents besides the pair. ``suspects`` holds
    the ranges of start positions whose joined windows are all shared.
    """
    windows_per_byte = 2 * repeats.hashes / (repeats.width + 1) / _WORD_BYTES
    num_buckets = estimate_bucket_count(texts, octet_length("text") * windows_per_byte)

    def build_owner_requests(windows: pa.Table) -> pa.Table:
        bucket_texts, (row, key, position, _, _) = _join_bucket_windows(
            windows, repeats
        )
        bucket_id = windows["bucket"][0].as_py()
        owners, is_first = first_holders(
            build_position_records(
                bucket_texts,
                row,
                KEY_OWNER_DTYPE,
                key=key,
                place=position,
                places=1,
                asker=bucket_id,
            )
        )
        owners = owners.compress(is_first)
        return pa.table(
            pack_records(owners, assign_buckets(owners["key"], num_buckets))
        )

    def resolve_owners(requests: pa.Table) -> pa.Table:
        owners, _ = first_holders(unpack_records(requests, KEY_OWNER_DTYPE))
        owners = owners.compress(owners["known"])
        return pa.table(pack_records(owners, owners["asker"]))

    def build_bucket_candidates(windows: pa.Table, responses: pa.Table) -> pa.Table:
        bucket_texts = _collect_collisions(
            *_join_bucket_windows(windows, repeats),
            unpack_records(responses, KEY_OWNER_DTYPE),
        )
        chunks = [
            bucket_texts[rows]
            for rows in iter_chunks(bucket_texts["collisions"], _WINDOWS_PER_BATCH)
        ]
        return pa.Table.from_batches(
            [_build_candidates(chunk, repeats) for chunk in chunks or [bucket_texts]]
        )

    by_text = materialize(_find_shared_windows(texts, repeats, num_buckets)).groupBy(
        "bucket"
    )
    owners = (
        by_text.applyInArrow(build_owner_requests, BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(resolve_owners, BLOCK_SCHEMA)
    )
    schema = """doc_id long, text_hash long, suspects array<struct<start: long, end: long>>,
        candidates array<struct<source_id: long, source_hash: long, diagonal: long, start: long, end: long,
            source_start: long, source_end: long, marks: array<long>>>"""
    return by_text.cogroup(owners.groupBy("bucket")).applyInArrow(
        build_bucket_candidates, schema
    )


def _find_shared_windows(
    texts: DataFrame, repeats: RepeatConfig, num_buckets: int
) -> DataFrame:
    """Return the compact windows whose min-hash also occurs in another document, as packed blocks bucketed by text."""
    multipliers = hash_multipliers(repeats.hashes)

    def iter_windows(chunk: pa.RecordBatch) -> Iterator[tuple]:
        for rows in iter_chunks(chunk["text"], frees_memory=False):
            shingles, offsets = hash_ngrams(
                *hash_words(chunk["text"][rows]), repeats.shingle_words
            )
            for row, *window in compact_windows(
                shingles, offsets, multipliers, repeats.width
            ):
                yield rows.start + row, *window

    def deduplicate(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Drop duplicate rows. They count as a single document, so their keys would never be salted."""
        _, first_indices = np.unique(
            np.column_stack(batch.select(TEXT_KEY_COLUMNS).columns),
            axis=0,
            return_index=True,
        )
        return batch if len(first_indices) == len(batch) else batch.take(first_indices)

    def bucket_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in map(deduplicate, batches)
            for rows in iter_chunks(batch["text"], _COMBINED_BYTES)
        ):
            if window_batches := list(iter_windows(chunk)):
                row, key, position, first, last = map(
                    np.concatenate, zip(*window_batches)
                )
                yield partition_by_key(
                    build_position_records(
                        chunk,
                        row,
                        _WINDOW_DTYPE,
                        key=key,
                        place=position,
                        first=first,
                        last=last,
                    ),
                    num_buckets,
                )

    def bucket_shared_by_text(
        bucket: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in iter_shared_records(bucket, _WINDOW_DTYPE):
            yield pack_records(
                records, assign_buckets(hash_text_keys(records), num_buckets)
            )

    return (
        texts.mapInArrow(bucket_by_key, BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(bucket_shared_by_text, BLOCK_SCHEMA)
    )


def _join_bucket_windows(
    blocks: pa.Table, repeats: RepeatConfig
) -> tuple[pa.RecordBatch, list[np.ndarray]]:
    """Return a bucket's text keys, and their windows joined across each combination of ``min_hashes`` hash functions."""
    windows = distinct(unpack_records(blocks, _WINDOW_DTYPE))
    _, first_indices, row = np.unique(
        hash_text_keys(windows), return_index=True, return_inverse=True
    )
    fields = (
        windows[name].astype(np.int64) for name in ("key", "place", "first", "last")
    )
    joined = join_compact_windows((row, *fields), repeats.hashes, repeats.min_hashes)
    return pa.record_batch(
        {name: windows[name][first_indices] for name in TEXT_KEY_COLUMNS}
    ), list(map(np.concatenate, zip(*joined)))


def _collect_collisions(
    texts: pa.RecordBatch, joined_windows: list[np.ndarray], owners: np.ndarray
) -> pa.RecordBatch:
    """Return the texts with joined windows whose key is in ``owners``, listing those windows in ``collisions``."""
    row, key, *window = joined_windows
    owner_index = (
        pc.index_in(key, pa.array(owners["key"].copy())).fill_null(-1).to_numpy()
    )
    matched = np.flatnonzero(owner_index >= 0)
    matched = matched[np.argsort(row[matched], kind="stable")]
    row, position, first, last = (field[matched] for field in (row, *window))
    owner = owners.take(owner_index[matched])
    source_columns = {
        name: owner[field].copy()
        for name, field in zip(SOURCE_KEY_COLUMNS, TEXT_KEY_COLUMNS)
    } | {"diagonal": owner["place"] - position}
    is_frequent = (owner["places"] > 2).view(np.int8)
    collisions = nest_struct_lists(
        len(texts),
        row,
        **source_columns,
        place=position,
        first=first,
        last=last,
        crowded=is_frequent,
    )
    return texts.append_column("collisions", collisions).take(
        row[mark_group_starts(row)]
    )


def _build_candidates(texts: pa.RecordBatch, repeats: RepeatConfig) -> pa.RecordBatch:
    row, source_id, source_hash, diagonal, position, first, last, is_frequent = (
        fields
    ) = flatten_struct_lists(texts["collisions"])
    suspect_row, start, end = find_overlaps(
        row, first, last + 1, comb(repeats.hashes, repeats.min_hashes)
    )
    suspects = nest_struct_lists(len(texts), suspect_row, start=start, end=end)

    order = np.lexsort((source_hash, source_id, row))
    order = order[source_id[order] != texts["doc_id"].to_numpy()[row[order]]]
    pair_ids = np.cumsum(
        mark_group_starts(row[order], source_id[order], source_hash[order])
    )
    chain_order, is_chain_start = chain_collisions(
        pair_ids, diagonal[order], first[order], repeats.width // 2, 2 * repeats.width
    )
    row, source_id, source_hash, diagonal, position, first, last, is_frequent = (
        field[order[chain_order]] for field in fields
    )
    chain_starts = np.flatnonzero(is_chain_start)
    chain_midpoints = (chain_starts + np.append(chain_starts[1:], len(row))) // 2
    columns = {
        "source_id": source_id[chain_starts],
        "source_hash": source_hash[chain_starts],
        "diagonal": diagonal[chain_midpoints],
    }
    for prefix, shift in (("", 0), ("source_", diagonal)):
        start = np.minimum.reduceat(first + shift, chain_starts)
        end = np.maximum.reduceat(last + shift, chain_starts)
        columns[f"{prefix}start"], columns[f"{prefix}end"] = repeats.widened(
            start, end + repeats.min_words
        )
    packed_marks = np.unique(
        (np.cumsum(is_chain_start) - 1 << 32 | position)[is_frequent > 0]
    )
    columns["marks"] = list_array(
        packed_marks & 0xFFFFFFFF,
        lengths_to_offsets(
            np.bincount(packed_marks >> 32, minlength=len(chain_starts))
        ),
    )
    candidates = nest_struct_lists(len(texts), row[chain_starts], **columns)
    return (
        texts.select(TEXT_KEY_COLUMNS)
        .append_column("suspects", suspects)
        .append_column("candidates", candidates)
    )
