"""Verify candidate passages against their source text, by exact match, and against other candidates of that source.

Each text is sliced once into *segments*, one per candidate. Segments with the same source (the first document to
contain their joined windows) form a *source group*, so any two segments that share a joined window are in the same
group. Nearly all segments match their source, so a passage shared by a million documents takes linear work. However,
the source may contain only a fragment or a distant variant. A segment that still has an uncovered min-hash is then
scored as a *query* against all distinct segments of its group (the *references*), in tiles of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from meterbook.llm.alignment import find_best_matching_rows, find_similar_spans
from meterbook.llm.arrays import (
    iter_chunks,
    flatten_struct_lists,
    flatten_lists,
    hash_ngrams,
    nest_struct_lists,
    lengths_to_offsets,
    expand_ranges,
    rolling_hashes,
    offsets_to_row_ids,
    splitmix64,
    hash_words,
)
from meterbook.llm.frames import broadcast_if_small, materialize
from meterbook.llm.keyed_places import (
    TEXT_KEY_COLUMNS,
    build_position_records,
    partition_by_key,
    iter_shared_records,
)
from meterbook.llm.packing import (
    BLOCK_SCHEMA,
    binary_array,
    estimate_bucket_count,
    flatten_binary_array,
)
from meterbook.llm.passage_leads import SOURCE_KEY_COLUMNS, RepeatConfig
from meterbook.llm.spans import find_overlaps
from meterbook.operators.keyed import semi_join, anti_join, skew_join

# Target shingle counts for each side of a tile, and for each block verified against one copy of its source.
TILE_SHINGLES = 500_000
_BLOCK_SHINGLES = 50_000

# Shingle lists are stored as binary values of packed 32-bit hashes.
_SHINGLE_DTYPE = np.dtype(np.int32)
_SHINGLE_COUNT_EXPR = f"length(shingles) DIV {_SHINGLE_DTYPE.itemsize}"

_SPANS_TYPE = "array<struct<start: long, end: long, similarity: double>>"
_PASSAGE_SCHEMA = "doc_id long, text_hash long, start long, end long, similarity double, source_id long"


def with_shingles(texts: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Return the key columns of each text and a binary ``shingles`` column of its shingle hashes."""

    def encode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            shingles, offsets = hash_ngrams(
                *hash_words(chunk["text"]), repeats.shingle_words
            )
            yield chunk.select(TEXT_KEY_COLUMNS).append_column(
                "shingles", binary_array(shingles.astype(_SHINGLE_DTYPE), offsets)
            )

    return texts.mapInArrow(
        encode_shingles, "doc_id long, text_hash long, shingles binary"
    )


def verify_candidates(leads: DataFrame, repeats: RepeatConfig) -> DataFrame:
    """Return one row per candidate, with its segment and the spans that match its source in ``found``.

    ``leads`` must be materialized and have a ``shingles`` column.
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch(batches, 4 * _BLOCK_SHINGLES):
            candidates, offsets = flatten_lists(chunk["candidates"])
            row, start, end = offsets_to_row_ids(offsets), *(
                candidates.field(name).to_numpy() for name in ("start", "end")
            )
            segments = binary_array(
                *_slice_lists(_flatten_shingles(chunk["shingles"]), row, start, end)
            )
            yield chunk.select(TEXT_KEY_COLUMNS).take(row).append_column(
                "lead", candidates
            ).append_column("shingles", segments)

    def verify_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _verify_against_sources(batch[rows], repeats)
                for rows in iter_chunks(batch["size"], _BLOCK_SHINGLES)
            )

    candidate_type = leads.schema["candidates"].dataType.elementType.simpleString()
    with_candidates = leads.where("size(candidates) > 0").drop("suspects")
    segments = with_candidates.mapInArrow(
        extract_segments,
        f"doc_id long, text_hash long, lead {candidate_type}, shingles binary",
    )
    segments = segments.select(*TEXT_KEY_COLUMNS, "lead.*", "shingles")
    block_counts = leads.select(inline("candidates")).groupBy(SOURCE_KEY_COLUMNS)
    block_counts = block_counts.agg(
        _block_count("end - start", _BLOCK_SHINGLES).alias("blocks")
    )
    blocks = (
        skew_join(
            segments, materialize(block_counts.where("blocks > 1")), SOURCE_KEY_COLUMNS
        )
        .groupBy(
            *SOURCE_KEY_COLUMNS,
            pmod(xxhash64(*TEXT_KEY_COLUMNS, "start"), coalesce("blocks", lit(1))),
        )
        .agg(
            collect_list(struct(*segments.columns)).alias("pieces"),
            F.sum(F.expr(_SHINGLE_COUNT_EXPR)).alias("size"),
        )
    )
    sources = leads.select(*TEXT_KEY_COLUMNS, "shingles").toDF(
        *SOURCE_KEY_COLUMNS, "source"
    )
    schema = f"""doc_id long, text_hash long, source_id long, source_hash long, start long, marks array<long>,
        shingles binary, found {_SPANS_TYPE}"""
    return (
        blocks.join(sources, SOURCE_KEY_COLUMNS)
        .select("pieces", "size", "source")
        .mapInArrow(verify_blocks, schema)
    )


def find_exact_repeats(
    leads: DataFrame, covered: DataFrame, repeats: RepeatConfig
) -> DataFrame:
    """Find passages in the ``suspects`` ranges that are not fully ``covered`` and occur verbatim in an earlier text."""
    num_buckets = estimate_bucket_count(
        leads.select(inline("suspects")), F.expr("end - start")
    )

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch(batches, TILE_SHINGLES):
            shingles, offsets = _flatten_shingles(chunk["shingles"])
            needs_check = np.zeros(len(shingles), bool)
            row, start, end = flatten_struct_lists(chunk["suspects"])
            needs_check[expand_ranges(offsets[row] + start, end - start)] = True
            row, start, end = find_overlaps(*flatten_struct_lists(chunk["covered"]))
            needs_check[
                expand_ranges(offsets[row] + start, end - start - repeats.min_words + 1)
            ] = False
            starts = np.flatnonzero(needs_check)
            row = np.searchsorted(offsets, starts, "right") - 1
            keys = rolling_hashes(
                splitmix64(shingles.astype(np.uint64)), repeats.width
            )[starts]
            yield partition_by_key(
                build_position_records(
                    chunk, row, key=keys.view(np.int64), place=starts - offsets[row]
                ),
                num_buckets,
            )

    def filter_shared_keys(
        bucket: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in iter_shared_records(bucket):
            yield pa.record_batch(
                {
                    name: records[name].astype(np.int64)
                    for name in ("key", *TEXT_KEY_COLUMNS, "place")
                }
            )

    suspects = (
        leads.where("size(suspects) > 0")
        .drop("candidates")
        .join(covered, TEXT_KEY_COLUMNS, "left")
    )
    by_key = suspects.mapInArrow(fingerprint, BLOCK_SCHEMA).groupBy("bucket")
    repeated = materialize(
        by_key.applyInArrow(
            filter_shared_keys, "key long, doc_id long, text_hash long, place long"
        )
    )
    run_starts_expr = (
        "filter(places, (place, i) -> NOT get(places, i - 1) <=> place - 1)"
    )
    run_ends_expr = "filter(places, (place, i) -> NOT get(places, i + 1) <=> place + 1)"
    passage_expr = f"named_struct('start', first, 'end', last + {repeats.min_words}, 'similarity', 1D)"
    return (
        skew_join(
            repeated,
            repeated.groupBy("key").agg(F.min("doc_id").alias("source_id")),
            ["key"],
            "inner",
        )
        .where("source_id < doc_id")
        .groupBy(*TEXT_KEY_COLUMNS, "source_id")
        .agg(sort_array(collect_set("place")).alias("places"))
        .selectExpr(
            *TEXT_KEY_COLUMNS,
            f"inline(zip_with({run_starts_expr}, {run_ends_expr}, (first, last) -> {passage_expr}))",
            "source_id",
        )
    )


def find_family_repeats(
    segments: DataFrame,
    covered: DataFrame,
    repeats: RepeatConfig,
    tile_size: int = TILE_SHINGLES,
) -> DataFrame:
    """Find passages that match another segment of their source group better than they match the group's source."""
    covers_expr = f"span.start <= mark AND mark + {repeats.shingle_words} <= span.end"
    overlapping_spans = F.expr(
        f"filter(covered, span -> span.end > start AND span.start < start + {_SHINGLE_COUNT_EXPR})"
    )

    def filter_uncovered(df: DataFrame, spans_col: str) -> DataFrame:
        return df.where(
            f"exists(marks, mark -> exists({spans_col}, span -> {covers_expr}) IS NOT TRUE)"
        )

    queries = skew_join(
        filter_uncovered(segments, "found"), covered, TEXT_KEY_COLUMNS
    ).withColumn("covered", overlapping_spans)
    queries = materialize(
        filter_uncovered(queries, "covered").select(
            *SOURCE_KEY_COLUMNS, *TEXT_KEY_COLUMNS, "start", "shingles", "covered"
        )
    )
    references = segments.join(
        broadcast_if_small(materialize(queries.select(SOURCE_KEY_COLUMNS).distinct())),
        SOURCE_KEY_COLUMNS,
        "left_semi",
    )
    # Group by a struct: the plain key columns would reuse the join's partitioning and stop Spark from splitting a skewed partition.
    references = references.groupBy(
        struct(*SOURCE_KEY_COLUMNS).alias("family"), "shingles"
    ).agg(F.min("doc_id").alias("doc_id"))
    references = references.select("family.*", "shingles", "doc_id")
    group_segments = materialize(
        queries.unionByName(references, allowMissingColumns=True).withColumn(
            "size", F.expr(_SHINGLE_COUNT_EXPR)
        )
    )

    def sort_and_verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(
            tile.sort_by(
                [("doc_id", "ascending"), ("size", "ascending")]
            ).combine_chunks(),
            repeats,
        )

    tiled = _assign_tiles(
        _prune_unmatchable(group_segments, repeats, tile_size), tile_size
    )
    return tiled.groupBy(
        *SOURCE_KEY_COLUMNS, "seeking_block", "offered_block"
    ).applyInArrow(sort_and_verify, _PASSAGE_SCHEMA)


def _block_count(size_expr: str, block_size: int) -> Column:
    return ceil(F.sum(F.expr(size_expr)) / block_size)


def _count_blocks_per_side(segments: DataFrame, tile_size: int) -> DataFrame:
    """Count each source group's query (``seeking``) and reference (``offered``) blocks. Only queries have a ``start``."""
    size_exprs = {
        "seeking": "if(start IS NULL, 0, size)",
        "offered": "if(start IS NULL, size, 0)",
    }
    return segments.groupBy(SOURCE_KEY_COLUMNS).agg(
        *[
            _block_count(expr, tile_size).alias(side)
            for side, expr in size_exprs.items()
        ]
    )


def _prune_unmatchable(
    segments: DataFrame, repeats: RepeatConfig, tile_size: int
) -> DataFrame:
    """In groups with multiple query blocks, keep only segments that share enough shingles to contain a passage.

    This is a necessary condition for any match, and avoids pairwise comparison of texts that only share a line.
    """
    if (
        large_groups := materialize(
            _count_blocks_per_side(segments, tile_size).where("seeking > 1")
        )
    ).isEmpty():
        return segments
    in_large_groups = semi_join(segments, large_groups, SOURCE_KEY_COLUMNS).withColumn(
        "piece", xxhash64(*SOURCE_KEY_COLUMNS, "shingles")
    )
    itemsize = _SHINGLE_DTYPE.itemsize
    shingles = F.expr(
        f"transform(sequence(0, size - 1), at -> hash(substring(shingles, {itemsize} * at + 1, {itemsize})))"
    )
    positions = in_large_groups.select(
        xxhash64(*SOURCE_KEY_COLUMNS).alias("family"),
        "doc_id",
        "piece",
        posexplode(shingles),
    )
    shared_shingles = (
        positions.groupBy("family", "col")
        .agg(F.expr("min(doc_id) < max(doc_id) AS is_common"))
        .where("is_common")
    )
    matchable = (
        semi_join(positions, shared_shingles, ["family", "col"])
        .groupBy("piece")
        .agg(sort_array(collect_set("pos")).alias("places"))
        .withColumn(
            "reach",
            F.expr(
                f"transform(places, (at, i) -> get(places, i + {repeats.min_shared - 1}) - at)"
            ),
        )
        .where(array_min("reach") < repeats.width)
    )
    return materialize(
        anti_join(segments, large_groups, SOURCE_KEY_COLUMNS).unionByName(
            semi_join(in_large_groups, matchable, ["piece"]).drop("piece")
        )
    )


def _assign_tiles(segments: DataFrame, tile_size: int) -> DataFrame:
    """Hash each segment to one block of its own side, and replicate it across all blocks of the other side."""
    tiled = skew_join(
        segments,
        materialize(
            _count_blocks_per_side(segments, tile_size).where(
                "seeking > 1 OR offered > 1"
            )
        ),
        SOURCE_KEY_COLUMNS,
    )
    for side, is_own_side in (
        ("seeking", "start IS NOT NULL"),
        ("offered", "start IS NULL"),
    ):
        count_expr = f"greatest({side}, 1)"
        blocks_expr = f"if({is_own_side}, array(pmod(xxhash64(doc_id, shingles), {count_expr})), sequence(0, {count_expr} - 1))"
        tiled = tiled.withColumn(f"{side}_block", explode(F.expr(blocks_expr)))
    return tiled


def _flatten_shingles(shingles: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return flatten_binary_array(shingles, _SHINGLE_DTYPE)


def _rebatch(
    batches: Iterator[pa.RecordBatch], target_shingles: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``target_shingles`` shingles."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunks(
            batch["shingles"], target_shingles * _SHINGLE_DTYPE.itemsize
        )
    )


def _slice_lists(
    lists: tuple, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Slice flattened lists, clipping each range to its row's length, and return the new values and offsets."""
    values, offsets = lists
    lengths = np.maximum(np.minimum(ends, np.diff(offsets)[rows]) - starts, 0)
    return values[expand_ranges(offsets[rows] + starts, lengths)], lengths_to_offsets(
        lengths
    )


def _verify_against_sources(
    blocks: pa.RecordBatch, repeats: RepeatConfig
) -> pa.RecordBatch:
    segments, offsets = flatten_lists(blocks["pieces"])
    segments = pa.RecordBatch.from_struct_array(segments)
    segment_start, diagonal, source_start, source_end = (
        segments[name].to_numpy()
        for name in ("start", "diagonal", "source_start", "source_end")
    )
    source_slices = _slice_lists(
        _flatten_shingles(blocks["source"]),
        offsets_to_row_ids(offsets),
        source_start,
        source_end,
    )
    thresholds = repeats.width, repeats.similarity
    row, start, end, similarity = find_similar_spans(
        _flatten_shingles(segments["shingles"]),
        source_slices,
        segment_start + diagonal - source_start,
        *thresholds,
    )
    spans = {
        "start": segment_start[row] + start,
        "end": segment_start[row] + end + repeats.shingle_words - 1,
        "similarity": similarity,
    }
    result = segments.select(
        [*TEXT_KEY_COLUMNS, *SOURCE_KEY_COLUMNS, "start", "marks", "shingles"]
    )
    return result.append_column("found", nest_struct_lists(len(segments), row, **spans))


def _verify_tile(tile: pa.Table, repeats: RepeatConfig) -> pa.Table:
    """Verify each uncovered subsequence of a query against the earlier reference that contains the most of it."""
    tile, extra_words = tile.to_batches()[0], repeats.shingle_words - 1
    doc_ids = tile["doc_id"].to_numpy()
    segment_start = tile["start"].fill_null(-1).to_numpy()
    _, offsets = segments = _flatten_shingles(tile["shingles"])
    needs_check = np.repeat(segment_start >= 0, np.diff(offsets))
    row, start, end = flatten_struct_lists(tile["covered"])
    start, end = (
        np.clip(bound - segment_start[row], 0, np.diff(offsets)[row])
        for bound in (start, end - extra_words)
    )
    needs_check[expand_ranges(offsets[row] + start, end - start)] = False

    num_earlier_rows = np.searchsorted(doc_ids, doc_ids)
    best_matches = find_best_matching_rows(
        *segments,
        needs_check,
        segment_start < 0,
        num_earlier_rows,
        repeats.width,
        repeats.min_shared,
    )
    row, first, last, ref_row, diagonal = best_matches
    (start, end), (ref_start, ref_end) = (
        repeats.widened(first + shift, last + shift + repeats.min_words)
        for shift in (0, diagonal)
    )
    matches = [(row[:0], row[:0], row[:0], np.zeros(0))]
    for chunk in iter_chunks(
        pa.array(end - start), _BLOCK_SHINGLES, frees_memory=False
    ):
        query_slices = _slice_lists(segments, row[chunk], start[chunk], end[chunk])
        ref_slices = _slice_lists(
            segments, ref_row[chunk], ref_start[chunk], ref_end[chunk]
        )
        pair, *span = find_similar_spans(
            query_slices,
            ref_slices,
            (start + diagonal - ref_start)[chunk],
            repeats.width,
            repeats.similarity,
        )
        matches.append((chunk.start + pair, *span))
    pair, span_start, span_end, similarity = map(np.concatenate, zip(*matches))
    base_offset = (segment_start[row] + start)[pair]
    text_keys = {name: tile[name].take(row[pair]) for name in TEXT_KEY_COLUMNS}
    spans = {
        "start": base_offset + span_start,
        "end": base_offset + span_end + extra_words,
        "similarity": similarity,
    }
    return pa.table(text_keys | spans | {"source_id": doc_ids[ref_row[pair]]})
