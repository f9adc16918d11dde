"""Find and remove exact and near-duplicate passages across documents.

``passage_leads`` generates candidates from min-hash collisions between compact windows, and ``passage_checks`` verifies
them against the text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, expr, inline, row_number, struct

from meterbook.llm.arrays import (
    iter_chunks,
    flatten_struct_lists,
    nest_struct_lists,
    split_on_whitespace,
    struct_array,
)
from meterbook.llm.frames import (
    broadcast_if_small,
    document_key,
    materialize,
    settled,
    unique_column_name,
    text_column,
    with_struct_fields,
)
from meterbook.llm.keyed_places import TEXT_KEY_COLUMNS
from meterbook.llm.passage_checks import (
    TILE_SHINGLES,
    find_exact_repeats,
    find_family_repeats,
    verify_candidates,
    with_shingles,
)
from meterbook.llm.passage_leads import RepeatConfig, find_leads
from meterbook.llm.spans import find_overlaps, remove_word_ranges


@settled
def repeated_passages(
    docs: DataFrame, repeats: RepeatConfig = RepeatConfig(), tile: int = TILE_SHINGLES
) -> DataFrame:
    """Return one row per passage that also occurs in a document with a smaller id.

    The output columns are ``doc``, ``start``, ``end``, ``source_id`` and ``similarity``. Words are split on ASCII
    whitespace, compared ignoring ASCII case and indexed from 0; ``end`` is exclusive. Passages may overlap but are
    never nested, and among identical ranges the one with the smallest ``source_id`` is kept.

    Repeats within one id are ignored, including duplicate rows; different texts with the same id are each searched.
    Null ids and null or short texts are skipped. Long texts are not truncated. Empty input produces empty output.
    """
    texts = (
        docs.select(document_key().alias("doc"), text_column())
        .select("doc.*", "text")
        .dropna()
    )
    leads = find_leads(texts, repeats)
    shingled = with_shingles(
        texts.join(
            broadcast_if_small(leads.select(TEXT_KEY_COLUMNS)),
            TEXT_KEY_COLUMNS,
            "left_semi",
        ),
        repeats,
    )
    deduplicated = shingled.withColumn(
        "copy",
        row_number().over(
            Window.partitionBy(TEXT_KEY_COLUMNS).orderBy(TEXT_KEY_COLUMNS)
        ),
    ).where("copy = 1")
    leads = materialize(leads.join(deduplicated.drop("copy"), TEXT_KEY_COLUMNS))
    segments = materialize(verify_candidates(leads, repeats))
    passages = segments.select(*TEXT_KEY_COLUMNS, inline("found"), "source_id")
    if repeats.exact_pass:
        passages = passages.unionByName(
            materialize(
                find_exact_repeats(leads, _collect_covered_spans(passages), repeats)
            )
        )
    passages = passages.unionByName(
        find_family_repeats(segments, _collect_covered_spans(passages), repeats, tile)
    )
    return _drop_nested_passages(passages).select(
        struct(*TEXT_KEY_COLUMNS).alias("doc"),
        "start",
        "end",
        "source_id",
        "similarity",
    )


def remove_repeated_passages(
    docs: DataFrame, repeats: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove the ``repeated_passages`` and their trailing whitespace from ``text``, keeping all rows and columns.

    Adds or replaces ``n_words`` (counted before removal), ``removed_words``, ``removed`` (the disjoint word ranges) and
    ``is_source``, which flags documents that are the source of another document's passage. The first document to
    contain a passage keeps it. Texts without repeated passages, including nulls, are unchanged.
    """

    @arrow_udf(
        "text string, n_words long, removed_words long, removed array<struct<start: long, end: long>>"
    )
    def remove_passages(
        texts: pa.Array, text_hashes: pa.Array, passages: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                _cut_passages(texts[rows], text_hashes[rows], passages[rows])
                for rows in iter_chunks(texts)
            ]
        )

    annotations = repeated_passages(docs, repeats).selectExpr(
        "stack(2, doc.doc_id, struct(start, end, doc.text_hash), source_id, NULL) AS (doc_id, passage)"
    )
    annotations = materialize(annotations.distinct())
    temp_name = unique_column_name(docs, "passages")
    summary_expr = "struct(doc_id, collect_list(passage) AS passages, any(passage IS NULL) AS is_source)"
    summaries = (
        annotations.groupBy("doc_id")
        .agg(expr(summary_expr).alias(temp_name))
        .drop("doc_id")
    )
    summary_col = col(temp_name)
    joined = docs.join(
        broadcast_if_small(summaries.hint("rebalance"), annotations),
        col("doc_id") == summary_col.doc_id,
        "left",
    )
    cleaned = with_struct_fields(
        joined,
        remove_passages(text_column(), document_key().text_hash, summary_col.passages),
        remove_passages.returnType.names,
    )
    return cleaned.withColumn("is_source", summary_col.is_source.eqNullSafe(True)).drop(
        temp_name
    )


def _collect_covered_spans(passages: DataFrame) -> DataFrame:
    return passages.groupBy(TEXT_KEY_COLUMNS).agg(
        expr("collect_set(struct(start, end)) AS covered")
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    window = Window.partitionBy(TEXT_KEY_COLUMNS).orderBy(
        "start", desc("end"), "source_id", desc("similarity")
    )
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reached", max_previous_end)
        .where("end > nvl(reached, 0)")
        .drop("reached")
    )


def _cut_passages(
    texts: pa.Array, text_hashes: pa.Array, passages: pa.Array
) -> pa.StructArray:
    """Remove passages from each text, skipping those found in a different text (by hash) with the same id."""
    words = split_on_whitespace(texts)
    row, start, end, passage_text_hash = flatten_struct_lists(passages)
    is_same_text = passage_text_hash == text_hashes.to_numpy()[row]
    row, start, end = find_overlaps(
        row[is_same_text], start[is_same_text], end[is_same_text]
    )
    return struct_array(
        text=remove_word_ranges(texts, words, row, start, end),
        n_words=np.diff(words.offsets),
        removed_words=np.bincount(row, end - start, len(texts)).astype(np.int64),
        removed=nest_struct_lists(len(texts), row, start=start, end=end),
    )
