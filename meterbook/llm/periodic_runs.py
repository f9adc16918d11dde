"""Find and collapse periodic runs: consecutively repeated word sequences, common in crawled and generated text.

Adjacent suffixes in a text's suffix array are merged in order of decreasing longest common prefix (LCP), as in
Kruskal's algorithm, and each union-find component keeps its positions sorted. Two positions that become adjacent in a
union have exactly that union's LCP. If their distance is at most the LCP, the words between them repeat, and there is
no shorter period, since that would put another position between them. The run starts at the pair whose preceding words
differ, so each run is found exactly once, regardless of its period.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline

from meterbook.llm.arrays import (
    Words,
    mark_group_starts,
    iter_chunks,
    nest_struct_lists,
    factorize_pairs,
    extract_byte_ranges,
    offsets_to_row_ids,
    split_on_whitespace,
    struct_array,
)
from meterbook.llm.frames import text_column, with_struct_fields
from meterbook.llm.spans import find_overlaps, remove_word_ranges
from meterbook.llm.suffixes import SuffixUnionFind, build_lcp_array, build_suffix_array

_RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"
_UNIONS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class PeriodicityConfig:
    """Thresholds for a run: it must span at least ``min_words`` words and ``min_repeats`` times its smallest period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2 or self.min_words < 2:
            raise ValueError("A run repeats at least twice, and has at least two words")

    def min_overlap(self, period: int | np.ndarray) -> np.ndarray:
        """Return the minimum LCP between the suffix at a run's start and the suffix one period later."""
        return np.maximum(self.min_words, self.min_repeats * period) - period


def find_runs(words: Words, periodicity: PeriodicityConfig) -> tuple[np.ndarray, ...]:
    """Return the row, start, length and period of every run in the texts, sorted by row, start and period."""
    num_texts = len(words.offsets) - 1
    word_ids = (
        extract_byte_ranges(words.data, words.starts, words.ends)
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Give each text its own word ids and end sentinel, so that all texts can share one suffix array.
    sequence = np.insert(
        factorize_pairs(offsets_to_row_ids(words.offsets), word_ids),
        words.offsets[1:],
        -1 - np.arange(num_texts),
    )
    text_offsets = words.offsets + np.arange(num_texts + 1)

    union_find = SuffixUnionFind()
    runs = []
    unions = _find_suffix_unions(sequence, periodicity)
    for batch_start in range(0, len(unions), _UNIONS_PER_BATCH):
        candidates = [
            (left, right - left, lcp)
            for suffix_a, suffix_b, lcp in unions[
                batch_start : batch_start + _UNIONS_PER_BATCH
            ].tolist()
            for left, right in union_find.unite(suffix_a, suffix_b)
            if right - left <= lcp
        ]
        start, period, lcp = (
            candidates := np.array(candidates, np.int64).reshape(-1, 3)
        ).T
        is_run_start = sequence[start - 1] != sequence[start + period - 1]
        runs += candidates[
            is_run_start & (lcp >= periodicity.min_overlap(period))
        ].tolist()
    start, period, lcp = np.array(sorted(runs), np.int64).reshape(-1, 3).T
    row = np.searchsorted(text_offsets, start, "right") - 1
    return row, start - text_offsets[row], period + lcp, period


def _find_suffix_unions(
    sequence: np.ndarray, periodicity: PeriodicityConfig
) -> np.ndarray:
    """Return rows of two adjacent suffixes and their LCP, by decreasing LCP, omitting those that cannot yield a run.

    Pairs below the minimum LCP of any run are dropped. A component formed by the remaining pairs is skipped if all its
    suffixes are preceded by the same word, or if its two closest positions are too far apart for its maximum LCP.
    """
    suffix_array = build_suffix_array(sequence)
    lcp = build_lcp_array(sequence, suffix_array)
    edges = np.flatnonzero(
        lcp >= periodicity.min_overlap(np.arange(1, periodicity.min_words)).min()
    )
    suffix_a = suffix_array[edges]
    suffix_b = suffix_array[edges + 1]
    lcp = lcp[edges]
    is_component_start = mark_group_starts(edges - np.arange(len(edges)))
    component_starts = np.flatnonzero(is_component_start)
    component_ids = np.cumsum(is_component_start) - 1

    packed_positions = np.sort(
        np.append(
            component_ids << 32 | suffix_b,
            component_ids[component_starts] << 32 | suffix_a[component_starts],
        )
    )
    min_distance = np.minimum.reduceat(
        np.diff(packed_positions)[~mark_group_starts(packed_positions >> 32)[1:]],
        component_starts,
    )
    is_left_maximal = np.logical_or.reduceat(
        sequence[suffix_a - 1] != sequence[suffix_b - 1], component_starts
    )
    may_contain_run = is_left_maximal & (
        (periodicity.min_repeats - 1) * min_distance
        <= np.maximum.reduceat(lcp, component_starts)
    )
    unions = np.column_stack([suffix_a, suffix_b, lcp])[may_contain_run[component_ids]]
    return unions[np.argsort(-unions[:, 2], kind="stable")]


def _collapse_texts(texts: pa.Array, periodicity: PeriodicityConfig) -> pa.StructArray:
    words = split_on_whitespace(texts)
    row, start, length, period = find_runs(words, periodicity)
    removed_row, removed_start, removed_end = find_overlaps(
        row, start + period, start + length
    )
    return struct_array(
        text=remove_word_ranges(texts, words, removed_row, removed_start, removed_end),
        runs=nest_struct_lists(
            len(texts), row, start=start, length=length, period=period
        ),
        n_words=np.diff(words.offsets),
        removed_words=np.bincount(
            removed_row, removed_end - removed_start, len(texts)
        ).astype(np.int64),
    )


def collapse_runs(
    docs: DataFrame, periodicity: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Remove the words after the first period of each run from ``text``, keeping all rows and columns.

    Adds or replaces ``runs`` (start, length, period; sorted by start, then period), ``n_words`` and ``removed_words``,
    which all refer to the original text. Words are split on ASCII whitespace, compared exactly and indexed from 0.
    Runs are maximal, and may overlap or be nested. Each word is removed with its trailing whitespace; all other bytes
    are preserved. A null text stays null and has no runs.

    Rows are processed independently, without a shuffle, so ids and duplicate rows have no effect, and empty input
    produces empty output. Texts are never truncated, and memory use is linear in a text's word count.
    """

    @arrow_udf(f"text string, runs {_RUNS_TYPE}, n_words long, removed_words long")
    def collapse(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_collapse_texts(texts[rows], periodicity) for rows in iter_chunks(texts)]
        )

    return with_struct_fields(docs, collapse(text_column()), collapse.returnType.names)


def find_periodic_runs(
    docs: DataFrame, periodicity: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Return one row per run found by ``collapse_runs``, with ``doc_id``, ``start``, ``length`` and ``period``."""
    return collapse_runs(docs.select("doc_id", "text"), periodicity).select(
        "doc_id", inline("runs")
    )
