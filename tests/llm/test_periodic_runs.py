import hashlib
import random
import re
from fractions import Fraction
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm.arrays import split_on_whitespace
from meterbook.llm.periodic_runs import (
    PeriodicityConfig,
    collapse_runs,
    find_runs,
    find_periodic_runs,
)
from meterbook.llm.queries import periodic_run_digests
from meterbook.llm.suffixes import SuffixUnionFind, build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LOOPS = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 7)), max_size=6
)
RECIPES = st.lists(st.tuples(LOOPS, st.integers(1, 5)), min_size=1, max_size=3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(
    words: list[str], min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Return each maximal periodic run as (start, length, period), using its smallest period."""
    token_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.concatenate([[True], token_ids[period:] != token_ids[:-period], [True]])
        )
        lengths = np.diff(boundaries) - 1 + period
        for index in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            min_period_by_span.setdefault(
                (int(boundaries[index]), int(lengths[index])), period
            )
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_digests(words: list[str]) -> tuple:
    runs = reference_runs(words)
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    digest_inputs = "".join("%d,%d,%d\n" % run for run in runs), " ".join(
        w for pos, w in enumerate(words) if pos not in removed_positions
    )
    return (
        len(runs),
        *top_run_fields,
        *(hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs),
        len(words),
        len(removed_positions),
    )


def actual_runs(
    texts: list[list[str]], config: PeriodicityConfig = PeriodicityConfig()
) -> list[tuple]:
    runs = find_runs(
        split_on_whitespace(pa.array(map(" ".join, texts), pa.string())), config
    )
    return list(map(tuple, np.transpose(runs).tolist()))


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(token_ids):
    token_ids = [*token_ids, -1]
    suffix_array = build_suffix_array(np.array(token_ids))
    assert suffix_array.tolist() == sorted(
        range(len(token_ids)), key=lambda pos: token_ids[pos:]
    )
    expected = [
        len(commonprefix([token_ids[left:], token_ids[right:]]))
        for left, right in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(np.array(token_ids), suffix_array).tolist() == expected


def test_union_reports_exactly_the_newly_adjacent_pairs_even_in_large_sets():
    rng = random.Random(0)
    union_find = SuffixUnionFind()
    disjoint_sets = [{position} for position in range(4000)]
    while len(disjoint_sets) > 1:
        set_a, set_b = (
            disjoint_sets.pop(rng.randrange(len(disjoint_sets))) for _ in range(2)
        )
        merged = sorted(set_a | set_b)
        expected = [
            (left, right)
            for left, right in zip(merged, merged[1:])
            if (left in set_a) != (right in set_a)
        ]
        assert list(union_find.unite(min(set_a), max(set_b))) == expected
        disjoint_sets.append(set_a | set_b)


@settings(deadline=None, max_examples=300)
@given(RECIPES, st.sampled_from([(6, 4), (2, 2), (12, 3)]))
def test_nested_and_overlapping_runs_match_brute_force(text_specs, thresholds):
    texts = [
        list(
            "".join(unit * inner_repeats for unit, inner_repeats in segments)
            * outer_repeats
        )
        for segments, outer_repeats in text_specs
    ]
    expected = [
        (row, *run)
        for row, words in enumerate(texts)
        for run in reference_runs(words, *thresholds)
    ]
    assert actual_runs(texts, PeriodicityConfig(*thresholds)) == expected


def test_run_dense_fibonacci_word_matches_brute_force():
    previous, current = "a", "ab"
    while len(current) < 4000:
        previous, current = current, current + previous
    assert actual_runs([list(current)], PeriodicityConfig(2, 2)) == [
        (0, *run) for run in reference_runs(list(current), 2, 2)
    ]


def test_detects_very_long_runs_and_periods_without_truncation():
    period_words = random_text(0, 50_000).split()
    runs = actual_runs(
        [
            ["ha"] * 300_000,
            ["first", *period_words * 4, period_words[0], "last"],
            (period_words * 4)[1:],
        ]
    )
    assert runs == [(0, 0, 300_000, 1), (1, 1, 200_001, 50_000)]


def test_collapse_runs_keeps_first_period_and_preserves_surrounding_text(spark):
    texts = [
        "Buy  now\nbuy now buy\tnow buy now buy now end.",
        " a a a a a ",
        "x x x x x x y " * 4,
    ]
    docs = documents(spark, texts)
    assert collect_sorted_rows(
        collapse_runs(docs), "doc_id", "text", "n_words", "removed_words"
    ) == [
        (0, "Buy  now\nbuy end.", 11, 7),
        (1, texts[1], 5, 0),
        (2, "x y ", 28, 26),
    ]
    nested_runs = [(2, start, 6, 1) for start in (0, 7, 14, 21)]
    assert collect_sorted_rows(find_periodic_runs(docs)) == sorted(
        [(0, 1, 9, 2), (2, 0, 28, 7), *nested_runs]
    )


def test_digests_match_brute_force_for_edge_case_texts_and_tied_runs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b " * 6 + "c " * 6,
        "c " * 6 + "\n\n" + "a b " * 6 + "a",
        "\ta\x0bb \x00 é\r\n" * 5,
    ]
    actual = collect_sorted_rows(periodic_run_digests(documents(spark, texts)))
    assert actual == [
        (doc_id, *reference_digests(split_words(text)))
        for doc_id, text in enumerate(texts)
    ]


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, "a " * 6), (None, "a " * 6), (1, None)])
    )
    collapsed_df = collapse_runs(docs)
    assert collapsed_df.columns == [*docs.columns, "runs", "n_words", "removed_words"]
    assert collect_sorted_rows(collapsed_df, "doc_id", "text", "size(runs)") == [
        (None, "a ", 1),
        (None, "a ", 1),
        (1, None, 0),
    ]
    assert periodic_run_digests(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="twice"):
        PeriodicityConfig(min_repeats=1)
