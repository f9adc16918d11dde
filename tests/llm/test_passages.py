import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from meterbook.llm.arrays import (
    hash_ngrams,
    hash_multipliers,
    lengths_to_offsets,
    splitmix64,
    hash_words,
)
from meterbook.llm.compact_windows import compact_windows, join_compact_windows
from meterbook.llm.passages import (
    RepeatConfig,
    remove_repeated_passages,
    repeated_passages,
)
from meterbook.llm.spans import find_overlaps
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    random_text,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PASSAGE = random_text(0, 50)


@pytest.mark.parametrize("alphabet", [1, 4, 10**9])
def test_compact_windows_cover_each_subsequence_once_with_its_minhash(alphabet):
    offsets = lengths_to_offsets(np.array([0, 300, 9, 10, 77]))
    multipliers = hash_multipliers(1)
    tokens = splitmix64(
        np.random.default_rng(0)
        .integers(1, alphabet + 1, offsets[-1])
        .astype(np.uint64)
    )
    hashes = np.split(tokens * multipliers[0], offsets[1:-1])
    windows = [
        window
        for level in compact_windows(tokens, offsets, multipliers, 10)
        for window in zip(*level)
    ]
    actual = sorted(
        (row, start, key)
        for row, key, _, first, last in windows
        for start in range(first, last + 1)
    )
    assert actual == [
        (row, start, row_hashes[start : start + 10].min() >> 2)
        for row, row_hashes in enumerate(hashes)
        for start in range(len(row_hashes) - 9)
    ]


@pytest.mark.parametrize("size", [1, 2, 4])
def test_joined_windows_have_one_key_per_minhash_combination(size):
    tokens = splitmix64(np.arange(1, 201, dtype=np.uint64))
    multipliers = hash_multipliers(4)
    windows = tuple(
        map(
            np.concatenate,
            zip(*compact_windows(tokens, np.array([0, 200]), multipliers, 10)),
        )
    )
    for multiplier_subset, (_, keys, _, first_starts, last_starts) in zip(
        combinations(multipliers, size), join_compact_windows(windows, 4, size)
    ):
        actual = [
            (start, key)
            for key, first, last in zip(keys, first_starts, last_starts)
            for start in range(first, last + 1)
        ]
        minhashes = [
            tuple(
                (tokens[pos : pos + 10] * multiplier).min()
                for multiplier in multiplier_subset
            )
            for pos in range(191)
        ]
        assert [start for start, _ in actual] == list(range(191))
        assert (
            len({(minhashes[start], key) for start, key in actual})
            == len(set(minhashes))
            == len(set(keys))
        )


def test_find_overlaps_returns_ranges_with_minimum_coverage():
    intervals = np.array([[0, 0, 5], [0, 3, 8], [0, 5, 6], [0, 8, 9], [1, 0, 9]]).T
    assert np.transpose(find_overlaps(*intervals)).tolist() == [[0, 0, 9], [1, 0, 9]]
    assert np.transpose(find_overlaps(*intervals, 2)).tolist() == [[0, 3, 6]]
    assert np.transpose(find_overlaps(*intervals, 7)).tolist() == []


def test_removes_exact_and_near_duplicate_passages_from_all_but_first_document(spark):
    original_words = random_text(1, 120).split()
    edited_words = [
        *original_words[:40],
        "changed",
        *original_words[41:90],
        "two",
        "more",
        *original_words[90:],
    ]
    texts = [
        f"{random_text(2, 9)} {PASSAGE} {random_text(3, 70)} {' '.join(original_words)}",
        f"Before\n{PASSAGE.upper()}  after",
        PASSAGE,
    ]
    texts += [
        " ".join(PASSAGE.split()[:49] + ["no"]),
        f"{random_text(4, 300)} {' '.join(edited_words)}",
        f"{random_text(5, 60)} " * 3,
    ]
    docs = documents(spark, texts)
    passages = collect_sorted_rows(
        repeated_passages(docs), "doc.doc_id", "start", "end", "source_id", "similarity"
    )
    assert passages == [
        (1, 1, 51, 0, 1),
        (2, 0, 50, 0, 1),
        (4, 300, 422, 0, pytest.approx(107 / 127)),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(docs), "doc_id", "text", "removed_words", "is_source"
    ) == [
        (0, texts[0], 0, True),
        (1, "Before\nafter", 50, False),
        (2, "", 50, False),
        (3, texts[3], 0, False),
        (4, f"{random_text(4, 300)} ", 122, False),
        (5, texts[5], 0, False),
    ]


@pytest.mark.parametrize("length, changed", [(49, False), (6, True)])
def test_detects_duplicate_despite_earlier_partial_matches(spark, length, changed):
    words = PASSAGE.split()
    fragments = [" ".join(words[n % (51 - length) :][:length]) for n in range(200)]
    fragment_texts = [
        f"{random_text(n + 1, 60)} {fragment} {random_text(1000 + n, 60)}"
        for n, fragment in enumerate(fragments)
    ]
    duplicate = PASSAGE.replace(words[25], "changed") if changed else PASSAGE
    passages_df = repeated_passages(
        documents(spark, fragment_texts + [PASSAGE, f"again {duplicate}"])
    )
    assert collect_sorted_rows(
        passages_df, "doc.doc_id", "start", "end", "source_id"
    ) == [(201, 1, 51, 200)]


def test_passage_is_scored_across_an_inserted_sentence(spark):
    texts, expected = [], []
    for n, (prefix_length, insert_length, suffix_length) in enumerate(
        [(45, 10, 45), (32, 10, 32), (400, 110, 40), (30, 20, 30)]
    ):
        words = random_text(10 + n, prefix_length + suffix_length).split()
        texts += [
            " ".join(words),
            " ".join(
                [
                    *words[:prefix_length],
                    random_text(20 + n, insert_length),
                    *words[prefix_length:],
                ]
            ),
        ]
        if (similarity := (len(words) - 8) / (len(words) + insert_length)) >= 0.75:
            expected.append(
                (
                    2 * n + 1,
                    0,
                    len(words) + insert_length,
                    2 * n,
                    pytest.approx(similarity),
                )
            )
    passages_df = repeated_passages(documents(spark, texts))
    assert (
        collect_sorted_rows(
            passages_df, "doc.doc_id", "start", "end", "source_id", "similarity"
        )
        == expected
        and len(expected) == 3
    )


def test_template_variant_removal_matches_brute_force_over_minhash_candidates(spark):
    def render_template(template_id: int, values: list[int]) -> str:
        words = random_text(100 + template_id, 60).split()
        for pos, value in zip((15, 30, 45), values):
            words[pos] = f"field{value}"
        return " ".join(words)

    variant_groups = [
        [
            render_template(template_id, values)
            for values in ([0, 0, 0], [1, 1, 1], [1, 2, 1], [2, 2, 1])
        ]
        for template_id in range(40)
    ]
    variant_groups += [
        [render_template(40, [n, n, n]) for n in range(40)]
        + [render_template(40, [n, 99, n]) for n in range(40)]
    ]
    texts = [text for variants in variant_groups for text in variants]
    config = RepeatConfig()
    shingles = hash_ngrams(*hash_words(pa.array(texts)), 5)[0].reshape(len(texts), -1)
    minhashes = sliding_window_view(
        shingles[:, :, None] * hash_multipliers(config.hashes), config.width, 1
    ).min(axis=3)
    shingle_sets = list(map(set, shingles.tolist()))
    expected = {
        later
        for earlier, later in combinations(range(len(texts)), 2)
        if len(shingle_sets[earlier] & shingle_sets[later])
        >= config.similarity * len(shingle_sets[earlier] | shingle_sets[later])
        and (minhashes[earlier][:, None] == minhashes[later]).sum(axis=2).max()
        >= config.min_hashes
    }
    fully_removed_df = remove_repeated_passages(documents(spark, texts)).where(
        "removed_words = 60"
    )
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(fully_removed_df, "doc_id")
    } == expected and len(expected) > 110


def test_detects_near_duplicate_preceded_by_an_excerpt(spark):
    texts = []
    for n in range(20):
        words = random_text(300 + n, 80).split()
        excerpt = words[2 * n : 2 * n + 25]
        near_duplicate = [*words[:40], "changed", *words[41:]]
        texts += [
            " ".join(words),
            " ".join([*excerpt, random_text(400 + n, 30), *near_duplicate]),
        ]
    actual = collect_sorted_rows(
        repeated_passages(documents(spark, texts)), "doc.doc_id", "start", "end"
    )
    assert actual == [(2 * n + 1, 55, 135) for n in range(20)]


@pytest.mark.parametrize("tile", [500, 1_000_000])
def test_recall_is_at_least_90_percent_without_exact_pass(spark, tile):
    rng, texts = random.Random(1), []
    for n in range(240):
        words = replace_random_words(
            random_text(600 + n % 30, 55 + 2 * (n % 30)), rng.randint(0, 3), n
        ).split()
        words.insert(rng.randrange(len(words)), random_text(n, rng.randint(0, 2)))
        texts.append(
            " ".join([random_text(700 + n, 20), *words, random_text(2000 + n, 20)])
        )

    def get_shingle_windows(text: str) -> list[list]:
        shingles = list(zip(*[text.split()[offset:] for offset in range(5)]))
        return [shingles[pos : pos + 46] for pos in range(len(shingles) - 45)]

    # Only texts with the same index modulo 30 share shingles. A passage must start and end with shared words.
    matching_windows = {
        (doc_id, pos)
        for doc_id, text in enumerate(texts)
        for candidates in [
            [
                set(earlier_window)
                for earlier_text in texts[doc_id % 30 : doc_id : 30]
                for earlier_window in get_shingle_windows(earlier_text)
            ]
        ]
        for pos, window in enumerate(get_shingle_windows(text))
        if any(
            {window[0], window[-1]} <= candidate
            and len(candidate & {*window}) >= 0.75 * len(candidate | {*window})
            for candidate in candidates
        )
    }
    expected = {
        (doc_id, word_index)
        for doc_id, pos in matching_windows
        for word_index in range(pos, pos + 50)
    }
    passages_df = repeated_passages(
        documents(spark, texts), RepeatConfig(exact_pass=False), tile
    )
    actual = {
        (doc_id, word_index)
        for doc_id, *span in collect_sorted_rows(
            passages_df, "doc.doc_id", "start", "end"
        )
        for word_index in range(*span)
    }
    assert len(actual & expected) >= 0.9 * len(expected) > 5000
    assert all(
        20 <= word_index < len(texts[doc_id].split()) - 20
        for doc_id, word_index in actual
    )


def test_removes_all_words_from_text_with_thousands_of_duplicate_passages(spark):
    passages = [random_text(10_000 + n, 60) for n in range(8000)]
    deduplicated_df = remove_repeated_passages(
        documents(spark, [*passages, " ".join(passages)])
    )
    assert collect_sorted_rows(
        deduplicated_df.where("removed_words > 0"), "doc_id", "removed_words"
    ) == [(8000, 480_000)]


def test_removes_all_cross_document_exact_duplicates_and_preserves_unique_text(spark):
    texts = [
        f"{random_text(100 + n, 200)} {replace_random_words(random_text(9, 300), 30 - n // 2, n)}"
        for n in range(60)
    ]
    texts += EDGE_CASE_TEXTS * 2 + ["ha " * 60, "ha " * 20]
    rows_by_id = index_by_id(remove_repeated_passages(documents(spark, texts)))
    doc_id_by_passage = {}
    for doc_id, words in enumerate(map(spaced_words, texts)):
        removed_positions = {
            pos
            for start, end in rows_by_id[doc_id].removed
            for pos in range(start, end)
        }
        assert spaced_words(rows_by_id[doc_id].text) == [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        assert (rows_by_id[doc_id].n_words, rows_by_id[doc_id].removed_words) == (
            len(words),
            len(removed_positions),
        )
        assert removed_positions.isdisjoint(range(200)) or doc_id >= 60
        assert removed_positions or rows_by_id[doc_id].text == texts[doc_id]
        for pos in range(len(words) - 49):
            if not removed_positions.issuperset(range(pos, pos + 50)):
                assert (
                    doc_id_by_passage.setdefault(tuple(words[pos : pos + 50]), doc_id)
                    == doc_id
                )
    assert rows_by_id[0].removed == rows_by_id[len(texts) - 1].removed == []


def test_handles_duplicate_rows_reused_ids_null_ids_and_empty_input(spark):
    rows = [
        (None, PASSAGE),
        (1, PASSAGE),
        (1, PASSAGE),
        (2, PASSAGE),
        (2, PASSAGE),
        (3, "short"),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = remove_repeated_passages(docs)
    assert deduplicated_df.columns == [
        *docs.columns,
        "n_words",
        "removed_words",
        "removed",
        "is_source",
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *rows[:3],
        (2, ""),
        (2, ""),
        (3, None),
        (3, "short"),
    ]
    reused_id_rows = [
        (n, text)
        for n in range(6)
        for text in (f"{random_text(n + 1, 80)} {PASSAGE}", f"text {n}")
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, reused_id_rows + [(5, f"{PASSAGE} again")])
    )
    assert collect_sorted_rows(
        deduplicated_df, "count_if(text LIKE 'text _')", "count_if(removed_words = 50)"
    ) == [(6, 6)]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
