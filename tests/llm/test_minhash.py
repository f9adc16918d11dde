import random
from itertools import combinations

import numpy as np
import pytest

from meterbook.llm import families, minhash
from meterbook.llm.minhash import (
    SimilarityConfig,
    iter_signature_matches,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    min_reachable_ids,
    random_text,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_clusters(texts: list) -> list[tuple]:
    tokenized_texts = list(map(spaced_words, texts))
    shingle_sets = [
        {tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and 100 * len(left & right) >= 75 * len(left | right)
    ]
    component_ids = min_reachable_ids(list(range(len(texts))), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def make_edge_case_corpus() -> list:
    words = random_text(1, 44).split()
    passage = random_text(2, 70)
    chain_words = random_text(3, 400).split()
    threshold_texts = [
        " ".join(words),
        " ".join(words[:34]).upper(),
        " ".join(words[11:]),
    ]
    chain_texts = [" ".join(chain_words[pos : pos + 100]) for pos in range(0, 300, 12)]
    near_duplicates = [
        replace_random_words(random_text(4, 150), n % 9, n) for n in range(160)
    ]
    shared_passage_texts = [
        f"{random_text(100 + n, 5 + n % 40)} {passage}" for n in range(80)
    ]
    short_texts = [
        "a b",
        "A\tb ",
        "a b c",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
        "a a a a",
    ]
    return (
        EDGE_CASE_TEXTS * 2
        + threshold_texts
        + chain_texts[::-1]
        + near_duplicates
        + shared_passage_texts
        + short_texts
    )


@pytest.mark.parametrize("tile_shingles", [400_000, 2_000])
def test_components_match_brute_force_regardless_of_tile_size(spark, tile_shingles):
    texts = make_edge_case_corpus()
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, texts), tile_shingles=tile_shingles)
    ) == brute_force_clusters(texts)


def test_unique_shingle_pruning_keeps_pairs_at_the_threshold(spark):
    texts = []
    for num_unique in range(33):
        shared_text, subgroup_text = random_text(num_unique, 100), random_text(
            50 + num_unique, 20
        )
        texts += [
            f"{random_text(100 + num_unique, num_unique)} {shared_text}",
            f"{random_text(200 + num_unique, 32 - num_unique)} {shared_text}",
        ]
        texts += [
            f"{random_text(300 + num_unique, 33 - min(num_unique, 32 - num_unique))} {shared_text}"
        ]
        texts += [
            f"{shared_text} {subgroup_text} {random_text(400 + num_unique, 14)} copy{n}"
            for n in range(3)
        ]
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, texts))
    ) == brute_force_clusters(texts)


def test_texts_that_only_share_boilerplate_are_not_compared(spark, monkeypatch):
    original_plan_visits = families.plan_visits
    visit_counts = []

    def plan_visits_spy(*args):
        visit_counts.append(original_plan_visits(*args).count())
        return original_plan_visits(*args)

    monkeypatch.setattr(families, "plan_visits", plan_visits_spy)
    boilerplate = random_text(7, 100)
    docs = documents(
        spark,
        [f"{random_text(100 + n, 25 + n % 60)} {boilerplate}" for n in range(3000)],
    )
    assert find_near_duplicates(docs).where(
        "kept"
    ).count() == 3000 and visit_counts == [0]


def make_partial_copies(seed: int, num_copies: int, lacking: int = 5) -> list[str]:
    """Return copies of a 200-word text, each missing `lacking` words. Most pairs fall below the similarity threshold, and the original is not included."""
    words = random_text(seed, 200).split()
    rng = random.Random(seed)
    return [
        " ".join(words[pos] for pos in sorted(rng.sample(range(200), 200 - lacking)))
        for _ in range(num_copies)
    ]


def test_cluster_core_expansion_matches_brute_force(spark):
    texts = (
        make_partial_copies(1, 300)
        + make_partial_copies(1, 60, lacking=9)
        + make_partial_copies(2, 200, lacking=7)
    )
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, texts), tile_shingles=8_000)
    ) == brute_force_clusters(texts)


def test_tile_work_scales_near_linearly_with_partial_copies(spark, monkeypatch):
    tile_row_count = spark.sparkContext.accumulator(0)
    original_tile_links = minhash._tile_links

    def tile_links_spy(tile, *args):
        tile_row_count.add(len(tile))
        return original_tile_links(tile, *args)

    def count_tile_rows(num_copies: int) -> int:
        initial_count = tile_row_count.value
        find_near_duplicates(
            documents(spark, make_partial_copies(3, num_copies)), tile_shingles=50_000
        )
        return tile_row_count.value - initial_count

    monkeypatch.setattr(minhash, "_tile_links", tile_links_spy)
    baseline_count = count_tile_rows(1500)
    scaled_count = count_tile_rows(6000)
    assert 0 < scaled_count <= 5 * baseline_count


def test_skipping_long_posting_lists_preserves_all_matches():
    signatures = np.random.default_rng(0).integers(0, 2, (200, 16)) + 2 * np.arange(16)
    for probe, matches in zip(
        signatures[:50], iter_signature_matches(signatures[:50], signatures[50:], 11)
    ):
        assert (
            sorted(matches)
            == np.flatnonzero((signatures[50:] == probe).sum(axis=1) >= 11).tolist()
        )


def test_min_matches_is_derived_from_false_negative_rate():
    assert (
        SimilarityConfig().min_matches() == 30
        and SimilarityConfig(percent=100).min_matches() == 64
    )
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(coordinates=4).min_matches()


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a = random_text(1, 100)
    text_b = random_text(2, 100)
    text_c = random_text(3, 100)
    rows = [
        (None, text_a),
        (5, replace_random_words(text_a, 1, 0)),
        (5, replace_random_words(text_a, 1, 0)),
        (7, text_a),
        (7, text_b),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows + [(None, text_c)] * 2))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text_c),
        (5, replace_random_words(text_a, 1, 0)),
        (7, text_b),
        (8, None),
        (9, None),
    ]


def test_empty_input_has_no_duplicates(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
