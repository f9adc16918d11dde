"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pyarrow as pa

from meterbook.llm.decontamination import (
    NAME,
    NUMBER,
    PRONOUN,
    UNIT,
    WORD,
    OverlapConfig,
    benchmark_matches,
    detect_contamination,
    drop_contaminated,
    tokenize_with_types,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market with {1}, where {5} buys {3} apples and a loaf of bread. If {0} then "
    "walks the same {2} {4} back home, how far has {5} walked in all?"
)
WORD_PROBLEM = QUESTION_TEMPLATE.format("Alice", "Bob", "3.5", "twelve", "miles", "she")
ARITHMETIC_QUESTION = "What is 12 + 15 + 18 + 21 + 24 + 27?"
BENCHMARK_ITEMS = [
    (1, WORD_PROBLEM),
    (2, random_text(7, 60)),
    (3, ARITHMETIC_QUESTION),
    (4, "Who painted the ceiling?"),
    (5, "Why not?"),
    (6, None),
    (7, ""),
]
BENCHMARK_ITEMS += [(8, WORD_PROBLEM)]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).selectExpr("doc_id AS item_id", "text")


def within(text: str) -> str:
    return f"{random_text(1, 30)} {text}\n{random_text(2, 30)}"


def test_tokenizer_assigns_token_types():
    values, types, offsets = tokenize_with_types(
        pa.array(["Émile’s 1,200.5kg: HE ran two—ÉMILE 3.", None, "4 漢字"])
    )[0]
    assert types.tolist() == [
        NAME,
        WORD,
        NUMBER,
        UNIT,
        PRONOUN,
        WORD,
        NUMBER,
        WORD,
        NUMBER,
        NUMBER,
        WORD,
        WORD,
    ]
    assert offsets.tolist() == [0, 9, 9, 12] and values[0] == values[7]


def test_detects_verbatim_and_reparameterised_items(spark):
    variant = QUESTION_TEMPLATE.format("Tom", "Zoë", "1,200", "7", "km", "he")
    leaked_texts = [
        WORD_PROBLEM,
        WORD_PROBLEM.upper().replace(" ", "!! "),
        variant,
        variant.replace("a loaf", "a big loaf"),
    ]
    leaked_texts += [
        " ".join(random_text(7, 60).split()[20:33]),
        ARITHMETIC_QUESTION,
        "who painted the ceiling",
    ]
    result_df = detect_contamination(
        documents(spark, list(map(within, leaked_texts))), make_benchmark_df(spark)
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "contaminated", "item_id", "reparameterised"
    ) == [
        (0, True, 1, False),
        (1, True, 1, False),
        (2, True, 1, True),
        (3, True, 1, True),
        (4, True, 2, False),
        (5, True, 3, False),
        (6, True, 4, False),
    ]
    assert result_df.where("n_items <> 1").isEmpty()


def test_inconsistent_slots_match_template_but_are_not_flagged(spark):
    mismatched_name = QUESTION_TEMPLATE.replace("If {0}", "If Ann").format(
        "Tom", "Sue", "4", "7", "km", "he"
    )
    duplicate_name = QUESTION_TEMPLATE.format("Tom", "Tom", "4", "7", "km", "he")
    mismatched_distance = QUESTION_TEMPLATE.replace("same {2}", "same 9").format(
        "Tom", "Sue", "4", "7", "km", "he"
    )
    matches_df = benchmark_matches(
        documents(spark, [mismatched_name, duplicate_name, mismatched_distance]),
        make_benchmark_df(spark),
    )
    assert collect_sorted_rows(
        matches_df.where("NOT verbatim"), "doc.doc_id", "coverage > 0.9", "consistent"
    ) == [(doc_id, True, False) for doc_id in range(3)]
    assert matches_df.where("leaked").isEmpty()


def test_detects_reparameterised_items_that_are_mostly_slots(spark):
    purchase_template = "{0} has {1} {2}. {3} buys {4} {2}. How many {2} does {5} have?"
    mean_template = "Work out the mean of the values {} and round it"
    numbers = [" ".join(map(str, range(start, start + 20))) for start in (1, 50)]
    items = [
        purchase_template.format("Tom", 5, "kg", "He", 3, "Tom"),
        mean_template.format(numbers[0]),
        ARITHMETIC_QUESTION,
        "Who is Tom Smith?",
    ]
    leaked_texts = [
        purchase_template.format("Ann", 7, "lb", "She", 2, "Ann"),
        mean_template.format(numbers[1]),
        "What is 1 + 2 + 3 + 4 + 5 + 6?",
    ]
    clean_texts = [
        purchase_template.format("Ann", 7, "lb", "She", 2, "Sue"),
        numbers[1],
        "This is New York",
    ]
    result_df = detect_contamination(
        documents(spark, list(map(within, leaked_texts + clean_texts))),
        make_benchmark_df(spark, items),
    )
    expected = [(n, n, 1, True) for n in range(3)] + [
        (n, None, 0, False) for n in range(3, 6)
    ]
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "item_id", "coverage", "reparameterised"
        )
        == expected
    )


def test_instruction_shared_by_all_items_does_not_produce_matches(spark):
    instruction = random_text(10, 12)
    items = [f"{instruction} {random_text(100 + n, 30)}" for n in range(300)]
    texts = [within(items[7])] + [
        f"{random_text(500 + n, 9)} {instruction}" for n in range(300)
    ]
    matches_df = benchmark_matches(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(
        matches_df, "doc.doc_id", "item_id", "verbatim", "coverage"
    ) == [(0, 7, False, 1), (0, 7, True, 1)]


def test_template_match_counts_all_instances_and_reports_verbatim_item(spark):
    items = [
        QUESTION_TEMPLATE.format("Alice", "Bob", n, n + 1000, "miles", "she")
        for n in range(300)
    ]
    texts = [items[123]] + [
        QUESTION_TEMPLATE.format("Tom", "Sue", n + 2000, n + 3000, "km", "he")
        for n in range(300)
    ]
    result_df = detect_contamination(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    expected = [(0, 300, 123, False)] + [(n, 300, 0, True) for n in range(1, 301)]
    assert (
        collect_sorted_rows(
            result_df, "doc_id", "n_items", "item_id", "reparameterised"
        )
        == expected
    )


def test_falls_back_to_other_items_when_representative_item_does_not_match(spark):
    other_distance_template = QUESTION_TEMPLATE.replace("same {2}", "same 9")
    items = [
        WORD_PROBLEM,
        other_distance_template.format("Alice", "Bob", "3.5", "twelve", "miles", "she"),
    ]
    texts = [
        other_distance_template.format("Tom", name, "4", "7", "km", "he")
        for name in ("Sue", "Tom")
    ]
    result_df = detect_contamination(
        documents(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(result_df, "doc_id", "contaminated", "item_id") == [
        (0, True, 1),
        (1, False, None),
    ]
    assert collect_sorted_rows(
        drop_contaminated(documents(spark, texts), make_benchmark_df(spark, items)),
        "doc_id",
    ) == [(1,)]


def test_detects_second_leak_when_its_ngrams_are_shared_between_items(spark):
    other_distance_template = QUESTION_TEMPLATE.replace("same {2}", "same 9")
    items = [
        WORD_PROBLEM,
        other_distance_template.format("Alice", "Bob", "3.5", "twelve", "miles", "she"),
        random_text(7, 60),
    ]
    text = " ".join(
        [
            *items[2].split()[:20],
            other_distance_template.format("Tom", "Sue", "4", "7", "km", "he"),
        ]
    )
    result_df = detect_contamination(
        documents(spark, [text]), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(result_df, "n_items", "item_id", "coverage") == [
        (2, 1, 1)
    ]


def test_overlapping_items_flag_the_same_documents_as_brute_force(spark):
    rng = random.Random(0)
    phrases = [random_text(20 + n, 3 + n % 3) for n in range(7)]

    def sample_phrase_tokens(num_phrases: int) -> list[str]:
        return " ".join(rng.sample(phrases, num_phrases)).split()

    def is_leaked(item: list[str], text: list[str]) -> bool:
        covered = defaultdict(set)
        for text_pos, item_pos in product(range(len(text) - 7), range(len(item) - 7)):
            if text[text_pos : text_pos + 8] == item[item_pos : item_pos + 8]:
                covered[text_pos - item_pos].update(range(item_pos, item_pos + 8))
        for prev_diagonal, diagonal in pairwise(sorted(covered)):
            if diagonal - prev_diagonal <= 3:
                covered[diagonal] |= covered[prev_diagonal]
        return any(
            len(positions) >= min(13, len(item) / 2) for positions in covered.values()
        )

    items = [sample_phrase_tokens(5 + n % 3) for n in range(60)]
    texts = [sample_phrase_tokens(2 + n % 4) for n in range(300)]
    expected = [
        (n, any(is_leaked(item, text) for item in items))
        for n, text in enumerate(texts)
    ]
    result_df = detect_contamination(
        documents(spark, list(map(" ".join, texts))),
        make_benchmark_df(spark, list(map(" ".join, items))),
    )
    assert (
        collect_sorted_rows(result_df, "doc_id", "contaminated") == expected
        and 50 < sum(leaked for _, leaked in expected) < 250
    )


def test_clean_and_edge_case_documents_are_not_flagged(spark):
    fragment = " ".join(random_text(7, 60).split()[20:32])
    texts = EDGE_CASE_TEXTS + [
        "Rows 1 2 3 4 5 6 7 8 9",
        within(fragment),
        "Who painted",
        "the ceiling",
    ]
    rows_by_id = index_by_id(
        detect_contamination(
            documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id"),
            make_benchmark_df(spark),
        )
    )
    assert [rows_by_id[n][1:] for n in range(len(texts))] == [
        (False, 0, 0, None, False, 0)
    ] * len(texts)


def test_short_item_is_reported_but_flagged_only_on_full_match_or_lower_min_tokens(
    spark,
):
    docs_df = documents(spark, ["Why not?", within("why not"), within("why")])
    actual = collect_sorted_rows(
        detect_contamination(docs_df, make_benchmark_df(spark)),
        "doc_id",
        "contaminated",
        "n_short_items",
    )
    assert actual == [(0, True, 0), (1, False, 1), (2, False, 0)]
    assert collect_sorted_rows(
        drop_contaminated(
            docs_df, make_benchmark_df(spark), OverlapConfig(min_item_tokens=1)
        ),
        "doc_id",
    ) == [(2,)]


def test_multiword_slot_variants_are_flagged_iff_filled_consistently(spark):
    template = "If {} walks {} km each day and {} walks {} km each day, how much further than {} km does {} walk?"
    names = [
        "Ann",
        "Mary Ann",
        "Mr Lee",
        "Mrs. Lee",
        "McKay",
        "DeShawn",
        "Jean-Luc",
        "O'Neil",
    ]
    numbers = [
        "25",
        "twenty-five",
        "twenty one",
        "3/4",
        "1/2",
        "two hundred",
        "1.5 million",
    ]
    rng, variants = random.Random(0), []
    for _ in range(200):
        name, number = rng.choice(names), rng.choice(numbers)
        repeated_slots = [
            rng.choice([original] * 20 + candidates)
            for original, candidates in ((number, numbers), (name, names))
        ]
        variants.append(
            (name, number, rng.choice(names), rng.choice(numbers), *repeated_slots)
        )
    docs_df = documents(spark, [within(template.format(*slots)) for slots in variants])
    result_df = detect_contamination(
        docs_df,
        make_benchmark_df(spark, [template.format("Tom", 9, "Sue", 3, 9, "Tom")]),
    )
    expected = [
        (n, slots[0] == slots[5] != slots[2] and slots[1] == slots[4])
        for n, slots in enumerate(variants)
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", "contaminated") == expected
        and 50 < sum(leaked for _, leaked in expected) < 150
    )


def test_long_repetitive_text_matches_repetitive_item_only_at_boundaries(spark):
    result_df = detect_contamination(
        documents(spark, ["ha " * 100_000 + WORD_PROBLEM]),
        make_benchmark_df(spark, ["ha " * 100, WORD_PROBLEM]),
    )
    assert collect_sorted_rows(result_df, "n_items", "coverage") == [(2, 1)]


def test_drop_contaminated_filters_per_row_and_handles_duplicates_nulls_and_empty_inputs(
    spark,
):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                (1, WORD_PROBLEM),
                (1, WORD_PROBLEM),
                (1, "clean"),
                (None, ARITHMETIC_QUESTION),
                (None, None),
            ],
        )
    )
    clean_df = drop_contaminated(
        docs_df,
        make_benchmark_df(
            spark, [(1, WORD_PROBLEM), (1, WORD_PROBLEM), (None, ARITHMETIC_QUESTION)]
        ),
    )
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == [(None, None), (1, "clean")]
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 5
    assert detect_contamination(
        documents(spark, []), make_benchmark_df(spark)
    ).isEmpty()
