from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from meterbook.llm.language import (
    drop_unidentified,
    sample_texts_by_language,
    train_language_model,
    with_languages,
)
from tests.llm.corpus import (
    index_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

ALPHABETS = {"aa": "abcdé", "bb": "cdefg"}
LABELLED_ROWS = [
    (n, random_text(n, 60, letters), name)
    for name, letters in ALPHABETS.items()
    for n in range(4)
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Return the code length of the text in bits, using bytewise PPM with escape method C and full exclusion."""

    def get_context_byte_pairs(input_text: str):
        data = b"\xff" * order + input_text.encode()
        return [
            ([data[pos - n : pos] for n in range(order, -1, -1)], data[pos])
            for pos in range(order, len(data))
        ]

    counts_by_context = defaultdict(Counter)
    for contexts, byte in (
        pair
        for training_text in training_texts
        for pair in get_context_byte_pairs(training_text)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for contexts, byte in get_context_byte_pairs(text):
        excluded = set()
        for counts in (
            counts_by_context[context]
            for context in contexts
            if context in counts_by_context
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 4, 6])
def test_code_lengths_match_reference_ppm_coder(spark, order):
    model = train_language_model(
        documents(
            spark, LABELLED_ROWS + [(8, None, "cc"), (9, "", "dd"), (10, "zzz", None)]
        ),
        order,
    )
    texts = [
        random_text(50, 30, "abcdé"),
        "",
        "a",
        "Unseen 😀\0",
        LABELLED_ROWS[0][1],
        "",
    ]
    training_sets = [
        [text for _, text, lang in LABELLED_ROWS if lang == name] for name in ALPHABETS
    ]
    expected = [
        [
            reference_code_length(training_texts, text, order)
            for training_texts in training_sets
        ]
        for text in texts
    ]
    assert list(model.trees) == list(ALPHABETS)
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_model_trained_on_capped_sample_keeps_all_contexts_and_is_normalized(spark):
    docs = documents(
        spark,
        LABELLED_ROWS
        + [(n, random_text(n, 20, ALPHABETS["aa"]), "aa") for n in range(10, 400)],
    )
    sample = collect_sorted_rows(sample_texts_by_language(docs, 5), "lang", "text")
    assert [lang for lang, _ in sample] == ["aa"] * 5 + ["bb"] * 4
    model = train_language_model(docs.repartition(2), rows_per_language=5)
    held_out_text = random_text(999, 50, ALPHABETS["aa"])
    expected = reference_code_length([text for _, text in sample[:5]], held_out_text, 4)
    assert model.code_lengths(pa.array([held_out_text]))[0, 0] == pytest.approx(
        expected
    )
    tree = model.trees["aa"]
    for context in (b"abca", b"d ab", b"zzzz"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams, 4)).sum() == pytest.approx(1)


def test_edge_case_texts_get_predictions_and_unidentified_rows_are_dropped(spark):
    model = train_language_model(documents(spark, LABELLED_ROWS))
    mixed_language_text = f"{random_text(1, 3000, ALPHABETS['aa'])} {random_text(2, 30_000, ALPHABETS['bb'])}"
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                None,
                "",
                "12 ?",
                "Совсем другой язык " * 5,
                "abba cab",
                mixed_language_text,
            ],
        )
    )
    predictions = index_by_id(with_languages(docs, model))
    assert [(predictions[n].lang_pred, predictions[n].score) for n in range(3)] == [
        ("und", 0)
    ] * 3
    assert predictions[3].lang_pred in ALPHABETS and predictions[3].score < 0.01
    assert (predictions[4].lang_pred, predictions[5].lang_pred) == ("aa", "bb")
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns and collect_sorted_rows(
        identified_df, "doc_id"
    ) == [(4,), (5,)]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_df = documents(spark, [(1, "same words", "b"), (1, "same words", "a")])
    assert (
        collect_sorted_rows(
            with_languages(tied_df, train_language_model(tied_df)),
            "lang_pred",
            "round(score, 6)",
        )
        == [("a", 0.5)] * 2
    )
    assert (
        collect_sorted_rows(
            with_languages(tied_df, train_language_model(documents(spark, []))),
            "lang_pred",
        )
        == [("und",)] * 2
    )
