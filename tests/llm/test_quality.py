"""Document quality tests. The generated articles and junk texts are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook.llm.quality import (
    AGAINST,
    FOR,
    RULES,
    QualityRule,
    drop_low_quality,
    fit_rules,
    fit_label_model,
    score_quality,
)
from meterbook.llm.quality_signals import compute_text_signals, with_signals
from meterbook.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import data_folder, collect_sorted_rows

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def base_counts(text: str | None) -> list[int]:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return [
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def article(seed: int, sentences: int = 12) -> str:
    rng = random.Random(seed)

    def make_sentence() -> str:
        parts = [
            f"{rng.choice('the of and to in with'.split())} {random_text(rng.getrandbits(40), 2)}"
            for _ in range(4)
        ]
        return f"{' '.join(parts).capitalize()}."

    return "\n".join(make_sentence() for _ in range(sentences))


def junk(seed: int) -> str:
    words = article(seed).split()
    return [
        "### ".join(words),
        " | ".join(random_text(seed, 80).split()),
        "!! ".join(words).upper(),
    ][seed % 3]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab é😀#|  \n\n\t\r\x1c\x85", max_size=40),
        min_size=1,
        max_size=5,
    )
)
def test_base_counts_match_brute_force(texts):
    signals = compute_text_signals(pa.array(texts, pa.string())).to_pylist()
    assert [[row[name] for name in BASE_COLUMNS] for row in signals] == list(
        map(base_counts, texts)
    )


def test_non_base_signals_match_worked_example():
    (signals,) = compute_text_signals(
        pa.array(['The cat\'s "hat", the END.\n\n 42 x=1 für für für?'])
    ).to_pylist()
    assert {
        name: count for name, count in signals.items() if name not in BASE_COLUMNS
    } == {
        "n_letters": 26,
        "n_plain_words": 8,
        "n_upper_words": 1,
        "n_stop_words": 5,
        "n_sentences": 2,
        "top_word_uses": 2,
        "n_lines": 2,
    }


def test_label_model_recovers_accuracies_without_labels_and_beats_voting_baselines():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.7, 0.6, 0.55])
    accuracy_on_bad = np.array([0.6, 0.9, 0.8, 0.7, 0.6, 0.5])
    is_good = rng.random(200_000) < 0.7
    shape = (200_000, len(accuracy_on_good))
    is_correct = rng.random(shape) < np.where(
        is_good[:, None], accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good[:, None], FOR, AGAINST) * (
        rng.random(shape) < 0.8
    )
    model = fit_label_model(RULES[:6], *np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.on_good, *model.on_bad] == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.015
    )
    predictions = (
        model.chances(votes) >= 0.5,
        votes.sum(axis=1) >= 0,
        (votes != AGAINST).all(axis=1),
    )
    model_accuracy, majority_accuracy, all_must_pass_accuracy = (
        (predicted == is_good).mean() for predicted in predictions
    )
    assert model_accuracy > majority_accuracy + 0.03 > all_must_pass_accuracy


def test_drops_junk_but_keeps_documents_flagged_only_by_unreliable_rule(spark):
    noisy_rule = QualityRule(
        "coin", good="word_chars % 2 = 0", bad="word_chars % 2 = 1"
    )
    articles_with_footers = [article(n) + "\nBack to top" * 7 for n in range(200, 230)]
    docs_df = documents(
        spark,
        [*map(article, range(200)), *articles_with_footers, *map(junk, range(45))],
    )
    scored_df = score_quality(docs_df, [*RULES, noisy_rule])
    assert collect_sorted_rows(scored_df.where("kept"), "doc.doc_id") == [
        (n,) for n in range(230)
    ]
    assert (
        scored_df.where("kept AND size(objections) > 0").count() > 100
        and scored_df.where("base_failed").isEmpty()
    )
    _, positive_weights, negative_weights = fit_rules(
        with_signals(docs_df), [*RULES, noisy_rule]
    ).weights()
    assert (
        max(positive_weights[-1], -negative_weights[-1])
        < 0.5
        < 4
        < -negative_weights[1]
    )


def test_keeps_clean_corpus_and_scores_new_documents_with_fitted_model(spark):
    clean_df = documents(spark, [article(n, 5 + n % 40) for n in range(150)])
    assert score_quality(clean_df).where("NOT kept").isEmpty()
    scored_df = score_quality(
        documents(spark, [junk(0), article(0)]), model=fit_rules(with_signals(clean_df))
    )
    assert collect_sorted_rows(scored_df, "doc.doc_id", "kept") == [
        (0, False),
        (1, True),
    ]


def test_handles_edge_case_texts_duplicate_rows_conflicting_columns_and_empty_input(
    spark,
):
    texts = [*EDGE_CASE_TEXTS, article(1, 20_000)]
    actual = collect_sorted_rows(
        score_quality(documents(spark, texts)), "doc.doc_id", *BASE_COLUMNS, "kept"
    )
    assert actual == [
        (n, *base_counts(text), n == len(EDGE_CASE_TEXTS))
        for n, text in enumerate(texts)
    ]
    rows = [
        (None, article(0)),
        (1, article(1)),
        (1, article(1)),
        (1, junk(0)),
        (None, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "0 AS kept", "'mine' AS n_words"
    )
    filtered_df = drop_low_quality(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and collect_sorted_rows(filtered_df, "doc_id", "text") == rows[:3]
    )
    assert score_quality(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="rules"):
        score_quality(docs_df, RULES * 2)


def test_predictions_agree_with_held_out_labels(spark):
    folder = data_folder("sf0.01")
    scores_by_id = index_by_id(document_quality(spark, folder))
    for doc in spark.read.parquet(f"{folder}/documents.parquet").collect():
        assert list(scores_by_id[doc.doc_id][1:6]) == base_counts(doc.text)
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    labels = [row for row in labels if not scores_by_id[row.doc_id].base_failed]
    assert sum(
        scores_by_id[row.doc_id].kept == row.quality for row in labels
    ) >= 0.95 * len(labels)
