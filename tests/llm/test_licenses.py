import random
import re

import pytest

from meterbook.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from meterbook.llm.licenses import find_license_spans, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in LICENSE_NOTICES}


def base_findings(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.label, phrase.text.split()) for phrase in BASE_PHRASES]
    matches = [
        (pos, label)
        for pos in range(len(words))
        for label, phrase_words in phrases
        if words[pos : pos + len(phrase_words)] == phrase_words
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_detection_matches_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "Under the",
        "MIT",
        "mit license",
        "CC-BY",
        "cc_by_nc",
        "nc",
        "apache license,",
        "Version 2.0",
        "mİt",
        "é",
    ]
    texts = EDGE_CASE_TEXTS + [
        "cc by nc",
        "cc by nc cc by nc",
        "cc by ncé",
        "under the mit x the mit license",
    ]
    texts += [rng.choice(" \n-").join(rng.choices(fragments, k=25)) for _ in range(150)]
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, texts)))
    actual = collect_sorted_rows(
        scanned_df,
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )
    assert [row[1:6] for row in actual] == list(map(base_findings, texts))
    assert all(
        labels == base_labels and score == bool(base_labels)
        for *_, base_labels, labels, score in actual
    )


def test_reworded_notice_is_merged_across_diagonals_and_verified(spark):
    reworded = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("hereby ", "")
        .replace("any person", "any natural or legal person")
    )
    prefix, suffix = NOTICE_TEXT_BY_LABEL["mit"].split("to deal")
    texts = [
        f"{random_text(1, 20)} {reworded} {random_text(2, 9)}",
        prefix,
        f"to deal {suffix} {prefix}",
        f"{reworded} {reworded}",
    ]
    spans = collect_sorted_rows(
        find_license_spans(documents(spark, texts)),
        "doc_id",
        "label",
        "first_word",
        "end_word",
        "similarity",
    )
    assert [span[:4] for span in spans] == [
        (0, "mit", 22, 71),
        (3, "mit", 2, 51),
        (3, "mit", 53, 102),
    ]
    assert spans[0][4] == pytest.approx(46 / 49)


def test_similar_licenses_are_distinguished_and_added_to_base_labels(spark):
    lgpl_notice = NOTICE_TEXT_BY_LABEL["gpl"].replace("GNU", "GNU Lesser")
    rows_by_id = index_by_id(
        scan_licenses(
            documents(
                spark,
                [
                    NOTICE_TEXT_BY_LABEL["gpl"],
                    lgpl_notice,
                    f"CC BY-NC. {NOTICE_TEXT_BY_LABEL['bsd']}",
                ],
            )
        )
    )
    assert [(rows_by_id[n].base_labels, rows_by_id[n].labels) for n in range(3)] == [
        ("", "gpl"),
        ("", "lgpl"),
        ("cc-by-nc", "bsd,cc-by-nc"),
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "cc by nc"), (1, "cc by nc"), (1, "nothing"), (None, "a cc by nc")]
    assert collect_sorted_rows(
        scan_licenses(documents(spark, rows)), "doc_id", "n_base"
    ) == [(None, 1), (1, 0), (1, 1), (1, 1)]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_shorter_than_three_words(spark):
    with pytest.raises(Exception, match="under 3 words"):
        find_license_spans(
            documents(spark, ["a b c"]), [LicenseTemplate("short", "a b")]
        ).collect()


def test_plan_uses_broadcast_hash_join_and_no_python_udfs(spark):
    plan = get_executed_plan(find_license_spans(documents(spark, ["cc by nc"])))
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|InArrow|Pandas|NestedLoop", plan
    )
