"""Tests for secret detection and redaction. All credentials are fake."""

import random
import re

from meterbook.llm.credentials import (
    OwnershipConfig,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
HEX = "0f1e2d3c4b5a6978"
OTHER_HEX = "9a8b7c6d5e4f3021"
PROVIDER_TOKEN = "ghp_" + "MadeUp123456" * 3


def base_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans)


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    parts = [
        "Token",
        "API_KEY",
        "secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "ABCDEF1",
        "0123abcd",
        "😀",
        "\n",
    ]
    texts = EDGE_CASE_TEXTS + [
        "token: secret : abcdefghijklmnop",
        f"😀😀 token = '{HEX}'",
        HEX[:15],
        f"{HEX} " * 3000,
    ]
    texts += ["".join(rng.choices(parts, k=60)) for _ in range(200)]
    rows_by_id = index_by_id(
        scan_secrets(with_conflicting_columns(documents(spark, texts)))
    )
    assert [
        [tuple(span)[:4] for span in rows_by_id[n].spans] for n in range(len(texts))
    ] == list(map(base_spans, texts))


def test_ownership_separates_copied_examples_from_live_credentials(spark):
    rows = [(n, f"manual {n}: {HEX}", None, f"owner{n % 3}") for n in range(6)]
    rows += [(10 + n, f"service {n}: {OTHER_HEX}", None, "owner0") for n in range(6)]
    rows += [(20 + n, "mirrored 00ff11ee22dd33cc", None, f"owner{n}") for n in range(6)]
    rows += [(30, "1234567890123456 password=your_password_here", None, None)]
    secrets_df = find_secrets(documents(spark, rows))
    secrets_df = secrets_df.selectExpr(
        "doc.doc_id DIV 10", "n_owners", "n_repositories", "verdict"
    )
    assert collect_sorted_rows(secrets_df.distinct()) == [
        (0, 3, 6, "example"),
        (1, 1, 6, "live"),
        (2, 6, 1, "live"),
        (3, 1, 1, "inert"),
    ]
    repo_per_doc_df = find_secrets(
        documents(spark, rows), OwnershipConfig(repository="doc_id")
    ).where("doc.doc_id = 20")
    assert collect_sorted_rows(repo_per_doc_df, "verdict") == [("example",)]


def test_provider_tokens_are_reported_only_when_live(spark):
    rows = [(n, f"{n} {PROVIDER_TOKEN}", None, f"owner{n}") for n in range(5)]
    rows += [(9, f"{PROVIDER_TOKEN}9 db://me:Zq8-madeup-77@host", None, "owner0")]
    rows_by_id = index_by_id(scan_secrets(documents(spark, rows)))
    assert rows_by_id[0].spans == []
    assert [
        (span.kind, span.start, span.end, span.base) for span in rows_by_id[9].spans
    ] == [
        ("github", 0, 41, False),
        ("url_password", 44, 63, False),
    ]


def test_redaction_masks_live_secrets_once_and_preserves_other_data(spark):
    rows = [(1, f'é😀 token = "{HEX}" and {OTHER_HEX}')] * 2 + [
        (None, f"{HEX}!"),
        (3, None),
        (4, "1234567890123456"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (None, "<SECRET>!"),
        *[(1, 'é😀 token = "<SECRET>" and <SECRET>')] * 2,
        (3, None),
        (4, "1234567890123456"),
    ]
    assert scan_secrets(documents(spark, [])).isEmpty()


def test_redaction_masks_every_secret_in_long_text(spark):
    text = "".join(f"\ufeff😀é {HEX}{n:x}\n" for n in range(60_000))
    assert collect_sorted_rows(redact_secrets(documents(spark, [text])), "text") == [
        ("\ufeff😀é <SECRET>\n" * 60_000,)
    ]
