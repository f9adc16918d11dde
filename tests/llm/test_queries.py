"""Tests for the built-in corpus queries against the shared test datasets."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from meterbook.llm import queries, sql
from tests.llm.corpus import index_by_id
from tests.llm.test_credentials import base_spans
from tests.llm.test_licenses import base_findings
from tests.support import data_folder, collect_sorted_rows

SQL_BY_QUERY = {
    "near_duplicate_documents": sql.NEAR_DUPLICATE_DOCUMENTS_SQL,
    "near_duplicate_embeddings": sql.NEAR_DUPLICATE_EMBEDDINGS_SQL,
    "archive_round_trip": sql.ARCHIVED_PAGES_SQL,
}


def table(name: str) -> list[dict]:
    return pq.read_table(Path(data_folder("sf0.01"), f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, name):
    folder = data_folder("sf0.01")
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings", "pages"):
            connection.execute(f"CREATE VIEW {view} AS FROM '{folder}/{view}.parquet'")
        expected = connection.sql(SQL_BY_QUERY[name])
        result_df = getattr(queries, name)(spark, folder)
        assert result_df.columns == expected.columns and collect_sorted_rows(
            result_df
        ) == sorted(expected.fetchall())


def test_license_and_secret_digests_match_brute_force(spark):
    folder = data_folder("sf0.01")
    licenses = index_by_id(queries.license_scan(spark, folder))
    secrets = index_by_id(queries.secret_scan(spark, folder))
    for doc in table("documents"):
        spans = base_spans(doc["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        counts = [
            sum(rule == rule_index for _, rule, _, _ in spans)
            for rule_index in range(3)
        ]
        assert list(secrets[doc["doc_id"]][1:6]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]
        assert licenses[doc["doc_id"]][1:6] == base_findings(doc["text"])


def test_predicts_languages_of_held_out_documents(spark):
    predictions_by_id = index_by_id(
        queries.document_languages(spark, data_folder("sf0.01"))
    )
    held_out = [
        doc
        for doc in table("documents")
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    ]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions_by_id.items() if row.held_out
    }
    assert sum(
        predictions_by_id[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    ) >= 0.95 * len(held_out)


def test_flags_contamination_exactly_when_document_contains_benchmark_text(spark):
    results_by_id = index_by_id(
        queries.benchmark_contamination(spark, data_folder("sf0.01"))
    )
    benchmark_texts = [item["text"].lower() for item in table("benchmark")]
    for doc in table("documents"):
        assert results_by_id[doc["doc_id"]].contaminated == any(
            text in doc["text"].lower() for text in benchmark_texts
        )


@pytest.mark.parametrize(
    "name", ["token_counts", "source_mix", "deduplicated_passages"]
)
def test_query_returns_one_row_per_document(spark, name):
    result_df = getattr(queries, name)(spark, data_folder("sf0.01"))
    assert collect_sorted_rows(result_df, "doc_id") == sorted(
        (doc["doc_id"],) for doc in table("documents")
    )
