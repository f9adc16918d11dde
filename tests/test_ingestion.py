import json

import pytest
from pyspark.sql.functions import lit

from meterbook.plans import ingestion as jobs
from meterbook.queries.calendar import JANUARY
from meterbook.reports.reconciliation import uncovered_usage
from meterbook.sources.listings import read_listing_pages
from tests.books import SINGLE
from tests.support import collect_sorted_rows


def test_usage_import_accounts_for_every_row_and_is_idempotent(awkward, store):
    partial_tables = awkward.replace(
        usage_records=awkward.usage_records.where("record_id < 1000")
    )
    jobs.import_usage(partial_tables, store)
    for _ in range(2):
        report_df = jobs.import_usage(awkward, store)

    assert collect_sorted_rows(report_df, "sum(records + copies)") == [
        (awkward.usage_records.count(),)
    ]
    accepted_df = store.read(jobs.USAGE_RECORDS)
    quarantined_df = store.read(jobs.QUARANTINE)
    columns = awkward.usage_records.columns
    stored_df = accepted_df.select(columns).union(quarantined_df.select(columns))
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        awkward.usage_records.distinct()
    )
    assert {row[0] for row in collect_sorted_rows(quarantined_df, "verdict")} == {
        "no_time",
        "no_owner",
        "no_metric",
        "no_amount",
    }
    assert all("/stat_date=20" in path for path in accepted_df.inputFiles())
    with pytest.raises(ValueError, match="already imported"):
        jobs.import_usage(awkward.updated_from(store), store)


def test_unbilled_usage_report_is_unchanged_after_import(awkward, store):
    rows_before_import = collect_sorted_rows(uncovered_usage(awkward, JANUARY))
    jobs.import_usage(awkward, store)
    assert any(row[1:3] == (None, None) for row in rows_before_import)
    assert (
        collect_sorted_rows(uncovered_usage(awkward.updated_from(store), JANUARY))
        == rows_before_import
    )


def test_unrelated_column_is_not_mistaken_for_import_marker(awkward):
    tables = awkward.replace(
        usage_records=awkward.usage_records.withColumn("deduplicated", lit(False))
    )
    assert collect_sorted_rows(uncovered_usage(tables, JANUARY)) == collect_sorted_rows(
        uncovered_usage(awkward, JANUARY)
    )


def test_inventory_import_preserves_positions_for_any_page_size_and_order(
    spark, store, tmp_path
):
    def make_page(kind, page_number, *objects):
        return json.dumps(
            {"server_id": 1, "kind": kind, "page": page_number, "objects": objects}
        )

    pages = [
        make_page("vm", 10, {"object_id": 1, "parent_id": 0, "label": None}),
        make_page(
            "vm",
            2,
            {"object_id": 9, "parent_id": 5, "label": ""},
            {"object_id": 4, "parent_id": 6, "label": " é\n"},
        ),
        make_page("vm", 3),
        make_page("user", 1, {"object_id": 5, "parent_id": 5}),
        make_page("role", 1, {"object_id": 6}),
    ]
    (tmp_path / "pages.json").write_text("\n".join(pages))
    objects_df = jobs.import_inventory(
        read_listing_pages(spark, tmp_path / "pages.json"), store
    )
    assert collect_sorted_rows(
        objects_df, "kind", "list_pos", "object_id", "label", "parent_state"
    ) == [
        ("role", 1, 6, None, "root"),
        ("user", 1, 5, None, "missing"),
        ("vm", 1, 9, "", "found"),
        ("vm", 2, 4, " é\n", "missing"),
        ("vm", 3, 1, None, "unset"),
    ]
    assert all("/kind=" in path for path in objects_df.inputFiles())


def test_every_request_is_classified_as_usable_or_failed(awkward, store):
    jobs.sort_replies(awkward, store)
    usable_df = store.read(jobs.USABLE_REPLIES)
    failed_df = store.read(jobs.FAILED_REQUESTS)
    request_ids = collect_sorted_rows(
        awkward.api_replies.select("request_id").distinct()
    )
    assert (
        collect_sorted_rows(usable_df.unionByName(failed_df), "request_id")
        == request_ids
    )
    assert {"http_code", "body"} <= set(failed_df.columns) and all(
        "/endpoint=" in path for path in usable_df.inputFiles()
    )


def test_reclassification_writes_only_replies_with_new_attempts(books, store):
    books.reply(1, {"user_stat": {}})
    books.reply(2, "busy", http_code=503)
    jobs.sort_replies(books.tables(), store)
    initial_files = set(store.read(jobs.USABLE_REPLIES).inputFiles())
    books.again("api_replies", attempt=2, http_code=200, body='{"user_stat": {}}')
    requests_df = jobs.sort_replies(books.tables(), store)
    assert collect_sorted_rows(requests_df, "subject_id", "attempts", "outcome") == [
        (1, 1, "ok"),
        (2, 2, "ok"),
    ]
    assert collect_sorted_rows(
        store.last_written(jobs.USABLE_REPLIES), "subject_id"
    ) == [(2,)]
    assert (
        initial_files < set(store.read(jobs.USABLE_REPLIES).inputFiles())
        and store.read(jobs.FAILED_REQUESTS).isEmpty()
    )


def test_invalid_services_are_flagged_but_not_dropped(books, store):
    books.service(1, next_due_date="0000-00-00")
    books.service(2, next_due_date="2024-02-30", status="active", client_id=9)
    assert jobs.import_services(books.tables(), store).count() == 2
    assert collect_sorted_rows(store.read(jobs.FLAGGED_SERVICES)) == [
        (2, "bad_date,bad_status,no_client")
    ]


def test_product_settings_are_stored_as_map_keyed_by_server(books, store):
    books.product(
        SINGLE, settings_json=json.dumps({"3": {"Locale": "qa", "Roles": ["4", "5"]}})
    )
    products_df = jobs.import_products(books.tables(), store).where("entries > 0")
    assert collect_sorted_rows(
        products_df, "settings['3'].Locale", "settings['3'].Roles"
    ) == [("qa", ["4", "5"])]
