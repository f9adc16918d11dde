"""Tests for which data service enforcement reads per micro-batch. All rows are synthetic."""

from datetime import date
from unittest import mock

import pytest

from meterbook.functions.periods import utc
from meterbook.operators import receivables, usage
from meterbook.sources.dealing import NULL_DAY_NUMBER
from meterbook.streaming import enforcement
from tests.support import parse_test_time, collect_sorted_rows

# Mocks record calls from all threads, so use this fixture to make each test run in isolation.
pytestmark = pytest.mark.usefixtures("settings")

START_TIME = utc("2024-01-01")


def collect_enforced_services(tables, store) -> list[tuple]:
    streams = tables.stream("usage_records"), tables.stream("module_events")
    enforcement.enforce_services(*streams, tables, store, START_TIME).awaitTermination()
    return collect_sorted_rows(
        enforcement.enforced_services(store), "service_id", "status", "reinstatements"
    )


def test_usage_batch_reads_stream_once_and_skips_invoices(books, store):
    books.account(1, "prepaid")
    for stat_time, amount, user_id in (
        ("01-02", 60, 1),
        ("01-03", None, 1),
        ("01-04", 60, None),
        ("01-05", 60, 1),
    ):
        books.record(parse_test_time(stat_time), amount, cloud_user_id=user_id)
        books.again("usage_records")
    books.event("invoice_paid", invoice_id=None)
    with (
        mock.patch.object(
            enforcement, "unseen_deliveries", wraps=enforcement.unseen_deliveries
        ) as deliveries_spy,
        mock.patch.object(
            receivables, "tables_for_invoices", wraps=receivables.tables_for_invoices
        ) as invoices_spy,
    ):
        assert collect_enforced_services(books.tables(), store) == [(1, "Suspended", 0)]
    assert collect_sorted_rows(store.read(enforcement.SPENDING)) == [(1, 120)]
    assert deliveries_spy.call_args.args[0].inputFiles() and not invoices_spy.called


def test_payment_only_batch_skips_prepaid_account_lookup(books, store):
    books.account(1, "prepaid", status="Suspended")
    books.record(None, 500, cloud_user_id=1, stored_at=parse_test_time("01-02"))
    books.event("invoice_paid", invoice_id=books.invoice(1, "Paid"))
    books.again("module_events")
    with mock.patch.object(
        enforcement, "prepaid_accounts", wraps=enforcement.prepaid_accounts
    ) as accounts_spy:
        assert collect_enforced_services(books.tables(), store) == [(1, "Active", 1)]
    assert not accounts_spy.called


def test_paid_invoice_items_are_filtered_once(spark, books):
    for account_id in (1, 2):
        books.account(account_id)
    paid_id = books.invoice(1, "Paid")
    unpaid_id = books.invoice(1, "Unpaid", item_type=None)
    _ = books.invoice(2, "Paid")
    books.item(paid_id, None)
    tables = books.tables()
    paid_events_df = spark.sql(
        f"SELECT explode(array({paid_id}L, {paid_id}L, NULL)) AS invoice_id"
    )
    filtered_tables = receivables.tables_for_invoices(tables, paid_events_df)
    for df in (filtered_tables.invoice_items, filtered_tables.invoices):
        assert collect_sorted_rows(df, "invoice_id") == [(paid_id,), (unpaid_id,)]
        assert not set(df.inputFiles()) & set(tables.invoice_items.inputFiles())


def test_single_scan_collects_dates_and_owners_including_nulls(books):
    for owner in ({"cloud_user_id": 1}, {"cloud_user_id": 1, "vdc_id": 8}, {}):
        books.record(parse_test_time("01-02"), 1, **owner)
        books.again("usage_records", stored_at=None)
    records_df = books.tables().usage_records
    counts_by_date, owners_df = enforcement._collect_dates_and_owners(records_df)
    assert counts_by_date == {
        (date(2024, 1, 2) - date(1970, 1, 1)).days: 3,
        NULL_DAY_NUMBER: 3,
    }
    assert set(collect_sorted_rows(owners_df)) == {
        (1, 1, None),
        (1, 1, 8),
        (1, None, None),
    }
    assert not set(owners_df.inputFiles()) & set(records_df.inputFiles())
    assert not enforcement._collect_dates_and_owners(records_df.limit(0))[0]


def test_pools_and_invoices_are_filtered_once(spark, books):
    books.organization(7, users=[2], pools=[8, 9])
    books.record(parse_test_time("01-02"), 1, vdc_id=8)
    books.account(1)
    paid_id = books.invoice(1, "Paid")
    tables = books.tables()
    with mock.patch.object(usage, "narrowed_to", wraps=usage.narrowed_to) as filter_spy:
        objects_df = usage.narrow_tables_to_payers(
            tables, tables.usage_records
        ).cloud_objects
    assert collect_sorted_rows(objects_df, "kind", "object_id") == [
        ("organization", 7),
        ("user", 2),
        ("vdc", 8),
    ]
    key_files = {
        file for call in filter_spy.call_args_list for file in call.args[1].inputFiles()
    }
    assert not key_files & set(tables.cloud_objects.inputFiles())
    invoices_df = receivables.tables_for_invoices(
        tables, spark.sql(f"SELECT {paid_id}L AS invoice_id")
    ).invoices
    assert collect_sorted_rows(invoices_df, "invoice_id") == [(paid_id,)]
    assert not set(invoices_df.inputFiles()) & set(tables.invoices.inputFiles())
