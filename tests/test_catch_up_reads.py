"""Tests for the table scans performed by ``catch_up_credit``. All rows are synthetic."""

from unittest import mock

import pytest

from meterbook.functions.periods import Span, utc
from meterbook.operators import inventory, usage
from meterbook.plans import prepaid
from meterbook.plans.top_ups import catch_up_credit
from meterbook.sources.tables import is_free_of_copies
from tests.books import MULTI
from tests.support import parse_test_time, collect_sorted_rows

# The mocks record calls from all threads, so use the settings fixture to make these tests run serially.
pytestmark = pytest.mark.usefixtures("settings")


def test_catch_up_runs_share_one_scan_of_accounts_and_pools(spark, books, store):
    books.client(2, rate=None)
    books.account(1, "prepaid", product_id=MULTI)
    books.account(2, "prepaid", client_id=2)
    books.account(3, "prepaid", product_id=None)
    books.organization(7, users=[1], pools=[8])
    books.listed("vdc", 9, None)
    for pool_id, amount, stored_at in (
        (8, 1, "01-02 01:40"),
        (8, 2, "01-02 09:00"),
        (9, 4, "01-02"),
        (None, 8, "01-02"),
    ):
        books.record(
            parse_test_time("01-02 01:30"),
            amount,
            vdc_id=pool_id,
            stored_at=parse_test_time(stored_at),
        )
        books.again("usage_records")
    tables = books.tables()
    day = Span.of("2024-01-02", "2024-01-03")
    empty_top_ups_df = tables.invoices.selectExpr(
        "invoice_id AS top_up_id", "client_id", "paid_at", "subtotal AS amount"
    )
    with (
        mock.patch.object(
            prepaid, "billable_accounts", wraps=prepaid.billable_accounts
        ) as accounts_spy,
        mock.patch.object(inventory, "pools", wraps=inventory.pools) as pools_spy,
    ):
        statement_df = catch_up_credit(
            tables, store, empty_top_ups_df, [utc("2024-01-02 03:30")], day.end, day
        )

    expected = [(1, "metering", 1, -1, 99), (2, "backfill", 1, -2, 97)]
    assert (
        collect_sorted_rows(
            statement_df, "entry_no", "kind", "link_id", "amount", "balance"
        )
        == expected
    )
    assert collect_sorted_rows(store.read(prepaid.UNRATED_ACCOUNTS), "link_id") == [
        (2,)
    ]
    assert accounts_spy.call_count == 1
    scanned_files = {
        file for call in pools_spy.call_args_list for file in call.args[0].inputFiles()
    }
    assert scanned_files and not scanned_files & set(tables.cloud_objects.inputFiles())


def test_catch_up_runs_share_one_usage_scan_without_changing_edge_case_results(
    books, store
):
    books.account(1, "prepaid")
    books.account(2, "prepaid", product_id=MULTI)
    books.organization(7, users=[2], pools=[8])
    books.record(parse_test_time("01-01 05:30"), 1, cloud_user_id=1)
    books.record(parse_test_time("01-02 01:30"), 2, cloud_user_id=1, vdc_id=8)
    books.again("usage_records", stored_at=parse_test_time("01-02 09:00"))
    books.again("usage_records", stored_at=None, vm_id=5)
    books.record(
        parse_test_time("01-02 01:40"),
        4,
        vdc_id=8,
        stored_at=None,
        metric="vm_discount_due_to_free",
    )
    books.record(parse_test_time("01-02 01:40"), None, cloud_user_id=1)
    books.record(parse_test_time("01-02 01:40"), 8, cloud_user_id=1, metric=None)
    books.record(None, 16, cloud_user_id=1, stored_at=parse_test_time("01-02"))
    tables = books.tables()
    day = Span.of("2024-01-02", "2024-01-03")
    empty_top_ups_df = tables.invoices.selectExpr(
        "invoice_id AS top_up_id", "client_id", "paid_at", "subtotal AS amount"
    )
    with mock.patch.object(
        usage, "hourly_usage", wraps=usage.hourly_usage
    ) as hourly_usage_spy:
        statement_df = catch_up_credit(
            tables, store, empty_top_ups_df, [utc("2024-01-02 03:30")], day.end, day
        )

    expected = [
        (1, "metering", 1, -1),
        (2, "metering", 1, -2),
        (3, "metering", 2, -2),
        (4, "backfill", 2, 4),
    ]
    assert (
        collect_sorted_rows(statement_df, "entry_no", "kind", "link_id", "amount")
        == expected
    )
    usage_dfs = [call.args[1] for call in hourly_usage_spy.call_args_list]
    assert len(usage_dfs) == 2 and all(map(is_free_of_copies, usage_dfs))
    assert not {file for df in usage_dfs for file in df.inputFiles()} & set(
        tables.usage_records.inputFiles()
    )
