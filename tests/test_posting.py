"""Tests for posting invoices to the billing system and merging its exports."""

from itertools import permutations

import pytest

from meterbook import Store
from meterbook.functions.periods import HOUR, utc
from meterbook.plans import exports, posting
from meterbook.plans.cycle import run_billing_cycle
from meterbook.plans.exports import INTERNAL_ID_OFFSET, RECEIVABLES
from meterbook.plans.invoicing import invoice_month
from meterbook.plans.outputs import INVOICE_ITEMS, INVOICES, SERVICES
from meterbook.queries.calendar import CLOSING_TIME, JANUARY
from tests.support import parse_test_time, collect_sorted_rows, stopping_at


def issue_test_invoices(books, store, *account_ids: int):
    for account_id in account_ids:
        books.account(account_id)
        books.reply(account_id, {"user_stat": {"total_cost": 10 * account_id}})
    tables = books.tables()
    invoice_month(tables, store, CLOSING_TIME)
    return tables


def make_responses_df(spark, *rows: tuple):
    """Build a DataFrame of January posting responses from (link ID, attempt, invoice ID, error) tuples."""
    schema = ", ".join(map(" ".join, posting.RESPONSE_TYPES.items()))
    rows_with_period = [
        (link_id, JANUARY.start, JANUARY.end, *rest) for link_id, *rest in rows
    ]
    return spark.createDataFrame(rows_with_period, schema).coalesce(1)


def make_payments_df(spark, invoice_id: int, *days: str):
    timestamp_literals = ", ".join(f"TIMESTAMP '2024-{day} 00:00:00Z'" for day in days)
    return spark.sql(
        f"SELECT {invoice_id}L AS invoice_id, explode(array({timestamp_literals})) AS event_time"
    )


def test_rejected_invoices_are_reported_and_retried_and_accepted_are_stored_once(
    spark, books, store
):
    tables = issue_test_invoices(books, store, 1, 2, 3)
    for _ in range(2):
        assert collect_sorted_rows(
            posting.send_invoices(store, CLOSING_TIME), "link_id", "attempt"
        ) == [(1, 1), (2, 1), (3, 1)]
    first_responses = [
        (1, 1, 701, None),
        (1, 1, 701, None),
        (2, 1, None, "busy"),
        (9, 1, 709, None),
        (3, 2, 703, None),
    ]
    with stopping_at(store, INVOICES):
        posting.record_postings(
            tables, store, make_responses_df(spark, *first_responses)
        )
    posting.record_postings(tables, store, make_responses_df(spark, *first_responses))
    assert collect_sorted_rows(
        store.read(INVOICE_ITEMS), "invoice_id", "service_id", "item_type"
    ) == [(701, 1, "cloud")]

    store = Store(spark, store.root)
    assert collect_sorted_rows(
        posting.send_invoices(store, CLOSING_TIME + HOUR), "link_id", "attempt"
    ) == [(2, 2), (3, 2)]
    results_df = posting.record_postings(
        tables,
        store,
        make_responses_df(
            spark, (2, 2, 702, None), (1, 1, 700, None), *first_responses[:4]
        ),
    )
    assert collect_sorted_rows(
        results_df,
        "link_id",
        "attempts",
        "outcome",
        "invoice_id",
        "base_amount",
        "last_error",
    ) == [
        (1, 1, "posted", 701, 10, None),
        (2, 2, "posted", 702, 20, "busy"),
        (3, 2, "waiting", None, None, None),
    ]
    expected_invoices = [(701, "Unpaid", 10), (702, "Unpaid", 20)]
    assert (
        collect_sorted_rows(store.read(INVOICES), "invoice_id", "status", "base_amount")
        == expected_invoices
    )
    assert collect_sorted_rows(
        store.read(INVOICE_ITEMS), "count(*)", "count(DISTINCT item_id)"
    ) == [(2, 2)]
    expected_problems = [
        (1, "second_id"),
        (2, "refused"),
        (3, "not_sent"),
        (9, "not_sent"),
    ]
    assert (
        collect_sorted_rows(store.read(posting.UNPOSTED_INVOICES), "link_id", "problem")
        == expected_problems
    )


def test_id_collision_is_reported_only_for_a_different_invoice(spark, books, store):
    other_invoice_id = books.invoice(7, "Paid", client_id=2)
    same_invoice_id = books.invoice(
        2, "Paid", invoice_date="2024-02-01", base_amount=None
    )
    tables = issue_test_invoices(books, store, 1, 2, 3, 4)
    posting.send_invoices(store, CLOSING_TIME)
    assigned_ids = {1: other_invoice_id, 2: same_invoice_id, 3: 703, 4: 703}
    posting.record_postings(
        tables,
        store,
        make_responses_df(
            spark,
            *[
                (link_id, 1, invoice_id, None)
                for link_id, invoice_id in assigned_ids.items()
            ],
        ),
    )
    assert collect_sorted_rows(
        store.read(exports.ID_CLASHES), "link_id", "taken_id"
    ) == [(1, other_invoice_id), (4, 703)]
    stored_df = store.read(INVOICES).join(store.read(INVOICE_ITEMS), "invoice_id")
    assert collect_sorted_rows(
        stored_df,
        "service_id",
        f"least(invoice_id, {INTERNAL_ID_OFFSET})",
        "status",
        "base_amount",
    ) == [
        (1, INTERNAL_ID_OFFSET, "Unpaid", 10),
        (2, same_invoice_id, "Paid", 20),
        (3, 703, "Unpaid", 30),
        (4, INTERNAL_ID_OFFSET, "Unpaid", 40),
        (7, other_invoice_id, "Paid", 5),
    ]


def test_export_id_collision_with_another_client_preserves_both_invoices_and_payment(
    spark, books, store
):
    ((posted_id,),) = collect_sorted_rows(
        posting.post_invoices(issue_test_invoices(books, store, 1), store), "invoice_id"
    )
    exports.merge_payments(store, make_payments_df(spark, posted_id, "02-03"))
    books.put("invoices", invoice_id=posted_id, client_id=2, status="Unpaid")
    books.item(posted_id, 7)
    posting.post_invoices(books.tables(), store)
    stored_df = store.read(INVOICES).join(store.read(INVOICE_ITEMS), "invoice_id")
    actual = collect_sorted_rows(
        stored_df, "client_id", "service_id", "status", f"invoice_id = {posted_id}"
    )
    assert actual == [(1, 1, "Paid", False), (2, 7, "Unpaid", True)]
    assert collect_sorted_rows(
        store.read(exports.ID_CLASHES), "link_id", "taken_id"
    ) == [(1, posted_id)]


def test_next_billing_cycle_on_same_export_preserves_paid_status(spark, books, store):
    tables = issue_test_invoices(books, store, 1)
    payments_df = spark.sql(
        "SELECT 1L AS service_id, TIMESTAMP '2024-02-12' AS paid_at"
    )
    for month in ("02", "03"):
        run_billing_cycle(
            tables,
            store,
            *[utc(f"2024-{month}-{day} 01:00") for day in ("01", "09", "16")],
            payments_df,
        )
    assert collect_sorted_rows(store.read(INVOICES), "status") == [("Paid",)]
    assert collect_sorted_rows(store.read(SERVICES), "status") == [("Active",)]


@pytest.mark.parametrize(
    "order", list(permutations(["older", "payments", "newer"]))[::2], ids="-".join
)
def test_merging_exports_and_payments_is_order_independent(spark, books, store, order):
    def make_export_df(statuses: dict[int, str]):
        for invoice_id, status in statuses.items():
            books.put("invoices", invoice_id=invoice_id, status=status)
        return books.tables().invoices.where(f"invoice_id IN {tuple(statuses)}")

    older_df = make_export_df({1: "Unpaid", 2: "Unpaid", 3: "Unpaid", 4: "Paid"})
    newer_df = make_export_df({2: "Cancelled", 3: "Unpaid", 4: "Unpaid", 5: "Unpaid"})
    payments_df = make_payments_df(spark, 1, "01-10", "01-20")
    for invoice_id, days in {
        2: ["01-26"],
        3: ["01-20"],
        5: ["01-20", "01-25", "01-27"],
        6: ["01-26"],
    }.items():
        payments_df = payments_df.union(make_payments_df(spark, invoice_id, *days))
    merge_steps = {
        "older": lambda: exports.merge_export(store, older_df, utc("2024-01-15")),
        "newer": lambda: exports.merge_export(store, newer_df, utc("2024-01-25")),
        "payments": lambda: exports.merge_payments(store, payments_df),
    }
    for name in (*order, order[0]):
        merge_steps[name]()
    assert collect_sorted_rows(
        store.read(RECEIVABLES), "invoice_id", "status", "paid_at", "decided_by"
    ) == [
        (1, "Paid", parse_test_time("01-20"), "payment"),
        (2, "Cancelled", None, "export"),
        (3, "Unpaid", None, "export"),
        (4, "Unpaid", None, "export"),
        (5, "Paid", parse_test_time("01-25"), "payment"),
    ]


def test_export_without_timestamp_does_not_reopen_invoices_or_drop_items(books, store):
    first_invoice_id = books.invoice(1, "Unpaid")
    stale_tables = books.tables()
    books.put("invoices", invoice_id=first_invoice_id, status="Paid")
    books.event("invoice_paid", invoice_id=books.invoice(2, "Unpaid"))
    for tables in (books.tables(), stale_tables):
        exports.merge_receivables(tables, store)
    stored_df = store.read(INVOICES).join(store.read(INVOICE_ITEMS), "invoice_id")
    assert collect_sorted_rows(stored_df, "service_id", "status") == [
        (1, "Paid"),
        (2, "Paid"),
    ]
