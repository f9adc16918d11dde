"""Tests for the billing cycle from invoicing through receivables, final invoices, and top-ups."""

from datetime import date
from decimal import Decimal

from meterbook.functions.periods import Span, utc
from meterbook.plans import credit, invoicing, posting, receivables, top_ups
from meterbook.plans.cycle import run_billing_cycle
from meterbook.plans.exports import INTERNAL_ID_OFFSET
from meterbook.plans.outputs import INVOICE_ITEMS, INVOICES, SERVICES
from tests.books import MULTI, SINGLE
from tests.support import parse_test_time, collect_sorted_rows, stopping_at

RUN_TIMES = (utc("2024-02-01 01:00"), utc("2024-02-09 01:00"), utc("2024-02-16 01:00"))


def test_unpaid_new_invoices_terminate_services_and_restart_is_idempotent(
    spark, books, store
):
    books.product(SINGLE, taxable="on")
    books.client(1, country_code="QA")
    books.put("tax_rules", rule_id=1, tax_level=1, country_code="QA", tax_rate=10)
    for account_id in (1, 2, 3):
        books.account(account_id)
        books.reply(account_id, {"user_stat": {"total_cost": 9.995}})
    books.invoice(3, "Unpaid", item_type="fee")
    books.item(INTERNAL_ID_OFFSET + 500, 0)
    invoice_ids = [INTERNAL_ID_OFFSET + number for number in (501, 502, 503)]
    tables = books.tables()
    payments_df = spark.sql(
        "SELECT explode(array(1L, 1L, 3L)) AS service_id, timestamp(0) AS paid_at"
    )

    with stopping_at(store, receivables.PAYMENT_POSTINGS):
        run_billing_cycle(tables, store, *RUN_TIMES, payments_df)
    for _ in range(2):
        assert collect_sorted_rows(
            run_billing_cycle(tables, store, *RUN_TIMES, payments_df).drop(
                "service_id", "due_date"
            )
        ) == [
            (
                1,
                invoice_ids[0],
                10,
                1,
                Decimal("9.995"),
                "Suspended",
                "Active",
                "Active",
            ),
            (2, invoice_ids[1], 10, None, None, "Suspended", "Suspended", "Terminated"),
            (
                3,
                invoice_ids[2],
                10,
                3,
                Decimal("9.995"),
                "Suspended",
                "Suspended",
                "Suspended",
            ),
        ]
    invoices_df = store.read(INVOICES)
    items_df = store.read(INVOICE_ITEMS)
    assert (invoices_df.dtypes, items_df.dtypes) == (
        tables.invoices.dtypes,
        tables.invoice_items.dtypes,
    )
    assert collect_sorted_rows(invoices_df, "status", "total") == [
        ("Paid", 11),
        ("Paid", 11),
        ("Unpaid", None),
        ("Unpaid", 11),
    ]
    output_tables = (
        INVOICE_ITEMS,
        receivables.PAYMENT_POSTINGS,
        receivables.REINSTATEMENTS,
        receivables.COLLECTION_ACTIONS,
    )
    assert [store.read(table).count() for table in output_tables] == [5, 2, 1, 4]
    assert posting.post_invoices(tables.updated_from(store), store).isEmpty()
    assert collect_sorted_rows(posting.post_invoices(tables, store), "invoice_id") == [
        (invoice_id,) for invoice_id in invoice_ids
    ]


def test_terminated_account_gets_one_final_invoice_up_to_first_termination(
    books, store
):
    books.client(2, rate=None)
    books.account(1, status="Terminated")
    books.account(2, status="Cancelled", product_id=MULTI)
    books.account(3, status="Terminated", client_id=2)
    books.account(4)
    books.organization(5, users=[2], pools=[50])
    books.event("terminate", service_id=2, event_time="2023-12-01")
    for service_id, event_time in (
        (1, "2024-01-20"),
        (1, "2024-01-10"),
        (3, "2024-01-10"),
        (4, "2024-01-10"),
    ):
        books.event("terminate", service_id=service_id, event_time=event_time)
    for stat_time, cost in {
        "01-01 00:29": 99,
        "01-01 00:30": 1,
        "01-09": 2,
        "01-10": 4,
    }.items():
        books.record(parse_test_time(stat_time), cost, cloud_user_id=1, vdc_id=50)
    tables = books.tables()

    accounts_df = invoicing.invoice_terminated(
        tables, store, RUN_TIMES[0], utc("2024-01-01 00:30")
    )
    assert collect_sorted_rows(
        accounts_df, "link_id", "base_amount", "cost_after", "invoiced"
    ) == [(1, 3, 4, True), (2, 0, 7, False)]
    invoicing.invoice_terminated(
        tables, store, RUN_TIMES[1], utc("2024-01-05"), client_id=1
    )
    assert collect_sorted_rows(
        store.read(invoicing.HEADERS), "link_id", "due_date"
    ) == [(1, date(2024, 2, 1))]
    assert collect_sorted_rows(
        store.read(invoicing.ITEMS), "item_type", "description"
    ) == [
        (
            "cloud",
            "Product: Plan\nPeriod: 2024-01-01 00:30 - 2024-01-10 00:00 UTC\nTotal Cost: 3",
        )
    ]
    assert collect_sorted_rows(store.read(invoicing.UNSETTLED_ACCOUNTS), "link_id") == [
        (3,)
    ]


def test_top_up_reinstates_only_with_positive_balance_and_reruns_are_incremental(
    spark, books, store
):
    def apply_top_ups(*rows):
        top_ups_df = spark.createDataFrame(
            rows, "top_up_id long, client_id long, paid_at timestamp, amount long"
        )
        top_ups.book_top_ups(
            books.tables(), store, Span.of("2024-01-01", "2024-02-01"), top_ups_df
        )
        return collect_sorted_rows(
            store.read(credit.HOLDS), "suspended_at", "balance", "top_up_id"
        )

    books.client(1, credit=10)
    books.account(1, "prepaid")
    for stat_time, cost in {
        "01-02 00:30": 10,
        "01-03 00:30": 5,
        "01-05 00:30": 8,
    }.items():
        books.record(parse_test_time(stat_time), cost, cloud_user_id=1)
    first_batch = [
        (1, 1, utc("2024-01-04"), 5),
        *[(2, 1, utc("2024-01-05 01:10"), 6)] * 2,
    ]
    for _ in range(2):
        assert apply_top_ups(*first_batch) == [
            (parse_test_time("01-02 01:10"), 0, 2),
            (parse_test_time("01-05 01:10"), -2, None),
        ]
        assert collect_sorted_rows(store.read(SERVICES), "status") == [("Suspended",)]

    assert apply_top_ups(*first_batch, (3, 1, utc("2024-02-03"), 3))[1] == (
        parse_test_time("01-05 01:10"),
        -2,
        3,
    )
    assert collect_sorted_rows(store.read(SERVICES), "status") == [("Active",)]
    assert collect_sorted_rows(store.read(credit.CLIENT_CREDIT), "balance") == [(1,)]
    assert [
        store.read(table).count() for table in (credit.CREDIT_ENTRIES, credit.ACTIONS)
    ] == [6, 4]
