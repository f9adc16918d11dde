"""Tests for the cloud API response queries, with hand-computed expected results. Payloads are synthetic, some deliberately malformed."""

from datetime import date

from meterbook.operators.replies import BILL_KEY
from meterbook.queries import feeds, ingestion, invoicing, prepaid, streams
from tests.books import MULTI, SINGLE
from tests.support import parse_test_time

MACHINES = [
    {"virtual_machine_id": 4, "total_cost": 3, "total_cost_with_discount": 2},
    {"virtual_machine_id": 4, "total_cost_with_discount": 9},
    {"virtual_machine_id": 5, "total_cost": 1},
    {"total_cost": 7, "total_cost_with_discount": None},
]


def test_metric_order_is_preserved_and_null_discounted_total_takes_precedence(books):
    user_stats = {
        "user_id": 1,
        "z_cost": "1.5",
        "total_cost": 2e1,
        "vm_stats": [],
        "a": "x",
    }
    user_stats["total_cost_with_discount"] = None
    books.reply(1, {"user_stat": user_stats})
    books.again("api_replies")
    books.reply(2, {"user_stat": {"total_cost_with_discount": 4}})
    books.reply(3, {"user_stat": []})
    books.again("api_replies", attempt=2, body='{"user_stat": {"total_cost": 1}}')
    columns = ("cloud_user_id", "metric_pos", "metric", "figure", "effective_total")
    assert books.ask(ingestion.parse_user_statistics, *columns) == [
        (1, 1, "z_cost", 1.5, 0),
        (1, 2, "total_cost", 20, 0),
        (1, 3, "a", None, 0),
        (1, 4, "total_cost_with_discount", None, 0),
        (2, 1, "total_cost_with_discount", 4, 0),
    ]


def test_vm_labels_are_joined_per_server_and_duplicate_vms_are_kept(books):
    books.reply(1, {"user_stat": {"vm_stats": MACHINES}})
    books.reply(2, {"user_stat": {"vm_stats": MACHINES[0]}})
    books.listed("vm", 4, 99)
    books.listed("vm", 5, 1, server_id=2)
    actual = books.ask(
        ingestion.parse_vm_statistics, "vm_pos", "vm_id", "label", "cost"
    )
    assert actual == [
        (1, 4, "vm 4", 2),
        (2, 4, "vm 4", 0),
        (3, 5, None, 1),
        (4, None, None, 0),
    ]


def test_bills_keep_original_array_position_and_first_per_month_is_flagged(books):
    bills = [
        {"month": 1},
        {"month": 1.0, "cost": 5},
        {"month": 13, "cost": 6},
        {"month": 1.5},
    ]
    books.reply(
        7,
        [3, {BILL_KEY: []}, *({BILL_KEY: bill} for bill in bills)],
        endpoint="monthly_bills",
    )
    assert books.ask(
        ingestion.parse_monthly_bills,
        "bill_pos",
        "bill_year",
        "bill_month",
        "cost",
        "is_first",
    ) == [
        (3, 2024, 1, None, True),
        (4, 2024, 1, 5, False),
        (5, 2024, None, 6, False),
        (6, 2024, None, None, False),
    ]


def test_tax_summary_rounds_per_invoice_and_separates_exempt_from_zero_rated(books):
    books.product(SINGLE, taxable="on")
    books.client(1, currency_code="ZZA", rate="0.5")
    books.client(2, currency_code="ZZA", tax_exempt="1")
    for account_id, client_id in ((1, 1), (2, 1), (3, 2)):
        books.account(account_id, client_id=client_id)
        books.reply(account_id, {"user_stat": {"total_cost": 0.25}})
    actual = books.ask(
        invoicing.invoice_tax_summary,
        "tax_rate",
        "invoices",
        "payers",
        "100 * amount",
        "base_amount",
    )
    assert actual == [(None, 1, 1, 25, 0.25), (0, 2, 1, 26, 0.5)]


def test_fetch_window_is_pending_until_successful_response_matches_exactly(books):
    def add_window_response(start, end, **overrides):
        books.reply(
            1,
            {"user_stat": {}},
            period_start=f"2024-01-30 {start}",
            period_end=f"2024-01-30 {end}",
            **overrides,
        )

    books.account(1, "prepaid", link={"last_check": "2024-01-30 21:59"})
    books.account(2, "prepaid", link={"last_check": "2024-01-31 01:00"})
    books.account(3, "prepaid", product_id=MULTI)
    add_window_response("20:10", "21:10")
    add_window_response("21:10", "22:10", http_code=None)
    add_window_response("22:10", "23:00")
    add_window_response("22:10", "23:10", server_id=2)
    assert books.ask(
        prepaid.pending_fetch_windows, "link_id", "window_start", "tried"
    ) == [
        (1, parse_test_time("01-30 21:10"), True),
        (1, parse_test_time("01-30 22:10"), False),
        (1, parse_test_time("01-30 23:10"), False),
    ]


def test_fetch_reliability_counts_each_request_once_on_first_attempt_date(books):
    books.reply(1, {"user_stat": {}}, attempt=2)
    books.again("api_replies")
    books.reply(1, {"user_stat": {}}, http_code=503)
    books.again("api_replies", attempt=2, http_code=200, fetched_at="2024-02-02")
    books.reply(1, "no statistics")
    books.reply(1, None, http_code=None)
    assert books.ask(feeds.fetch_reliability) == [
        (1, "user_statistics", date(2024, 2, 1), 4, 5, 2, 1, 1, 1, 1)
    ]


def test_alert_requires_three_failures_and_ten_percent_failure_rate_in_sliding_hour(
    books,
):
    for server_id, success_count in ((1, 27), (2, 28)):
        for time_of_day in ("10:00", "10:20", "10:30"):
            books.reply(
                1,
                None,
                server_id=server_id,
                http_code=None,
                fetched_at=f"2024-01-10 {time_of_day}",
            )
        books.again("api_replies")
        for _ in range(success_count):
            books.reply(1, None, server_id=server_id, fetched_at="2024-01-10 10:10")
    alerts = books.ask(streams.stream_fetch_failure_alerts)
    assert alerts == [
        (1, parse_test_time("01-10 09:45"), 30, 3),
        (1, parse_test_time("01-10 10:00"), 30, 3),
    ]
