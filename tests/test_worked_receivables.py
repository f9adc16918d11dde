"""Tests for the accounts receivable queries, with hand-computed expected results."""

from datetime import date

from meterbook.queries import receivables, streams
from tests.support import parse_test_time


def test_any_successful_result_settles_amount_and_latest_error_is_kept(books):
    accepted_id, refused_id, unattempted_id = (
        books.invoice(1, "Paid", base_amount=amount) for amount in (5, 6, 0)
    )
    books.invoice(1, "Paid", base_amount=None)
    for error_text in ("", "too late"):
        books.event("payment_result", invoice_id=accepted_id, error_text=error_text)
    for error_text, day in (("tie", 21), ("latest", 21), ("earlier", 20)):
        books.event(
            "payment_result",
            invoice_id=refused_id,
            error_text=error_text,
            event_time=f"2024-01-{day}",
        )
    books.again("module_events")
    assert books.ask(receivables.settle_base_amounts) == [
        (refused_id, 6, 3, "latest"),
        (unattempted_id, 0, 0, None),
    ]


def test_invoice_deduplication_keeps_paid_invoice_with_lowest_id(books):
    shared_fields = {"invoice_date": "2024-01-01", "subtotal": 8}
    unpaid_id, retained_id, paid_id, _ = (
        books.invoice(1, status, **shared_fields)
        for status in ("Unpaid", "Paid", "Paid", "Cancelled")
    )
    books.item(paid_id, 2)
    books.invoice(1, "Paid", item_type="addon", **shared_fields)
    books.invoice(1, "Paid", invoice_date="2024-01-01", subtotal="8.01")
    for _ in range(2):
        books.invoice(0, "Paid", **shared_fields)
    assert books.ask(receivables.duplicate_invoices) == [
        (unpaid_id, retained_id, 1, 8, "cancel"),
        (paid_id, retained_id, 1, 8, "refund"),
    ]


def test_override_delays_suspension_and_termination_of_active_service(books):
    books.service(1)
    books.service(2, override_suspend="on", override_until="2024-02-15")
    books.service(3, override_suspend="on")
    books.service(4, override_suspend="on", status="Suspended")
    books.service(5, override_suspend="on", override_until="2024-02-16")
    for service_id in range(1, 6):
        books.invoice(service_id, "Unpaid", due_date="2024-01-25")
        books.invoice(service_id, "Unpaid", due_date="2024-01-30")
    assert books.ask(
        receivables.collections_calendar, "service_id", "action", "day(action_date)"
    ) == [
        (1, "terminate", 8),
        (2, "suspend", 15),
        (2, "terminate", 15),
        (4, "terminate", 8),
    ]


def test_negative_account_cost_does_not_reduce_client_exposure(books):
    books.client(1, rate=2, credit=10, currency_code="ZZA")
    books.client(2, credit=7)
    for account_id, cost in ((1, 20), (2, -50)):
        books.account(account_id)
        books.record("2024-01-10", cost, cloud_user_id=account_id)
    books.account(3, "prepaid")
    books.record("2024-01-10", 99, cloud_user_id=3)
    books.invoice(1, "Unpaid", total=3, item_type="fee", due_date="2030-01-01")
    books.invoice(1, "Paid", total=99)
    books.invoice(1, "Unpaid", total=7, client_id=2)
    assert books.ask(receivables.client_exposure) == [(1, "ZZA", 3, 40, 33)]


def test_payment_delay_uses_lower_median_and_grace_period_excludes_seventh_day(books):
    books.service(1)
    books.service(2, payment_method="")
    for paid_at in ("2024-01-10 23:59", "2024-01-11", "2024-01-16", "2024-01-17", None):
        books.item(
            books.invoice(1, "Paid", invoice_date="2024-01-31", paid_at=paid_at), 2
        )
    for service_id in (2, 99):
        books.invoice(service_id, "Unpaid", invoice_date="2024-01-02")
    assert books.ask(receivables.payment_delay_cohorts) == [
        (date(2024, 1, 1), "card", 4, 0, 1, 2, 1),
        (date(2024, 1, 1), "unknown", 2, 2, 0, 0, None),
    ]


def test_payment_joins_results_within_one_hour_with_inclusive_bounds(books):
    for time_of_day, error_text in (("10:00", "no"), ("11:00", ""), ("12:00", "no")):
        books.event(
            "payment_result",
            invoice_id=1,
            error_text=error_text,
            event_time=f"2024-01-10 {time_of_day}",
        )
    books.again("module_events")
    for time_of_day in ("10:00", "11:00:01", "12:00:01"):
        books.event(
            "invoice_paid", invoice_id=1, event_time=f"2024-01-10 {time_of_day}"
        )
    outcomes = [row[2:] for row in books.ask(streams.stream_payment_confirmations)]
    assert outcomes == [
        (parse_test_time("01-10 11:00"), 1, "confirmed"),
        (None, 1, "refused"),
        (None, 0, "silent"),
    ]
