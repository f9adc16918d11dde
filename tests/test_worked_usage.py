"""Tests for the usage record queries, with hand-computed expected results."""

from datetime import date

import numpy as np
import pytest

from meterbook.queries import feeds, invoicing, models, prepaid, spending, streams
from meterbook.streaming.metering import read_hourly_ledger, meter_hourly_costs
from tests.books import MULTI, SINGLE
from tests.support import parse_test_time, collect_sorted_rows

DISCOUNT_METRIC = "vm_discount_due_to_free"


def test_pool_costs_use_half_open_period_and_include_idle_pools(books):
    books.organization(5, users=[], pools=[1, 2])
    books.listed("vdc", 1, server_id=2)
    books.record("2024-01-01 00:30", 10, vdc_id=1, stored_at="2024-03-01")
    books.again("usage_records")
    books.record("2024-01-10", 3, vdc_id=1, metric=DISCOUNT_METRIC)
    books.record("2024-01-10", 99, vdc_id=1, metric="cpu_hours")
    books.record("2024-02-01 00:30", 99, vdc_id=1)
    books.record("2024-01-10", 99, vdc_id=3)
    books.record("2024-01-10", 4, vdc_id=1, server_id=2)
    assert books.ask(invoicing.pool_period_costs) == [
        (1, 1, 5, 3, 7, 7),
        (1, 2, 5, 0, 0, 7),
        (2, 1, None, 1, 4, None),
    ]


def test_credit_runway_is_zero_without_credit_and_null_without_spend(books):
    for account_id, credit in ((1, 100), (2, None), (3, 5)):
        books.client(account_id, rate=2, credit=credit)
        books.account(account_id, "prepaid", client_id=account_id)
    for usage_time, cost in {
        "01-01 00:09": 99,
        "01-24 00:09": 8,
        "01-24 00:10": 7,
        "01-31 00:10": 99,
    }.items():
        books.record(parse_test_time(usage_time), cost, cloud_user_id=1)
    assert books.ask(prepaid.prepaid_credit_runway) == [
        (1, 1, 70, 14, 35),
        (2, 1, 0, 0, 0),
        (3, 1, 5, 0, None),
    ]


def test_rollup_distinguishes_null_product_from_subtotal_and_counts_distinct_payers(
    books,
):
    books.account(1)
    books.account(2, "prepaid")
    books.account(3, product_id=None)
    books.record("2024-01-10", 9, cloud_user_id=1)
    books.record("2024-01-10", -2, cloud_user_id=2)
    assert books.ask(spending.revenue_rollup) == [
        (0, None, None, None, 3, 1, 1, 7),
        (1, 1, None, None, 3, 1, 1, 7),
        (2, 1, None, None, 1, 0, 1, 0),
        (2, 1, SINGLE, None, 2, 1, 1, 7),
        (3, 1, None, "postpaid", 1, 0, 1, 0),
        (3, 1, SINGLE, "postpaid", 1, 1, 1, 9),
        (3, 1, SINGLE, "prepaid", 1, 0, 1, -2),
    ]


def test_top_resources_count_shared_pool_once_and_break_ties_by_kind_and_id(books):
    books.account(1)
    for account_id in (2, 3):
        books.account(account_id, product_id=MULTI)
    books.organization(5, users=[2, 3], pools=[9])
    books.record("2024-01-10", 5, vdc_id=9)
    for vm_id, cost in ((2, 5), (1, 5), (3, 6), (None, 99)):
        books.record("2024-01-10", cost, cloud_user_id=1, vm_id=vm_id)
    actual = books.ask(
        spending.top_cost_resources, "place", "kind", "resource_id", "cost"
    )
    assert actual == [(1, "vm", 3, 6), (2, "vdc", 9, 5), (3, "vm", 1, 5)]


def test_spend_change_picks_metric_with_largest_absolute_change_and_breaks_ties_by_name(
    books,
):
    for account_id in (1, 2, 3):
        books.account(account_id)
    books.record("2024-01-01 00:29", 4, cloud_user_id=1, metric="backup_cost")
    books.record("2024-01-01 00:30", 4, cloud_user_id=1)
    books.record("2024-01-10", 1, cloud_user_id=1, metric=DISCOUNT_METRIC)
    for usage_time in ("2023-12-01 00:29", "2023-12-10", "2024-01-10"):
        books.record(usage_time, 2, cloud_user_id=2)
    assert books.ask(spending.monthly_spend_change) == [
        (1, 4, 3, -1, "backup_cost", -4),
        (2, 2, 2, 0, None, None),
        (3, 0, 0, 0, None, None),
    ]


def test_spike_must_exceed_five_times_mean_of_at_least_three_active_days_in_prior_14_days(
    books,
):
    for account_id, first_day, cost in ((1, 19, 11), (2, 19, 10), (3, 18, 11)):
        books.account(account_id)
        for day, baseline_cost in ((first_day, 1), (25, 2), (26, -9), (31, 3)):
            books.record(f"2023-12-{day}", baseline_cost, cloud_user_id=account_id)
        books.record("2024-01-02", cost, cloud_user_id=account_id)
    assert books.ask(spending.daily_spend_spikes) == [(1, date(2024, 1, 2), 11, 3, 6)]


def test_trial_period_includes_midnight_end_boundary(books):
    books.product(SINGLE, trial_days="9")
    for account_id, reg_date in ((1, "2024-01-01"), (2, "2024-01-01"), (3, None)):
        books.account(
            account_id, link={"is_trial": True}, reg_date=reg_date, status="Terminated"
        )
    books.record("2024-01-10", 2, cloud_user_id=1)
    books.record("2024-01-10 00:00:01", 3, cloud_user_id=1)
    books.record("2024-01-20", None, cloud_user_id=1)
    books.record(None, 99, cloud_user_id=1, stored_at="2024-01-25")
    trial_end = date(2024, 1, 10)
    assert books.ask(spending.trial_usage_overrun) == [
        (1, 1, trial_end, 2, 3, parse_test_time("01-20")),
        (2, 2, trial_end, 0, 0, None),
    ]


def test_suspension_spans_first_suspend_to_next_status_change_or_is_open_ended(books):
    books.account(1, status="Cancelled")
    event_types = {
        "02": "suspend",
        "03": "suspend",
        "04": "unsuspend",
        "05": "suspend",
        "06": "terminate",
        "07": "suspend",
    }
    event_ids = {
        day: books.event(event_type, service_id=1, event_time=f"2024-01-{day}")
        for day, event_type in event_types.items()
    }
    for usage_time, cost in {
        "01-01": 99,
        "01-02": 1,
        "01-03": 2,
        "01-04": 99,
        "12-31": 5,
    }.items():
        books.record(parse_test_time(usage_time), cost, cloud_user_id=1)
    assert books.ask(spending.usage_while_suspended) == [
        (1, event_ids["02"], parse_test_time("01-02"), parse_test_time("01-04"), 2, 3),
        (1, event_ids["07"], parse_test_time("01-07"), None, 1, 5),
    ]


def test_metering_gaps_up_to_three_hours_are_reported_per_resource_kind(books):
    for time_of_day in ("00:59", "02:00", "03:30", "07:00", "12:00"):
        books.record(
            f"2024-01-10 {time_of_day}",
            None,
            vm_id=1,
            vdc_id=1 if time_of_day < "03" else None,
        )
    books.record("2024-01-10 01:30", 1, vm_id=1, server_id=2)
    assert books.ask(feeds.metering_gaps) == [
        (1, "vdc", 1, parse_test_time("01-10 01:00"), 1),
        (1, "vm", 1, parse_test_time("01-10 01:00"), 1),
        (1, "vm", 1, parse_test_time("01-10 04:00"), 3),
    ]


def test_spend_trend_zero_fills_idle_days_and_requires_five_active_days(books):
    daily_costs = np.zeros(62)
    for account_id in (1, 2):
        books.account(account_id)
        for day, cost in ((1, 1), (2, -2), (10, 3), (20, 4), (31, 8)):
            books.record(f"2023-12-{day:02d} 23:59", cost, cloud_user_id=account_id)
            daily_costs[day - 1] = cost
    books.record("2023-12-31", 8, cloud_user_id=2, metric=DISCOUNT_METRIC)
    assert books.ask(models.account_spend_trends) == [
        pytest.approx((1, 5, *np.polyfit(range(62), daily_costs, 1)))
    ]


def test_streaming_accepts_late_records_up_to_one_hour_after_window_end(books, store):
    books.account(1, "prepaid")
    books.record("2024-01-10 10:10", 1, cloud_user_id=1, stored_at="2024-01-10 12:10")
    books.again("usage_records")
    books.record(
        "2024-01-10 11:09", 99, cloud_user_id=1, stored_at="2024-01-10 12:10:01"
    )
    for cost in (5, -5):
        books.record("2024-01-10 11:10", cost, cloud_user_id=1)
    tables = books.tables()
    meter_hourly_costs(tables.stream("usage_records"), tables, store).awaitTermination()
    assert collect_sorted_rows(read_hourly_ledger(store)) == [
        (1, parse_test_time("01-10 10:10"), 1, 1)
    ]


def test_accrual_month_starts_30_minutes_after_midnight_and_amount_is_null_without_rate(
    books,
):
    books.client(1, rate=2)
    books.account(1)
    books.account(2, client_id=99)
    books.record("2024-01-01 00:29", 1, cloud_user_id=1, stored_at="2024-02-05")
    for account_id in (1, 2):
        books.record("2024-01-01 00:30", 3, cloud_user_id=account_id)
    assert books.ask(streams.stream_postpaid_accruals) == [
        (1, date(2023, 12, 1), 1, 1, 2, parse_test_time("01-01 00:29")),
        (1, date(2024, 1, 1), 1, 3, 6, parse_test_time("01-01 00:30")),
        (2, date(2024, 1, 1), 1, 3, None, parse_test_time("01-01 00:30")),
    ]
