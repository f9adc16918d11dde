import pytest

from meterbook.functions.periods import (
    Span,
    parse_billing_period,
    last_closed_window_end,
    from_epoch,
    utc,
    format_utc_offset,
)

RUN_AT = utc("2024-02-01 01:00")


def test_default_period_is_previous_month_with_half_hour_offset():
    period = parse_billing_period(RUN_AT)
    assert (
        period.user_span
        == period.pool_span
        == Span.of("2024-01-01 00:30", "2024-02-01 00:30")
    )
    assert period.label() == "2024-01-01 00:00 - 2024-02-01 00:00 UTC"


def test_previous_month_uses_local_date_across_year_boundary():
    period = parse_billing_period(RUN_AT, "America/St_Johns")
    assert period.user_span == Span.of("2023-12-01 03:30", "2024-01-01 03:30")
    assert str(period.invoice_date) == "2024-01-31"


def test_minutes_are_replaced_after_utc_conversion():
    period = parse_billing_period(RUN_AT, "Asia/Kathmandu", since="2024-01-10 00:00")
    assert period.user_span == Span.of("2024-01-09 18:30", "2024-01-31 18:30")


def test_pools_are_billed_for_whole_local_days_only():
    period = parse_billing_period(
        RUN_AT, since="2024-01-01 00:00", till="2024-01-31 23:00"
    )
    assert (period.user_span.end, period.pool_span.end) == (
        utc("2024-01-31 23:30"),
        utc("2024-01-31 00:30"),
    )


def test_bounds_use_own_utc_offset_and_label_uses_run_offset():
    period = parse_billing_period(utc("2024-04-01 01:00"), "Europe/Oslo")
    assert period.user_span == Span.of("2024-02-29 23:30", "2024-03-31 22:30")
    assert period.label().endswith("UTC+2")


def test_format_utc_offset():
    labels = {"UTC": "UTC", "Asia/Kathmandu": "UTC+5.75", "America/St_Johns": "UTC-3.5"}
    assert {zone: format_utc_offset(RUN_AT, zone) for zone in labels} == labels


@pytest.mark.parametrize(
    "text",
    ["", "2024-01-10", "2024-1-10 00:00", "2024-02-30 00:00", "2024-01-10 00:00\n"],
)
@pytest.mark.parametrize("bound", ["since", "till"])
def test_malformed_bounds_are_rejected(bound, text):
    with pytest.raises(ValueError):
        parse_billing_period(RUN_AT, **{bound: text})


@pytest.mark.parametrize(
    "run_at, end", [("07:09:59", "06:10"), ("07:10", "07:10"), ("07:30", "07:10")]
)
def test_window_closes_ten_minutes_past_the_hour(run_at, end):
    assert last_closed_window_end(utc(f"2024-01-15 {run_at}")) == utc(
        f"2024-01-15 {end}"
    )


def test_out_of_range_timestamps_are_clamped():
    assert [from_epoch(seconds).year for seconds in (-(10**15), 0, 10**15)] == [
        1,
        1970,
        9999,
    ]
