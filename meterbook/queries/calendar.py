"""Run times and date ranges for the predefined queries."""

from datetime import date

from meterbook.functions.periods import (
    Span,
    parse_billing_period,
    last_closed_window_end,
    utc,
)

# Run time of the monthly invoicing and daily collections jobs.
CLOSING_TIME = utc("2024-02-01 01:00")
CLOSING_DAY = CLOSING_TIME.date()

JANUARY = parse_billing_period(CLOSING_TIME).user_span
DECEMBER = parse_billing_period(utc("2024-01-01 01:00")).user_span
FIRST_OF_DECEMBER = date(2023, 12, 1)
FIRST_OF_JANUARY = date(2024, 1, 1)
LAST_OF_JANUARY = date(2024, 1, 31)

# Run time of the prepaid metering job, and the month's windows that have closed by then.
METERING_TIME = utc("2024-01-31 01:00")
METERED_WINDOWS = Span(utc("2024-01-01 00:10"), last_closed_window_end(METERING_TIME))
