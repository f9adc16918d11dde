"""UTC timestamp expressions. They operate on epoch time, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from meterbook.functions.periods import INVOICE_MINUTE, WINDOW_MINUTE, Span
from meterbook.functions.text import as_column

MINUTE_SECONDS = 60
HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def floor_timestamp(
    timestamp: Column | str, step_seconds: int, offset_seconds: int = 0
) -> Column:
    """Floor a timestamp to a ``step_seconds`` boundary, with boundaries aligned ``offset_seconds`` after the epoch."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(
        seconds - pmod(seconds - offset_seconds, lit(step_seconds))
    )


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("bigint") * 1_000_000
    )


def just_before(timestamp: Column | str) -> Column:
    """Subtract one microsecond from a timestamp."""
    return timestamp_micros(unix_micros(timestamp) - 1)


def just_after(timestamp: Column | str) -> Column:
    """Add one microsecond to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + 1)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def format_utc(timestamp: Column | str, pattern: str) -> Column:
    """Format a timestamp in UTC using ``pattern``."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return date_format(timestamp_add("SECOND", unix_seconds(timestamp), epoch), pattern)


def parse_minute_timestamp(text: Column | str) -> Column:
    """Parse a valid UTC timestamp in strict yyyy-MM-dd HH:mm format, returning null for anything else."""
    text = as_column(text)
    matches_format = text.rlike(
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
    )
    return when(matches_format, concat(text, lit(":00Z")).try_cast("timestamp"))


def is_in_span(timestamp: Column | str, span: Span) -> Column:
    """Return whether the timestamp is in ``[span.start, span.end)``."""
    timestamp = as_column(timestamp)
    return (timestamp >= lit(span.start)) & (timestamp < lit(span.end))


def window_start(timestamp: Column | str = "stat_time") -> Column:
    """Return the start of the one-hour metering window containing ``timestamp``."""
    return floor_timestamp(timestamp, HOUR_SECONDS, WINDOW_MINUTE * MINUTE_SECONDS)


def billing_month(timestamp: Column | str = "stat_time") -> Column:
    """Return the first day of the billing month containing ``timestamp``."""
    return trunc(
        utc_date(add_seconds(timestamp, -INVOICE_MINUTE * MINUTE_SECONDS)), "month"
    )
