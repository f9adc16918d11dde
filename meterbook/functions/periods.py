"""Time bounds for a run. They are computed once, as literals, so that filters can be pushed down to file scans."""

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

# Minutes past the UTC hour at which invoice periods and prepaid metering windows begin and end.
INVOICE_MINUTE = 30
WINDOW_MINUTE = 10

LOCAL_TIME_FORMAT = "%Y-%m-%d %H:%M"
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def utc(moment: datetime | date | str) -> datetime:
    """Convert to an aware UTC datetime. Dates, naive datetimes and ISO strings without an offset are assumed UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    elif not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def from_epoch(seconds: int) -> datetime:
    """Convert epoch seconds to a UTC datetime, clamped to the range that ``datetime`` supports."""
    try:
        return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)
    except OverflowError:
        return (datetime.min if seconds < 0 else datetime.max).replace(tzinfo=UTC)


@dataclass(frozen=True)
class Span:
    """A half-open time interval ``[start, end)``. Both bounds are timezone-aware datetimes."""

    start: datetime
    end: datetime

    @classmethod
    def of(cls, start: datetime | date | str, end: datetime | date | str) -> "Span":
        """Create a span from two bounds in any form that ``utc`` accepts."""
        return cls(utc(start), utc(end))


def local_date(moment: datetime, zone: str) -> date:
    """Return the calendar date of ``moment`` in ``zone``."""
    return utc(moment).astimezone(ZoneInfo(zone)).date()


def format_utc_offset(moment: datetime, zone: str) -> str:
    """Format the zone's UTC offset at ``moment`` in hours, e.g. 'UTC', 'UTC+5.75' or 'UTC-3.5'."""
    hours = utc(moment).astimezone(ZoneInfo(zone)).utcoffset() / HOUR
    return f"UTC{hours:+g}" if hours else "UTC"


def month_start(moment: datetime, month_offset: int = 0) -> datetime:
    """Return midnight on the first day of the month of ``moment``, shifted by ``month_offset`` months."""
    year, month = divmod(moment.year * 12 + moment.month - 1 + month_offset, 12)
    return datetime(year, month + 1, 1, tzinfo=moment.tzinfo)


def at_minute(moment: datetime, minute: int) -> datetime:
    """Return the given minute of the UTC hour containing ``moment``. The result may be before or after ``moment``."""
    return utc(moment).replace(minute=minute, second=0, microsecond=0)


def last_closed_window_end(run_at: datetime) -> datetime:
    """Return the end of the latest metering window that has closed as of ``run_at``."""
    return at_minute(utc(run_at) - timedelta(minutes=WINDOW_MINUTE), WINDOW_MINUTE)


@dataclass(frozen=True)
class BillingPeriod:
    """The period of an invoice run, from ``since`` to ``till`` in the local time of ``zone``."""

    since: datetime
    till: datetime
    zone: str
    run_at: datetime

    @property
    def user_span(self) -> Span:
        """The billed interval for cloud users: the bounds in UTC, with the minute set to ``INVOICE_MINUTE``."""
        return Span(self._snapped(self.since), self._snapped(self.till))

    @property
    def pool_span(self) -> Span:
        """The billed interval for resource pools: like ``user_span``, but first truncated to local midnight."""
        since, till = (
            bound.replace(hour=0, minute=0) for bound in (self.since, self.till)
        )
        return Span(self._snapped(since), self._snapped(till))

    @property
    def invoice_date(self) -> date:
        """The local date of the run."""
        return local_date(self.run_at, self.zone)

    def label(self, time_format: str = LOCAL_TIME_FORMAT) -> str:
        """Format the period for display on invoices."""
        bounds = f"{self.since:{time_format}} - {self.till:{time_format}}"
        return f"{bounds} {format_utc_offset(self.run_at, self.zone)}"

    def _snapped(self, local_time: datetime) -> datetime:
        return at_minute(local_time.replace(tzinfo=ZoneInfo(self.zone)), INVOICE_MINUTE)


def parse_billing_period(
    run_at: datetime,
    zone: str = "UTC",
    since: str | None = None,
    till: str | None = None,
) -> BillingPeriod:
    """Parse a billing period from two local 'YYYY-MM-DD HH:MM' strings, raising ValueError for any other format.

    ``since`` defaults to the first of last month, and ``till`` to the first of the month after ``since``.
    """
    today = datetime.combine(local_date(run_at, zone), time())
    start = month_start(today, -1) if since is None else _parse_local_time(since)
    end = month_start(start, 1) if till is None else _parse_local_time(till)
    return BillingPeriod(start, end, zone, utc(run_at))


def _parse_local_time(text: str) -> datetime:
    if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d", text, re.ASCII):
        raise ValueError(f"Expected a local time as 'YYYY-MM-DD HH:MM', got {text!r}")
    return datetime.strptime(text, LOCAL_TIME_FORMAT)
