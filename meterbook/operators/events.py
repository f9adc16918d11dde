"""Queries on the billing system's event log, which may contain duplicates due to redelivery."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from meterbook.operators.keyed import last_per_key

EVENT_ORDER = ("event_time", "event_id")


def filter_by_kind(events: DataFrame, *kinds: str) -> DataFrame:
    """Return events of the given kinds, including duplicates."""
    return events.where(col("kind").isin(*kinds))


def deduplicate_events(
    events: DataFrame, kinds: Iterable[str], *columns: Column | str
) -> DataFrame:
    """Return distinct events of the given kinds, with their time, ID and ``columns``."""
    return filter_by_kind(events, *kinds).select(*EVENT_ORDER, *columns).distinct()


def get_latest_events(
    events: DataFrame, kinds: Iterable[str], key: str, *columns: Column | str
) -> DataFrame:
    """Return the latest event of the given kinds for each non-null ``key``, with its time, ID and ``columns``."""
    keyed_events = (
        filter_by_kind(events, *kinds)
        .where(f"{key} IS NOT NULL")
        .select(key, *EVENT_ORDER, *columns)
    )
    return last_per_key(keyed_events, [key], EVENT_ORDER)
