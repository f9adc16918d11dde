"""Queries for prepaid metering and the hourly API fetches it depends on."""

from pyspark.sql import DataFrame, SparkSession

from meterbook import Store, Tables
from meterbook.functions.periods import utc
from meterbook.operators.prepaid import pivot_charges_by_run
from meterbook.plans import prepaid as jobs
from meterbook.plans.credit import CREDIT_ENTRIES, LEDGER
from meterbook.queries.calendar import METERED_WINDOWS, METERING_TIME
from meterbook.reports.spending import credit_runway

_ENTRY_COLUMNS = [
    "link_id",
    "window_start",
    "service_id",
    "client_id",
    "cost",
    "amount",
    "balance",
    "suspends",
]


def prepaid_hourly_metering(spark: SparkSession, folder: str) -> DataFrame:
    """Run hourly metering on an empty ledger and return each charged window with its balance and suspension flag."""
    return jobs.meter_prepaid(
        Tables(spark, folder), Store.temporary(spark), METERING_TIME
    ).select(_ENTRY_COLUMNS)


def prepaid_reported_metering(spark: SparkSession, folder: str) -> DataFrame:
    """Meter single accounts from the hourly cloud API responses, up to each account's first missing hour."""
    return jobs.meter_fetched_hours(
        Tables(spark, folder), Store.temporary(spark), METERING_TIME
    ).select(_ENTRY_COLUMNS)


def prepaid_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-window charges for two runs two weeks apart, with the second resuming only from persisted state."""
    tables = Tables(spark, folder)
    store = Store.temporary(spark)
    run_times = {
        "first_charge": utc("2024-01-17 12:30"),
        "second_charge": METERING_TIME,
    }
    for run_at in run_times.values():
        jobs.meter_prepaid(
            tables, Store(spark, store.root), run_at, use_link_checkpoints=False
        )
    return pivot_charges_by_run(
        store.read(CREDIT_ENTRIES), store.read(LEDGER), run_times
    )


def pending_fetch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly windows still to be fetched for each single prepaid account."""
    return jobs.hours_to_fetch(Tables(spark, folder), METERING_TIME)


def advance_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Advance each single prepaid account's checkpoint to its first failed or missing hour."""
    progress = jobs.advance_fetch_checkpoints(
        Tables(spark, folder), Store.temporary(spark), METERING_TIME
    )
    return progress.select("link_id", "windows_read", "stranded", "new_check")


def prepaid_credit_runway(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each prepaid client's remaining days of credit at the past week's burn rate."""
    return credit_runway(Tables(spark, folder), METERED_WINDOWS)
