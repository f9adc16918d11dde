"""Streaming queries. Each processes all available input and returns the resulting output table."""

from pyspark.sql import DataFrame, SparkSession

from meterbook import Store, Tables
from meterbook.functions.times import is_in_span
from meterbook.operators.credit import SUSPENSION_SCHEMA
from meterbook.operators.keyed import first_per_key
from meterbook.operators.prepaid import ACCOUNT_COLUMNS
from meterbook.plans.credit import LEDGER, SUSPENSIONS
from meterbook.plans.prepaid import backfill_ledger
from meterbook.plans.receivables import get_processed_payments
from meterbook.queries.calendar import METERED_WINDOWS, METERING_TIME
from meterbook.streaming import alerts, credit, events, metering


def stream_client_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each prepaid client's spend since the start of January and its remaining credit."""
    tables = Tables(spark, folder)
    store = Store.temporary(spark)
    records = tables.stream("usage_records")
    credit.debit_credit(
        records, tables, store, METERED_WINDOWS.start, suspend=False
    ).awaitTermination()
    return store.read(credit.LIVE_BALANCES)


def stream_credit_suspensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return, for each prepaid service that ran out of credit, the first charge that exhausted its client's balance."""
    tables = Tables(spark, folder)
    store = Store.temporary(spark)
    credit.debit_credit(
        tables.stream("usage_records"), tables, store, METERED_WINDOWS.start
    ).awaitTermination()
    first_suspensions = first_per_key(
        store.read(SUSPENSIONS, if_missing=SUSPENSION_SCHEMA),
        ["service_id"],
        ["entry_no"],
    )
    return first_suspensions.select(
        *ACCOUNT_COLUMNS, "window_start", "balance", "suspended_at"
    )


def stream_closed_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return January's prepaid ledger after debiting each hourly window as it closes and backfilling missed usage."""
    tables = Tables(spark, folder)
    store = Store.temporary(spark)
    span = METERED_WINDOWS
    credit.debit_closed_hours(
        tables.stream("usage_records"), tables, store, span.start
    ).awaitTermination()
    backfill_ledger(tables, store, METERING_TIME, span.start, span.end)
    return (
        store.read(LEDGER)
        .where(is_in_span("window_start", span))
        .select("link_id", "window_start", "cost")
    )


def stream_postpaid_accruals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each postpaid account's accrued charges per billing month."""
    tables = Tables(spark, folder)
    store = Store.temporary(spark)
    metering.accrue_postpaid(
        tables.stream("usage_records"), tables, store
    ).awaitTermination()
    return store.read(metering.ACCRUALS).drop("rate")


def stream_vm_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each VM's sessions of continuous uptime, with the cost of each session."""
    store = Store.temporary(spark)
    metering.track_vm_sessions(
        Tables(spark, folder).stream("usage_records"), store
    ).awaitTermination()
    return store.read(metering.VM_SESSIONS).drop("end_date")


def stream_invoice_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payments triggered by invoice-paid events, each posted once."""
    tables = Tables(spark, folder)
    store = Store.temporary(spark)
    events.forward_payments(
        tables.stream("module_events"), tables, store
    ).awaitTermination()
    return get_processed_payments(store)


def stream_payment_confirmations(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether the cloud confirmed each payment within an hour, rejected it, or did not respond."""
    store = Store.temporary(spark)
    events.confirm_payments(
        Tables(spark, folder).stream("module_events"), store
    ).awaitTermination()
    return store.read(events.CONFIRMATIONS).drop("paid_date")


def stream_service_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each service's current status, derived from the stream of action events."""
    store = Store.temporary(spark)
    events.track_service_status(
        Tables(spark, folder).stream("module_events"), store
    ).awaitTermination()
    return store.read(events.SERVICE_STATUS)


def stream_fetch_failure_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-hour sliding windows where a server had at least three failed fetches and a 10% failure rate."""
    store = Store.temporary(spark)
    alerts.alert_on_fetch_failures(
        Tables(spark, folder).stream("api_replies"), store
    ).awaitTermination()
    return store.read(alerts.FETCH_ALERTS)
