"""Queries for payments, collections and accounts receivable."""

from pyspark.sql import DataFrame, SparkSession

from meterbook import Store, Tables
from meterbook.functions.periods import DAY, WEEK
from meterbook.plans import receivables as jobs
from meterbook.plans.day_close import close_billing_day
from meterbook.queries.calendar import CLOSING_DAY, CLOSING_TIME, JANUARY, METERING_TIME
from meterbook.reports import debts


def invoice_paid_handling(spark: SparkSession, folder: str) -> DataFrame:
    """Return each paid invoice's service, payer, amount to forward and reinstatement flag."""
    return jobs.handle_paid_invoices(
        Tables(spark, folder), Store.temporary(spark), CLOSING_TIME
    )


def daily_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the day's suspensions, terminations and trial expirations."""
    return jobs.run_collections(
        Tables(spark, folder), Store.temporary(spark), CLOSING_TIME
    )


def billing_day_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return the services affected by one day's metering, payments and collections, with their final statuses."""
    return close_billing_day(
        Tables(spark, folder),
        Store.temporary(spark),
        CLOSING_TIME,
        metered_at=METERING_TIME,
    )


def tag_invoice_items(spark: SparkSession, folder: str) -> DataFrame:
    """Tag the items of newly created invoices with their service and return all invoice items."""
    items = jobs.tag_new_invoices(Tables(spark, folder), Store.temporary(spark))
    return items.select("item_id", "invoice_id", "service_id", "item_type", "changed")


def settle_base_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base amounts that remain stored because the cloud has not accepted their payment."""
    return jobs.settle_payments(Tables(spark, folder), Store.temporary(spark))


def collections_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the suspensions and terminations due in the next two weeks, assuming no further payments."""
    return debts.planned_collections(
        Tables(spark, folder), CLOSING_DAY + DAY, CLOSING_DAY + 2 * WEEK
    )


def duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate invoices to cancel or refund."""
    return debts.repeated_invoices(Tables(spark, folder))


def receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket each client's unpaid cloud invoices by days overdue."""
    return debts.aged_debts(Tables(spark, folder), CLOSING_DAY)


def client_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each client's current exposure: unpaid invoices plus January's postpaid usage, minus credit."""
    return debts.exposures(Tables(spark, folder), JANUARY)


def payment_delay_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize cloud invoice payment delays by month and payment method."""
    return debts.delay_cohorts(Tables(spark, folder))


def invoice_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic stratified sample of twenty cloud invoices per status and currency."""
    return debts.review_sample(Tables(spark, folder), per_stratum=20)
