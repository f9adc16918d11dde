"""Queries for ingesting exports, usage records and API responses."""

from pyspark.sql import DataFrame, SparkSession

from meterbook import Store, Tables
from meterbook.operators import replies
from meterbook.plans import ingestion


def load_services(spark: SparkSession, folder: str) -> DataFrame:
    """Load the service export with typed flags and dates, and each row's validation errors."""
    services = ingestion.import_services(Tables(spark, folder), Store.temporary(spark))
    return services.select(
        "service_id",
        "status",
        "override_suspend",
        "next_due_date",
        "override_until",
        "problems",
    )


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each product's text options into typed billing terms."""
    return ingestion.import_products(
        Tables(spark, folder), Store.temporary(spark)
    ).drop("product_name", "settings")


def ingest_usage_records(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered usage records and summarize the results by server, date and verdict."""
    return ingestion.import_usage(Tables(spark, folder), Store.temporary(spark))


def triage_api_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each API request with the attempt that determines its outcome, and whether the response is usable."""
    requests = ingestion.sort_replies(Tables(spark, folder), Store.temporary(spark))
    return requests.select(
        "request_id",
        "attempts",
        "attempt",
        "server_id",
        "endpoint",
        "subject_id",
        "http_code",
        "outcome",
    )


def parse_user_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each user statistics response into metrics, with their original position and the effective total."""
    metrics = replies.explode_metrics(
        replies.user_statistics(Tables(spark, folder).api_replies)
    )
    return metrics.selectExpr(
        "request_id",
        "metric_pos",
        "server_id",
        "cloud_user_id",
        "metric",
        "amount AS figure",
        "effective_total",
    )


def parse_vm_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the VMs from each user statistics response, with their labels and effective costs."""
    tables = Tables(spark, folder)
    return replies.vm_statistics(tables.api_replies, tables.cloud_objects)


def parse_monthly_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the bills from each yearly response, one row per user group and month entry."""
    return replies.monthly_bills(Tables(spark, folder).api_replies)
