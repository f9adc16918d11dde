"""Queries for postpaid invoicing and its underlying account and usage tables."""

from pyspark.sql import DataFrame, SparkSession

from meterbook import Store, Tables
from meterbook.operators import usage
from meterbook.operators.accounts import billable_accounts, join_organization_pools
from meterbook.plans.invoicing import (
    export_roster,
    invoice_month,
    invoice_range,
    invoice_terminated,
    preview_invoices,
)
from meterbook.queries.calendar import CLOSING_TIME, JANUARY
from meterbook.reports.debts import tax_summary

_ACCOUNT_COLUMNS = ("link_id", "service_id", "client_id")
_TERMS_COLUMNS = ("base_amount", "amount", "due_date", "taxed", "tax_rate")


def postpaid_monthly_invoicing(spark: SparkSession, folder: str) -> DataFrame:
    """Create one currency-converted, tax-flagged invoice per postpaid account from January's cloud-reported costs."""
    return invoice_month(
        Tables(spark, folder), Store.temporary(spark), CLOSING_TIME
    ).select(*_ACCOUNT_COLUMNS, *_TERMS_COLUMNS)


def postpaid_range_invoicing(spark: SparkSession, folder: str) -> DataFrame:
    """Create invoices from usage records for part of January, in a time zone with a fractional-hour UTC offset."""
    range_options = {
        "zone": "Asia/Kathmandu",
        "since": "2024-01-10 00:00",
        "till": "2024-01-31 23:00",
    }
    invoices = invoice_range(
        Tables(spark, folder), Store.temporary(spark), CLOSING_TIME, **range_options
    )
    return invoices.select(
        *_ACCOUNT_COLUMNS, "period_start", "period_end", *_TERMS_COLUMNS
    )


def invoice_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write a preview of January's invoices, with full descriptions, for review."""
    return preview_invoices(Tables(spark, folder), Store.temporary(spark), CLOSING_TIME)


def termination_final_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each terminated postpaid account's amount due from January until termination, and any later cost."""
    accounts = invoice_terminated(
        Tables(spark, folder), Store.temporary(spark), CLOSING_TIME, JANUARY.start
    )
    terms_exprs = [
        f"if(invoiced, {name}, NULL) AS {name}" for name in ("due_date", "tax_rate")
    ]
    return accounts.selectExpr(
        *_ACCOUNT_COLUMNS,
        "ended_at",
        "base_amount",
        "cost_after",
        "amount",
        "invoiced",
        *terms_exprs,
    )


def range_invoice_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview invoices from January 10 to month end, with one line item per metric or pool and no custom labels."""
    options = {"since": "2024-01-10 00:00", "labels": {}}
    return preview_invoices(
        Tables(spark, folder), Store.temporary(spark), CLOSING_TIME, **options
    )


def invoice_tax_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate January's invoices by currency, country and tax rate for tax filing."""
    return tax_summary(Tables(spark, folder), CLOSING_TIME)


def account_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the billable accounts with their product, currency and tax terms."""
    return export_roster(Tables(spark, folder), Store.temporary(spark))


def account_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Return each billable multi-organization account with its user group, organization and resource pools."""
    tables = Tables(spark, folder)
    pools = join_organization_pools(billable_accounts(tables), tables.cloud_objects)
    return pools.select(
        "link_id", "vdc_id", "server_id", "user_group_id", "org_id", "label"
    )


def pool_period_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return January's cost per resource pool, including idle pools, with its organization's total cost."""
    tables = Tables(spark, folder)
    costs = usage.compute_pool_costs(
        usage.filter_metered_in(tables.usage_records, JANUARY), tables.cloud_objects
    )
    return usage.add_organization_cost(costs).select(
        "server_id", "vdc_id", "org_id", "records", "cost", "org_cost"
    )
