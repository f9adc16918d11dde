"""Reports on invoices and accounts receivable."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_diff,
    expr,
    lit,
    row_number,
    struct,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from meterbook.functions.money import (
    BALANCE_DECIMAL,
    CENTS_DECIMAL,
    CONVERTED_DECIMAL,
    convert_currency,
    cast_or_zero,
    total,
)
from meterbook.functions.periods import Span
from meterbook.functions.text import null_if_empty
from meterbook.operators import dunning, usage
from meterbook.operators.accounts import billable_accounts, add_client_details
from meterbook.operators.keyed import skew_join
from meterbook.operators.receivables import (
    GRACE_DAYS,
    get_cloud_invoices,
    compute_payment_delays,
)
from meterbook.plans.invoicing import build_monthly_invoices
from meterbook.sources.scratch import materialize
from meterbook.sources.tables import Tables


def repeated_invoices(tables: Tables) -> DataFrame:
    """Find duplicate invoices by service, date and subtotal, with the ``remedy`` for each.

    Each group retains its oldest paid invoice, or its oldest invoice if none is paid.
    """
    active_invoices = tables.invoices.where("status IN ('Paid', 'Unpaid')")
    invoices = get_cloud_invoices(
        active_invoices, tables.invoice_items.where("service_id > 0")
    )
    dedup_key = ["service_id", "invoice_date", "subtotal"]
    retained_id = coalesce(
        expr("min(invoice_id) FILTER (WHERE status = 'Paid')"), F.min("invoice_id")
    )
    duplicate_groups = (
        invoices.groupBy(dedup_key)
        .agg(retained_id.alias("kept_invoice_id"), count("*").alias("size"))
        .where("size > 1")
    )
    return (
        skew_join(invoices, duplicate_groups, dedup_key, "inner")
        .where("invoice_id <> kept_invoice_id")
        .withColumn(
            "remedy", when(col("status") == "Paid", "refund").otherwise("cancel")
        )
        .select("invoice_id", "kept_invoice_id", "service_id", "subtotal", "remedy")
    )


def tax_summary(tables: Tables, run_at: datetime, zone: str = "UTC") -> DataFrame:
    """Aggregate the monthly run's invoices by currency, country and tax rate.

    Each invoice amount is rounded to cents before summing, to match the invoice as sent.
    """
    invoices = build_monthly_invoices(tables, run_at, zone)
    return invoices.groupBy("currency_code", "country_code", "tax_rate").agg(
        count("*").alias("invoices"),
        count_distinct("client_id").alias("payers"),
        total(F.round("amount", 2), CENTS_DECIMAL).alias("amount"),
        total("base_amount").alias("base_amount"),
    )


def aged_debts(tables: Tables, as_of: date) -> DataFrame:
    """Bucket each client's unpaid cloud invoices by age, using the default suspension and termination thresholds."""
    unpaid = tables.invoices.where("status = 'Unpaid' AND client_id IS NOT NULL")
    days_overdue = date_diff(lit(as_of), "due_date")
    aging_buckets = {
        "not_due": days_overdue.isNull() | (days_overdue < 0),
        "days_0_6": days_overdue.between(0, 6),
        "days_7_13": days_overdue.between(7, 13),
        "days_14_plus": days_overdue >= 14,
    }
    return (
        get_cloud_invoices(unpaid, tables.invoice_items)
        .groupBy("client_id")
        .agg(
            count("*").alias("invoices"),
            *[
                total(when(condition, col("total")), CENTS_DECIMAL).alias(name)
                for name, condition in aging_buckets.items()
            ],
            F.min("due_date").alias("oldest_due"),
        )
    )


def planned_collections(tables: Tables, first_day: date, last_day: date) -> DataFrame:
    """Return the suspensions and terminations due in the date range if no one pays, so customers can be warned."""
    return dunning.get_upcoming_actions(
        dunning.compute_service_deadlines(tables), first_day, last_day
    )


def exposures(tables: Tables, span: Span) -> DataFrame:
    """Return the clients whose unpaid invoices plus uninvoiced postpaid usage in the span exceed their credit."""
    clients = tables.billing_clients.where("rate IS NOT NULL")
    accounts = add_client_details(billable_accounts(tables, "postpaid"), clients)
    account_usage = usage.aggregate_account_usage(
        accounts,
        usage.filter_metered_in(tables.usage_records, span),
        tables.cloud_objects,
    )
    accrued = account_usage.select(
        "client_id", convert_currency("cost").alias("accrued")
    ).where("accrued > 0")
    unpaid = tables.invoices.where("status = 'Unpaid'").select("client_id", "total")
    debts = accrued.unionByName(unpaid, allowMissingColumns=True).groupBy("client_id")
    debts = debts.agg(F.sum("total").alias("unpaid"), F.sum("accrued").alias("accrued"))
    # Cast each term to a narrower decimal so that no intermediate result exceeds precision 38 and loses scale.
    exposure = (
        cast_or_zero("unpaid", "decimal(21,2)") - cast_or_zero("credit")
    ) + cast_or_zero("accrued", CONVERTED_DECIMAL)
    return (
        clients.join(debts, "client_id", "left")
        .select(
            "client_id",
            "currency_code",
            cast_or_zero("unpaid", CENTS_DECIMAL).alias("unpaid"),
            cast_or_zero("accrued", BALANCE_DECIMAL).alias("accrued"),
            exposure.alias("exposure"),
        )
        .where("exposure > 0")
    )


def delay_cohorts(tables: Tables) -> DataFrame:
    """Summarize cloud invoice payment delays by month and payment method.

    The median is exact. It is computed from a histogram of whole-day delays, which avoids sorting each
    cohort's invoices.
    """
    cohort_key = ["invoice_month", "payment_method"]
    histogram = (
        compute_payment_delays(tables)
        .where("invoice_date IS NOT NULL")
        .groupBy(
            trunc("invoice_date", "month").alias("invoice_month"),
            coalesce(null_if_empty("payment_method"), lit("unknown")).alias(
                "payment_method"
            ),
            "delay",
        )
        .agg(count("*").alias("count"), count("delay").alias("paid"))
    )
    cohort_window = Window.partitionBy(cohort_key)
    reaches_half = 2 * F.sum("paid").over(cohort_window.orderBy("delay")) >= F.sum(
        "paid"
    ).over(cohort_window)
    delay = col("delay")

    def count_invoices_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    return (
        histogram.withColumn("reaches_half", reaches_half)
        .groupBy(cohort_key)
        .agg(
            F.sum("count").alias("invoices"),
            count_invoices_where(delay.isNull()).alias("unpaid"),
            count_invoices_where(delay <= 0).alias("paid_on_time"),
            count_invoices_where(delay.between(1, GRACE_DAYS - 1)).alias(
                "paid_in_grace"
            ),
            F.min(when(col("reaches_half"), delay)).alias("median_delay"),
        )
    )


def review_sample(tables: Tables, per_stratum: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform stratified sample of ``per_stratum`` cloud invoices per status and currency.

    Invoices are ranked by a seeded hash of their id, so the sample does not depend on partitioning or row
    order. Spark applies the per-stratum limit within each task before the shuffle.
    """
    invoices = get_cloud_invoices(tables.invoices, tables.invoice_items).join(
        tables.billing_clients, "client_id", "left"
    )
    invoices = materialize(
        invoices.select(
            "invoice_id", struct("status", "currency_code").alias("stratum"), "total"
        )
    )
    sample_window = Window.partitionBy("stratum").orderBy(
        xxhash64("invoice_id", lit(seed)), "invoice_id"
    )
    sampled = invoices.withColumn("draw", row_number().over(sample_window)).where(
        col("draw") <= per_stratum
    )
    stratum_sizes = invoices.groupBy("stratum").agg(count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, "stratum").select(
        "invoice_id", "stratum.*", "total", "stratum_size"
    )
