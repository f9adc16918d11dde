"""Postpaid invoicing: one invoice per account and period, with currency conversion, tax flag and description.

Usage comes either from the totals reported by the cloud or from the metered records. Both sources add
the same columns to the accounts: ``base_amount``, an ordered list of ``metrics`` and ``is_answered``.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    date_add,
    expr,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    unix_seconds,
    when,
    zeroifnull,
)

from meterbook.functions.labels import Wording
from meterbook.functions.money import (
    convert_currency,
    is_charge,
    is_discount,
    signed_amount,
    format_plain_decimal,
    total,
)
from meterbook.functions.periods import BillingPeriod, Span
from meterbook.functions.text import first_matching_case, map_lookup
from meterbook.functions.times import utc_date, format_utc, is_in_span
from meterbook.operators import replies, usage
from meterbook.operators.accounts import add_user_group
from meterbook.operators.usage import HOLDER_KEY, OWNER_KEY
from meterbook.sources.schemas import CLOUD

POOLS_METRIC = "vdcs"


def _metric_struct(name: Column | str, amount_col: str) -> Column:
    return struct(lit(name).alias("metric"), col(amount_col).alias("amount"))


def _to_holder_usage(
    df: DataFrame,
    is_single: bool,
    holder_id_col: str,
    base_amount_col: str,
    metrics: Column,
) -> DataFrame:
    return df.select(
        "server_id",
        lit(is_single).alias("is_single"),
        col(holder_id_col).alias("holder_id"),
        col(base_amount_col).alias("base_amount"),
        metrics.alias("metrics"),
    )


def add_reported_usage(
    accounts: DataFrame,
    api_replies: DataFrame,
    objects: DataFrame,
    period: BillingPeriod,
) -> DataFrame:
    """Add the usage reported by the cloud for a full month, from either the user's statistics or its group's bill."""
    statistics = replies.get_latest_user_statistics(api_replies, period.user_span)
    bills = replies.get_group_bills(api_replies, period.since.year, period.since.month)
    bill_metrics = array(
        _metric_struct("total_cost", "billed"), _metric_struct(POOLS_METRIC, "billed")
    )
    reported = _to_holder_usage(
        statistics, True, "cloud_user_id", "effective_total", col("metrics")
    ).unionByName(
        _to_holder_usage(bills, False, "user_group_id", "billed", bill_metrics)
    )
    return (
        add_user_group(accounts, objects)
        .withColumn("holder_id", expr("if(is_single, cloud_user_id, user_group_id)"))
        .join(reported, HOLDER_KEY, "left")
        .withColumn("is_answered", isnotnull("metrics") | isnull("holder_id"))
    )


def add_metered_usage(
    accounts: DataFrame, records: DataFrame, objects: DataFrame, period: BillingPeriod
) -> DataFrame:
    """Add the period's metered usage, aggregated in one scan: per metric for users, per pool for organizations."""
    user_span = period.user_span
    pool_span = period.pool_span
    owner_records = usage.key_by_owner(
        usage.filter_metered_in(
            records,
            Span(
                min(user_span.start, pool_span.start), max(user_span.end, pool_span.end)
            ),
        )
    )
    is_single = col("is_single")
    in_period = when(is_single, is_in_span("stat_time", user_span)).otherwise(
        is_in_span("stat_time", pool_span)
    )
    billable = owner_records.where(
        in_period & (is_charge() | is_discount())
    ).withColumns(
        {
            "metric": when(is_single, col("metric")),
            "amount": when(is_single, col("amount")).otherwise(signed_amount()),
        }
    )
    grouped = usage.deduplicate_records(
        billable, "is_single", "owner_id", "metric", "amount"
    ).groupBy(*OWNER_KEY, "metric")
    lines = usage.map_owners_to_holders(
        grouped.agg(total("amount").alias("amount")), objects
    ).where("holder_id IS NOT NULL")
    metric_name = coalesce("metric", concat(lit(POOLS_METRIC), "owner_id"))
    sorted_lines = sort_array(
        collect_list(
            struct("owner_id", _metric_struct(metric_name, "amount").alias("line"))
        )
    )["line"]
    holder_totals = lines.groupBy(HOLDER_KEY).agg(
        sorted_lines.alias("lines"),
        total("amount").alias("cost"),
        *usage.document_total_aggregates(),
    )
    user_lines = concat(
        "lines", array(*[_metric_struct(name, name) for name in usage.DOCUMENT_TOTALS])
    )
    pool_lines = array_prepend("lines", _metric_struct("total_cost", "cost"))
    metered = holder_totals.select(
        *HOLDER_KEY,
        expr("if(is_single, total_cost_with_discount, cost) AS base_amount"),
        when(is_single, user_lines).otherwise(pool_lines).alias("metrics"),
    )
    return (
        usage.add_holder(accounts, objects)
        .join(metered, HOLDER_KEY, "left")
        .withColumn("is_answered", lit(True))
    )


def invoice_description(
    period_label: Column | str, labels: Mapping[str, str], description_format: Wording
) -> Column:
    """Build an item's description: product, local period and each positive metric, currency-converted but unrounded.

    Totals and discounts are metrics too, so the lines are not additive. An unlabelled metric falls back to its name.
    """

    def format_line(entry: Column) -> Column:
        value = convert_currency(entry["amount"])
        label = coalesce(map_lookup(entry["metric"], labels), entry["metric"])
        return when(value > 0, concat(label, lit(": "), format_plain_decimal(value)))

    product = concat_ws("", lit(description_format.product), "product_name")
    return concat_ws(
        "\n",
        product,
        concat(lit(description_format.period), lit(period_label)),
        transform("metrics", format_line),
    )


def draft_invoices(
    accounts: DataFrame,
    period: BillingPeriod,
    labels: Mapping[str, str],
    description_format: Wording,
) -> DataFrame:
    """Draft an invoice for each account that has an amount due, or that has a ``hold_reason`` and cannot be billed.

    The ``invoice_key`` depends only on account and period, which makes reruns idempotent.
    """

    def select_by_account_type(user_value: object, pool_value: object) -> Column:
        return when(col("is_single"), lit(user_value)).otherwise(lit(pool_value))

    start = select_by_account_type(period.user_span.start, period.pool_span.start)
    end = select_by_account_type(period.user_span.end, period.pool_span.end)
    drafts = _add_invoice_terms(accounts, start, end, period.invoice_date).withColumns(
        {
            "invoice_key": concat_ws(
                "-", "link_id", unix_seconds(start), unix_seconds(end)
            ),
            "description": invoice_description(
                period.label(description_format.time_format), labels, description_format
            ),
            "hold_reason": first_matching_case(
                {"no_rate": isnull("rate"), "no_answer": ~col("is_answered")}
            ),
        }
    )
    should_draft = lit(period.since < period.till) & expr(
        "amount > 0 OR hold_reason IS NOT NULL"
    )
    return drafts.where(should_draft).drop("metrics", "field_values")


def draft_final_invoices(
    accounts: DataFrame,
    since: datetime,
    invoice_date: date,
    labels: Mapping[str, str],
    description_format: Wording,
) -> DataFrame:
    """Draft each account's final invoice, for its ``base_amount`` from ``since`` to ``ended_at``.

    The period is always formatted as ``yyyy-MM-dd HH:mm`` in UTC.
    """
    start = lit(since)
    end = greatest("ended_at", lit(since))
    period_label = format_string(
        "%s - %s UTC",
        *[format_utc(bound, "yyyy-MM-dd HH:mm") for bound in (start, end)],
    )
    accounts = accounts.withColumn(
        "metrics", array(_metric_struct("total_cost", "base_amount"))
    )
    return _add_invoice_terms(accounts, start, end, invoice_date).withColumns(
        {
            "invoice_key": concat("link_id", lit("-final")),
            "description": invoice_description(
                period_label, labels, description_format
            ),
            "hold_reason": when(isnull("rate"), "no_rate"),
        }
    )


def _add_invoice_terms(
    accounts: DataFrame, start: Column, end: Column, invoice_date: date
) -> DataFrame:
    return accounts.withColumns(
        {
            "period_date": utc_date(start),
            "period_start": start,
            "period_end": end,
            "invoice_date": lit(invoice_date),
            "due_date": date_add(lit(invoice_date), "due_days"),
            "amount": convert_currency("base_amount"),
        }
    )


def add_rounded_totals(issued: DataFrame) -> DataFrame:
    """Add ``subtotal`` and the tax-inclusive ``total``, rounded to cents to match the billing system."""
    subtotal = F.round("amount", 2).cast("decimal(18,2)")
    tax = F.round(subtotal * zeroifnull("tax_rate") / 100, 2)
    return issued.withColumns(
        {"subtotal": subtotal, "total": (subtotal + tax).cast("decimal(18,2)")}
    )


def get_invoice_headers(invoices: DataFrame) -> DataFrame:
    """Select the header columns of each invoice."""
    return invoices.select(
        "invoice_key",
        "period_date",
        "link_id",
        "service_id",
        "client_id",
        "period_start",
        "period_end",
        "invoice_date",
        "due_date",
        "payment_method",
        "currency_code",
        "tax_rate",
    )


def invoice_items(invoices: DataFrame) -> DataFrame:
    """Return each invoice's single line item, tagged so that payments and collections can look up its service."""
    return invoices.selectExpr(
        "invoice_key",
        "period_date",
        "service_id",
        f"'{CLOUD}' AS item_type",
        "description",
        "amount",
        "taxed",
    )
