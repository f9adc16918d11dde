"""Revenue assurance reports that detect incorrectly billed, double-billed and unbilled usage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    isnull,
    map_from_entries,
    map_zip_with,
    struct,
)

from meterbook.functions.documents import build_deduplicated_map
from meterbook.functions.money import (
    BASE_DECIMAL,
    is_charge,
    is_discount,
    signed_amount,
    cast_or_zero,
    total,
)
from meterbook.functions.periods import Span, parse_billing_period
from meterbook.functions.text import first_matching_case, is_true
from meterbook.operators import inventory, replies, usage
from meterbook.operators.accounts import (
    build_accounts,
    billable_accounts,
    is_billable,
    add_user_group,
    add_organization,
)
from meterbook.operators.inventory import (
    GROUP_KEY,
    ORGANIZATION_KEY,
    POOL_KEY,
    USER_KEY,
)
from meterbook.operators.keyed import skew_join
from meterbook.sources.tables import Tables

TOLERANCE_PERCENT = 1

# Matches reported metrics that aggregate other metrics and so have no usage records of their own.
SUMMARY_PREFIX_PATTERN = r"\A(total_|user_resources_)"


def _is_within_tolerance() -> Column:
    return F.abs("difference") * 100 <= F.abs("metered") * TOLERANCE_PERCENT


def _with_pool_cost(organizations: DataFrame, tables: Tables, span: Span) -> DataFrame:
    """Add the total ``cost`` of each organization's pools, defaulting to 0."""
    pool_costs = usage.compute_pool_costs(
        usage.filter_metered_in(tables.usage_records, span), tables.cloud_objects
    )
    org_costs = pool_costs.groupBy(ORGANIZATION_KEY).agg(F.sum("cost").alias("cost"))
    return skew_join(organizations, org_costs, ORGANIZATION_KEY).withColumn(
        "cost", cast_or_zero("cost")
    )


def bills_against_meters(
    tables: Tables, run_at: datetime, zone: str = "UTC"
) -> DataFrame:
    """Reconcile each billed group's bill for last month against the metered cost of its pools."""
    objects = tables.cloud_objects
    period = parse_billing_period(run_at, zone)
    multi_accounts = add_user_group(
        billable_accounts(tables).where("NOT is_single"), objects
    )
    groups = (
        multi_accounts.select(GROUP_KEY)
        .dropna()
        .distinct()
        .join(inventory.summarize_group_organizations(objects), GROUP_KEY, "left")
    )
    bills = replies.get_group_bills(
        tables.api_replies, period.since.year, period.since.month
    )
    verdict = first_matching_case(
        {"no_bill": isnull("billed"), "agrees": _is_within_tolerance()},
        otherwise="differs",
    )
    return (
        _with_pool_cost(groups.join(bills, GROUP_KEY, "left"), tables, period.pool_span)
        .selectExpr(
            *GROUP_KEY,
            "billed",
            "cost AS metered",
            f"CAST(billed - cost AS {BASE_DECIMAL}) AS difference",
        )
        .withColumn("verdict", verdict)
    )


def statistics_against_meters(tables: Tables, span: Span) -> DataFrame:
    """Return the metrics where a user's reported and metered amounts differ by more than the tolerance."""
    statistics = replies.get_latest_user_statistics(tables.api_replies, span).select(
        *USER_KEY, "metrics"
    )
    metered_usage = usage.aggregate_user_metrics(
        usage.filter_metered_in(tables.usage_records, span)
    )
    # There is one entry per metric name, so both sides fit in one row and the API responses are parsed only once.
    metered_usage = metered_usage.groupBy(USER_KEY).agg(
        collect_list(struct("metric", "amount")).alias("meters")
    )
    amounts_by_metric = map_zip_with(
        build_deduplicated_map("metrics", key="metric"),
        map_from_entries(coalesce("meters", array())),
        lambda _, reported, metered: struct(
            cast_or_zero(reported).alias("reported"),
            cast_or_zero(metered).alias("metered"),
        ),
    )
    return (
        statistics.join(metered_usage, USER_KEY, "left")
        .select(*USER_KEY, explode(amounts_by_metric).alias("metric", "pair"))
        .where(
            (is_charge() | is_discount()) & ~col("metric").rlike(SUMMARY_PREFIX_PATTERN)
        )
        .selectExpr(
            *USER_KEY,
            "metric",
            "pair.*",
            f"CAST(pair.reported - pair.metered AS {BASE_DECIMAL}) AS difference",
        )
        .where(~_is_within_tolerance())
    )


def uncovered_usage(tables: Tables, span: Span) -> DataFrame:
    """Return usage not covered by any billable account, grouped by the user and pool on its records."""
    objects = tables.cloud_objects
    accounts = build_accounts(tables).withColumn("is_paid", is_true(is_billable()))
    users = accounts.where("is_single").selectExpr(*USER_KEY, "is_paid AS user_paid")
    organizations = add_organization(accounts.where("NOT is_single"), objects).groupBy(
        ORGANIZATION_KEY
    )
    organizations = organizations.agg(bool_or("is_paid").alias("pool_paid"))
    pools = skew_join(
        inventory.pools(objects), organizations, ORGANIZATION_KEY, "inner"
    ).select(*POOL_KEY, "pool_paid")

    records = usage.filter_metered_in(tables.usage_records, span)
    return (
        usage.deduplicate_records(
            records, "cloud_user_id", "vdc_id", signed_amount().alias("net")
        )
        .groupBy(*USER_KEY, "vdc_id")
        .agg(count("*").alias("records"), total("net").alias("net"))
        .join(users, USER_KEY, "left")
        .where("user_paid IS NOT TRUE")
        .join(pools, POOL_KEY, "left")
        .where("pool_paid IS NOT TRUE")
        .selectExpr(
            *USER_KEY,
            "vdc_id",
            "if(coalesce(user_paid, pool_paid) IS NULL, 'no_account', 'not_billable') AS reason",
            "records",
            "net",
        )
    )


def shared_organizations(tables: Tables, span: Span) -> DataFrame:
    """Find organizations billed in full to multiple accounts, with the overcharged amount as ``excess``."""
    multi_accounts = add_organization(
        billable_accounts(tables).where("NOT is_single"), tables.cloud_objects
    )
    shared_orgs = (
        multi_accounts.where("org_id IS NOT NULL")
        .groupBy(ORGANIZATION_KEY)
        .agg(
            count("*").alias("accounts"),
            count_distinct("client_id").alias("payers"),
            F.min("link_id").alias("first_link_id"),
        )
        .where("accounts > 1")
    )
    # decimal(11,0) is the widest type that a monetary amount can be multiplied by without losing scale.
    excess = col("cost") * (col("accounts") - 1).cast("decimal(11,0)")
    return _with_pool_cost(shared_orgs, tables, span).withColumn(
        "excess", excess.cast(BASE_DECIMAL)
    )
