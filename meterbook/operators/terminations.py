"""Find terminated or cancelled postpaid accounts and compute their remaining uninvoiced usage."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from meterbook.functions.money import cast_or_zero
from meterbook.operators import usage
from meterbook.operators.accounts import (
    build_accounts,
    matches_client,
    add_client_details,
    add_tax_rate,
)
from meterbook.operators.events import filter_by_kind
from meterbook.operators.keyed import skew_join
from meterbook.operators.ranges import range_costs
from meterbook.operators.usage import HOLDER_KEY
from meterbook.sources.tables import Tables

ENDED_STATUSES = ("Terminated", "Cancelled")


def get_ended_accounts(tables: Tables, client_id: int | None = None) -> DataFrame:
    """Return postpaid accounts of ended services with their billing terms, holder and earliest ``ended_at``."""
    end_times = (
        filter_by_kind(tables.module_events, "terminate")
        .groupBy("service_id")
        .agg(F.min("event_time").alias("ended_at"))
    )
    is_ended = (
        (col("billing_type") == "postpaid")
        & col("status").isin(*ENDED_STATUSES)
        & matches_client(client_id)
    )
    accounts = skew_join(
        build_accounts(tables).where(is_ended), end_times, ["service_id"], "inner"
    )
    accounts = add_tax_rate(
        add_client_details(accounts, tables.billing_clients), tables.tax_rules
    )
    return usage.add_holder(accounts, tables.cloud_objects)


def add_final_usage(accounts: DataFrame, tables: Tables, since: datetime) -> DataFrame:
    """Add each account's usage cost from ``since`` to termination (``base_amount``) and after it (``cost_after``)."""
    bounds = {"since": lit(since), "cut": greatest("ended_at", lit(since))}
    ranges = accounts.where("holder_id IS NOT NULL").withColumns(bounds)
    ranges = ranges.selectExpr(
        "link_id",
        *HOLDER_KEY,
        "stack(2, since, cut, cut, NULL) AS (range_start, range_end)"
    )
    costs = range_costs(
        ranges,
        lambda holders: usage.aggregate_owner_time_series(tables, holders, since),
        HOLDER_KEY,
    )
    totals = costs.groupBy("link_id").agg(
        expr("max(cost) FILTER (WHERE range_end IS NOT NULL) AS base_amount"),
        expr("max(cost) FILTER (WHERE range_end IS NULL) AS cost_after"),
    )
    return accounts.join(totals, "link_id", "left").withColumns(
        {n: cast_or_zero(n) for n in ("base_amount", "cost_after")}
    )
