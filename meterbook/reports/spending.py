"""Account spending reports. All costs are in the base currency unless a docstring says otherwise."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    expr,
    grouping_id,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from meterbook.functions.money import (
    BALANCE_DECIMAL,
    BASE_DECIMAL,
    convert_currency,
    signed_amount,
    cast_or_zero,
    total,
)
from meterbook.functions.periods import DAY, WEEK, Span
from meterbook.functions.times import just_before, utc_date
from meterbook.operators import usage
from meterbook.operators.accounts import (
    build_accounts,
    billable_accounts,
    add_organization,
)
from meterbook.operators.inventory import ORGANIZATION_KEY, USER_KEY
from meterbook.operators.keyed import fan_out_join, skew_join
from meterbook.operators.ranges import covering_span, range_costs
from meterbook.operators.services import build_status_periods
from meterbook.operators.usage import HOLDER_KEY, aggregate_billable_usage
from meterbook.sources.scratch import materialize
from meterbook.sources.tables import Tables


def _sum_cost_where(condition: Column | str) -> Column:
    return total(
        when(expr(condition) if isinstance(condition, str) else condition, col("cost"))
    )


def revenue_by_level(tables: Tables, span: Span) -> DataFrame:
    """Roll up billable usage by server, product and billing type. ``depth`` is the number of grouping keys used."""
    rollup_cols = ["server_id", "product_id", "billing_type"]
    # Pre-aggregate by client, because the rollup expands every input row into four.
    client_totals = (
        aggregate_billable_usage(tables, span, keep_idle=True)
        .groupBy(*rollup_cols, "client_id")
        .agg(
            count("*").alias("accounts"),
            expr("count_if(cost > 0) AS charged"),
            total("cost").alias("cost"),
        )
    )
    totals = client_totals.rollup(*rollup_cols).agg(
        (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
        F.sum("accounts").alias("accounts"),
        F.sum("charged").alias("charged_accounts"),
        count_distinct("client_id").alias("payers"),
        total("cost").alias("cost"),
    )
    return totals.select(
        "depth", *rollup_cols, "accounts", "charged_accounts", "payers", "cost"
    )


def costliest_resources(tables: Tables, span: Span, places: int = 3) -> DataFrame:
    """Return each client's most expensive VMs and pools. A pool shared by a client's accounts is counted once."""
    objects = tables.cloud_objects
    records = usage.filter_metered_in(tables.usage_records, span)
    accounts = billable_accounts(tables)
    resource_key = ["server_id", "kind", "resource_id"]

    def top_n_by_cost(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        """Keep the top ``places`` rows per group. Spark applies the limit within each task before the shuffle."""
        rank_window = Window.partitionBy(partition_cols).orderBy(
            desc("cost"), *resource_key
        )
        return (
            df.where("cost > 0")
            .withColumn("place", row_number().over(rank_window))
            .where(f"place <= {places}")
        )

    vm_costs = (
        usage.deduplicate_records(
            records.where("vm_id IS NOT NULL"),
            "cloud_user_id",
            "vm_id",
            signed_amount().alias("cost"),
        )
        .groupBy(*USER_KEY, "vm_id")
        .agg(F.sum("cost").alias("cost"))
        .join(accounts.where("is_single"), USER_KEY)
        .groupBy(
            "client_id",
            "server_id",
            lit("vm").alias("kind"),
            col("vm_id").alias("resource_id"),
        )
        .agg(total("cost").alias("cost"))
    )
    # Only an organization's top N pools can reach a client's top N, so drop the rest before the fan-out to payers.
    pool_costs = usage.compute_pool_costs(records, objects)
    pool_costs = pool_costs.selectExpr(
        *ORGANIZATION_KEY, "'vdc' AS kind", "vdc_id AS resource_id", "cost"
    )
    payers = (
        add_organization(accounts.where("NOT is_single"), objects)
        .select("client_id", *ORGANIZATION_KEY)
        .distinct()
    )
    pool_costs = skew_join(
        payers, top_n_by_cost(pool_costs, ORGANIZATION_KEY), ORGANIZATION_KEY, "inner"
    ).select(vm_costs.columns)
    return top_n_by_cost(vm_costs.union(pool_costs), ["client_id"]).select(
        "client_id", "place", *resource_key, "cost"
    )


def spend_change(tables: Tables, earlier: Span, later: Span) -> DataFrame:
    """Compare each billable account's cost across two consecutive periods and identify the metric that changed most."""
    if earlier.end != later.start:
        raise ValueError("The later period must begin where the earlier one ends.")
    group_exprs = {
        "metric": col("metric"),
        "is_later": col("stat_time") >= lit(later.start),
    }
    metric_costs = (
        aggregate_billable_usage(
            tables, Span(earlier.start, later.end), group_exprs, keep_idle=True
        )
        .groupBy("link_id", "metric")
        .agg(
            _sum_cost_where("NOT is_later").alias("earlier"),
            _sum_cost_where("is_later").alias("later"),
        )
        .withColumn("delta", expr("later - earlier").cast(BASE_DECIMAL))
    )
    largest_change = F.min(
        when(col("delta") != 0, struct(-F.abs("delta"), "metric", "delta"))
    )
    return metric_costs.groupBy("link_id").agg(
        *[total(name).alias(name) for name in ("earlier", "later", "delta")],
        largest_change["metric"].alias("main_metric"),
        largest_change["delta"].alias("main_delta"),
    )


def spend_spikes(
    tables: Tables,
    first_day: date,
    last_day: date,
    history_days: int = 14,
    min_active_days: int = 3,
    factor: int = 5,
) -> DataFrame:
    """Find the days when an account's spend exceeded ``factor`` times the mean of its recent active days."""
    span = Span.of(first_day - history_days * DAY, last_day + DAY)
    active_days = aggregate_billable_usage(
        tables, span, {"stat_date": utc_date("stat_time")}
    ).where("cost > 0")
    history_window = (
        Window.partitionBy("link_id")
        .orderBy(unix_date("stat_date"))
        .rangeBetween(-history_days, -1)
    )
    daily_costs = active_days.select(
        "link_id",
        "stat_date",
        "cost",
        count("*").over(history_window).alias("history_days"),
        F.sum("cost").over(history_window).cast(BASE_DECIMAL).alias("history_cost"),
    )
    is_spike = (
        col("cost") * col("history_days").cast("int") > col("history_cost") * factor
    )
    return daily_costs.where(
        (col("stat_date") >= first_day)
        & (col("history_days") >= min_active_days)
        & is_spike
    )


def credit_runway(tables: Tables, span: Span) -> DataFrame:
    """Return each prepaid client's balance at the end of the span, in its own currency, and days of credit left.

    The burn rate is based on the last week of the span.
    """
    group_exprs = {"is_recent": col("stat_time") >= lit(span.end - WEEK)}
    account_usage = aggregate_billable_usage(
        tables, span, group_exprs, keep_idle=True, billing_type="prepaid"
    )
    client_totals = account_usage.groupBy("client_id").agg(
        count_distinct("link_id").alias("accounts"),
        total("cost").alias("spent"),
        _sum_cost_where("is_recent").alias("recent"),
    )
    return (
        client_totals.join(
            tables.billing_clients.where("rate IS NOT NULL"), "client_id"
        )
        .select(
            "client_id",
            "accounts",
            (cast_or_zero("credit") - convert_currency("spent")).alias("balance"),
            convert_currency("recent").cast(BALANCE_DECIMAL).alias("week_spend"),
        )
        .withColumn(
            "days_left",
            expr(
                "CASE WHEN balance <= 0 THEN 0 WHEN week_spend > 0 THEN 7 * double(balance) / week_spend END"
            ),
        )
    )


def trial_usage(tables: Tables) -> DataFrame:
    """Return each trial account's usage cost during the trial and after its scheduled end."""
    objects = tables.cloud_objects
    trials = build_accounts(tables).withColumn(
        "trial_end", date_add("reg_date", "trial_days")
    )
    trials = usage.add_holder(
        trials.where("is_trial AND trial_end IS NOT NULL"), objects
    )
    trials = materialize(
        trials.select("link_id", "service_id", "trial_end", *HOLDER_KEY)
    )
    # A record timestamped exactly at midnight belongs to the previous day.
    group_exprs = {"day": utc_date(just_before("stat_time"))}
    records = usage.narrow_to_holders(
        tables.usage_records.where("stat_time IS NOT NULL"), trials, objects
    )
    daily_usage = usage.aggregate_account_usage(
        trials, records, objects, group_exprs, keep_idle=True, track_latest=True
    )
    return daily_usage.groupBy("link_id", "service_id", "trial_end").agg(
        _sum_cost_where("day < trial_end").alias("cost_in_trial"),
        _sum_cost_where("day >= trial_end").alias("cost_after"),
        F.max("last_metered").alias("last_used"),
    )


def suspended_usage(tables: Tables) -> DataFrame:
    """Return the cost each account incurred during each suspension of its service, omitting those with no cost."""
    objects = tables.cloud_objects
    suspensions = build_status_periods(tables.module_events).where(
        "status = 'Suspended'"
    )
    suspensions = suspensions.selectExpr(
        "service_id", "event_id", "valid_from AS range_start", "valid_to AS range_end"
    )
    accounts = usage.add_holder(build_accounts(tables), objects).where(
        "holder_id IS NOT NULL"
    )
    accounts = accounts.select("service_id", "link_id", *HOLDER_KEY)
    ranges = materialize(
        fan_out_join(materialize(suspensions), materialize(accounts), ["service_id"])
    )

    def get_time_series(holders: DataFrame) -> DataFrame:
        return usage.aggregate_owner_time_series(
            tables, holders, covering_span(holders, "range_start", "range_start").start
        )

    return range_costs(ranges, get_time_series, HOLDER_KEY).selectExpr(
        "link_id",
        "event_id",
        "range_start AS suspended_from",
        "range_end AS suspended_to",
        "records",
        "cost",
    )
