"""Data quality reports for the two feeds that billing depends on: usage records and API responses."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    min_by,
    percentile_approx,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from meterbook.functions.times import (
    HOUR_SECONDS,
    floor_timestamp,
    add_seconds,
    utc_date,
)
from meterbook.operators import replies, usage
from meterbook.operators.inventory import USER_KEY
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables

ACTIVITY_SKETCHES = Output("activity_sketches", key=["server_id", "stat_date"])
SKETCH_ID_COLUMNS = {"users": "cloud_user_id", "vms": "vm_id", "pools": "vdc_id"}

# 2**14 HyperLogLog registers give a standard error of 0.8%, in at most 8 KB per sketch.
SKETCH_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def short_gaps(tables: Tables, max_missing_hours: int = 3) -> DataFrame:
    """Find short gaps between a resource's metered hours, which suggest lost records.

    A longer gap means that the VM or pool was off. Each resource's hours are deduplicated before the window
    function is applied.
    """
    resource_key = ["server_id", "kind", "resource_id"]
    metered_hours = (
        tables.usage_records.select(
            "server_id",
            expr("stack(2, 'vm', vm_id, 'vdc', vdc_id) AS (kind, resource_id)"),
            floor_timestamp("stat_time", HOUR_SECONDS).alias("hour"),
        )
        .where("resource_id IS NOT NULL AND hour IS NOT NULL")
        .distinct()
    )
    resource_window = Window.partitionBy("resource_id", "server_id", "kind").orderBy(
        "hour"
    )
    gap_start = add_seconds(lag("hour").over(resource_window), HOUR_SECONDS)
    missing_hours = (
        (unix_seconds("hour") - unix_seconds("gap_start")) / HOUR_SECONDS
    ).cast("int")
    gaps = metered_hours.withColumn("gap_start", gap_start).select(
        *resource_key, "gap_start", missing_hours.alias("missing_hours")
    )
    return gaps.where(col("missing_hours").between(1, max_missing_hours))


def fetch_outcomes(tables: Tables) -> DataFrame:
    """Count requests per server, endpoint and day by outcome: first-try success, retry success, invalid body or failure."""
    succeeded = replies.is_successful()
    attempts = tables.api_replies.select(
        "request_id",
        "attempt",
        "server_id",
        "endpoint",
        utc_date("fetched_at").alias("fetch_date"),
        when(succeeded, replies.has_valid_body()).alias("is_readable"),
    ).distinct()
    group_cols = ["server_id", "endpoint", "fetch_date"]
    successful_attempt = when(isnotnull("is_readable"), col("attempt"))
    requests = attempts.groupBy("request_id").agg(
        *[min_by(name, "attempt").alias(name) for name in group_cols],
        count("*").alias("attempts"),
        min_by("is_readable", successful_attempt).alias("is_answered"),
        (F.min(successful_attempt) == F.min("attempt")).alias("at_once"),
    )
    return requests.groupBy(group_cols).agg(
        count("*").alias("requests"),
        F.sum("attempts").alias("attempts"),
        F.max("attempts").alias("max_attempts"),
        expr("count_if(is_answered AND at_once) AS first_try"),
        expr("count_if(is_answered AND NOT at_once) AS recovered"),
        expr("count_if(NOT is_answered) AS unreadable"),
        expr("count_if(is_answered IS NULL) AS failed"),
    )


def sketch_activity(tables: Tables, store: Store) -> DataFrame:
    """Merge usage records into the stored daily HyperLogLog sketches of metered users, VMs and pools.

    Adding an id to a sketch is idempotent, so duplicates, reruns and late records need no special handling.
    """
    sketch_key = ACTIVITY_SKETCHES.key
    sketches = (
        tables.usage_records.where("stat_time IS NOT NULL")
        .withColumn("stat_date", utc_date("stat_time"))
        .groupBy(sketch_key)
        .agg(
            *[
                hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in SKETCH_ID_COLUMNS.items()
            ]
        )
    )
    store.accumulate(
        ACTIVITY_SKETCHES,
        sketches,
        [hll_union_agg(name).alias(name) for name in SKETCH_ID_COLUMNS],
    )
    return store.read(ACTIVITY_SKETCHES)


def estimate_active_resources(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts of users, VMs and pools per server, by day and by month."""
    grain_expr = "stack(2, 'day', stat_date, 'month', trunc(stat_date, 'month')) AS (grain, first_date)"
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in SKETCH_ID_COLUMNS
    ]
    return (
        sketches.selectExpr("*", grain_expr)
        .groupBy("server_id", "grain", "first_date")
        .agg(*estimates)
    )


def _approx_quantile_columns(
    column: Column | str, quantiles: Mapping[str, float]
) -> list[Column]:
    estimates = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def hourly_cost_quantiles(tables: Tables) -> DataFrame:
    """Compute the approximate p50, p90 and p99 cost of charged account-hours per product."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    hourly_costs = usage.compute_hourly_costs(tables).where("cost > 0")
    cost_as_double = col("cost").cast("double")
    estimates = hourly_costs.groupBy("product").agg(
        count("*").alias("account_hours"),
        *_approx_quantile_columns(cost_as_double, quantiles),
    )
    # The quantile sketch uses doubles, so a second pass maps each estimate back to an observed decimal cost.
    return (
        hourly_costs.join(materialize(estimates), "product")
        .where(array_contains(array(*quantiles), cost_as_double))
        .groupBy("product.product_id", "account_hours")
        .agg(
            *[
                F.min(when(cost_as_double == col(name), col("cost"))).alias(name)
                for name in quantiles
            ]
        )
    )


def arrival_lags(tables: Tables) -> DataFrame:
    """Count records over an hour late and estimate ingestion lag quantiles in seconds, per server and day."""
    lag_micros = unix_micros("stored_at") - unix_micros("stat_time")
    lag_seconds = unix_seconds(timestamp_micros(lag_micros))
    timestamped_records = tables.usage_records.where("stat_time IS NOT NULL")
    return (
        usage.deduplicate_records(
            timestamped_records,
            utc_date("stat_time").alias("stat_date"),
            lag_seconds.alias("lag"),
        )
        .groupBy("server_id", "stat_date")
        .agg(
            count("*").alias("records"),
            count_if(col("lag") > HOUR_SECONDS).alias("over_an_hour"),
            *_approx_quantile_columns("lag", {"p50": 0.5, "p95": 0.95, "p99": 0.99}),
        )
    )


def heavy_users(tables: Tables, min_share: float = 0.0015) -> DataFrame:
    """Return the cloud users with at least ``min_share`` of all ingested user records, including duplicates.

    The counts are exact. Partial aggregation shuffles only one small row per user and task, which is cheaper
    than merging every task's frequency sketch on a single node.
    """
    user_records = tables.usage_records.where("cloud_user_id IS NOT NULL")
    counts = user_records.groupBy(USER_KEY).agg(count("*").alias("est_rows"))
    return counts.where(
        col("est_rows") >= user_records.select(count("*") * min_share).scalar()
    )
