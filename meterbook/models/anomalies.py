"""Anomaly detection on hourly usage, to catch metering faults or abuse before they are billed.

Hourly costs are compared on a signed log scale, so a fivefold increase is the same distance for small and large
accounts, and refunds are negative. Baselines use the median and interquartile range, which are robust to past
incidents. The downward spread is widened to tolerate an account's routine free hours and small corrections.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    signum,
    sinh,
    struct,
    when,
    zeroifnull,
)

from meterbook.functions.text import first_matching_case
from meterbook.session import run_concurrently
from meterbook.sources.store import Output, Store

ACCOUNT_BASELINES = Output("account_usage_norms")
PRODUCT_BASELINES = Output("product_usage_norms")

MIN_HISTORY_HOURS = 8
# A normal distribution's IQR, and the distance from its mean to its 2nd percentile, in standard deviations.
NORMAL_IQR = 1.349
LOW_PERCENTILE_Z_SCORE = 2.054
# Lower bound on the spread, so that a constant-cost account is not flagged for starting a second machine.
MIN_SPREAD = 0.4
ANOMALY_THRESHOLD = 3.5
# The scale is logarithmic above this amount of base currency, and linear through zero below it.
NEGLIGIBLE_COST = 0.001


def _scaled_cost() -> Column:
    return signum("cost") * asinh(F.abs("cost").cast("double") / NEGLIGIBLE_COST)


def fit_usage_baselines(hourly_costs: DataFrame, store: Store) -> None:
    """Fit and store the median cost and spread per account and per product from ``compute_hourly_costs`` output."""
    quantiles = percentile_approx(_scaled_cost(), [0.02, 0.25, 0.5, 0.75], 1000)
    p02, p25, median, p75 = (quantiles[index] for index in range(4))
    spread = greatest((p75 - p25) / NORMAL_IQR, lit(MIN_SPREAD))
    spread_below = greatest(spread, (median - p02) / LOW_PERCENTILE_Z_SCORE)
    baseline = struct(
        median.alias("level"),
        spread.alias("spread"),
        spread_below.alias("spread_below"),
        count("*").alias("hours"),
    )
    account_baselines = (
        hourly_costs.groupBy("link_id")
        .agg(baseline.alias("own"))
        .where(col("own.hours") >= MIN_HISTORY_HOURS)
    )
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.replace(ACCOUNT_BASELINES, account_baselines),
            lambda: store.replace(
                PRODUCT_BASELINES,
                hourly_costs.groupBy("product").agg(baseline.alias("peers")),
            ),
        )


def score_hours(hourly_costs: DataFrame, store: Store) -> DataFrame:
    """Compute a robust z-score for each hourly cost against its baseline, and flag outliers in both directions.

    A refund scores as at least as anomalous as a charge of the same size.
    Accounts with too little history fall back to the product baseline. ``basis`` records which baseline was
    used, or 'none' with a score of 0 if neither exists.
    """
    baseline = coalesce("own", "peers")
    deviation = _scaled_cost() - baseline["level"]
    refund_score = when(
        col("cost") < 0,
        (F.abs(baseline["level"]) + _scaled_cost()) / baseline["spread"],
    )
    score_below = least(deviation / baseline["spread_below"], refund_score)
    score = zeroifnull(
        when(deviation >= 0, deviation / baseline["spread"]).otherwise(score_below)
    )
    basis = first_matching_case(
        {"account": isnotnull("own"), "product": isnotnull("peers")}, otherwise="none"
    )
    return (
        hourly_costs.join(store.read(ACCOUNT_BASELINES), "link_id", "left")
        .join(store.read(PRODUCT_BASELINES), "product", "left")
        .select(
            "link_id",
            "window_start",
            "cost",
            (sinh(baseline["level"]) * NEGLIGIBLE_COST).alias("usual_cost"),
            basis.alias("basis"),
            score.alias("score"),
            (F.abs(score) >= ANOMALY_THRESHOLD).alias("is_anomaly"),
        )
    )
