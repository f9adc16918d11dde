"""Health checks and profiling queries for the usage and API response feeds."""

from pyspark.sql import DataFrame, SparkSession

from meterbook import Store, Tables
from meterbook.reports import feeds


def metering_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of one to three hours in VM and pool metering."""
    return feeds.short_gaps(Tables(spark, folder), max_missing_hours=3)


def fetch_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often fetches needed retries or never returned usable data, per server, endpoint and day."""
    return feeds.fetch_outcomes(Tables(spark, folder))


def approx_active_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of metered users, VMs and pools per server from stored daily sketches."""
    return feeds.estimate_active_resources(
        feeds.sketch_activity(Tables(spark, folder), Store.temporary(spark))
    )


def approx_hourly_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly charge quantiles per product, to help set the minimum prepaid credit."""
    return feeds.hourly_cost_quantiles(Tables(spark, folder))


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the arrival lag of usage records per server and day, to check whether a one-hour lookback is enough."""
    return feeds.arrival_lags(Tables(spark, folder))


def approx_heavy_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find the cloud users that are heavy hitters in the raw usage feed."""
    return feeds.heavy_users(Tables(spark, folder))
