"""Queries for account spending reports."""

from pyspark.sql import DataFrame, SparkSession

from meterbook import Tables
from meterbook.queries.calendar import (
    DECEMBER,
    FIRST_OF_JANUARY,
    JANUARY,
    LAST_OF_JANUARY,
)
from meterbook.reports import spending


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up January's billable usage by server, product and billing type, with subtotals."""
    return spending.revenue_by_level(Tables(spark, folder), JANUARY)


def top_cost_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's three most expensive VMs or pools in January."""
    return spending.costliest_resources(Tables(spark, folder), JANUARY, places=3)


def monthly_spend_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each account's December and January costs and identify the metric with the largest change."""
    change = spending.spend_change(Tables(spark, folder), DECEMBER, JANUARY)
    return change.withColumnsRenamed({"earlier": "december", "later": "january"})


def daily_spend_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the January days when an account's spend exceeded five times the mean of its recent active days."""
    return spending.spend_spikes(
        Tables(spark, folder), FIRST_OF_JANUARY, LAST_OF_JANUARY
    )


def trial_usage_overrun(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trial account's usage cost during the trial and after its scheduled end."""
    return spending.trial_usage(Tables(spark, folder))


def usage_while_suspended(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost that accounts incurred while their service was suspended."""
    return spending.suspended_usage(Tables(spark, folder))
