"""Model queries. Each model is trained on historical data, saved, and reloaded for inference."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterbook import Store, Tables
from meterbook.functions.periods import Span, utc
from meterbook.models.forecast import spend_trends
from meterbook.plans import predictions
from meterbook.queries.calendar import FIRST_OF_DECEMBER, LAST_OF_JANUARY


def account_spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each account's cost for the last week of January, alongside the prior week's and actual costs."""
    return predictions.forecast_week(
        Tables(spark, folder), Store.temporary(spark), utc("2024-01-25")
    )


def account_spend_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a trend line to each account's daily cost over December and January."""
    return spend_trends(Tables(spark, folder), FIRST_OF_DECEMBER, LAST_OF_JANUARY)


def late_payment_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict late payment risk for invoices due from December onward, training on those settled by then."""
    date_args = {
        "due_before": date(2023, 11, 24),
        "first_day": FIRST_OF_DECEMBER,
        "last_day": date(2024, 1, 24),
    }
    return predictions.rate_invoices(
        Tables(spark, folder), Store.temporary(spark), **date_args
    )


def usage_profile_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into four segments by their weekly usage pattern."""
    return predictions.segment_usage(
        Tables(spark, folder), Store.temporary(spark)
    ).drop("profile")


def usage_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute anomaly scores per account-hour for the two weeks from January 25, against the prior eight weeks."""
    scoring_span = Span.of("2024-01-25 00:10", "2024-02-08 00:10")
    return predictions.score_anomalies(
        Tables(spark, folder), Store.temporary(spark), scoring_span
    )
