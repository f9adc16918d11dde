"""Jobs that train a model on historical data, save it, and use the saved model to score later data."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterbook.functions.periods import WEEK, Span
from meterbook.models import anomalies, forecast, payment_risk, segments
from meterbook.operators.usage import compute_hourly_costs
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables

SPEND_FORECASTS = Output("spend_forecasts")
PAYMENT_RISKS = Output("payment_risks")
ANOMALY_SCORES = Output("anomaly_scores")


def forecast_week(
    tables: Tables,
    store: Store,
    week_start: datetime,
    lag_weeks: int = forecast.LAG_WEEKS,
) -> DataFrame:
    """Forecast each billable account's cost for a week from the preceding ``lag_weeks`` weeks.

    The model is trained on the same lag features shifted back one week, so older records are not read.
    """
    weekly_costs = forecast.compute_weekly_costs(tables, week_start, lag_weeks)
    with store.transaction():
        forecast.fit_forecast(weekly_costs, store)
        store.replace(SPEND_FORECASTS, forecast.forecast_spend(weekly_costs, store))
    return store.last_written(SPEND_FORECASTS)


def rate_invoices(
    tables: Tables, store: Store, due_before: date, first_day: date, last_day: date
) -> DataFrame:
    """Score the late payment risk of invoices due between ``first_day`` and ``last_day``, inclusive.

    The model is trained on invoices due before ``due_before``, whose outcomes must already be known.
    """
    invoices = payment_risk.build_labelled_invoices(tables)
    with store.transaction():
        payment_risk.fit_payment_risk(invoices, store, due_before)
        scored = payment_risk.score_payment_risk(
            invoices.where(col("due_date").between(first_day, last_day)), store
        )
        store.replace(PAYMENT_RISKS, scored.select("invoice_id", "is_late", "risk"))
    return store.last_written(PAYMENT_RISKS)


def segment_usage(tables: Tables, store: Store) -> DataFrame:
    """Cluster accounts by their weekly usage profile, and write each segment's centroid and size."""
    return segments.segment_accounts(segments.build_usage_profiles(tables), store)


def score_anomalies(
    tables: Tables, store: Store, span: Span, history_weeks: int = 8
) -> DataFrame:
    """Compute an anomaly score for each account-hour in ``span``, using the prior ``history_weeks`` as the baseline."""
    hourly_costs = compute_hourly_costs(
        tables, Span(span.start - history_weeks * WEEK, span.end)
    )
    is_history = col("window_start") < lit(span.start)
    with store.transaction():
        anomalies.fit_usage_baselines(hourly_costs.where(is_history), store)
        store.replace(
            ANOMALY_SCORES,
            anomalies.score_hours(hourly_costs.where(~is_history), store),
        )
    return store.last_written(ANOMALY_SCORES)
