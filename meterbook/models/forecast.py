"""Weekly cost forecasts per account, used for top-up reminders and bill estimates, and daily cost trends."""

from datetime import date, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    date_diff,
    floor,
    greatest,
    lit,
    shiftright,
    size,
    sort_array,
    unix_seconds,
    when,
)

from meterbook.functions.money import total
from meterbook.functions.periods import DAY, WEEK, Span, utc
from meterbook.functions.times import DAY_SECONDS, utc_date
from meterbook.models.registry import get_model_path, save_model
from meterbook.operators.usage import aggregate_billable_usage
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Store
from meterbook.sources.tables import Tables

MODEL_NAME = "spend_forecast_model"
LAG_WEEKS = 6
REWEIGHTING_ITERATIONS = 4
# Residuals below this amount of base currency get the same weight, which keeps the weights finite.
MIN_RESIDUAL = 0.05


def compute_weekly_costs(
    tables: Tables, week_start: datetime, lag_weeks: int = LAG_WEEKS
) -> DataFrame:
    """Return each billable account's weekly costs as a ``weeks`` array, newest first.

    Index 0 is the possibly incomplete week starting at ``week_start``, and index k is k weeks earlier. The
    array is long enough to give the previous week ``lag_weeks`` of history.
    """
    if lag_weeks < 1:
        raise ValueError("A forecast needs at least one week to go by.")
    end = utc(week_start) + WEEK
    num_weeks = lag_weeks + 2
    weeks_ago = floor(
        (unix_seconds(lit(end)) - 1 - unix_seconds("stat_time")) / (7 * DAY_SECONDS)
    )
    costs = aggregate_billable_usage(
        tables, Span(end - num_weeks * WEEK, end), {"ago": weeks_ago}, keep_idle=True
    )
    weeks = array(
        *[total(when(col("ago") == lag, col("cost"))) for lag in range(num_weeks)]
    )
    return materialize(costs.groupBy("link_id").agg(weeks.alias("weeks")))


def _lag_features(target: int) -> list[Column]:
    """Return the median, mean and most recent cost of the weeks preceding the week at index ``target``."""
    num_lags = size("weeks") - 2
    history = F.slice(col("weeks").cast("array<double>"), target + 2, num_lags)
    sorted_costs = sort_array(history)
    median = (
        sorted_costs[shiftright(num_lags - 1, 1)]
        + sorted_costs[shiftright(num_lags, 1)]
    ) / 2
    return [
        median,
        aggregate(history, lit(0.0), lambda acc, cost: acc + cost) / num_lags,
        history[0],
    ]


def fit_forecast(weekly_costs: DataFrame, store: Store) -> None:
    """Fit and save a model that predicts the previous week's cost from the weeks before it.

    Weekly costs are mostly zero with rare large values, so the fit minimizes absolute error using iteratively
    reweighted least squares, initialized at the median. The forecast week is excluded from training.
    """
    features = _lag_features(target=1)
    examples = weekly_costs.select(
        array(*features).alias("inputs"),
        col("weeks")[1].cast("double").alias("label"),
        features[0].alias("prediction"),
    )
    # One pseudo-observation per feature acts as a prior favouring the median, so the fit is defined for any data.
    prior = weekly_costs.sparkSession.range(len(features), numPartitions=1).selectExpr(
        f"transform(sequence(0, {len(features) - 1}), i -> double(i = id))",
        "double(id = 0)",
        "double(NULL)",
    )
    examples = examples.union(prior).withColumn("features", array_to_vector("inputs"))

    regression = LinearRegression(
        fitIntercept=False, solver="normal", weightCol="weight", regParam=1e-9
    )
    abs_residual = coalesce(F.abs(col("label") - col("prediction")), lit(1.0))
    predictions = examples
    for _ in range(REWEIGHTING_ITERATIONS):
        weighted = predictions.withColumn(
            "weight", 1 / greatest(abs_residual, lit(MIN_RESIDUAL))
        )
        model = regression.fit(weighted.drop("prediction"))
        predictions = model.transform(examples.drop("prediction"))
    save_model(store, MODEL_NAME, model)


def forecast_spend(weekly_costs: DataFrame, store: Store) -> DataFrame:
    """Return the saved model's ``forecast`` per account, with ``last_week`` and the ``actual`` cost to date."""
    model = LinearRegressionModel.load(get_model_path(store, MODEL_NAME))
    scored = model.transform(
        weekly_costs.withColumn(
            "features", array_to_vector(array(*_lag_features(target=0)))
        )
    )
    return scored.selectExpr(
        "link_id",
        "weeks[1] AS last_week",
        "weeks[0] AS actual",
        "round(greatest(prediction, 0D), 6) AS forecast",
    )


def spend_trends(
    tables: Tables, first_day: date, last_day: date, min_active_days: int = 5
) -> DataFrame:
    """Fit a least-squares line to each account's daily costs, with idle days as 0 and the first day as x = 0.

    Idle days contribute nothing to the two sums that the fit needs, so no rows are generated for them.
    """
    num_days = (last_day - first_day).days + 1
    if num_days < 2:
        raise ValueError("A trend needs at least two days.")
    # Doubling each day's offset from the midpoint makes it an integer, which keeps the sums exact.
    offset = 2 * date_diff(utc_date("stat_time"), lit(first_day)) - (num_days - 1)
    daily_costs = aggregate_billable_usage(
        tables, Span.of(first_day, last_day + DAY), {"offset": offset}
    ).where("cost <> 0")
    slope = (
        F.sum(col("offset") * col("cost")).cast("double")
        * 6
        / (num_days * (num_days**2 - 1))
    )
    intercept = F.sum("cost").cast("double") / num_days - slope * (num_days - 1) / 2
    trends = daily_costs.groupBy("link_id").agg(
        count("*").cast("int").alias("active_days"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    )
    return trends.where(col("active_days") >= min_active_days)
