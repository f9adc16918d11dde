"""Predict the probability that a cloud invoice is still unpaid when its service is due for suspension.

A logistic regression combines the invoice's size with the historical late-payment rates of its client, service and
payment method. The counts behind those rates are stored as tables, so they scale with the customer base.
"""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    count_if,
    isnull,
    lit,
    log,
    log1p,
    try_divide,
    zeroifnull,
)

from meterbook.models.registry import get_model_path, save_model
from meterbook.operators.receivables import GRACE_DAYS, compute_payment_delays
from meterbook.session import run_concurrently
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables

MODEL_NAME = "payment_risk_model"
BASE_RATE = "payment_risk_base_rate"
PAYMENT_HISTORIES = {
    key: Output(f"late_payments_by_{key}")
    for key in ("client_id", "service_id", "payment_method")
}

# Additive smoothing: each payment history starts with this many pseudo-invoices, late at the base rate.
PRIOR_INVOICES = 3


def build_labelled_invoices(tables: Tables) -> DataFrame:
    """Return cloud invoices with the attributes known at issue time and an ``is_late`` label."""
    invoices = compute_payment_delays(tables).join(
        tables.billing_clients.select("client_id", "rate"), "client_id", "left"
    )
    log_amount = log1p(F.abs(try_divide(col("total").cast("double"), "rate")))
    is_late = isnull("delay") | (col("delay") >= GRACE_DAYS)
    labelled = invoices.withColumns(
        {"size": zeroifnull(log_amount), "is_late": is_late}
    )
    return materialize(
        labelled.select("invoice_id", "due_date", *PAYMENT_HISTORIES, "size", "is_late")
    )


def fit_payment_risk(invoices: DataFrame, store: Store, due_before: date) -> None:
    """Train on the invoices due before the given date, and save the model with its payment histories."""
    training = invoices.where(col("due_date") < due_before).withColumn(
        "label", col("is_late").cast("double")
    )
    counts = [count("*").alias("seen"), count_if("is_late").alias("late")]
    with store.transaction():
        invoice_count, late_count = training.agg(*counts).first()
        store.set_note(BASE_RATE, (late_count + 1) / (invoice_count + 2))
        histories = {
            table: training.groupBy(key).agg(*counts)
            for key, table in PAYMENT_HISTORIES.items()
        }
        run_concurrently(
            store.spark,
            *[partial(store.replace, table, df) for table, df in histories.items()],
        )
        examples = _add_features(training, store, leave_out_own=True).select(
            "features", "label"
        )
        # One all-zero example per class keeps the fit defined when all invoices have the same label.
        zero_features = array_to_vector(
            array_repeat(lit(0.0), len(PAYMENT_HISTORIES) + 1)
        )
        prior = store.spark.range(2, numPartitions=1).select(
            zero_features, col("id").cast("double")
        )
        save_model(
            store,
            MODEL_NAME,
            LogisticRegression(regParam=0.001, tol=1e-4).fit(examples.union(prior)),
        )


def score_payment_risk(invoices: DataFrame, store: Store) -> DataFrame:
    """Add the saved model's ``risk`` score. New and unknown clients fall back to the base rate."""
    model = LogisticRegressionModel.load(get_model_path(store, MODEL_NAME))
    scored = model.transform(_add_features(invoices, store, leave_out_own=False))
    return scored.select(
        *invoices.columns, F.round(vector_to_array("probability")[1], 6).alias("risk")
    )


def _add_features(invoices: DataFrame, store: Store, leave_out_own: bool) -> DataFrame:
    """Add the log-odds of each payment history. Training uses leave-one-out counts to avoid target leakage."""
    base_rate = store.note(BASE_RATE)
    own_count, own_late = (1, col("is_late").cast("int")) if leave_out_own else (0, 0)
    invoice_count = zeroifnull(col("seen") - own_count) + PRIOR_INVOICES
    late_count = zeroifnull(col("late") - own_late) + PRIOR_INVOICES * base_rate
    for key, table in PAYMENT_HISTORIES.items():
        joined = invoices.join(store.read(table), key, "left")
        invoices = joined.withColumn(
            f"odds_by_{key}", log(late_count / (invoice_count - late_count))
        ).drop("seen", "late")
    features = array(*[f"odds_by_{key}" for key in PAYMENT_HISTORIES], "size")
    return invoices.withColumn("features", array_to_vector(features))
