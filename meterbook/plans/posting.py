"""Jobs that post issued invoices to the billing system and store them under the ids it assigns.

``send_invoices`` returns the invoices to submit, and ``record_postings`` processes the responses. The outbox table is
the only state carried between the two steps and across runs. If the billing system does not provide responses,
``post_invoices`` posts under internal ids instead.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, lit, when

from meterbook.functions.periods import utc
from meterbook.functions.text import first_matching_case
from meterbook.operators.keyed import skew_join
from meterbook.plans.exports import (
    RECEIVABLES,
    assign_invoice_ids,
    merge_invoices,
    publish_receivables,
)
from meterbook.plans.invoicing import read_issued_invoices
from meterbook.plans.outputs import INVOICES
from meterbook.session import run_concurrently
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables, conform_to_schema

RESPONSE_TYPES = {
    "link_id": "bigint",
    "period_start": "timestamp",
    "period_end": "timestamp",
    "attempt": "int",
    "invoice_id": "bigint",
    "error": "string",
}
OUTBOX = Output("invoice_outbox", key=["invoice_key"])
UNPOSTED_INVOICES = Output("unposted_invoices", key=list(RESPONSE_TYPES))

_ACCOUNT_PERIOD_KEY = ["link_id", "period_start", "period_end"]
_PAYLOAD_COLUMNS = """invoice_key link_id period_start period_end service_id client_id invoice_date due_date payment_method
    currency_code description subtotal taxed tax_rate""".split()


def send_invoices(store: Store, run_at: datetime) -> DataFrame:
    """Queue every issued invoice that has not been accepted yet. Returns them with the current ``attempt`` number.

    A rerun with the same ``run_at`` does not increment attempts, and returns only invoices still awaiting a response.
    """
    now = lit(utc(run_at))
    with store.transaction():
        new_invoices = store.absent(
            OUTBOX, read_issued_invoices(store).select(_PAYLOAD_COLUMNS)
        )
        if store.has(RECEIVABLES):
            new_invoices = new_invoices.join(
                store.read(RECEIVABLES).where("invoice_id IS NOT NULL"),
                "invoice_key",
                "left_anti",
            )
        null_response_columns = (
            "bigint(NULL) AS invoice_id",
            "int(NULL) AS refused_attempt",
            "string(NULL) AS last_error",
        )
        to_send = new_invoices.selectExpr(
            *_PAYLOAD_COLUMNS, "0 AS attempts", *null_response_columns
        )
        if store.has(OUTBOX):
            to_retry = store.read(OUTBOX).where(
                isnull("invoice_id") & (col("sent_at") < now)
            )
            to_send = to_send.union(to_retry.select(to_send.columns))
        attempt_columns = {
            "attempts": col("attempts") + 1,
            "sent_at": now,
            "outcome": lit("waiting"),
        }
        store.upsert(OUTBOX, to_send.withColumns(attempt_columns))
    pending = store.read(OUTBOX).where(
        (col("sent_at") == now) & (col("outcome") == "waiting")
    )
    return pending.select(*_PAYLOAD_COLUMNS, col("attempts").alias("attempt"))


def record_postings(tables: Tables, store: Store, answers: DataFrame) -> DataFrame:
    """Store accepted invoices under the ids assigned by the billing system, and report the refused ones.

    Each response in ``answers`` identifies its invoice by link_id, period_start and period_end, and contains the
    attempt number and either an invoice_id or an error. Responses may be duplicated or arrive out of order. The error
    report also includes responses to attempts that were never sent, and conflicting ids for invoices that already
    have one. Returns the ``posting_results``.
    """
    answers = answers.select(
        [col(name).cast(dtype) for name, dtype in RESPONSE_TYPES.items()]
    ).distinct()
    with store.transaction():
        outbox = store.read(OUTBOX)
        sent = outbox.select(*_ACCOUNT_PERIOD_KEY, "invoice_key", "attempts")
        matched_key = when(
            col("attempt").between(1, col("attempts")), col("invoice_key")
        )
        answers = materialize(
            skew_join(answers, sent, _ACCOUNT_PERIOD_KEY).select(
                *RESPONSE_TYPES, matched_key.alias("invoice_key")
            )
        )
        outbox_updates = store.upsert(OUTBOX, _apply_responses(outbox, answers))

        def post_accepted_invoices() -> None:
            merge_invoices(tables, store)
            assign_invoice_ids(
                tables,
                store,
                outbox_updates.selectExpr(
                    "invoice_key", "invoice_id AS claimed_id"
                ).dropna(),
            )
            publish_receivables(tables, store)

        run_concurrently(
            store.spark,
            post_accepted_invoices,
            lambda: store.insert(
                UNPOSTED_INVOICES, _find_response_errors(answers, outbox_updates)
            ),
        )
    return posting_results(store)


def posting_results(store: Store) -> DataFrame:
    """Return every invoice in the outbox with its attempt count and outcome: posted, refused or waiting."""
    receivables = store.read(
        RECEIVABLES,
        if_missing="invoice_key STRING, invoice_id BIGINT, base_amount DECIMAL(26,12)",
    )
    amounts = receivables.where("invoice_id IS NOT NULL").select(
        "invoice_key", "base_amount"
    )
    output_columns = "link_id service_id client_id subtotal attempts outcome invoice_id base_amount last_error".split()
    return (
        store.read(OUTBOX).join(amounts, "invoice_key", "left").select(output_columns)
    )


def post_invoices(tables: Tables, store: Store) -> DataFrame:
    """Post the issued invoices under internal ids, making them available to the payment and collection jobs.

    Invoices in the outbox are skipped because the billing system assigns their ids. Invoices already stored as paid
    stay paid. Returns the internally issued invoices that have an id and are not in ``tables.invoices``.
    """
    with store.transaction():
        merge_invoices(tables, store)
        unposted = store.read(RECEIVABLES).where("invoice_id IS NULL")
        assign_invoice_ids(
            tables,
            store,
            store.absent(
                OUTBOX, unposted.selectExpr("invoice_key", "invoice_id AS claimed_id")
            ),
        )
        publish_receivables(tables, store)
    posted = store.read(RECEIVABLES).where(
        "link_id IS NOT NULL AND invoice_id IS NOT NULL"
    )
    return conform_to_schema(
        INVOICES.name, posted.join(tables.invoices, "invoice_id", "left_anti")
    )


def _apply_responses(outbox: DataFrame, responses: DataFrame) -> DataFrame:
    """Apply responses to the outbox and return the matched rows. An existing invoice id is never overwritten."""
    summary = responses.groupBy("invoice_key").agg(
        expr(
            "min(struct(attempt, invoice_id)) FILTER (WHERE invoice_id IS NOT NULL) AS acceptance"
        ),
        expr(
            "max(struct(attempt, error)) FILTER (WHERE invoice_id IS NULL) AS refusal"
        ),
    )
    latest_refusal = expr(
        "greatest(refusal, struct(refused_attempt AS attempt, last_error AS error))"
    )
    column_updates = {
        "invoice_id": coalesce("invoice_id", "acceptance.invoice_id"),
        "refused_attempt": latest_refusal["attempt"],
        "last_error": latest_refusal["error"],
    }
    outcome_conditions = {
        "posted": isnotnull("invoice_id"),
        "refused": expr("refused_attempt = attempts"),
    }
    updated = outbox.join(summary, "invoice_key").withColumns(column_updates)
    return updated.withColumn(
        "outcome", first_matching_case(outcome_conditions, otherwise="waiting")
    ).select(outbox.columns)


def _find_response_errors(responses: DataFrame, outbox_updates: DataFrame) -> DataFrame:
    error_conditions = {
        "not_sent": isnull("invoice_key"),
        "refused": isnull("invoice_id"),
        "second_id": expr("invoice_id <> stored_id"),
    }
    details = outbox_updates.selectExpr(
        "invoice_key", "service_id", "client_id", "subtotal", "invoice_id AS stored_id"
    )
    classified = responses.join(details, "invoice_key", "left").withColumn(
        "problem", first_matching_case(error_conditions)
    )
    return classified.where("problem IS NOT NULL").drop("stored_id")
