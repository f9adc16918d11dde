"""Receivables: one row per invoice, merged from billing system exports, payments and locally issued invoices.

The latest exported state (the ``shown_*`` columns) is stored separately from the derived status, so a later payment
or an older export can be merged at any time. The table is keyed by ``invoice_key``. Locally issued invoices have their
own key and a ``link_id``, and no ``invoice_id`` until they are posted. All others derive their key from their id.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from meterbook.functions.text import first_matching_case
from meterbook.operators.keyed import skew_join

_TERM_COLUMNS = [
    "invoice_id",
    "client_id",
    "invoice_date",
    "due_date",
    "subtotal",
    "total",
    "base_amount",
]
_EXPORT_COLUMNS = [
    *_TERM_COLUMNS,
    "shown_status",
    "shown_paid_at",
    "is_exported",
    "taken_at",
]
_INTERNAL_COLUMNS = ["invoice_key", "link_id", "item_id"]


def to_receivables(issued: DataFrame) -> DataFrame:
    """Convert locally issued invoices, already rounded to cents, into unpaid receivables that are not yet posted."""
    null_column_types = {
        "invoice_id": "bigint",
        "item_id": "bigint",
        "shown_paid_at": "timestamp",
        "taken_at": "timestamp",
    }
    defaults = {
        name: lit(None).cast(data_type) for name, data_type in null_column_types.items()
    }
    defaults |= {"shown_status": lit("Unpaid"), "is_exported": lit(False)}
    return _resolve_status(issued.withColumns(defaults), lit(None).cast("timestamp"))


def apply_export(
    stored: DataFrame | None, export: DataFrame, taken_at: datetime | None
) -> DataFrame:
    """Upsert an export into the stored receivables, keeping each invoice's latest state. Payments are not applied.

    An exported invoice matches a locally issued one on invoice id and client. An export without a timestamp is treated
    as the latest, except that it never reopens an invoice that another export reported as paid.
    """
    renames = {"status": "shown_status", "paid_at": "shown_paid_at"}
    metadata = {"is_exported": lit(True), "taken_at": lit(taken_at).cast("timestamp")}
    export = export.withColumnsRenamed(renames).withColumns(
        metadata | {"invoice_key": concat(lit("#"), "invoice_id")}
    )
    if stored is None:
        return export.selectExpr(
            "invoice_key",
            "bigint(NULL) AS link_id",
            "bigint(NULL) AS item_id",
            *_EXPORT_COLUMNS,
        )

    local_invoices = stored.where("link_id IS NOT NULL").selectExpr(
        "invoice_id",
        "invoice_key AS own_key",
        "client_id AS own_client",
        "is_exported AS is_matched",
    )
    key_expr = "if(is_matched OR (own_key IS NOT NULL AND own_client <=> client_id), own_key, invoice_key) AS invoice_key"
    incoming = export.join(local_invoices, "invoice_id", "left").select(
        expr(key_expr), struct(*_EXPORT_COLUMNS).alias("new")
    )
    would_reopen = "new.taken_at IS NULL AND old.shown_status = 'Paid' AND new.shown_status = 'Unpaid'"
    overrides = {
        "taken_at": expr("greatest(old.taken_at, new.taken_at)"),
        # The billing system may not have the base amount of a locally issued invoice.
        "base_amount": expr(
            "if(link_id IS NULL, latest.base_amount, nvl(latest.base_amount, old.base_amount))"
        ),
    }
    return (
        stored.select(*_INTERNAL_COLUMNS, struct(*_EXPORT_COLUMNS).alias("old"))
        .join(incoming, "invoice_key", "full")
        .withColumn(
            "latest",
            expr(
                f"if(new IS NULL OR new.taken_at < old.taken_at OR {would_reopen}, old, new)"
            ),
        )
        .select(
            *_INTERNAL_COLUMNS,
            *[
                overrides.get(name, col("latest")[name]).alias(name)
                for name in _EXPORT_COLUMNS
            ],
        )
    )


def apply_payments(receivables: DataFrame, payments: DataFrame) -> DataFrame:
    """Derive each invoice's status. An unpaid invoice is marked paid by its first payment since its latest export."""
    unpaid = receivables.where("shown_status = 'Unpaid'").select(
        "invoice_key", "invoice_id", "taken_at"
    )
    new_payments = skew_join(payments, unpaid, ["invoice_id"], "inner").where(
        "paid_at >= taken_at OR taken_at IS NULL"
    )
    first_payments = new_payments.groupBy("invoice_key").agg(
        F.min("paid_at").alias("payment")
    )
    return _resolve_status(
        receivables.join(first_payments, "invoice_key", "left"), col("payment")
    )


def _resolve_status(df: DataFrame, payment_time: Column) -> DataFrame:
    decided_by = first_matching_case(
        {"payment": payment_time.isNotNull(), "export": col("is_exported")}, "issued"
    )
    return df.select(
        *_INTERNAL_COLUMNS,
        *_EXPORT_COLUMNS,
        when(payment_time.isNotNull(), "Paid")
        .otherwise(col("shown_status"))
        .alias("status"),
        coalesce(payment_time, "shown_paid_at").alias("paid_at"),
        decided_by.alias("decided_by"),
    )


def find_displaced_invoices(receivables: DataFrame) -> DataFrame:
    """Return locally issued invoices whose id an export has assigned to a different invoice."""
    external_ids = receivables.where("link_id IS NULL").select("invoice_id")
    return (
        receivables.where("link_id IS NOT NULL")
        .join(external_ids, "invoice_id", "left_semi")
        .select(receivables.columns)
    )


def resolve_id_claims(receivables: DataFrame, claims: DataFrame) -> DataFrame:
    """Resolve the ``claims`` (invoice_key, claimed_id) of local invoices to ids assigned by the billing system.

    Returns those invoices with their ``claimed_id``, which also becomes their ``invoice_id`` unless another invoice
    already has it or claimed it first. An export may arrive before the API response, so an existing row with the same
    client, and the same date or amount, is the same invoice. It is merged in and its key returned as ``absorbed_key``.
    """
    id_holders = receivables.where("invoice_id IS NOT NULL").selectExpr(
        "invoice_id AS claimed_id",
        f"struct({', '.join([*_INTERNAL_COLUMNS, *_EXPORT_COLUMNS])}) AS holder",
    )
    is_same_invoice = """holder.link_id IS NULL AND holder.client_id = client_id
        AND (holder.invoice_date = invoice_date OR holder.subtotal = subtotal)"""
    candidates = skew_join(
        receivables.join(claims, "invoice_key"), id_holders, ["claimed_id"]
    )
    candidates = candidates.withColumn(
        "may_have", expr(f"holder IS NULL OR ({is_same_invoice}) IS TRUE")
    )
    winners = (
        candidates.where("may_have")
        .groupBy("claimed_id")
        .agg(F.min("invoice_key").alias("winner"))
    )
    is_winner = expr("invoice_key <=> winner")
    should_merge = is_winner & isnotnull("holder")
    values = {
        name: when(should_merge, col("holder")[name]).otherwise(col(name))
        for name in _EXPORT_COLUMNS
    }
    values |= {
        "invoice_id": when(is_winner, col("claimed_id")),
        "base_amount": col("base_amount"),
    }
    return skew_join(candidates, winners, ["claimed_id"]).select(
        *_INTERNAL_COLUMNS,
        *[value.alias(name) for name, value in values.items()],
        "claimed_id",
        when(should_merge, col("holder.invoice_key")).alias("absorbed_key"),
    )
