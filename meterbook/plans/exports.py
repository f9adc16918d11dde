"""Jobs that incrementally merge invoice exports, payment batches and invoice runs into the receivables table.

A merge never drops an invoice or reopens one that was paid after the export was taken. Merges are idempotent and
order-independent. ``publish_receivables`` writes the result to the ``invoices`` and ``invoice_items`` tables that the
payment and collection jobs read.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from meterbook.functions.periods import utc
from meterbook.operators import exports
from meterbook.operators.events import filter_by_kind
from meterbook.operators.keyed import anti_join, filter_by_keys
from meterbook.operators.ordered import add_row_number
from meterbook.operators.receivables import filter_cloud_items
from meterbook.plans.invoicing import HEADERS, ITEMS, read_issued_invoices
from meterbook.plans.outputs import INVOICE_ITEMS, INVOICES
from meterbook.session import run_concurrently
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables, conform_to_schema

RECEIVABLES = Output("receivables", key=["invoice_key"])
PAYMENTS = Output("invoice_payments", key=["invoice_id", "paid_at"])
ID_CLASHES = Output("invoice_id_clashes", key=["invoice_key", "taken_id"])

# Internal ids start above this offset, far beyond the billing system's id range, to avoid collisions.
INTERNAL_ID_OFFSET = 10**12

_LAST_INTERNAL_ID_KEY = "last own invoice id"
_PAYMENTS_SCHEMA = "invoice_id BIGINT, paid_at TIMESTAMP"


def merge_export(store: Store, export: DataFrame, taken_at: datetime | None) -> None:
    """Merge an export of the invoice table, taken at ``taken_at``, into the receivables.

    If the export reuses the id of an internally issued invoice for another client's invoice, both are kept. The
    internal invoice and its payments are reassigned to a new id, and the collision is reported.
    """
    with store.transaction():
        existing = store.read(RECEIVABLES) if store.has(RECEIVABLES) else None
        merged = exports.apply_export(
            existing,
            conform_to_schema(INVOICES.name, export),
            taken_at and utc(taken_at),
        )
        if (
            existing is not None
            and not (
                displaced := exports.find_displaced_invoices(
                    merged := materialize(merged)
                )
            ).isEmpty()
        ):
            without_ids = displaced.withColumns(
                {"claimed_id": col("invoice_id"), "invoice_id": lit(None)}
            )
            reassigned = _fill_missing_ids(store, without_ids, merged)
            payments = (
                _read_payments(store)
                .toDF("claimed_id", "paid_at")
                .join(reassigned, "claimed_id")
            )
            store.upsert(
                PAYMENTS,
                payments.select(PAYMENTS.key),
                payments.selectExpr("claimed_id AS invoice_id", "paid_at"),
            )
            merged = merged.join(reassigned, "invoice_key", "left_anti").unionByName(
                reassigned.select(merged.columns)
            )
        store.replace(
            RECEIVABLES, exports.apply_payments(merged, _read_payments(store))
        )


def merge_payments(store: Store, events: DataFrame) -> None:
    """Merge payment events (invoice_id, event_time). Payments for unknown invoices are applied once those arrive."""
    incoming_payments = events.selectExpr(
        "bigint(invoice_id) AS invoice_id", "timestamp(event_time) AS paid_at"
    )
    with store.transaction():
        new_payments = store.insert(PAYMENTS, incoming_payments.dropna().distinct())
        if store.has(RECEIVABLES):
            affected_invoices = filter_by_keys(
                store.read(RECEIVABLES), new_payments, ["invoice_id"]
            )
            payments = filter_by_keys(
                _read_payments(store), new_payments, ["invoice_id"]
            )
            unpaid = materialize(affected_invoices.where("shown_status = 'Unpaid'"))
            store.upsert(RECEIVABLES, exports.apply_payments(unpaid, payments))


def merge_issued(store: Store) -> None:
    """Insert the issued invoices into the receivables as unpaid. They have no id until they are posted."""
    if store.has(HEADERS):
        store.insert(RECEIVABLES, exports.to_receivables(read_issued_invoices(store)))


def assign_invoice_ids(tables: Tables, store: Store, claims: DataFrame) -> None:
    """Permanently assign the ids in ``claims`` (invoice_key, claimed_id) to issued invoices that have no id yet.

    An internal id is generated if ``claimed_id`` is null or already used by another invoice. Collisions are reported.
    """
    with store.transaction():
        receivables = store.read(RECEIVABLES)
        claims = claims.join(
            receivables.where("invoice_id IS NULL"), "invoice_key", "left_semi"
        )
        resolved = materialize(
            exports.resolve_id_claims(receivables, materialize(claims))
        )
        assigned = _fill_missing_ids(store, resolved, receivables, tables.invoice_items)
        superseded_keys = assigned.selectExpr("absorbed_key AS invoice_key").dropna()
        store.upsert(
            RECEIVABLES,
            exports.apply_payments(assigned, _read_payments(store)),
            drop=superseded_keys,
        )


def publish_receivables(tables: Tables, store: Store) -> None:
    """Write the receivables that have an id to ``invoices``, and all their items to ``invoice_items``.

    An internally issued invoice uses its own tagged item until the export contains a tagged item for it.
    """
    with store.transaction():
        invoices, items = (
            store.read(RECEIVABLES).where("invoice_id IS NOT NULL"),
            tables.invoice_items,
        )
        if store.has(INVOICE_ITEMS) and not store.is_source_of(items):
            items = items.unionByName(
                store.read(INVOICE_ITEMS).join(items, "item_id", "left_anti")
            )
        if store.has(ITEMS):
            issued_items = invoices.selectExpr(
                "invoice_key", "item_id", "invoice_id", "subtotal AS amount"
            )
            issued_items = materialize(
                conform_to_schema(
                    INVOICE_ITEMS.name,
                    issued_items.join(store.read(ITEMS).drop("amount"), "invoice_key"),
                )
            )
            items = items.join(issued_items, ["item_id", "service_id"], "left_anti")
            items = items.unionByName(
                anti_join(issued_items, filter_cloud_items(items), ["invoice_id"])
            )
        run_concurrently(
            store.spark,
            lambda: store.replace(INVOICES, conform_to_schema(INVOICES.name, invoices)),
            lambda: store.replace(
                INVOICE_ITEMS, conform_to_schema(INVOICE_ITEMS.name, items)
            ),
        )


def merge_invoices(tables: Tables, store: Store) -> None:
    """Merge the issued invoices, plus ``tables.invoices`` unless it was read from this store."""
    with store.transaction():
        if not (store.has(RECEIVABLES) and store.is_source_of(tables.invoices)):
            merge_export(store, tables.invoices, tables.exported_at)
        merge_issued(store)


def merge_receivables(tables: Tables, store: Store) -> DataFrame:
    """Merge an export, all payment events and the issued invoices, and write the invoice and item tables."""
    with store.transaction():
        merge_invoices(tables, store)
        merge_payments(store, filter_by_kind(tables.module_events, "invoice_paid"))
        publish_receivables(tables, store)
    return store.read(RECEIVABLES)


def _read_payments(store: Store) -> DataFrame:
    return store.read(PAYMENTS, if_missing=_PAYMENTS_SCHEMA)


def _fill_missing_ids(
    store: Store, invoices: DataFrame, *id_sources: DataFrame
) -> DataFrame:
    """Fill null invoice and item ids with internal ids not used in ``id_sources``, and report id collisions."""
    max_ids = [
        df.agg(greatest(F.max("invoice_id"), F.max("item_id"))).first()[0]
        for df in id_sources
    ]
    last_id = max(
        filter(None, [INTERNAL_ID_OFFSET, store.note(_LAST_INTERNAL_ID_KEY), *max_ids])
    )
    id_columns = {
        name: coalesce(col(name).cast("bigint"), col("n") + last_id)
        for name in ("invoice_id", "item_id")
    }
    numbered = add_row_number(
        invoices.withColumn("series", lit(0)), ["series"], ["invoice_key"], "n"
    )
    assigned = materialize(numbered.withColumns(id_columns))
    store.set_note(_LAST_INTERNAL_ID_KEY, last_id + assigned.count())
    collisions = assigned.where("claimed_id <> invoice_id").withColumnRenamed(
        "claimed_id", "taken_id"
    )
    store.append(
        ID_CLASHES,
        collisions.select(
            "invoice_key", "link_id", "client_id", "taken_id", "invoice_id"
        ),
    )
    return assigned
