"""Accounts receivable jobs: payment posting, daily collections and related bookkeeping."""

from collections.abc import Callable, Mapping
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from meterbook.functions.periods import local_date, utc
from meterbook.functions.times import just_after
from meterbook.operators import dunning, receivables
from meterbook.operators.decisions import to_decisions
from meterbook.operators.events import filter_by_kind
from meterbook.operators.services import update_services
from meterbook.plans.outputs import INVOICE_ITEMS
from meterbook.plans.statuses import DECISIONS, get_pending_stops, record_decisions
from meterbook.session import run_concurrently
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables

PAYMENT_POSTINGS = Output("payment_postings", key=["invoice_id"])
PAYMENT_ERRORS = Output("payment_errors", key=["invoice_id"])
SETTLEMENTS = Output("settled_debts", key=["service_id", "settled_up_to"])
REINSTATEMENTS = Output("reinstatements")
COLLECTION_ACTIONS = Output(
    "collection_actions", key=["service_id", "action", "run_date"], split_by="run_date"
)
COLLECTION_COUNTS = Output("collection_counts", key=["action", "run_date"])
OPEN_BASE_AMOUNTS = Output("open_base_amounts")


def post_payments(
    tables: Tables,
    store: Store,
    run_at: datetime,
    payment_events: DataFrame,
    write_decisions: Callable[[DataFrame], None],
    lift_pending: bool = True,
    history: Mapping[str, DataFrame] = {},
) -> DataFrame:
    """Post ``payment_events`` (invoice_id, event_time) idempotently and pass reinstatements to ``write_decisions``.

    A settled debt can lift a suspension only when it is first seen, either on payment or when the last other
    invoice is cancelled, so an old payment never lifts a later suspension. Returns the outcome for every invoice in
    the input, including those handled by an earlier run. To avoid full scans, ``history`` can map the names of this
    job's tables and the decision log to the subsets relevant to these invoices.
    """
    payment_times = payment_events.groupBy("invoice_id").agg(
        F.min("event_time").alias("event_time")
    )
    pending_stops = None
    if lift_pending and store.has(DECISIONS):
        pending_stops = materialize(
            get_pending_stops(tables, store, history.get(DECISIONS.name))
        )
        tables = tables.replace(
            services=update_services(
                tables.services, pending_stops.select("service_id", "status")
            )
        )
    outcomes = materialize(receivables.compute_payment_outcomes(tables, payment_events))
    handled_outcomes = outcomes.withColumn("handled_at", lit(utc(run_at)))

    def insert_new_rows(table: Output, df: DataFrame) -> DataFrame:
        return store.insert(table, df, among=history.get(table.name))

    def reinstate_services() -> None:
        settlements = handled_outcomes.where("settled_up_to IS NOT NULL").select(
            *SETTLEMENTS.key, "reinstate", "handled_at"
        )
        reinstatements = (
            insert_new_rows(SETTLEMENTS, settlements.distinct())
            .where("reinstate")
            .drop("reinstate")
        )
        payments = outcomes.join(reinstatements, "service_id", "left_semi").join(
            payment_times, "invoice_id"
        )
        # Use the payment's event time, but never a time before the suspension it is meant to lift.
        decided_at = greatest(
            "event_time", lit(tables.exported_at if lift_pending else None)
        )
        if pending_stops is not None:
            payments = payments.join(pending_stops, "service_id", "left")
            decided_at = greatest(decided_at, just_after("stopped_at"))
        decisions = to_decisions(
            payments,
            "payment",
            decided_at=decided_at,
            cause_id="invoice_id",
            status=lit("Active"),
        )
        run_concurrently(
            store.spark,
            lambda: store.append(
                REINSTATEMENTS, reinstatements.withColumn("action", lit("unsuspend"))
            ),
            lambda: write_decisions(decisions),
        )

    with store.transaction():
        # A posted invoice's base amount is cleared once the cloud accepts it, so don't report that as an error.
        payment_errors = store.absent(
            PAYMENT_POSTINGS,
            handled_outcomes.where("outcome <> 'forward'"),
            among=history.get(PAYMENT_POSTINGS.name),
        )
        run_concurrently(
            store.spark,
            lambda: insert_new_rows(
                PAYMENT_POSTINGS, handled_outcomes.where("outcome = 'forward'")
            ),
            lambda: insert_new_rows(PAYMENT_ERRORS, payment_errors),
            reinstate_services,
        )
    return outcomes.drop("settled_up_to")


def handle_paid_invoices(
    tables: Tables, store: Store, run_at: datetime, lift_pending: bool = True
) -> DataFrame:
    """Forward each paid invoice's base amount to the cloud and reinstate services with no outstanding debt.

    With ``lift_pending``, this includes services whose suspension is not yet reflected in the export.
    """
    payment_events = filter_by_kind(tables.module_events, "invoice_paid")
    return post_payments(
        tables,
        store,
        run_at,
        payment_events,
        partial(record_decisions, tables, store),
        lift_pending,
    )


def get_processed_payments(store: Store) -> DataFrame:
    """Return all payments that were posted or are still missing their amount."""
    posted = store.read(PAYMENT_POSTINGS)
    unposted = store.read(PAYMENT_ERRORS).join(posted, "invoice_id", "left_anti")
    return posted.unionByName(unposted).drop("settled_up_to", "handled_at")


def get_run_reinstatements(store: Store, run_at: datetime) -> DataFrame:
    """Return the reinstatements created by the payment run at ``run_at``."""
    return store.read(REINSTATEMENTS).where(col("handled_at") == lit(utc(run_at)))


def run_collections(
    tables: Tables,
    store: Store,
    run_at: datetime,
    zone: str = "UTC",
    auto_suspend: bool = True,
    auto_terminate: bool = True,
) -> DataFrame:
    """Suspend overdue services, terminate long-overdue ones and end expired trials.

    A deadline expires just after local midnight. Returns all actions for the day, including those from earlier runs.
    """
    today = local_date(run_at, zone)
    cutoff_date = local_date(utc(run_at) - timedelta(microseconds=1), zone)
    actions = dunning.get_collection_actions(
        dunning.compute_service_deadlines(tables),
        cutoff_date,
        auto_suspend,
        auto_terminate,
    )
    with store.transaction():
        new_actions = store.insert(
            COLLECTION_ACTIONS, actions.withColumn("run_date", lit(today))
        )
        affected_services = new_actions.select("service_id", "final_status").distinct()
        decisions = to_decisions(
            affected_services,
            "collections",
            decided_at=lit(utc(run_at)),
            status="final_status",
        )
        counts = dunning.count_actions(collected_on(store, today)).withColumn(
            "run_date", lit(today)
        )
        run_concurrently(
            store.spark,
            lambda: record_decisions(tables, store, decisions),
            lambda: store.upsert(COLLECTION_COUNTS, counts),
        )
    return collected_on(store, today)


def collected_on(store: Store, run_date: date) -> DataFrame:
    """Return the collection actions for a local date."""
    return (
        store.read(COLLECTION_ACTIONS)
        .where(col("run_date") == lit(run_date))
        .drop("run_date")
    )


def tag_new_invoices(tables: Tables, store: Store) -> DataFrame:
    """Tag the items of newly created invoices so the collections job finds them, and overwrite the item table."""
    tagged_items = materialize(
        receivables.tag_items(tables.invoice_items, tables.module_events)
    )
    store.replace(INVOICE_ITEMS, tagged_items.drop("changed"))
    return tagged_items


def settle_payments(tables: Tables, store: Store) -> DataFrame:
    """Write the base amounts that the cloud has not yet accepted, so they can be retried."""
    return store.replace(
        OPEN_BASE_AMOUNTS,
        receivables.get_unsettled_amounts(tables.invoices, tables.module_events),
    )
