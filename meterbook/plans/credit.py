"""Prepaid ledger and credit tables shared by hourly metering, top-ups, the backfill and the credit streams.

Charging is idempotent across jobs: each one reconciles the shared ``ledger`` with an hour's cost and books only the
delta. Every booking appends one row per client to ``credit_movements``, and balances are the sums of those rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit

from meterbook.functions.periods import Span
from meterbook.functions.times import utc_date, is_in_span
from meterbook.operators import credit, prepaid
from meterbook.operators.decisions import to_decisions
from meterbook.operators.keyed import filter_by_keys
from meterbook.plans.statuses import record_decisions
from meterbook.session import run_concurrently
from meterbook.sources.scratch import materialize
from meterbook.sources.store import ConcurrentRunError, Output, Store
from meterbook.sources.tables import Tables

LEDGER = Output(
    "ledger", key=prepaid.ACCOUNT_WINDOW_KEY, split_by="window_date", permanent=True
)
CREDIT_ENTRIES = Output("credit_entries", key=["client_id", "entry_no"], permanent=True)
MOVEMENTS = Output("credit_movements", key=["client_id", "booking"], permanent=True)
CLIENT_CREDIT = Output("client_credit")
SUSPENSIONS = Output("credit_suspensions")
HOLDS = Output("credit_holds", key=["client_id", "entry_no"])
ACTIONS = Output("credit_actions")

# Store metadata keys for three high-water marks: the last booking included in client_credit, the last one
# written by a stream, and the last one whose credit entries have been written.
_CLOSED = "credit closed up to"
STREAMED = "credit streamed up to"
ENTERED = "credit entered up to"


def read_ledger(store: Store, span: Span) -> DataFrame | None:
    """Read the ledger windows in the span, pruning other date partitions. Return None if there is no ledger yet."""
    if not store.has(LEDGER):
        return None
    partition_filter = col(LEDGER.split_by).between(span.start.date(), span.end.date())
    return store.read(LEDGER).where(partition_filter & is_in_span("window_start", span))


def write_ledger(store: Store, changes: DataFrame) -> None:
    """Upsert the output of ``compute_ledger_changes``, offsetting each corrected row with a negated-cost reversal.

    ``Store.read`` returns one row per window. Other Parquet readers also see the reversals, so their totals match.
    """
    reversals = changes.where("ledger_cost <> 0").withColumn(
        "cost", -col("ledger_cost")
    )
    store.upsert(
        LEDGER,
        prepaid.to_ledger_rows(changes.where("cost <> 0")),
        drop=prepaid.to_ledger_rows(reversals),
    )


def write_movements(
    store: Store, entries: DataFrame, clients_to_open: DataFrame, clients: DataFrame
) -> int:
    """Write the entries as the next booking, open balances for ``clients_to_open`` and return the booking number."""
    with store.transaction():
        booking_no = store.writes(MOVEMENTS).stop
        store.append(
            MOVEMENTS,
            credit.aggregate_movements(entries, clients_to_open, clients).withColumn(
                "booking", lit(booking_no)
            ),
        )
    return booking_no


def book_entries(
    tables: Tables,
    store: Store,
    entries: DataFrame,
    clients_to_open: DataFrame,
    has_top_ups: bool = False,
    terminate_after_days: int | None = None,
) -> None:
    """Book materialized entries after all earlier ones, record resulting status changes and write closing balances."""
    clients = tables.billing_clients
    with store.transaction():
        if (store.note(STREAMED) or 0) > (store.note(ENTERED) or 0):
            raise ConcurrentRunError(
                "A credit stream has debited usage that it has not entered yet. Let it catch up."
            )
        previous_spending = read_spending(store)

        def write_closing_balances() -> None:
            store.set_note(
                _CLOSED, write_movements(store, entries, clients_to_open, clients)
            )
            updated_spending = credit.sum_spending(
                previous_spending, store.last_written(MOVEMENTS)
            )
            store.replace(
                CLIENT_CREDIT,
                credit.compute_balances(
                    credit.add_opening_credit(updated_spending, clients)
                ),
            )

        opening_balances = clients.select("client_id", "credit").join(
            previous_spending, "client_id", "full"
        )
        run_concurrently(
            store.spark,
            lambda: append_entries(
                tables,
                store,
                entries,
                opening_balances,
                record_decisions,
                has_top_ups,
                terminate_after_days,
            ),
            write_closing_balances,
        )


def append_entries(
    tables: Tables,
    store: Store,
    entries: DataFrame,
    opening_balances: DataFrame,
    decision_writer: Callable[[Tables, Store, DataFrame], None] | None,
    has_top_ups: bool = False,
    terminate_after_days: int | None = None,
) -> None:
    """Append entries with running balances, and record suspensions and reinstatements if ``decision_writer`` is given.

    A booking that leaves a service without credit suspends it even if it is already suspended, and sets its due date
    to ``terminate_after_days`` later. The hold and its action keep the timestamp of the first suspension.
    """
    entries = store.append(
        CREDIT_ENTRIES, credit.compute_running_balances(entries, opening_balances)
    )
    if decision_writer is None:
        return
    transitions = credit.find_credit_transitions(entries, has_top_ups)
    transitions = materialize(transitions) if has_top_ups else transitions
    next_due_date = date_add(utc_date("suspended_at"), lit(terminate_after_days))
    suspensions = store.append(
        SUSPENSIONS,
        credit.find_credit_exhaustion(transitions).withColumn(
            "next_due_date", next_due_date
        ),
    )
    if not has_top_ups and suspensions.isEmpty():
        return

    def write_holds() -> DataFrame:
        stored_holds = store.read(HOLDS, if_missing=credit.HOLD_SCHEMA)
        # Without top-ups no hold is released and the suspensions cover every affected client, so skip rereading entries.
        affected_clients, release_candidates = (
            (transitions, transitions)
            if has_top_ups
            else (suspensions, transitions.limit(0))
        )
        stored_holds = (
            filter_by_keys(stored_holds, affected_clients, ["client_id"])
            if store.has(HOLDS)
            else stored_holds
        )
        holds = store.upsert(
            HOLDS,
            credit.get_changed_holds(
                suspensions,
                release_candidates,
                stored_holds.where("lifting_no IS NULL"),
            ),
        )
        suspend_actions = holds.join(suspensions, HOLDS.key, "left_semi").selectExpr(
            "service_id", "'suspend'", "suspended_at"
        )
        unsuspend_actions = holds.selectExpr(
            "service_id", "'unsuspend' AS action", "reinstated_at AS acted_at"
        ).dropna()
        store.append(ACTIONS, unsuspend_actions.union(suspend_actions))
        return holds

    suspend_columns = {
        "decided_at": "suspended_at",
        "revision": "entry_no",
        "next_due_date": "next_due_date",
    }
    suspend_decisions = to_decisions(
        suspensions, "credit", status=lit("Suspended"), **suspend_columns
    )
    if has_top_ups:
        released_holds = write_holds().where("lifting_no IS NOT NULL")
        reinstate_columns = {"decided_at": "reinstated_at", "revision": "lifting_no"}
        reinstate_decisions = to_decisions(
            released_holds, "credit", status=lit("Active"), **reinstate_columns
        )
        decision_writer(tables, store, suspend_decisions.union(reinstate_decisions))
    else:
        run_concurrently(
            store.spark,
            write_holds,
            lambda: decision_writer(tables, store, suspend_decisions),
        )


def read_spending(store: Store) -> DataFrame:
    """Read each client's ``spent`` total (net of top-ups) and ``entries`` count, including streamed bookings."""
    closing_balances = store.read(CLIENT_CREDIT, if_missing=credit.SPENDING_SCHEMA)
    next_booking_no = (store.note(_CLOSED) or 0) + 1
    if next_booking_no not in store.writes(MOVEMENTS):
        return closing_balances.select("client_id", "spent", "entries")
    return credit.sum_spending(
        closing_balances, store.read(MOVEMENTS, from_write=next_booking_no)
    )


def client_balances(tables: Tables, store: Store) -> DataFrame:
    """Return each client's current balance, including both batch and streaming bookings."""
    return credit.compute_balances(
        credit.add_opening_credit(read_spending(store), tables.billing_clients)
    )


def credit_statement(store: Store) -> DataFrame:
    """Return every credit entry with the client's resulting balance and number of suspended services."""
    return credit.add_suspended_service_count(
        store.read(CREDIT_ENTRIES), store.read(HOLDS, if_missing=credit.HOLD_SCHEMA)
    )
