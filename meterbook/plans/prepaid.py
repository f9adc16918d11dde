"""Hourly prepaid metering, backfill of late-arriving usage, and fetch checkpoints."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from meterbook.functions.periods import (
    WINDOW_MINUTE,
    Span,
    at_minute,
    last_closed_window_end,
    utc,
)
from meterbook.operators import prepaid
from meterbook.operators.accounts import (
    billable_accounts,
    matches_client,
    add_client_details,
)
from meterbook.operators.credit import build_charge_entries
from meterbook.operators.prepaid import ACCOUNT_COLUMNS, ACCOUNT_WINDOW_KEY, FETCH_KEY
from meterbook.operators.ranges import covering_span
from meterbook.operators.usage import add_holder
from meterbook.plans.credit import (
    CREDIT_ENTRIES,
    SUSPENSIONS,
    book_entries,
    read_ledger,
    write_ledger,
)
from meterbook.session import run_concurrently
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables

CHECKPOINTS = Output("checkpoints", key=["link_id"])
FETCH_CHECKPOINTS = Output("fetch_checkpoints", key=FETCH_KEY)
UNRATED_ACCOUNTS = Output("unrated_accounts")

# Store metadata key for the time of the latest run that recomputed the ledger from all records, ignoring ``stored_at``.
_REREAD_AT_KEY = "ledger reread at"
_CHECKPOINT_SCHEMA = """link_id BIGINT, server_id BIGINT, cloud_user_id BIGINT, last_check TIMESTAMP,
    holder STRUCT<holder_id BIGINT, server_id BIGINT, is_single BOOLEAN>, paying_since TIMESTAMP"""

# Computes the cost per account and window, given the accounts and the result of ``get_due_span``.
CostSource = Callable[[DataFrame, Span, datetime], DataFrame]


def prepaid_accounts(tables: Tables, client_id: int | None = None) -> DataFrame:
    """Return billable prepaid accounts with their rate and usage holder."""
    accounts = add_client_details(
        billable_accounts(tables, "prepaid", client_id), tables.billing_clients
    )
    accounts = add_holder(accounts, tables.cloud_objects)
    return accounts.select(
        *ACCOUNT_COLUMNS, "is_single", "holder_id", "rate", "last_check"
    )


def meter_prepaid(
    tables: Tables,
    store: Store,
    run_at: datetime,
    since: datetime | None = None,
    client_id: int | None = None,
    terminate_after_days: int | None = None,
    use_link_checkpoints: bool = True,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Charge prepaid accounts for the hourly windows that have closed since their checkpoints.

    Returns the run's credit entries; ``suspends`` flags those that exhausted a client's credit. The ledger,
    credit, suspensions and checkpoints are committed atomically, so an interrupted run never double-charges.

    ``since`` (UTC) reprocesses from that hour instead. ``terminate_after_days`` enables automatic termination:
    a suspended service becomes due that many days later. ``use_link_checkpoints=False`` ignores the link
    table's ``last_check`` and resumes from the store's checkpoints only. Pass ``accounts`` to reuse a
    precomputed ``prepaid_accounts`` result.
    """
    run_at = utc(run_at)

    def compute_costs(
        due_accounts: DataFrame, span: Span, typical_start: datetime
    ) -> DataFrame:
        # A rerun after a backfill must not reverse the charges for late-arriving records made in the meantime.
        is_rerun = run_at.isoformat() <= (store.note(_REREAD_AT_KEY) or "")
        visible_records = tables.usage_records.where(
            lit(is_rerun) | (col("stored_at") <= lit(run_at))
        )
        return prepaid.compute_metered_costs(
            due_accounts, visible_records, tables.cloud_objects, span, typical_start
        )

    accounts = _get_client_accounts(tables, client_id, accounts)
    if not use_link_checkpoints:
        accounts = accounts.withColumn("last_check", lit(None).cast("timestamp"))
    with store.transaction():
        accounts = _with_resume_window(
            accounts, store, prepaid.first_window_start(run_at, since)
        )
        accounts = accounts.withColumn(
            "read_until", lit(last_closed_window_end(run_at))
        )
        _meter_accounts(
            tables,
            store,
            accounts,
            compute_costs,
            run_at,
            client_id,
            terminate_after_days,
        )
    return _get_last_run_entries(store)


def meter_fetched_hours(
    tables: Tables,
    store: Store,
    run_at: datetime,
    client_id: int | None = None,
    terminate_after_days: int | None = None,
) -> DataFrame:
    """Charge single prepaid accounts from hourly cloud API responses, for servers that export no usage records.

    Each account is charged up to its first failed or missing hour, and its checkpoint stops there. Otherwise
    this behaves like ``meter_prepaid`` and uses the same ledger and checkpoints.
    """

    def compute_costs(
        due_accounts: DataFrame, span: Span, _typical_start: datetime
    ) -> DataFrame:
        return prepaid.compute_reported_costs(due_accounts, tables.api_replies, span)

    with store.transaction():
        accounts = _with_resume_window(
            prepaid_accounts(tables, client_id).where("is_single"),
            store,
            prepaid.first_window_start(run_at),
        )
        progress = prepaid.compute_fetch_progress(
            materialize(accounts), tables.api_replies, run_at
        )
        _meter_accounts(
            tables,
            store,
            progress,
            compute_costs,
            utc(run_at),
            client_id,
            terminate_after_days,
        )
    return _get_last_run_entries(store)


def backfill_ledger(
    tables: Tables,
    store: Store,
    run_at: datetime,
    since: datetime,
    till: datetime,
    client_id: int | None = None,
    accounts: DataFrame | None = None,
) -> DataFrame:
    """Correct the ledger and credit for late-arriving usage, and return one credit entry per correction.

    Uses all records to recompute the windows that start in the clock hours from ``since`` up to ``till``
    (UTC). An hour missing from the ledger is treated as never charged. Checkpoints are not updated. A correction
    that exhausts the credit suspends its service like any other charge. See ``meter_prepaid`` for ``accounts``.
    """
    span = Span(
        at_minute(since, WINDOW_MINUTE),
        min(at_minute(till, WINDOW_MINUTE), last_closed_window_end(run_at)),
    )
    with store.transaction():
        accounts, changes = recompute_windows(
            tables, store, span, run_at, client_id, accounts
        )
        _apply_ledger_changes(tables, store, accounts, changes, "backfill", utc(run_at))
    return _get_last_run_entries(store).withColumn("change_kind", prepaid.change_kind())


def recompute_windows(
    tables: Tables,
    store: Store,
    span: Span,
    run_at: datetime,
    client_id: int | None = None,
    accounts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the rated accounts and the ledger changes computed from all their records in the span, both materialized.

    Must be called in the same transaction that books those changes.
    """
    store.set_note(
        _REREAD_AT_KEY, max(utc(run_at).isoformat(), store.note(_REREAD_AT_KEY) or "")
    )
    rated_accounts = _get_client_accounts(tables, client_id, accounts).where(
        "rate IS NOT NULL"
    )
    accounts = materialize(
        _with_resume_window(
            rated_accounts.withColumn("read_until", lit(span.end)),
            store,
            lit(span.start),
        )
    )
    costs = prepaid.compute_metered_costs(
        accounts, tables.usage_records, tables.cloud_objects, span, span.start
    )
    return accounts, materialize(
        prepaid.compute_ledger_changes(accounts, costs, read_ledger(store, span))
    )


def get_metering_span(
    accounts: DataFrame, store: Store, first_run_at: datetime, last_run_at: datetime
) -> Span:
    """Return the span covering all windows read by runs between the two times, using only the store's checkpoints."""
    reset_accounts = accounts.withColumn("last_check", lit(None).cast("timestamp"))
    resumed_accounts = _with_resume_window(
        reset_accounts, store, prepaid.first_window_start(first_run_at)
    )
    return Span(
        covering_span(resumed_accounts, "first_window", "first_window").start,
        last_closed_window_end(last_run_at),
    )


def advance_fetch_checkpoints(
    tables: Tables, store: Store, run_at: datetime
) -> DataFrame:
    """Advance each single prepaid account's fetch checkpoint to the end of its contiguous API responses.

    Fetch checkpoints are separate from metering checkpoints because fetching an hour does not charge it.
    """
    with store.transaction():
        stored_checkpoints = (
            store.read(FETCH_CHECKPOINTS) if store.has(FETCH_CHECKPOINTS) else None
        )
        progress = prepaid.compute_fetch_progress(
            _load_fetched_accounts(tables, run_at, stored_checkpoints),
            tables.api_replies,
            run_at,
        )
        progress = materialize(
            progress.select(
                "link_id", *FETCH_KEY, "windows_read", "stranded", "new_check"
            )
        )
        checkpoints = progress.where("new_check IS NOT NULL").selectExpr(
            *FETCH_KEY, "new_check AS last_check"
        )
        store.upsert(FETCH_CHECKPOINTS, checkpoints)
    return progress


def hours_to_fetch(tables: Tables, run_at: datetime) -> DataFrame:
    """Return the hourly windows to fetch for each single prepaid account before metering can catch up."""
    return prepaid.find_pending_windows(
        _load_fetched_accounts(tables, run_at), tables.api_replies, run_at
    )


def get_run_suspensions(store: Store, run_at: datetime) -> DataFrame:
    """Return the suspensions created by the metering run at ``run_at``."""
    return store.read(SUSPENSIONS).where(col("suspended_at") == lit(utc(run_at)))


def _get_client_accounts(
    tables: Tables, client_id: int | None, accounts: DataFrame | None
) -> DataFrame:
    return (
        prepaid_accounts(tables, client_id)
        if accounts is None
        else accounts.where(matches_client(client_id))
    )


def _load_fetched_accounts(
    tables: Tables, run_at: datetime, checkpoints: DataFrame | None = None
) -> DataFrame:
    accounts = (
        billable_accounts(tables, "prepaid")
        .where("is_single")
        .select("link_id", *FETCH_KEY, "last_check")
    )
    if checkpoints is not None:
        accounts = prepaid.apply_checkpoints(accounts, checkpoints, FETCH_KEY)
    return materialize(
        accounts.withColumn("first_window", prepaid.first_window_start(run_at))
    )


def _with_resume_window(
    accounts: DataFrame, store: Store, first_window: Column
) -> DataFrame:
    resumed_accounts = prepaid.resume_accounts(
        accounts, store.read(CHECKPOINTS, if_missing=_CHECKPOINT_SCHEMA)
    )
    return resumed_accounts.withColumn(
        "first_window", greatest(first_window, "paying_since")
    )


def _meter_accounts(
    tables: Tables,
    store: Store,
    accounts: DataFrame,
    compute_costs: CostSource,
    run_at: datetime,
    client_id: int | None,
    terminate_after_days: int | None,
) -> DataFrame:
    """Charge each account from ``first_window`` up to ``read_until``, apply suspensions, then advance checkpoints."""
    accounts = materialize(accounts)
    due_accounts = accounts.where("rate IS NOT NULL AND first_window < read_until")
    span, typical_start = prepaid.get_due_span(due_accounts)
    changes = materialize(
        prepaid.compute_ledger_changes(
            due_accounts,
            compute_costs(due_accounts, span, typical_start),
            read_ledger(store, span),
        )
    )
    unrated_accounts = accounts.where("rate IS NULL").select(ACCOUNT_COLUMNS)
    run_concurrently(
        store.spark,
        lambda: _apply_ledger_changes(
            tables,
            store,
            due_accounts,
            changes,
            "metering",
            run_at,
            terminate_after_days,
        ),
        lambda: store.replace_where(
            UNRATED_ACCOUNTS, unrated_accounts, matches_client(client_id)
        ),
    )
    last_check_expr = "greatest(last_check, read_until) AS last_check"
    store.replace_keys(
        CHECKPOINTS,
        due_accounts.selectExpr(
            "link_id", *FETCH_KEY, last_check_expr, "holder", "paying_since"
        ),
    )


def _apply_ledger_changes(
    tables: Tables,
    store: Store,
    accounts: DataFrame,
    changes: DataFrame,
    kind: str,
    run_at: datetime,
    terminate_after_days: int | None = None,
) -> None:
    """Write the changes to the ledger and book the corresponding credit entries."""
    entries = build_charge_entries(changes, kind, lit(run_at))
    run_concurrently(
        store.spark,
        lambda: book_entries(
            tables, store, entries, accounts, terminate_after_days=terminate_after_days
        ),
        lambda: write_ledger(store, changes),
    )


def _get_last_run_entries(store: Store) -> DataFrame:
    """Return the last run's credit entries, with ``suspends`` flagging those that exhausted a client's credit."""
    suspension_flags = store.last_written(SUSPENSIONS).selectExpr(
        *ACCOUNT_WINDOW_KEY, "true AS suspends"
    )
    return (
        store.last_written(CREDIT_ENTRIES)
        .join(suspension_flags, ACCOUNT_WINDOW_KEY, "left")
        .fillna(False, ["suspends"])
    )
