"""Top-ups: client payments that add credit and reinstate services suspended for insufficient credit."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterbook.functions.periods import (
    WINDOW_MINUTE,
    Span,
    at_minute,
    last_closed_window_end,
    utc,
)
from meterbook.operators.credit import build_charge_entries, build_top_up_entries
from meterbook.operators.gathered import compact_usage_records
from meterbook.plans.credit import HOLDS, book_entries, credit_statement, write_ledger
from meterbook.plans.prepaid import (
    backfill_ledger,
    meter_prepaid,
    prepaid_accounts,
    recompute_windows,
    get_metering_span,
)
from meterbook.session import run_concurrently
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables

TOP_UPS = Output("booked_top_ups", key=["top_up_id"])


def credit_top_ups(
    tables: Tables, store: Store, top_ups: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Credit the top-ups paid by ``run_at`` and reinstate the services of clients that have credit again.

    ``top_ups`` has the columns top_up_id, client_id, paid_at and amount. Each ID is booked only once.
    Returns the newly booked top-ups.
    """
    top_up_entries = build_top_up_entries(top_ups)
    if run_at is not None:
        top_up_entries = top_up_entries.where(col("booked_at") <= lit(utc(run_at)))
    with store.transaction():
        if not (new_entries := store.insert(TOP_UPS, top_up_entries)).isEmpty():
            book_entries(tables, store, new_entries, new_entries, has_top_ups=True)
    return store.last_written(TOP_UPS)


def book_top_ups(
    tables: Tables, store: Store, span: Span, top_ups: DataFrame
) -> DataFrame:
    """Book a historical period in a single batch, interleaving top-ups and hourly charges by timestamp.

    Covers the windows that start in the clock hours of ``span``, and all ``top_ups``. Previously charged windows
    are charged only the difference, as with late-arriving records. Returns all suspensions for insufficient credit
    to date, each with the top-up that ended it, if any.
    """
    window_span = Span(
        at_minute(span.start, WINDOW_MINUTE), at_minute(span.end, WINDOW_MINUTE)
    )
    with store.transaction():
        (accounts, changes), top_up_entries = run_concurrently(
            store.spark,
            lambda: recompute_windows(tables, store, window_span, window_span.end),
            lambda: store.insert(TOP_UPS, build_top_up_entries(top_ups)),
        )
        entries = build_charge_entries(changes, "metering").unionByName(top_up_entries)
        run_concurrently(
            store.spark,
            lambda: book_entries(tables, store, entries, accounts, has_top_ups=True),
            lambda: write_ledger(store, changes),
        )
    return store.read(HOLDS)


def catch_up_credit(
    tables: Tables,
    store: Store,
    top_ups: DataFrame,
    metering_times: Sequence[datetime],
    run_at: datetime,
    span: Span,
) -> DataFrame:
    """Run metering at each of ``metering_times``, then backfill ``span`` at ``run_at``, crediting top-ups in between.

    Each step is an independent run that resumes only from the store, so any step can be rerun. Top-ups paid
    after the backfill are credited last. Returns the ``credit_statement``.
    """
    # No run changes which account pays for which usage. Once holders are resolved, only the inventory's pools are needed.
    accounts, pools = run_concurrently(
        store.spark,
        lambda: materialize(prepaid_accounts(tables)),
        lambda: materialize(tables.cloud_objects.where("kind = 'vdc'")),
    )
    metering_times = sorted(map(utc, metering_times))
    shared_tables = _with_preloaded_usage(
        tables.replace(cloud_objects=pools),
        store,
        accounts,
        metering_times,
        run_at,
        span,
    )
    for metered_at in metering_times:
        credit_top_ups(tables, store, top_ups, metered_at)
        meter_prepaid(
            shared_tables,
            store,
            metered_at,
            use_link_checkpoints=False,
            accounts=accounts,
        )
    credit_top_ups(tables, store, top_ups, run_at)
    backfill_ledger(
        shared_tables, store, run_at, span.start, span.end, accounts=accounts
    )
    credit_top_ups(tables, store, top_ups)
    return credit_statement(store)


def _with_preloaded_usage(
    tables: Tables,
    store: Store,
    accounts: DataFrame,
    metering_times: Sequence[datetime],
    run_at: datetime,
    span: Span,
) -> Tables:
    """Return the tables, with usage replaced by ``compact_usage_records`` if the metering and backfill spans overlap."""
    if not metering_times:
        return tables
    rated_accounts = accounts.where("rate IS NOT NULL")
    metering_span = get_metering_span(
        rated_accounts, store, metering_times[0], metering_times[-1]
    )
    backfill_start = at_minute(span.start, WINDOW_MINUTE)
    backfill_end = min(
        at_minute(span.end, WINDOW_MINUTE), last_closed_window_end(run_at)
    )
    if max(backfill_start, metering_span.start) >= min(backfill_end, metering_span.end):
        return tables
    combined_span = Span(
        min(backfill_start, metering_span.start), max(backfill_end, metering_span.end)
    )
    return tables.replace(
        usage_records=compact_usage_records(
            tables.usage_records, rated_accounts, tables.cloud_objects, combined_span
        )
    )
