"""Streaming queries over billing events, which may be late, duplicated or out of order."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from meterbook.functions.periods import DAY
from meterbook.functions.text import first_matching_case, has_text
from meterbook.functions.times import HOUR_SECONDS, add_seconds, utc_date
from meterbook.operators.events import filter_by_kind
from meterbook.operators.keyed import semi_join, narrowed_to
from meterbook.operators.ordered import add_running_aggregates
from meterbook.operators.ranges import covering_span
from meterbook.operators.receivables import filter_cloud_items, tables_for_invoices
from meterbook.operators.services import STATUS_AFTER_ACTION, status_after
from meterbook.plans.receivables import (
    PAYMENT_ERRORS,
    PAYMENT_POSTINGS,
    SETTLEMENTS,
    post_payments,
)
from meterbook.plans.statuses import DECISIONS, record_few_decisions
from meterbook.sources.feeds import transform_valid_rows
from meterbook.sources.indexes import (
    collect_lookup_keys,
    lookup_input_rows,
    lookup_stored_rows,
)
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables
from meterbook.streaming.runner import first_seen, follow, journal

SERVICE_STATUS = Output("service_status", key=["service_id"])
PAYMENT_EVENTS = Output("payment_events", key=["event_id"], split_by="event_date")
CONFIRMATIONS = Output("payment_confirmations", key=["event_id"], split_by="paid_date")

CONFIRMATION_WINDOW_SECONDS = HOUR_SECONDS


def forward_payments(
    events: DataFrame, tables: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Post each paid invoice to the cloud and reinstate its service, one micro-batch at a time.

    Shares its tables with the batch job, so neither duplicates the other's postings. Small batches use key lookups
    on bucketed copies of the tables. Large batches scan the tables instead, with the same result.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        current_tables = tables.reloaded()
        paid_events = batch_df.select("invoice_id", "event_time")
        history = {}
        if (invoice_ids := collect_lookup_keys(paid_events, "invoice_id")) is not None:
            input_tables, history = look_up_invoices(current_tables, store, invoice_ids)
        else:
            # The first batch processes the full history, so there is nothing to prune.
            input_tables = (
                tables_for_invoices(current_tables, paid_events)
                if store.has(PAYMENT_POSTINGS)
                else current_tables
            )
        record_fn = partial(record_few_decisions, current_tables, store)
        post_payments(
            input_tables,
            store,
            datetime.now(UTC),
            paid_events,
            record_fn,
            history=history,
        )

    return follow(
        transform_valid_rows(
            events, lambda valid_df: filter_by_kind(valid_df, "invoice_paid")
        ),
        store,
        PAYMENT_POSTINGS.name,
        process_batch,
        every,
    )


def look_up_invoices(
    tables: Tables, store: Store, invoice_ids: list[int]
) -> tuple[Tables, dict[str, DataFrame]]:
    """Look up by key the input tables and history that ``post_payments`` needs for a small set of invoices."""

    def lookup_rows(table_name: str, key_column: str, keys_df: DataFrame) -> DataFrame:
        if (keys := collect_lookup_keys(keys_df, key_column)) is None:
            return narrowed_to(getattr(tables, table_name), keys_df, [key_column])
        return lookup_input_rows(tables, store, table_name, key_column, keys)

    cloud_items = filter_cloud_items(
        lookup_input_rows(tables, store, "invoice_items", "invoice_id", invoice_ids)
    )
    services, items = (
        lookup_rows(name, "service_id", cloud_items)
        for name in ("services", "invoice_items")
    )
    input_tables = tables.replace(
        services=services,
        invoice_items=items,
        invoices=lookup_rows("invoices", "invoice_id", items),
        account_links=lookup_rows("account_links", "client_id", services),
    )
    history = {
        table.name: lookup_stored_rows(store, table, "invoice_id", invoice_ids)
        for table in (PAYMENT_POSTINGS, PAYMENT_ERRORS)
    }
    if (service_ids := collect_lookup_keys(cloud_items, "service_id")) is not None:
        for table in (SETTLEMENTS, DECISIONS):
            history[table.name] = lookup_stored_rows(
                store, table, "service_id", service_ids
            )
    return input_tables, history


def track_service_status(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each service's current status. An older action that arrives late never overwrites a newer one."""
    sort_key = struct("last_action_at", "last_event_id")
    latest_aggs = [
        max_by(name, sort_key).alias(name)
        for name in ("status", "last_event_id", "last_action_at")
    ]
    merge_aggs = [*latest_aggs, F.sum("suspensions").alias("suspensions")]

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        new_df = first_seen(
            batch_df, store, journal(SERVICE_STATUS.name, ["event_id"]), "event_time"
        ).select(
            "service_id",
            status_after().alias("status"),
            col("event_id").alias("last_event_id"),
            col("event_time").alias("last_action_at"),
            (col("kind") == "suspend").cast("bigint").alias("suspensions"),
        )
        store.accumulate(
            SERVICE_STATUS, new_df.groupBy("service_id").agg(*merge_aggs), merge_aggs
        )

    def select_action_events(valid_df: DataFrame) -> DataFrame:
        action_events = filter_by_kind(valid_df, *STATUS_AFTER_ACTION).where(
            "service_id IS NOT NULL"
        )
        return action_events.select("event_id", "event_time", "kind", "service_id")

    return follow(
        transform_valid_rows(events, select_action_events),
        store,
        SERVICE_STATUS.name,
        process_batch,
        every,
    )


def confirm_payments(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each payment's outcome: confirmed by the cloud within an hour, refused, or silent (no response).

    The payment or its result may arrive first. Each batch recomputes its invoices' outcomes around its own dates.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        new_df = store.insert(
            PAYMENT_EVENTS,
            batch_df.distinct().withColumn("event_date", utc_date("event_time")),
        )
        affected_span = covering_span(
            new_df,
            add_seconds("event_time", -CONFIRMATION_WINDOW_SECONDS),
            "event_time",
        )
        first_day = affected_span.start.date()
        last_day = affected_span.end.date()
        candidate_events = store.read(PAYMENT_EVENTS).where(
            col("event_date").between(first_day, last_day + DAY)
        )
        outcomes = payment_confirmations(
            semi_join(candidate_events, new_df, ["invoice_id"])
        )
        store.upsert(
            CONFIRMATIONS, materialize(outcomes.where(col("paid_date") <= last_day))
        )

    def select_payment_events(valid_df: DataFrame) -> DataFrame:
        payment_events = filter_by_kind(
            valid_df, "invoice_paid", "payment_result"
        ).where("invoice_id IS NOT NULL")
        return payment_events.select(
            "event_id", "event_time", "kind", "invoice_id", "error_text"
        )

    return follow(
        transform_valid_rows(events, select_payment_events),
        store,
        CONFIRMATIONS.name,
        process_batch,
        every,
    )


def payment_confirmations(events: DataFrame) -> DataFrame:
    """Match deduplicated paid events with the results in the following hour, both bounds inclusive.

    Running aggregates over each invoice's events, in descending time order, count failures and track the next success.
    Each payment reads them at the start and end of its hour, which avoids a range join between payments and results.
    """
    is_failed = has_text("error_text")
    results = filter_by_kind(events, "payment_result").select(
        "invoice_id",
        col("event_time").alias("time"),
        lit(0).alias("sign"),
        is_failed.alias("failed"),
    )
    window_bounds = filter_by_kind(events, "invoice_paid").withColumn(
        "deadline", add_seconds("event_time", CONFIRMATION_WINDOW_SECONDS)
    )
    window_bounds = window_bounds.selectExpr(
        "invoice_id",
        "event_id",
        "stack(2, deadline, -1, event_time, 1) AS (time, sign)",
    )
    running_aggs = {
        "failures_after": (F.sum, zeroifnull(col("failed").cast("bigint"))),
        "next_success": (F.min, when(~col("failed"), col("time"))),
    }
    timeline = window_bounds.unionByName(results, allowMissingColumns=True)
    running_df = add_running_aggregates(
        timeline, ["invoice_id"], [desc("time"), "sign", "event_id"], running_aggs
    )

    outcome = first_matching_case(
        {"confirmed": isnotnull("confirmed_at"), "refused": col("failures") > 0},
        otherwise="silent",
    )
    payments = (
        running_df.where("sign <> 0")
        .groupBy("event_id", "invoice_id")
        .agg(
            when(F.min("next_success") <= F.max("time"), F.min("next_success")).alias(
                "confirmed_at"
            ),
            expr("sum(sign * failures_after) AS failures"),
            utc_date(F.min("time")).alias("paid_date"),
        )
    )
    return payments.withColumn("outcome", outcome)
