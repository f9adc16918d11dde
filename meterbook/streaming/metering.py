"""Streaming usage aggregations per hour, per billing month and per VM session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, max_by
from pyspark.sql.streaming import StreamingQuery

from meterbook.functions.money import convert_currency, signed_amount, total
from meterbook.functions.text import first_matching_case
from meterbook.functions.times import (
    HOUR_SECONDS,
    billing_month,
    floor_timestamp,
    add_seconds,
    utc_date,
    window_start,
)
from meterbook.operators.accounts import billable_accounts, add_client_details
from meterbook.operators.ranges import covering_span
from meterbook.operators.usage import (
    RECORD_KEY,
    aggregate_account_usage,
    hourly_usage,
    narrow_tables_to_payers,
    add_holder,
)
from meterbook.session import run_concurrently
from meterbook.sources.feeds import transform_valid_rows
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables, mark_deduplicated
from meterbook.streaming.runner import follow, journal, new_records, unseen_deliveries

HOURLY_COSTS = Output(
    "hourly_costs",
    key=["link_id", "window_start"],
    split_by="window_date",
    unique_writes=True,
)
UNCOUNTED_RECORDS = Output("uncounted_records")
ACCRUALS = Output(
    "accruals", key=["link_id", "billing_month"], split_by="billing_month"
)
VM_SESSIONS = Output(
    "vm_sessions", key=["server_id", "vm_id", "session_end"], split_by="end_date"
)

ALLOWED_DELAY_SECONDS = HOUR_SECONDS
SESSION_GAP_SECONDS = 2 * HOUR_SECONDS

_VM_KEY = ["server_id", "vm_id"]


def meter_hourly_costs(
    records: DataFrame, tables: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain an hourly ledger of prepaid accounts from the records stored within an hour of their window's end.

    Lateness is derived from a record's ``stat_time`` and ``stored_at``, so it does not depend on micro-batch boundaries.
    Late records and those with a null ``stat_time`` go to a side table. Windows that net to 0 stay in the ledger's
    table, since later records add to their count; ``read_hourly_ledger`` filters them out.
    """
    deadline = add_seconds(window_start(), HOUR_SECONDS + ALLOWED_DELAY_SECONDS)
    reject_reason = first_matching_case(
        {"no_time": isnull("stat_time"), "late": col("stored_at") > deadline}
    )
    merge_aggs = [F.sum("records").alias("records"), total("cost").alias("cost")]

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        new_df = unseen_deliveries(
            batch_df, store, journal(HOURLY_COSTS.name, RECORD_KEY), "stored_at"
        )
        rejected_df = mark_deduplicated(
            new_df.where(reject_reason.isNotNull()).distinct()
        ).withColumn("reason", reject_reason)
        current_tables = narrow_tables_to_payers(tables.reloaded(), new_df)
        accounts = materialize(
            add_holder(
                billable_accounts(current_tables, "prepaid"),
                current_tables.cloud_objects,
            )
        )
        costs = hourly_usage(
            accounts, new_df.where(reject_reason.isNull()), current_tables.cloud_objects
        )
        costs = costs.select(
            *HOURLY_COSTS.key,
            utc_date("window_start").alias("window_date"),
            "records",
            "cost",
        )
        run_concurrently(
            store.spark,
            lambda: store.accumulate(HOURLY_COSTS, costs, merge_aggs),
            lambda: store.append(UNCOUNTED_RECORDS, rejected_df),
        )

    return follow(records, store, HOURLY_COSTS.name, process_batch, every)


def read_hourly_ledger(store: Store) -> DataFrame:
    """Return the windows written by ``meter_hourly_costs`` that have a non-zero cost."""
    return store.read(HOURLY_COSTS).where("cost <> 0").drop("window_date")


def accrue_postpaid(
    records: DataFrame, tables: Tables, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each postpaid account's charges per billing month. Late records count in the month they were metered."""
    latest_rate = max_by("rate", "last_metered")
    merge_aggs = [
        F.sum("records").alias("records"),
        total("base_amount").alias("base_amount"),
        latest_rate.alias("rate"),
        convert_currency(total("base_amount"), latest_rate).alias("amount"),
        F.max("last_metered").alias("last_metered"),
    ]

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        new_df = new_records(batch_df, store, ACCRUALS.name)
        current_tables = narrow_tables_to_payers(tables.reloaded(), new_df)
        accounts = add_client_details(
            billable_accounts(current_tables, "postpaid"),
            current_tables.billing_clients,
        )
        group_by = {"billing_month": billing_month()}
        charges = aggregate_account_usage(
            accounts, new_df, current_tables.cloud_objects, group_by, track_latest=True
        ).select(
            *ACCRUALS.key,
            "records",
            col("cost").alias("base_amount"),
            "rate",
            convert_currency("cost").alias("amount"),
            "last_metered",
        )
        store.accumulate(ACCRUALS, charges, merge_aggs)

    timestamped_df = transform_valid_rows(
        records, lambda valid_df: valid_df.where("stat_time IS NOT NULL")
    )
    return follow(timestamped_df, store, ACCRUALS.name, process_batch, every)


def track_vm_sessions(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Sessionize each VM's usage into periods of continuous uptime. A late record may merge two sessions."""

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        new_df = new_records(batch_df, store, VM_SESSIONS.name)
        partial_sessions = _build_partial_sessions(new_df)
        if not store.has(VM_SESSIONS):
            store.replace(VM_SESSIONS, _merge_sessions(partial_sessions))
            return
        partial_sessions = materialize(partial_sessions)
        candidate_sessions = materialize(
            _find_candidate_sessions(store.read(VM_SESSIONS), partial_sessions)
        )
        merged_sessions = materialize(
            _merge_sessions(
                partial_sessions.unionByName(candidate_sessions.drop("end_date"))
            )
        )
        store.upsert(VM_SESSIONS, merged_sessions, drop=candidate_sessions)

    def select_vm_records(valid_df: DataFrame) -> DataFrame:
        vm_records = valid_df.where("vm_id IS NOT NULL AND stat_time IS NOT NULL")
        return vm_records.select(
            *RECORD_KEY,
            "vm_id",
            "stat_time",
            "stored_at",
            signed_amount().alias("cost"),
        )

    return follow(
        transform_valid_rows(records, select_vm_records),
        store,
        VM_SESSIONS.name,
        process_batch,
        every,
    )


def _build_partial_sessions(records: DataFrame) -> DataFrame:
    """Pre-aggregate records into time buckets too short to contain a session gap: at most twelve rows per VM per day."""
    by_bucket = records.groupBy(
        *_VM_KEY, floor_timestamp("stat_time", SESSION_GAP_SECONDS).alias("slot")
    )
    return by_bucket.agg(
        F.min("stat_time").alias("session_start"),
        F.max("stat_time").alias("session_end"),
        count("*").alias("records"),
        total("cost").alias("cost"),
    ).drop("slot")


def _find_candidate_sessions(
    sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return the stored sessions that the partial sessions might extend. Older ones are pruned by ``end_date``."""
    vm_bounds = partial_sessions.groupBy(_VM_KEY).agg(
        add_seconds(F.min("session_start"), -SESSION_GAP_SECONDS).alias("earliest"),
        add_seconds(F.max("session_end"), SESSION_GAP_SECONDS).alias("latest"),
    )
    recent_sessions = sessions.where(
        col("end_date") >= covering_span(vm_bounds, "earliest", "latest").start.date()
    )
    overlapping_sessions = recent_sessions.join(vm_bounds, _VM_KEY).where(
        "session_end > earliest AND session_start < latest"
    )
    return overlapping_sessions.select(sessions.columns)


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    vm_window = Window.partitionBy(_VM_KEY).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        vm_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = sessions.withColumn(
        "after_gap",
        col("session_start") >= add_seconds(max_previous_end, SESSION_GAP_SECONDS),
    )
    return (
        flagged_df.withColumn("session", count_if("after_gap").over(vm_window))
        .groupBy(*_VM_KEY, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("records").alias("records"),
            total("cost").alias("cost"),
        )
        .withColumn("end_date", utc_date("session_end"))
        .drop("session")
    )
