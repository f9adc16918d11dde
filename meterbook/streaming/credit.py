"""Debit prepaid credit from streaming usage, and suspend services when the credit is exhausted.

Two streaming queries are chained. The first prices usage, updates the ledger and writes each client's sum as a
movement. The second consumes the movements of all jobs and keeps every client's running total in Spark's state store.
It therefore reads and writes only the clients in a batch, however many exist, and even a skewed client is one row.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    timestamp_diff,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from meterbook.functions.money import (
    BALANCE_DECIMAL,
    BASE_DECIMAL,
    CONVERTED_DECIMAL,
    total,
)
from meterbook.functions.periods import WINDOW_MINUTE, Span, from_epoch, utc
from meterbook.functions.times import HOUR_SECONDS, MINUTE_SECONDS, utc_date
from meterbook.operators import credit, prepaid, usage
from meterbook.operators.keyed import last_per_key
from meterbook.operators.prepaid import ACCOUNT_WINDOW_KEY
from meterbook.plans.credit import (
    ENTERED,
    LEDGER,
    MOVEMENTS,
    STREAMED,
    append_entries,
    write_ledger,
    write_movements,
)
from meterbook.plans.prepaid import prepaid_accounts
from meterbook.plans.statuses import record_few_decisions
from meterbook.session import run_concurrently
from meterbook.sources.feeds import transform_valid_rows
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import USAGE_PARTITION, Tables
from meterbook.streaming.runner import Chain, follow, new_records

LIVE_BALANCES = Output("live_balances", key=["client_id"])
# Total cost of the streamed records per window, regardless of which job charged for them.
STREAMED_COSTS = Output(
    "streamed_costs", key=ACCOUNT_WINDOW_KEY, split_by=LEDGER.split_by
)
STREAMED_CHARGES = Output("streamed_charges", permanent=True)
# Records whose hourly window was still open at the end of their batch.
PENDING_RECORDS = Output("waiting_records", partition_by=[USAGE_PARTITION])

_NEXT_CHARGES_KEY = "next streamed charges"
_MOVEMENT_SCHEMA = f"client_id BIGINT, booking INT, credit {BASE_DECIMAL}, spent {BALANCE_DECIMAL}, entries BIGINT"
# Metadata key for the watermark of ``debit_closed_hours``: the latest stat_time seen minus the delay, in milliseconds.
_WATERMARK_KEY = "closed hours watermark"
_METERING_COLUMNS = [
    *usage.RECORD_KEY,
    "cloud_user_id",
    "vdc_id",
    "stat_time",
    "metric",
    "amount",
]


def debit_credit(
    records: DataFrame,
    tables: Tables,
    store: Store,
    since: datetime,
    suspend: bool = True,
    terminate_after_days: int | None = None,
    every: str | None = None,
) -> Chain:
    """Debit each prepaid client on arrival for records metered from ``since`` on, including late records.

    Balances do not depend on micro-batch boundaries. With ``suspend``, a service is suspended in the batch
    in which one of its charges exhausts the client's credit; charges within a batch are applied in time order.
    If ``terminate_after_days`` is given, the service is due that many days after that hour.
    """

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        new_df = new_records(batch_df, store, LIVE_BALANCES.name)
        current_tables, accounts = _load_paying_accounts(tables, new_df)
        hourly_costs = _with_partition_date(
            usage.hourly_usage(accounts, new_df, current_tables.cloud_objects).where(
                "cost <> 0"
            )
        )
        costs = store.accumulate(
            STREAMED_COSTS, hourly_costs, [total("cost").alias("cost")]
        )
        _debit_cost_deltas(
            current_tables,
            store,
            accounts,
            costs,
            store.matching(LEDGER, costs) if store.has(LEDGER) else None,
        )

    _initialize_balances(tables, store)
    billable_df = transform_valid_rows(
        records, lambda valid_df: valid_df.where(col("stat_time") >= lit(utc(since)))
    )
    debit_query = follow(billable_df, store, STREAMED_COSTS.name, process_batch, every)
    return _chain_balance_updates(
        debit_query, tables, store, suspend, terminate_after_days, every
    )


def debit_closed_hours(
    records: DataFrame,
    tables: Tables,
    store: Store,
    since: datetime,
    delay: str = "1 hour",
    suspend: bool = True,
    terminate_after_days: int | None = None,
    every: str | None = None,
) -> Chain:
    """Debit each hourly window once, as soon as records metered ``delay`` after its end have been seen.

    Only records of open windows are buffered, in the store, so catching up on a long backlog holds nothing in
    memory. Records metered before the watermark of earlier batches are left to ``backfill_ledger``. So are records
    whose ``stat_time`` is after their ``stored_at``, since one such record could close every window up to its own.
    """
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    delay_expr = timestamp_diff(
        "MILLISECOND", epoch, epoch + lit(delay).cast("interval")
    )
    if (
        delay_millis := store.spark.range(1).select(delay_expr).first()[0]
    ) is None or delay_millis < 0:
        raise ValueError(
            f"The delay must be an interval such as '1 hour', and not negative: {delay!r}"
        )

    def select_billable_records(valid_df: DataFrame) -> DataFrame:
        billable_df = valid_df.where(
            col("stat_time").between(lit(utc(since)), col("stored_at"))
        )
        return billable_df.select(
            *_METERING_COLUMNS, utc_date("stat_time").alias(USAGE_PARTITION)
        )

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        previous_watermark = store.note(_WATERMARK_KEY) or 0
        batch_df = batch_df.where(
            col("stat_time") > timestamp_millis(lit(previous_watermark))
        )
        if (
            latest_millis := batch_df.agg(unix_millis(F.max("stat_time"))).first()[0]
        ) is None:
            return
        store.set_note(
            _WATERMARK_KEY,
            watermark := max(previous_watermark, latest_millis - delay_millis),
        )
        closed_span = Span(
            _first_open_window(previous_watermark), _first_open_window(watermark)
        )
        combined_df = (
            batch_df.unionByName(store.read(PENDING_RECORDS))
            if store.has(PENDING_RECORDS)
            else batch_df
        )
        store.append(
            PENDING_RECORDS, usage.filter_metered_since(batch_df, closed_span.end)
        )
        if closed_span.start < closed_span.end:
            current_tables, accounts = _load_paying_accounts(
                tables, closed_df := usage.filter_metered_in(combined_df, closed_span)
            )
            costs = materialize(
                _with_partition_date(
                    usage.hourly_usage(
                        accounts, closed_df, current_tables.cloud_objects
                    )
                )
            )
            _debit_cost_deltas(
                current_tables, store, accounts, store.absent(LEDGER, costs), None
            )

    _initialize_balances(tables, store)
    debit_query = follow(
        transform_valid_rows(records, select_billable_records),
        store,
        PENDING_RECORDS.name,
        process_batch,
        every,
    )
    return _chain_balance_updates(
        debit_query, tables, store, suspend, terminate_after_days, every
    )


def keep_balances(
    tables: Tables,
    store: Store,
    suspend: bool = True,
    terminate_after_days: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Update live balances from all jobs' movements, and write the entries and suspensions for streamed charges.

    Only the clients in a batch are written. If the checkpoint is lost, the state is rebuilt from the movements
    without duplicating existing entries.
    """
    # Read through a separate Store so that concurrent appends by the debit query do not conflict with this transaction.
    read_store = Store(store.spark, store.root)

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        last_processed = store.note(ENTERED) or 0
        totals = materialize(
            _with_previous_totals(
                read_store.read(MOVEMENTS, from_write=last_processed + 1),
                materialize(batch_df),
            )
        )
        latest_totals = last_per_key(totals, ["client_id"], ["booking"])
        spent = col("spent_before").cast(CONVERTED_DECIMAL) + col("spent").cast(
            CONVERTED_DECIMAL
        )
        store.upsert(
            LIVE_BALANCES,
            credit.compute_balances(
                latest_totals.select("client_id", spent.alias("spent"), "credit")
            ),
        )
        last_booking = totals.agg(F.max("booking")).first()[0] or last_processed
        store.set_note(ENTERED, last_booking)
        if (next_write := store.note(_NEXT_CHARGES_KEY) or 1) not in read_store.writes(
            STREAMED_CHARGES
        ):
            return
        charges = read_store.read(STREAMED_CHARGES, from_write=next_write).where(
            col("booking") <= last_booking
        )
        store.set_note(
            _NEXT_CHARGES_KEY,
            charges.agg(F.max("delivery") + 1).first()[0] or next_write,
        )
        opening_totals = totals.drop("spent", "entries").withColumnsRenamed(
            {f"{n}_before": n for n in ("spent", "entries")}
        )
        record_fn = record_few_decisions if suspend else None
        append_entries(
            tables.reloaded(),
            store,
            charges,
            opening_totals,
            record_fn,
            terminate_after_days=terminate_after_days,
        )

    reader = store.spark.readStream.schema(_MOVEMENT_SCHEMA).option(
        "recursiveFileLookup", True
    )
    totals = compute_running_totals(reader.parquet(f"{store.root}/{MOVEMENTS.name}"))
    return follow(totals, store, MOVEMENTS.name, process_batch, every, "update")


def compute_running_totals(movements: DataFrame) -> DataFrame:
    """Aggregate a stream of movements into each client's total spend and entry count up to its ``last_booking``."""
    return movements.groupBy("client_id").agg(
        F.max("booking").alias("last_booking"),
        total("spent", BALANCE_DECIMAL).alias("spent_in_all"),
        F.sum("entries").alias("entries_in_all"),
    )


def _with_previous_totals(movements: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the client's prior spend and entry count to the latest movements counted by ``compute_running_totals``."""
    reverse_window = (
        Window.partitionBy("client_id")
        .orderBy(desc("booking"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spent_before = col("spent_in_all").cast(CONVERTED_DECIMAL) - F.sum("spent").over(
        reverse_window
    ).cast(CONVERTED_DECIMAL)
    entries_before = col("entries_in_all") - F.sum("entries").over(reverse_window)
    included_df = movements.join(totals, "client_id").where("booking <= last_booking")
    return included_df.select(
        *movements.columns,
        spent_before.alias("spent_before"),
        entries_before.alias("entries_before"),
    )


def _first_open_window(watermark_millis: int) -> datetime:
    seconds = watermark_millis // 1000
    return from_epoch(
        seconds - (seconds - WINDOW_MINUTE * MINUTE_SECONDS) % HOUR_SECONDS
    )


def _chain_balance_updates(
    debit_query: StreamingQuery,
    tables: Tables,
    store: Store,
    suspend: bool,
    terminate_after_days: int | None,
    every: str | None,
) -> Chain:
    if every is None:
        debit_query.awaitTermination()
    return Chain(
        debit_query, keep_balances(tables, store, suspend, terminate_after_days, every)
    )


def _initialize_balances(tables: Tables, store: Store) -> None:
    """Write a zero movement for each prepaid client without a live balance, so that it gets one even with no usage."""
    clients = prepaid_accounts(tables).where("rate IS NOT NULL").select("client_id")
    empty_entries = clients.limit(0).withColumn("amount", lit(0))
    write_movements(
        store,
        empty_entries,
        store.absent(LIVE_BALANCES, clients),
        tables.billing_clients,
    )


def _load_paying_accounts(
    tables: Tables, usage_df: DataFrame
) -> tuple[Tables, DataFrame]:
    current_tables = usage.narrow_tables_to_payers(tables.reloaded(), usage_df)
    return current_tables, materialize(
        prepaid_accounts(current_tables).where("rate IS NOT NULL")
    )


def _with_partition_date(hourly_costs: DataFrame) -> DataFrame:
    return hourly_costs.select(
        *ACCOUNT_WINDOW_KEY, utc_date("window_start").alias(LEDGER.split_by), "cost"
    )


def _debit_cost_deltas(
    tables: Tables,
    store: Store,
    accounts: DataFrame,
    costs: DataFrame,
    ledger_df: DataFrame | None,
) -> None:
    """Debit the per-window difference between ``costs`` and the ledger. ``keep_balances`` writes the entries later."""
    if (
        changes := materialize(
            prepaid.compute_window_changes(accounts, costs, ledger_df)
        )
    ).isEmpty():
        return
    entries = credit.build_charge_entries(changes, "metering")
    sequence_columns = {
        "booking": lit(store.writes(MOVEMENTS).stop),
        "delivery": lit(store.writes(STREAMED_CHARGES).stop),
    }
    run_concurrently(
        store.spark,
        lambda: store.set_note(
            STREAMED, write_movements(store, entries, entries, tables.billing_clients)
        ),
        lambda: store.append(STREAMED_CHARGES, entries.withColumns(sequence_columns)),
        lambda: write_ledger(store, changes),
    )
