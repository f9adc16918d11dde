"""Update the service table from usage that exhausts credit and from paid invoices.

Both streams feed one query. Each batch reads the stored rows of its own clients and services from its earliest
timestamp on, and replays them together with its new rows. In-order data needs almost no replay; out-of-order data
still gives the same result as a single pass in time order.
"""

from collections import Counter
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from meterbook.functions.money import (
    BALANCE_DECIMAL,
    CONVERTED_DECIMAL,
    convert_currency,
    total,
)
from meterbook.functions.periods import utc
from meterbook.functions.text import date_text
from meterbook.functions.times import utc_date
from meterbook.operators import credit, receivables, usage
from meterbook.operators.accounts import BILLING_ORDER
from meterbook.operators.decisions import to_decisions
from meterbook.operators.events import filter_by_kind
from meterbook.operators.keyed import (
    first_per_key,
    skew_join,
    narrowed_to,
    filter_by_keys,
)
from meterbook.operators.ordered import add_running_aggregates
from meterbook.operators.prepaid import ACCOUNT_COLUMNS
from meterbook.operators.ranges import covering_span
from meterbook.plans.outputs import SERVICES
from meterbook.plans.prepaid import prepaid_accounts
from meterbook.plans.statuses import record_few_decisions
from meterbook.session import run_concurrently
from meterbook.sources.dealing import day_number
from meterbook.sources.feeds import CORRUPT_RECORD_COLUMN, transform_valid_rows
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables
from meterbook.streaming.runner import follow, journal, unseen_deliveries

CHARGES = Output("enforced_charges", key=["link_id", "time"], split_by="day")
SPENDING = Output("enforced_spending", key=["client_id"])
RELEASES = Output("enforced_releases", key=["cause_id"])
# cause_id is the link ID for a suspension and the invoice ID for a release. On equal timestamps, releases sort first.
ACTIONS = Output(
    "enforced_actions", key=["time", "is_suspension", "cause_id"], split_by="day"
)
SERVICE_STATES = Output("enforced_services", key=["service_id"])

_ACTION_COLUMNS = ["service_id", *ACTIONS.key]
_ACTION_SCHEMA = (
    "service_id BIGINT, time TIMESTAMP, is_suspension BOOLEAN, cause_id BIGINT"
)
_STATE_TYPE = "STRUCT<status STRING, suspended_at TIMESTAMP>"
_SERVICE_STATE_SCHEMA = f"service_id BIGINT, state {_STATE_TYPE}, reinstatements BIGINT, actions BIGINT, exported_due STRING"
_CHARGE_SCHEMA = ", ".join(
    [
        *(f"{name} BIGINT" for name in ACCOUNT_COLUMNS),
        f"time TIMESTAMP, amount {CONVERTED_DECIMAL}",
    ]
)


def enforce_services(
    records: DataFrame,
    events: DataFrame,
    tables: Tables,
    store: Store,
    since: datetime,
    auto_terminate: bool = True,
    terminate_after_days: int = 14,
    every: str | None = None,
) -> StreamingQuery:
    """Suspend services as usage exhausts their credit, and reinstate them as their invoices are paid.

    A charge is the non-zero sum of a prepaid account's records that share a ``stored_at``, counting those metered from
    ``since`` on. Any charge that leaves its client without credit triggers a suspension, even a refund. A paid invoice
    releases a service with nothing outstanding, at the time of its first event, and adds no credit. With
    ``auto_terminate``, a service is due ``terminate_after_days`` after its latest suspension.
    """
    due_date = when(
        lit(auto_terminate),
        date_add(utc_date("state.suspended_at"), terminate_after_days),
    )
    # A text feed's batch is already materialized when its corrupt records are quarantined.
    is_materialized = CORRUPT_RECORD_COLUMN in (*records.columns, *events.columns)

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        # Spark passes the batch as full rows of both streams, and rereads the sources on every use unless materialized.
        current_tables, batch_df = tables.reloaded(), (
            batch_df if is_materialized else materialize(batch_df)
        )
        suspensions, releases = run_concurrently(
            store.spark,
            lambda: _process_usage_batch(
                current_tables,
                store,
                batch_df.where("record_id IS NOT NULL").drop(
                    "invoice_id", "event_time"
                ),
            ),
            lambda: _process_payment_batch(
                current_tables, store, batch_df.where("invoice_id IS NOT NULL")
            ),
        )
        changed_services = _replay_actions(
            current_tables, store, materialize(suspensions.unionByName(releases))
        )
        values = {
            "status": "state.status",
            "next_due_date": coalesce(due_date.cast("string"), "exported_due"),
        }
        revision = lit(store.writes(SERVICE_STATES).stop)
        decisions = to_decisions(
            changed_services,
            "enforcement",
            decided_at="as_of",
            revision=revision,
            **values,
        )
        record_few_decisions(current_tables, store, decisions)

    payments = transform_valid_rows(
        events,
        lambda valid_df: filter_by_kind(valid_df, "invoice_paid").select(
            "invoice_id", "event_time"
        ),
    )
    charges = transform_valid_rows(
        records, lambda valid_df: valid_df.where(col("stat_time") >= lit(utc(since)))
    )
    combined_df = charges.unionByName(payments, allowMissingColumns=True)
    return follow(combined_df, store, SERVICE_STATES.name, process_batch, every)


def enforced_services(store: Store) -> DataFrame:
    """Return the status, reinstatement count and next due date of each service with at least one action."""
    enforced_df = (
        store.read(SERVICE_STATES)
        .where("actions > 0")
        .join(store.read(SERVICES), "service_id")
    )
    return enforced_df.select(
        "service_id",
        "status",
        "reinstatements",
        date_text("next_due_date").alias("next_due_date"),
    )


def _get_rows_to_replay(
    stored_df: DataFrame, new_df: DataFrame, key_column: str
) -> DataFrame:
    """Return the stored rows that match ``new_df`` on ``key_column``, from its earliest timestamp on.

    For in-order data there are none. Returning ``limit(0)`` then lets the optimizer eliminate downstream joins.
    """
    start = covering_span(new_df, "time", "time").start
    later_df = stored_df.where(
        (col("day") >= start.date()) & (col("time") >= lit(start))
    )
    return (
        later_df.limit(0)
        if later_df.isEmpty()
        else materialize(filter_by_keys(later_df, new_df, [key_column]))
    )


def _diff_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the actions only in ``after`` with ``change`` 1, and those only in ``before`` with ``change`` -1."""
    return _aggregate_net_changes(
        before.selectExpr(*_ACTION_COLUMNS, "-1 AS change").union(
            after.selectExpr(*_ACTION_COLUMNS, "1")
        )
    )


def _aggregate_net_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(_ACTION_COLUMNS)
        .agg(F.sum("change").alias("change"))
        .where("change <> 0")
    )


def _empty_revisions(store: Store) -> DataFrame:
    return store.spark.createDataFrame([], f"{_ACTION_SCHEMA}, change BIGINT").limit(0)


def _collect_dates_and_owners(records: DataFrame) -> tuple[Counter[int], DataFrame]:
    """Return ``count_rows_per_date`` by storage date and the materialized distinct users and pools, in one scan."""
    owner_columns = ["server_id", "cloud_user_id", "vdc_id"]
    dated_df = records.withColumn("stored_on", utc_date("stored_at")).withColumn(
        "day", expr(day_number("stored_on"))
    )
    grouped_df = materialize(
        dated_df.groupingSets([["day"], owner_columns], "day", *owner_columns).count()
    )
    date_counts = grouped_df.where("day IS NOT NULL").select("day", "count").collect()
    return Counter(dict(date_counts)), grouped_df.where("day IS NULL").select(
        owner_columns
    )


def _process_usage_batch(
    tables: Tables, store: Store, batch_df: DataFrame
) -> DataFrame:
    """Write the charges for the batch's records, and return the resulting changes to suspensions."""
    date_counts, owners = _collect_dates_and_owners(batch_df)
    if not date_counts:
        return _empty_revisions(store)
    records = unseen_deliveries(
        batch_df,
        store,
        journal(SERVICE_STATES.name, usage.RECORD_KEY),
        "stored_at",
        date_counts,
    )
    tables = usage.narrow_tables_to_payers(tables, owners)
    accounts = materialize(prepaid_accounts(tables).where("rate IS NOT NULL"))
    usage_df = usage.aggregate_holder_usage_by_time(
        records, accounts, tables.cloud_objects, {"time": col("stored_at")}
    )
    costs = accounts.join(usage_df, usage.HOLDER_KEY)
    new_charges = materialize(
        costs.select(
            *ACCOUNT_COLUMNS, "time", convert_currency(-col("cost")).alias("amount")
        )
    )
    spent_aggs = [total("spent", BALANCE_DECIMAL).alias("spent")]
    by_client = new_charges.withColumn("spent", -col("amount")).groupBy("client_id")
    clients = materialize(by_client.agg(*spent_aggs, F.min("time").alias("time")))
    replay_df = _get_rows_to_replay(
        store.read(CHARGES, f"{_CHARGE_SCHEMA}, balance {BALANCE_DECIMAL}, day DATE"),
        clients,
        "client_id",
    )

    spending = filter_by_keys(
        store.read(SPENDING, if_missing=f"client_id BIGINT, spent {BALANCE_DECIMAL}"),
        clients,
        ["client_id"],
    )
    prior_spending = (
        spending.union(replay_df.select("client_id", "amount"))
        .groupBy("client_id")
        .agg(*spent_aggs)
    )
    merged_df = new_charges
    if not replay_df.isEmpty():
        by_charge = new_charges.union(replay_df.select(new_charges.columns)).groupBy(
            *ACCOUNT_COLUMNS, "time"
        )
        merged_df = materialize(
            by_charge.agg(total("amount", CONVERTED_DECIMAL).alias("amount"))
        )
    running_df = add_running_aggregates(
        merged_df,
        ["client_id"],
        ["time", *BILLING_ORDER],
        {"so_far": (F.sum, col("amount"))},
    )
    running_df = credit.add_opening_credit(
        skew_join(running_df, prior_spending, ["client_id"]), tables.billing_clients
    )
    balance = credit.balance_after(col("so_far"))
    charge_updates = running_df.select(
        *merged_df.columns, balance.alias("balance"), utc_date("time").alias("day")
    )
    charges, _ = run_concurrently(
        store.spark,
        lambda: store.upsert(CHARGES, charge_updates),
        lambda: store.accumulate(SPENDING, clients.drop("time"), spent_aggs),
    )

    def to_suspensions(df: DataFrame) -> DataFrame:
        exhausted_df = df.where("amount <> 0 AND balance <= 0")
        return exhausted_df.selectExpr(
            "*", "true AS is_suspension", "link_id AS cause_id"
        )

    return _diff_actions(to_suspensions(replay_df), to_suspensions(charges))


def _process_payment_batch(
    tables: Tables, store: Store, batch_df: DataFrame
) -> DataFrame:
    """Upsert the releases for the batch's payments, and return those that are new or have moved to an earlier time."""
    if batch_df.isEmpty():
        return _empty_revisions(store)
    payments = materialize(
        batch_df.groupBy("invoice_id").agg(F.min("event_time").alias("time"))
    )
    outcomes = receivables.compute_payment_outcomes(
        receivables.tables_for_invoices(tables, payments), payments
    )
    new_releases = outcomes.where("settled_up_to IS NOT NULL").join(
        payments, "invoice_id"
    )
    new_releases = new_releases.selectExpr(
        "service_id", "time", "false AS is_suspension", "invoice_id AS cause_id"
    )
    stored_releases = filter_by_keys(
        store.read(RELEASES, _ACTION_SCHEMA),
        payments.selectExpr("invoice_id AS cause_id"),
        ["cause_id"],
    )
    earliest_releases = store.upsert(
        RELEASES,
        first_per_key(
            new_releases.unionByName(stored_releases), ["cause_id"], ["time"]
        ),
    )
    return _diff_actions(stored_releases, earliest_releases)


def _replay_actions(tables: Tables, store: Store, revised: DataFrame) -> DataFrame:
    """Replay the revised services' actions from the earliest revision on, and return the services whose state changed."""
    stored_actions = store.read(
        ACTIONS, f"{_ACTION_SCHEMA}, before {_STATE_TYPE}, reinstates BOOLEAN, day DATE"
    )
    time_bounds = F.min("time").alias("time"), F.max("time").alias("revised_at")
    affected_services = materialize(revised.groupBy("service_id").agg(*time_bounds))
    replay_df = _get_rows_to_replay(stored_actions, affected_services, "service_id")
    stored_states = store.read(SERVICE_STATES, _SERVICE_STATE_SCHEMA)
    rollback_df = replay_df.groupBy("service_id").agg(
        min_by("before", struct(*ACTIONS.key)).alias("before"),
        count_if("reinstates").alias("undone_reinstatements"),
        count("*").alias("undone_actions"),
    )
    initial_states = materialize(
        narrowed_to(tables.services, affected_services, ["service_id"])
        .join(affected_services, "service_id")
        .join(
            narrowed_to(stored_states, affected_services, ["service_id"]),
            "service_id",
            "left",
        )
        .join(rollback_df, "service_id", "left")
        .selectExpr(
            "service_id",
            "coalesce(before, state, struct(status, timestamp(NULL) AS suspended_at)) AS start",
            "nvl(state, struct(status, timestamp(NULL) AS suspended_at)) AS previous",
            "nvl(reinstatements, 0) - nvl(undone_reinstatements, 0) AS reinstatements",
            "nvl(actions, 0) - nvl(undone_actions, 0) AS actions",
            # The due date to restore if a late refund reverts all suspensions.
            "coalesce(exported_due, if(state.suspended_at IS NULL, next_due_date, '')) AS exported_due",
            "revised_at",
        )
    )
    pending_actions = revised
    if not replay_df.isEmpty():
        pending_actions = materialize(
            _aggregate_net_changes(
                replay_df.selectExpr(*_ACTION_COLUMNS, "1 AS change").union(revised)
            )
        )
    transitions = materialize(
        _with_state_transitions(
            pending_actions.drop("change"), initial_states.select("service_id", "start")
        )
    )
    final_states = transitions.groupBy("service_id").agg(
        max_by("after", struct(*ACTIONS.key)).alias("after"),
        count_if("reinstates").alias("new_reinstatements"),
        count("*").alias("new_actions"),
        F.max("time").alias("acted_at"),
    )
    updated_states = materialize(
        initial_states.join(final_states, "service_id", "left").selectExpr(
            "service_id",
            "nvl(after, start) AS state",
            "reinstatements + nvl(new_reinstatements, 0) AS reinstatements",
            "actions + nvl(new_actions, 0) AS actions",
            "exported_due",
            "if(nvl(after, start) = previous, NULL, nvl(acted_at, revised_at)) AS as_of",
        )
    )
    run_concurrently(
        store.spark,
        lambda: store.upsert(ACTIONS, transitions.drop("after"), drop=replay_df),
        lambda: store.upsert(SERVICE_STATES, updated_states.drop("as_of")),
    )
    return updated_states.where("as_of IS NOT NULL")


def _with_state_transitions(actions: DataFrame, initial_states: DataFrame) -> DataFrame:
    """Add the service state ``before`` and ``after`` each action, derived from the latest suspension and release times."""
    is_suspension = col("is_suspension")
    time = col("time")
    running_aggs = {
        "suspended": (F.max, when(is_suspension, time)),
        "released": (F.max, when(~is_suspension, time)),
    }

    def build_state(suspended_at: Column, released_at: Column) -> Column:
        base_status = when(suspended_at.isNotNull(), "Suspended").otherwise(
            col("start.status")
        )
        is_released = (base_status == "Suspended") & coalesce(
            released_at > suspended_at, released_at.isNotNull()
        )
        status = when(is_released, "Active").otherwise(base_status)
        return struct(
            status.alias("status"),
            coalesce(suspended_at, "start.suspended_at").alias("suspended_at"),
        )

    running_df = add_running_aggregates(
        actions, ["service_id"], ACTIONS.key, running_aggs, include_current=False
    )
    before = build_state(*map(col, running_aggs))
    return skew_join(running_df, initial_states, ["service_id"], "inner").select(
        *_ACTION_COLUMNS,
        before.alias("before"),
        build_state(
            *[
                coalesce(action_time, name)
                for name, (_, action_time) in running_aggs.items()
            ]
        ).alias("after"),
        (~is_suspension & (before["status"] == "Suspended")).alias("reinstates"),
        utc_date("time").alias("day"),
    )
