"""Daily billing pipeline: prepaid metering, then payments, then collections."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, bool_or, col

from meterbook.functions.periods import local_date
from meterbook.functions.text import all_matching_cases
from meterbook.operators.dunning import COLLECTION_ACTIONS
from meterbook.plans.lifecycle import merge_service_actions
from meterbook.plans.outputs import SERVICES
from meterbook.plans.prepaid import meter_prepaid, get_run_suspensions
from meterbook.plans.receivables import (
    collected_on,
    handle_paid_invoices,
    get_run_reinstatements,
    run_collections,
)
from meterbook.plans.stages import run_stages
from meterbook.plans.statuses import decision_history, record_decisions
from meterbook.sources.store import Store
from meterbook.sources.tables import Tables

DAY_ACTIONS = ("out_of_credit", "reinstate", *COLLECTION_ACTIONS)


def close_billing_day(
    tables: Tables,
    store: Store,
    run_at: datetime,
    metered_at: datetime | None = None,
    zone: str = "UTC",
    auto_suspend: bool = True,
    auto_terminate: bool = True,
    terminate_after_days: int | None = None,
) -> DataFrame:
    """Run the three daily stages in order, each reading the service statuses written by the previous one.

    Metering runs as of ``metered_at``, which defaults to ``run_at``. A restart resumes after the last completed stage.
    Returns every affected service with its old status, new status and ``actions``.
    """

    def run_metering(stage_tables: Tables, store: Store, as_of: datetime) -> None:
        if (
            meter_prepaid(
                stage_tables, store, as_of, terminate_after_days=terminate_after_days
            )
            .where("suspends")
            .isEmpty()
        ):
            record_decisions(stage_tables, store)

    today = local_date(run_at, zone)
    collections_job = partial(
        run_collections,
        zone=zone,
        auto_suspend=auto_suspend,
        auto_terminate=auto_terminate,
    )
    stages = {
        "metering": (run_metering, metered_at or run_at),
        "payments": (handle_paid_invoices, run_at),
        "collections": (collections_job, run_at),
    }
    stage_runs = run_stages(
        tables, store, f"stages closed on {today}", stages, [SERVICES]
    )
    actions = (
        collected_on(store, today)
        .select("service_id", "action")
        .union(
            get_run_suspensions(store, stage_runs["metering"]).selectExpr(
                "service_id", "'out_of_credit'"
            )
        )
        .union(
            get_run_reinstatements(store, stage_runs["payments"]).selectExpr(
                "service_id", "'reinstate'"
            )
        )
    )
    actions_taken = all_matching_cases(
        {action: bool_or(col("action") == action) for action in DAY_ACTIONS}
    )
    return (
        actions.groupBy("service_id")
        .agg(array_join(actions_taken, ",").alias("actions"))
        .join(
            tables.services.selectExpr("service_id", "status AS old_status"),
            "service_id",
        )
        .join(
            store.read(SERVICES).selectExpr("service_id", "status AS new_status"),
            "service_id",
        )
        .select("service_id", "old_status", "new_status", "actions")
    )


def decide_on_export(
    tables: Tables, store: Store, run_at: datetime, metered_at: datetime | None = None
) -> DataFrame:
    """Run the service action, metering, payment and collection jobs independently against the same export.

    Unlike in ``close_billing_day``, no job reads another's decisions, so they could run in any order or on separate
    schedules. The decision log orders their decisions by time. Returns the resulting ``decision_history``.
    """
    merge_service_actions(tables, store)
    meter_prepaid(tables, store, metered_at or run_at)
    handle_paid_invoices(tables, store, run_at, lift_pending=False)
    run_collections(tables, store, run_at)
    return decision_history(tables, store)
