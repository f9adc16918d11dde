"""End-to-end monthly billing cycle: issue invoices, run collections, process payments and rerun collections."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from meterbook.functions.periods import parse_billing_period, utc
from meterbook.plans.exports import RECEIVABLES, merge_payments, publish_receivables
from meterbook.plans.invoicing import HEADERS, invoice_month
from meterbook.plans.outputs import INVOICE_ITEMS, INVOICES, SERVICES
from meterbook.plans.posting import post_invoices
from meterbook.plans.receivables import (
    get_processed_payments,
    post_payments,
    run_collections,
)
from meterbook.plans.stages import run_stages
from meterbook.plans.statuses import record_decisions
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables

CYCLE_STATUSES = Output("cycle_statuses")


def run_billing_cycle(
    tables: Tables,
    store: Store,
    run_at: datetime,
    collect_at: datetime,
    collect_again_at: datetime,
    payments: DataFrame,
    zone: str = "UTC",
) -> DataFrame:
    """Issue last month's invoices and post them to receivables, then process suspensions, payments and terminations.

    Each row of ``payments`` (service_id, paid_at) pays that service's new invoices between the two collections runs.
    A restart resumes after the last completed stage. Returns each new invoice with its forwarded payment and its
    service's status after each of the three follow-up stages.
    """
    period = parse_billing_period(run_at, zone).user_span

    def read_new_invoices() -> DataFrame:
        matches_period = (col("period_start") == lit(period.start)) & (
            col("period_end") == lit(period.end)
        )
        headers = store.read(HEADERS).where(
            (col("period_date") == period.start.date()) & matches_period
        )
        receivables = store.read(RECEIVABLES).select(
            "invoice_key", "invoice_id", "due_date", "subtotal"
        )
        return headers.select("invoice_key", "link_id", "service_id").join(
            receivables, "invoice_key"
        )

    def issue_invoices(
        current_tables: Tables, store: Store, stage_time: datetime
    ) -> None:
        invoice_month(current_tables, store, stage_time, zone)
        post_invoices(current_tables, store)
        record_decisions(current_tables, store)

    def process_payments(
        current_tables: Tables, store: Store, stage_time: datetime, _zone: str
    ) -> None:
        paid_invoices = read_new_invoices().join(
            payments.selectExpr("service_id", "paid_at AS event_time"), "service_id"
        )
        paid_invoices = materialize(
            paid_invoices.select(
                "invoice_id",
                coalesce("event_time", lit(utc(stage_time))).alias("event_time"),
            )
        )
        merge_payments(store, paid_invoices)
        publish_receivables(current_tables, store)
        current_tables = current_tables.replace(invoices=store.read(INVOICES))
        post_payments(
            current_tables,
            store,
            stage_time,
            paid_invoices,
            partial(record_decisions, current_tables, store),
        )

    def with_status_snapshot(stage_name: str, job: Callable) -> Callable:
        def run_stage(
            current_tables: Tables, store: Store, stage_time: datetime
        ) -> None:
            job(current_tables, store, stage_time, zone)
            statuses = read_new_invoices().join(store.read(SERVICES), "service_id")
            store.append(
                CYCLE_STATUSES,
                statuses.select(
                    "invoice_key", lit(stage_name).alias("stage"), "status"
                ),
            )

        return run_stage

    follow_up_stages = {
        "status_collected": (run_collections, collect_at),
        "status_paid": (process_payments, collect_again_at),
        "status_final": (run_collections, collect_again_at),
    }
    stages = {"issued": (issue_invoices, run_at)} | {
        name: (with_status_snapshot(name, job), stage_time)
        for name, (job, stage_time) in follow_up_stages.items()
    }
    run_stages(
        tables,
        store,
        f"cycle from {period.start}",
        stages,
        [INVOICES, INVOICE_ITEMS, SERVICES],
    )
    statuses = (
        store.read(CYCLE_STATUSES)
        .groupBy("invoice_key")
        .pivot("stage", list(follow_up_stages))
        .agg(F.max("status"))
    )
    return (
        read_new_invoices()
        .join(
            get_processed_payments(store).selectExpr(
                "invoice_id", "payer_id", "amount AS forwarded"
            ),
            "invoice_id",
            "left",
        )
        .join(statuses, "invoice_key")
        .select(
            "link_id",
            "invoice_id",
            "service_id",
            "due_date",
            "subtotal",
            "payer_id",
            "forwarded",
            *follow_up_stages,
        )
    )
