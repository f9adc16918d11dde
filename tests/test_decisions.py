"""Tests for the decision log shared by all jobs that write to the services table."""

from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from meterbook import Tables
from meterbook.functions.periods import utc
from meterbook.operators.decisions import (
    to_decisions,
    resolve_service_values,
    add_decision_states,
)
from meterbook.plans.lifecycle import (
    link_users,
    merge_service_actions,
    resolve_suspensions,
)
from meterbook.plans.outputs import SERVICES
from meterbook.plans.receivables import handle_paid_invoices, run_collections
from meterbook.plans.statuses import DECISIONS, decision_history, refresh_services
from tests.support import collect_sorted_rows

RUN_AT = utc("2024-02-01 01:00")
DECISION_KINDS = list(
    product(["request", "collections"], ["Active", "Suspended", "Terminated"])
)


def test_all_short_histories_match_sequential_replay(spark):
    rows = []
    expected_states = []
    expected_statuses = []
    for service_id, history in enumerate(product(DECISION_KINDS, repeat=4)):
        status = None
        for second, (source, target_status) in enumerate(history):
            is_void = source != "request" and status == "Terminated"
            state = "before_export" if second == 0 else "void" if is_void else "applied"
            status = target_status if state == "applied" else status
            rows.append(
                {
                    "service_id": service_id,
                    "second": second,
                    "by": source,
                    "wanted": target_status,
                }
            )
            expected_states.append((service_id, second + 1, state))
        expected_statuses.append((service_id, status))
    input_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    requests_df, collections_df = (
        to_decisions(
            input_df.where(col("by") == source),
            source,
            decided_at=timestamp_seconds("second"),
            status="wanted",
        )
        for source in ("request", "collections")
    )
    log_df = requests_df.union(collections_df)
    is_exported = unix_seconds("decided_at") == 0
    assert (
        collect_sorted_rows(
            add_decision_states(log_df, is_exported),
            "service_id",
            "decision_no",
            "state",
        )
        == expected_states
    )
    assert (
        collect_sorted_rows(
            resolve_service_values(log_df.where(~is_exported)), "service_id", "status"
        )
        == expected_statuses
    )


@pytest.mark.parametrize("step", [1, -1], ids=["collections first", "collections last"])
def test_jobs_preserve_existing_decisions_in_either_order(books, store, step):
    books.account(1)
    books.invoice(1, "Unpaid", due_date="2024-01-20")
    books.event("unsuspend", service_id=1)
    books.listed("user", 7)
    books.event("link", service_id=1, cloud_user_id=7)
    tables = books.tables()
    jobs = [
        lambda *args: run_collections(*args, RUN_AT),
        merge_service_actions,
        resolve_suspensions,
        link_users,
    ]
    for job in jobs[::step]:
        job(tables, store)
    assert collect_sorted_rows(store.read(SERVICES), "status", "username") == [
        ("Suspended", "user 7")
    ]
    assert collect_sorted_rows(store.read(DECISIONS), "source") == [
        ("collections",),
        ("login",),
        ("request",),
    ]


def test_later_export_supersedes_decisions_but_new_payment_lifts_exported_suspension(
    spark, books, store
):
    def make_export(exported_at: str) -> Tables:
        return Tables(spark, books.tables().folder, exported_at=utc(exported_at))

    books.account(1)
    books.event("terminate", service_id=1, event_time="2024-01-20")
    merge_service_actions(make_export("2024-01-20"), store)
    assert collect_sorted_rows(store.read(SERVICES), "status") == [("Terminated",)]
    assert collect_sorted_rows(
        refresh_services(make_export("2024-01-21"), store), "status"
    ) == [("Active",)]

    books.service(1, status="Suspended")
    books.event(
        "invoice_paid", invoice_id=books.invoice(1, "Paid"), event_time="2024-01-22"
    )
    tables = make_export("2024-01-23")
    handle_paid_invoices(tables, store, RUN_AT)
    assert collect_sorted_rows(store.read(SERVICES), "status") == [("Active",)]
    assert collect_sorted_rows(
        decision_history(tables, store), "decision_no", "state"
    ) == [(1, "before_export"), (2, "applied")]
