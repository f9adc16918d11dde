import pytest

from meterbook.functions.periods import utc
from meterbook.plans import receivables as jobs
from meterbook.plans.credit import CREDIT_ENTRIES
from meterbook.plans.day_close import close_billing_day
from meterbook.plans.outputs import INVOICE_ITEMS, SERVICES
from meterbook.plans.prepaid import meter_prepaid
from meterbook.streaming.events import forward_payments
from tests.books import SINGLE
from tests.support import collect_sorted_rows, stopping_at

RUN = utc("2024-02-01 01:00")
LATER = utc("2024-02-01 01:05")


def read_statuses(store):
    return dict(collect_sorted_rows(store.read(SERVICES), "service_id", "status"))


def test_payments_post_once_and_reinstate_only_services_without_debt(books, store):
    for account_id in (1, 2):
        books.account(account_id, status="Suspended")
    paid_ids = [
        books.invoice(1, "Paid"),
        books.invoice(1, "Paid", base_amount=0),
        books.invoice(2, "Paid"),
    ]
    books.invoice(2, "Unpaid", item_type="domain", due_date="2030-01-01")
    for invoice_id in paid_ids * 2:
        books.event("invoice_paid", invoice_id=invoice_id)
    tables = books.tables()

    for run_at in (RUN, RUN, LATER):
        jobs.handle_paid_invoices(tables, store, run_at)
    assert collect_sorted_rows(
        store.read(jobs.PAYMENT_POSTINGS), "invoice_id", "payer_id", "amount"
    ) == [(paid_ids[0], 1, 5), (paid_ids[2], 2, 5)]
    assert collect_sorted_rows(store.read(jobs.PAYMENT_ERRORS), "invoice_id") == [
        (paid_ids[1],)
    ]
    assert collect_sorted_rows(
        store.read(jobs.REINSTATEMENTS), "service_id", "action"
    ) == [(1, "unsuspend")]
    assert read_statuses(store) == {1: "Active", 2: "Suspended"}


def test_settled_invoice_logs_no_error_and_later_payment_reinstates_again(books, store):
    books.account(1, status="Suspended")
    for run_at in (RUN, utc("2024-03-01")):
        invoice_id = books.invoice(1, "Paid")
        books.event("invoice_paid", invoice_id=invoice_id)
        jobs.handle_paid_invoices(books.tables(), store, run_at)
        assert read_statuses(store) == {1: "Active"}
        books.put("invoices", invoice_id=invoice_id, base_amount=None)
    assert (
        store.read(jobs.REINSTATEMENTS).count() == 2
        and store.read(jobs.PAYMENT_ERRORS).isEmpty()
    )


def add_paid_service(books, billing_type="postpaid", status="Suspended"):
    books.account(1, billing_type, status=status)
    books.event("invoice_paid", invoice_id=books.invoice(1, "Paid"))


def test_cancelling_last_unpaid_invoice_after_payment_reinstates_service(books, store):
    add_paid_service(books)
    unpaid_id = books.invoice(1, "Unpaid")
    jobs.handle_paid_invoices(books.tables(), store, RUN)
    assert read_statuses(store) == {1: "Suspended"}
    books.put("invoices", invoice_id=unpaid_id, status="Cancelled")
    jobs.handle_paid_invoices(books.tables(), store, LATER)
    assert (
        read_statuses(store) == {1: "Active"}
        and store.read(jobs.REINSTATEMENTS).count() == 1
    )


def test_payment_lifts_suspension_not_yet_reflected_in_export(books, store):
    books.account(1)
    invoice_id = books.invoice(1, "Unpaid", due_date="2024-01-20")
    jobs.run_collections(books.tables(), store, RUN)
    books.event(
        "invoice_paid",
        invoice_id=books.put("invoices", invoice_id=invoice_id, status="Paid"),
    )
    jobs.handle_paid_invoices(books.tables(), store, LATER)
    jobs.run_collections(books.tables(), store, LATER)
    assert (
        read_statuses(store) == {1: "Active"}
        and store.read(jobs.REINSTATEMENTS).count() == 1
    )


def test_streaming_reinstatement_persists_after_day_close(books, store):
    add_paid_service(books)
    tables = books.tables()
    forward_payments(tables.stream("module_events"), tables, store).awaitTermination()
    assert read_statuses(store) == {1: "Active"}
    close_billing_day(tables, store, RUN)
    assert (
        read_statuses(store) == {1: "Active"}
        and store.read(jobs.REINSTATEMENTS).count() == 1
    )


@pytest.mark.parametrize(
    "status, follow_store",
    [("Suspended", False), ("Suspended", True), ("Active", True)],
)
def test_earlier_payment_does_not_lift_later_suspension(
    books, store, status, follow_store
):
    def get_current_tables():
        return tables.updated_from(store) if follow_store else tables

    add_paid_service(books, "prepaid", status)
    books.record("2024-02-01 02:30", 500, cloud_user_id=1)
    tables = books.tables()
    jobs.handle_paid_invoices(get_current_tables(), store, RUN)
    meter_prepaid(get_current_tables(), store, utc("2024-02-01 04:00"))
    jobs.handle_paid_invoices(get_current_tables(), store, utc("2024-02-01 05:00"))
    assert read_statuses(store) == {1: "Suspended"} and store.read(
        jobs.REINSTATEMENTS
    ).count() == (status == "Suspended")


def test_exported_status_takes_precedence_once_export_has_caught_up(books, store):
    add_paid_service(books)
    for exported_status, expected_status in (
        ("Suspended", "Active"),
        ("Active", "Active"),
        ("Suspended", "Suspended"),
    ):
        books.service(1, status=exported_status)
        jobs.handle_paid_invoices(books.tables(), store, RUN)
        assert read_statuses(store) == {1: expected_status}


def test_deadline_expires_just_after_local_midnight_and_rerun_is_idempotent(
    books, store
):
    books.account(1)
    books.invoice(1, "Unpaid", due_date="2024-01-10")
    tables = books.tables()
    assert jobs.run_collections(
        tables, store, utc("2024-01-16 23:00:00"), "Europe/Oslo"
    ).isEmpty()
    for run_at in ("2024-01-16 23:00:01", "2024-01-17 09:00"):
        jobs.run_collections(tables, store, utc(run_at), "Europe/Oslo")
    assert collect_sorted_rows(
        store.read(jobs.COLLECTION_ACTIONS), "service_id", "action"
    ) == [(1, "suspend")]
    counts = dict(
        collect_sorted_rows(store.read(jobs.COLLECTION_COUNTS), "action", "services")
    )
    assert counts == {"suspend": 1, "terminate": 0, "end_trial": 0}


def test_overrides_block_only_suspension_and_auto_flags_do_not_affect_trials(
    books, store
):
    books.product(SINGLE, trial_days="10")
    books.account(1, override_suspend="on")
    books.account(2, override_suspend="on", override_until="2024-02-15")
    books.account(3, override_suspend="on", override_until="2024-01-15")
    books.account(4, override_suspend="on", status="Suspended")
    for service_id in (1, 2, 3, 4):
        books.invoice(service_id, "Unpaid")
    books.account(5, link={"is_trial": True}, reg_date="2024-01-01")
    tables = books.tables()

    actions_df = jobs.run_collections(
        tables, store, RUN, auto_suspend=False, auto_terminate=False
    )
    assert collect_sorted_rows(actions_df, "service_id", "action") == [(5, "end_trial")]
    jobs.run_collections(tables, store, RUN, auto_terminate=False)
    assert read_statuses(store) == {
        1: "Active",
        2: "Active",
        3: "Suspended",
        4: "Suspended",
        5: "Terminated",
    }
    jobs.run_collections(tables, store, RUN)
    assert read_statuses(store) == {
        1: "Active",
        2: "Active",
        3: "Terminated",
        4: "Terminated",
        5: "Terminated",
    }


def test_interrupted_day_close_resumes_after_last_completed_stage(books, store):
    books.account(1, "prepaid")
    books.record("2024-01-15", 500, cloud_user_id=1)
    books.event("invoice_paid", invoice_id=books.invoice(1, "Paid"))
    books.account(2)
    books.invoice(2, "Unpaid")
    tables = books.tables()

    with stopping_at(store, jobs.COLLECTION_COUNTS):
        close_billing_day(tables, store, utc("2024-01-31 01:00"))
    assert read_statuses(store) == {1: "Active", 2: "Active"}
    committed_files = {
        table: store.read(table).inputFiles()
        for table in (CREDIT_ENTRIES.name, jobs.PAYMENT_POSTINGS.name)
    }

    for restart_at in ("2024-01-31 02:00", "2024-01-31 03:00"):
        assert collect_sorted_rows(
            close_billing_day(tables, store, utc(restart_at))
        ) == [
            (1, "Active", "Active", "out_of_credit,reinstate"),
            (2, "Active", "Terminated", "suspend,terminate"),
        ]
    assert {
        table: store.read(table).inputFiles() for table in committed_files
    } == committed_files
    assert store.read(jobs.COLLECTION_ACTIONS).count() == 2


def test_invoice_tagging_preserves_schema_and_is_idempotent(awkward, store):
    assert not jobs.tag_new_invoices(awkward, store).where("changed").isEmpty()
    assert store.read(INVOICE_ITEMS).dtypes == awkward.invoice_items.dtypes
    assert (
        jobs.tag_new_invoices(awkward.updated_from(store), store)
        .where("changed")
        .isEmpty()
    )
