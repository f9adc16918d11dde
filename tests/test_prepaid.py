from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from meterbook import Store
from meterbook.functions.periods import utc
from meterbook.plans import prepaid as jobs
from meterbook.plans.credit import CLIENT_CREDIT, CREDIT_ENTRIES, LEDGER, SUSPENSIONS
from meterbook.plans.outputs import SERVICES
from meterbook.plans.prepaid import CHECKPOINTS, meter_prepaid
from meterbook.queries.prepaid import prepaid_hourly_metering
from meterbook.queries.sql import get_query_sql
from tests.books import MULTI
from tests.support import assert_matches_sql, collect_sorted_rows, stopping_at


def time_on_test_day(time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"2024-01-15 {time_of_day}")


def test_exhausting_credit_suspends_service_and_later_hours_are_still_charged(
    books, store
):
    books.client(1, credit=20, rate=2)
    books.client(2, rate=None)
    books.account(1, "prepaid", link={"last_check": time_on_test_day("03:10")})
    books.account(2, "prepaid", client_id=2)
    for time_of_day, amount in {
        "02:09": 50,
        "02:10": 4,
        "03:30": 6,
        "04:30": 1,
        "07:15": 50,
    }.items():
        books.record(time_on_test_day(time_of_day), amount, cloud_user_id=1)
    tables = books.tables()

    entries_df = meter_prepaid(
        tables, store, time_on_test_day("07:30"), terminate_after_days=3
    )
    assert collect_sorted_rows(
        entries_df, "window_start", "amount", "balance", "suspends"
    ) == [
        (time_on_test_day("02:10"), -8, 12, False),
        (time_on_test_day("03:10"), -12, 0, True),
        (time_on_test_day("04:10"), -2, -2, False),
    ]
    assert meter_prepaid(
        tables, store, time_on_test_day("07:30"), terminate_after_days=3
    ).isEmpty()

    assert collect_sorted_rows(store.read(CREDIT_ENTRIES), "description")[0] == (
        "Hourly bill user #1 | Period: 2024-01-15 02:10:00 - 2024-01-15 03:10:00 | Billed 15/01/2024 07:30",
    )
    assert collect_sorted_rows(store.read(LEDGER), "cost") == [(1,), (4,), (6,)]
    assert collect_sorted_rows(store.read(CLIENT_CREDIT), "client_id", "balance") == [
        (1, -2)
    ]
    assert collect_sorted_rows(
        store.read(CHECKPOINTS), "cloud_user_id", "last_check"
    ) == [(1, time_on_test_day("07:10"))]
    assert collect_sorted_rows(store.read(jobs.UNRATED_ACCOUNTS), "link_id") == [(2,)]
    assert collect_sorted_rows(store.read(SUSPENSIONS), "service_id") == [(1,)]
    assert collect_sorted_rows(store.read(SERVICES), "status", "next_due_date") == [
        ("Active", None),
        ("Suspended", "2024-01-18"),
    ]


@pytest.mark.parametrize(
    "stop", [CREDIT_ENTRIES, CHECKPOINTS], ids=lambda table: table.name
)
def test_reprocessed_window_charges_only_the_delta_even_after_interrupted_run(
    books, store, stop
):
    books.account(1, "prepaid")
    books.account(2, "prepaid")
    books.record(
        time_on_test_day("04:30"),
        9,
        cloud_user_id=1,
        stored_at=time_on_test_day("06:45"),
    )
    books.record(time_on_test_day("05:30"), 2, cloud_user_id=1)
    books.record(
        time_on_test_day("05:40"),
        3,
        cloud_user_id=1,
        stored_at=time_on_test_day("06:45"),
    )
    books.record(time_on_test_day("05:30"), 7, cloud_user_id=2)
    books.record(
        time_on_test_day("05:30"),
        -7,
        cloud_user_id=2,
        stored_at=time_on_test_day("06:45"),
    )
    tables = books.tables()

    meter_prepaid(tables, store, time_on_test_day("06:30"))
    with stopping_at(store, stop):
        meter_prepaid(tables, store, time_on_test_day("07:30"))
    entries_df = meter_prepaid(tables, store, time_on_test_day("07:30"))
    assert collect_sorted_rows(entries_df, "link_id", "amount", "balance") == [
        (1, -3, 88),
        (2, 7, 95),
    ]
    assert collect_sorted_rows(
        store.read(LEDGER), "link_id", "window_start", "cost"
    ) == [(1, time_on_test_day("05:10"), 5)]
    raw_ledger_df = store.spark.read.parquet(f"{store.root}/{LEDGER.name}")
    assert collect_sorted_rows(raw_ledger_df.groupBy("link_id").sum("cost")) == [
        (1, 5),
        (2, 0),
    ]
    assert collect_sorted_rows(store.read(CREDIT_ENTRIES), "sum(amount)") == [(-5,)]
    assert collect_sorted_rows(store.read(CLIENT_CREDIT), "balance") == [(95,)]


def test_single_client_run_from_given_hour_skips_other_clients_and_includes_top_ups(
    books, store
):
    books.client(2)
    for account_id in (1, 2):
        books.account(account_id, "prepaid", client_id=account_id)
        books.record(time_on_test_day("01:30"), 1, cloud_user_id=account_id)
        books.record(
            time_on_test_day("01:30"),
            4,
            cloud_user_id=account_id,
            stored_at=time_on_test_day("07:00"),
        )
    meter_prepaid(books.tables(), store, time_on_test_day("06:30"))

    books.client(2, credit=150)
    meter_prepaid(
        books.tables(),
        store,
        time_on_test_day("07:30"),
        since=time_on_test_day("01:45"),
        client_id=2,
    )
    assert collect_sorted_rows(store.read(CLIENT_CREDIT), "client_id", "balance") == [
        (1, 99),
        (2, 145),
    ]
    assert collect_sorted_rows(store.read(CHECKPOINTS), "client_id", "last_check") == [
        (1, time_on_test_day("06:10")),
        (2, time_on_test_day("07:10")),
    ]


def test_relink_to_another_cloud_user_does_not_refund(books, store):
    books.account(1, "prepaid")
    books.record(time_on_test_day("05:30"), 2, cloud_user_id=1)
    books.record(time_on_test_day("06:30"), 3, cloud_user_id=9)
    meter_prepaid(books.tables(), store, time_on_test_day("06:30"))

    books.account(1, "prepaid", link={"cloud_user_id": 9})
    assert collect_sorted_rows(
        meter_prepaid(books.tables(), store, time_on_test_day("07:30")),
        "amount",
        "balance",
    ) == [(-3, 95)]
    assert jobs.backfill_ledger(
        books.tables(),
        store,
        time_on_test_day("08:00"),
        time_on_test_day("00:00"),
        time_on_test_day("08:00"),
    ).isEmpty()


def test_relink_within_organization_does_not_double_charge(books, store):
    books.account(1, "prepaid", product_id=MULTI)
    books.organization(5, users=[1, 9], pools=[50])
    for time_of_day in ("01:30", "05:30"):
        books.record(time_on_test_day(time_of_day), 30, vdc_id=50)
    meter_prepaid(books.tables(), store, time_on_test_day("06:30"))

    books.account(1, "prepaid", product_id=MULTI, link={"cloud_user_id": 9})
    assert meter_prepaid(books.tables(), store, time_on_test_day("07:30")).isEmpty()
    assert jobs.backfill_ledger(
        books.tables(),
        store,
        time_on_test_day("08:00"),
        time_on_test_day("00:00"),
        time_on_test_day("08:00"),
    ).isEmpty()
    assert collect_sorted_rows(store.read(CLIENT_CREDIT), "balance") == [(40,)]
    assert store.read(LEDGER).count() == 2 and store.read(SUSPENSIONS).isEmpty()


def test_new_link_to_metered_user_resumes_from_previous_checkpoint(books, store):
    books.account(1, "prepaid")
    for time_of_day, cost in {"05:30": 2, "06:30": 3}.items():
        books.record(time_on_test_day(time_of_day), cost, cloud_user_id=1)
    tables = books.tables()
    meter_prepaid(tables, store, time_on_test_day("06:30"))
    new_link_tables = tables.replace(
        account_links=tables.account_links.withColumn("link_id", lit(2))
    )
    assert collect_sorted_rows(
        meter_prepaid(new_link_tables, store, time_on_test_day("07:30")),
        "link_id",
        "amount",
    ) == [(2, -3)]


def test_hourly_run_preserves_earlier_ledger_files_and_other_clients_reports(
    books, store
):
    books.client(2, rate=None)
    books.account(1, "prepaid")
    books.account(2, "prepaid", client_id=2)
    for time_of_day in ("04:30", "05:30", "06:30"):
        books.record(time_on_test_day(time_of_day), 1, cloud_user_id=1)
    books.record(
        time_on_test_day("05:30"),
        4,
        cloud_user_id=1,
        stored_at=time_on_test_day("07:00"),
    )
    tables = books.tables()
    meter_prepaid(tables, store, time_on_test_day("05:30"))
    first_run_files = set(store.read(LEDGER).inputFiles())
    for time_of_day in ("06:30", "07:30"):
        meter_prepaid(tables, store, time_on_test_day(time_of_day), client_id=1)
    assert collect_sorted_rows(store.read(LEDGER), "cost") == [(1,), (1,), (5,)]
    assert first_run_files < set(store.read(LEDGER).inputFiles())
    assert collect_sorted_rows(store.read(jobs.UNRATED_ACCOUNTS), "link_id") == [
        (2,)
    ] and not store.has(SERVICES)


def test_backfill_inserts_updates_and_deletes_within_range_idempotently(books, store):
    books.account(1, "prepaid")
    late_record_kwargs = {"cloud_user_id": 1, "stored_at": "2024-01-20"}
    for time_of_day, on_time_cost, late_cost in (
        ("01:30", 1, 1),
        ("02:30", 0, 4),
        ("03:30", 2, 3),
        ("04:30", 6, -6),
        ("05:30", 1, 1),
    ):
        books.record(time_on_test_day(time_of_day), on_time_cost, cloud_user_id=1)
        books.record(time_on_test_day(time_of_day), late_cost, **late_record_kwargs)
    tables = books.tables()
    meter_prepaid(tables, store, time_on_test_day("09:00"))

    corrections_df = jobs.backfill_ledger(
        tables,
        store,
        utc("2024-01-21"),
        time_on_test_day("02:00"),
        time_on_test_day("05:00"),
    )
    assert collect_sorted_rows(corrections_df, "change_kind", "amount") == [
        ("delete", 6),
        ("insert", -4),
        ("update", -3),
    ]
    assert jobs.backfill_ledger(
        tables,
        store,
        utc("2024-01-22"),
        time_on_test_day("02:00"),
        time_on_test_day("05:00"),
    ).isEmpty()
    assert [
        cost
        for _, cost in collect_sorted_rows(store.read(LEDGER), "window_start", "cost")
    ] == [1, 4, 5, 1]
    assert collect_sorted_rows(store.read(CLIENT_CREDIT), "balance") == [(89,)]


def test_fetch_checkpoints_stop_at_gap_and_resume_once_filled(books, store):
    def add_reply(start, end, **overrides):
        books.reply(
            1,
            {"user_stat": {}},
            period_start=time_on_test_day(start),
            period_end=time_on_test_day(end),
            **overrides,
        )

    books.account(1, "prepaid", link={"last_check": time_on_test_day("02:10")})
    add_reply("01:10", "02:10")
    add_reply("02:10", "03:10")
    add_reply("03:10", "04:10", http_code=None)
    add_reply("04:10", "05:10")
    progress_df = jobs.advance_fetch_checkpoints(
        books.tables(), store, time_on_test_day("09:00")
    )
    assert collect_sorted_rows(
        progress_df, "windows_read", "stranded", "new_check"
    ) == [(2, 1, time_on_test_day("03:10"))]

    add_reply("03:10", "04:10")
    jobs.advance_fetch_checkpoints(books.tables(), store, time_on_test_day("09:00"))
    assert collect_sorted_rows(store.read(jobs.FETCH_CHECKPOINTS)) == [
        (1, 1, 1, time_on_test_day("05:10"))
    ]


def test_fetched_hours_are_charged_once_and_only_up_to_first_gap(books, store):
    def add_reply(start, end, cost):
        books.reply(
            1,
            {"user_stat": {"total_cost": cost}},
            period_start=time_on_test_day(start),
            period_end=time_on_test_day(end),
        )

    books.account(1, "prepaid", link={"last_check": time_on_test_day("02:10")})
    add_reply("01:10", "02:10", 1)
    add_reply("03:10", "04:10", 4)
    assert collect_sorted_rows(
        jobs.meter_fetched_hours(books.tables(), store, time_on_test_day("09:00")),
        "amount",
    ) == [(-1,)]

    add_reply("02:10", "03:10", 2)
    entries_df = jobs.meter_fetched_hours(
        books.tables(), store, time_on_test_day("10:00")
    )
    assert collect_sorted_rows(entries_df, "amount", "balance") == [(-4, 93), (-2, 97)]
    assert collect_sorted_rows(store.read(CHECKPOINTS), "last_check") == [
        (time_on_test_day("04:10"),)
    ]


def test_incremental_runs_match_single_run_without_late_records(spark, awkward, store):
    tables = awkward.replace(
        usage_records=awkward.usage_records.where("stored_at <= stat_time")
    )
    single_run_store = Store.temporary(spark)
    meter_prepaid(tables, single_run_store, utc("2024-01-31 01:00"))
    for run_at in ("2024-01-17 12:30", "2024-01-31 01:00"):
        meter_prepaid(tables, store, utc(run_at))
    for table in (LEDGER, CLIENT_CREDIT, CHECKPOINTS):
        assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(
            single_run_store.read(table)
        )


def test_balances_are_correct_when_client_spans_multiple_blocks(
    spark, awkward, like_a_cluster
):
    entries_df = prepaid_hourly_metering(spark, awkward.folder)
    assert_matches_sql(
        entries_df, awkward.folder, get_query_sql("prepaid_hourly_metering")
    )
