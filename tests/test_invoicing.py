from datetime import date

from meterbook.functions.labels import Wording
from meterbook.functions.periods import utc
from meterbook.plans import invoicing as jobs
from meterbook.queries.sql import get_query_sql
from tests.books import MULTI, SINGLE
from tests.support import collect_sorted_rows, collect_sql_rows, stopping_at

RUN_AT = utc("2024-02-01 01:00")
STATISTICS = {
    "user_stat": {
        "user_id": 7,
        "currency_code": "ZZA",
        "vm_cost": 80.0,
        "backup_cost": 20.0,
        "template_cost": 0.0,
        "brand_new_cost": 1e-3,
        "user_resources_cost": 20.0,
        "total_cost": 100.0,
        "total_discount_due_to_free": 10.0,
        "total_cost_with_discount": 90.0,
    }
}


def test_invoice_has_header_item_description_and_unconverted_base_amount(books, store):
    books.client(1, rate="1.25", country_code="QA")
    books.product(SINGLE, due_days="10", taxable="on")
    books.put("tax_rules", rule_id=1, tax_level=1, country_code="QA", tax_rate=19)
    books.account(7)
    books.reply(7, STATISTICS)
    jobs.invoice_month(books.tables(), store, RUN_AT)

    header = collect_sorted_rows(
        store.read(jobs.HEADERS),
        "invoice_date",
        "due_date",
        "payment_method",
        "tax_rate",
    )
    assert header == [(date(2024, 2, 1), date(2024, 2, 11), "card", 19)]
    assert collect_sorted_rows(store.read(jobs.BASE_AMOUNTS), "base_amount") == [(90,)]
    ((*item, description),) = collect_sorted_rows(
        store.read(jobs.ITEMS),
        "service_id",
        "item_type",
        "amount",
        "taxed",
        "description",
    )
    assert item == [7, "cloud", 112.5, True]
    assert description.split("\n") == [
        "Product: Plan",
        "Period: 2024-01-01 00:00 - 2024-02-01 00:00 UTC",
        "Virtual Servers Cost: 100",
        "Backups Cost: 25",
        "brand_new_cost: 0.00125",
        "Total Cost: 125",
        "total_discount_due_to_free: 12.5",
        "total_cost_with_discount: 112.5",
    ]


def test_held_accounts_are_reported_and_billed_later_without_duplicates(books, store):
    books.client(2, rate=None)
    books.account(1)
    books.account(2, client_id=2)
    books.account(3)
    books.account(4)
    books.reply(1, STATISTICS)
    books.reply(2, STATISTICS)
    books.reply(3, None, http_code=503)
    books.reply(4, {"user_stat": {"total_cost": -5}})
    tables = books.tables()
    with stopping_at(store, jobs.BASE_AMOUNTS):
        jobs.invoice_month(tables, store, RUN_AT)
    assert collect_sorted_rows(
        jobs.invoice_month(tables, store, RUN_AT), "link_id"
    ) == [(1,)]
    assert collect_sorted_rows(
        store.read(jobs.HELD_ACCOUNTS), "link_id", "hold_reason"
    ) == [(2, "no_rate"), (3, "no_answer")]

    books.reply(3, STATISTICS)
    assert collect_sorted_rows(
        jobs.invoice_month(books.tables(), store, utc("2024-02-02")), "link_id"
    ) == [(3,)]
    assert [
        store.read(table).count()
        for table in (jobs.HEADERS, jobs.ITEMS, jobs.BASE_AMOUNTS)
    ] == [2, 2, 2]


def test_single_client_preview_does_not_write_invoice_tables(books, store):
    books.client(2)
    books.account(1)
    books.account(2, client_id=2, product_id=MULTI)
    books.organization(5, users=[2], pools=[])
    books.reply(1, STATISTICS)
    books.bills(5, (2, 9), (1, 7.25), (1, 8))
    previews_df = jobs.preview_invoices(
        books.tables(), store, RUN_AT, client_id=2, labels={"vdcs": "Pools"}
    )

    ((link_id, description),) = collect_sorted_rows(
        previews_df, "link_id", "description"
    )
    assert link_id == 2 and description.endswith("\ntotal_cost: 7.25\nPools: 7.25")
    assert all(path.endswith(".json") for path in previews_df.inputFiles())
    assert not any(
        store.has(table) for table in (jobs.HEADERS, jobs.ITEMS, jobs.BASE_AMOUNTS)
    )


def make_metered_tables(books):
    books.account(1)
    books.account(2, product_id=MULTI)
    books.organization(5, users=[2], pools=[10, 9, 11])
    for stat_time in ("2024-01-15 12:00", "2024-01-31 12:00"):
        books.record(stat_time, 3, cloud_user_id=1)
        books.record(stat_time, 1, cloud_user_id=1, metric="vm_discount_due_to_free")
        books.record(stat_time, 2, vdc_id=9)
        books.record(stat_time, 4, vdc_id=10)
    books.record("2024-01-15 12:00", 50, cloud_user_id=1, server_id=2)
    return books.tables()


def test_invoice_range_itemizes_metrics_and_pools_and_is_idempotent(books, store):
    tables = make_metered_tables(books)
    range_kwargs = {
        "zone": "Asia/Kathmandu",
        "since": "2024-01-10 00:00",
        "till": "2024-01-31 23:00",
        "labels": {},
    }
    jobs.invoice_range(tables, store, RUN_AT, **range_kwargs)
    assert jobs.invoice_range(tables, store, RUN_AT, **range_kwargs).isEmpty()

    prefix = "Product: Plan\nPeriod: 2024-01-10 00:00 - 2024-01-31 23:00 UTC+5.75\n"
    totals = "total_cost: 6\ntotal_discount_due_to_free: 2\ntotal_cost_with_discount: 4"
    assert collect_sorted_rows(
        store.read(jobs.ITEMS), "service_id", "amount", "description"
    ) == [
        (1, 4, f"{prefix}vm_cost: 6\nvm_discount_due_to_free: 2\n{totals}"),
        (2, 6, f"{prefix}total_cost: 6\nvdcs9: 2\nvdcs10: 4"),
    ]


def test_single_client_range_preview_matches_filtered_full_preview(awkward, store):
    client_service_ids = {
        service_id
        for (service_id,) in collect_sorted_rows(
            awkward.services.where("client_id = 1"), "service_id"
        )
    }
    all_previews = collect_sql_rows(
        awkward.folder, get_query_sql("range_invoice_preview")
    )
    previews = collect_sorted_rows(
        jobs.preview_invoices(
            awkward, store, RUN_AT, since="2024-01-10 00:00", client_id=1, labels={}
        )
    )
    assert previews and previews == [
        row for row in all_previews if row[1] in client_service_ids
    ]


def test_reversed_date_range_creates_no_invoices(books, store):
    reversed_range = {"since": "2024-01-31 00:00", "till": "2024-01-01 00:00"}
    assert jobs.invoice_range(
        make_metered_tables(books), store, RUN_AT, **reversed_range
    ).isEmpty()


def test_invoice_uses_custom_description_format(books, store):
    books.account(1)
    books.reply(1, {"user_stat": {"total_cost": 3}})
    description_format = Wording(
        product="Produkt: ", period="Zeitraum: ", time_format="%d.%m.%Y"
    )
    invoices_df = jobs.invoice_month(
        books.tables(),
        store,
        RUN_AT,
        labels={"total_cost": "Summe"},
        wording=description_format,
    )
    assert collect_sorted_rows(invoices_df, "description") == [
        ("Produkt: Plan\nZeitraum: 01.01.2024 - 01.02.2024 UTC\nSumme: 3",)
    ]


def test_run_overwrites_holds_only_for_its_client_and_period(books, store):
    books.client(2)
    books.account(1)
    books.account(2, client_id=2)
    jobs.invoice_month(books.tables(), store, utc("2024-01-01 01:00"), client_id=1)
    jobs.invoice_month(books.tables(), store, RUN_AT)
    books.reply(1, STATISTICS)
    jobs.invoice_month(books.tables(), store, RUN_AT, client_id=1)
    held_accounts = collect_sorted_rows(
        store.read(jobs.HELD_ACCOUNTS), "link_id", "period_end"
    )
    assert [(link_id, period_end.month) for link_id, period_end in held_accounts] == [
        (1, 1),
        (2, 2),
    ]


def test_roster_is_exported_in_billing_order(awkward, store, like_a_cluster):
    exported_df = jobs.export_roster(
        awkward, store, billing_type="prepaid", client_id=1
    )
    position_cols = ("_metadata.file_name", "_metadata.row_index")
    parquet_df = awkward.spark.read.parquet(*exported_df.inputFiles())
    rows = [
        row[2:]
        for row in collect_sorted_rows(
            parquet_df,
            *position_cols,
            "cloud_user_id",
            "server_id",
            "client_id",
            "billing_type",
        )
    ]
    assert (
        len(rows) > 5
        and rows == sorted(rows)
        and {row[2:] for row in rows} == {(1, "prepaid")}
    )
