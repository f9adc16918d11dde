"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from pathlib import Path

import pytest

from meterbook.operators import receivables, replies, usage
from meterbook.plans.ingestion import import_usage
from meterbook.plans.invoicing import build_monthly_invoices
from meterbook.plans.prepaid import hours_to_fetch
from meterbook.plans.receivables import PAYMENT_POSTINGS
from meterbook.queries.calendar import CLOSING_TIME, JANUARY
from meterbook.reports import debts, spending
from meterbook.sources.indexes import lookup_input_rows
from meterbook.streaming.events import look_up_invoices
from tests.books import MULTI
from tests.support import get_executed_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

RECORD_SHUFFLE_PATTERN = r"hashpartitioning\([^)]*record_id"


def test_usage_aggregation_pushes_down_period_filter_and_prunes_columns(awkward):
    plan = get_executed_plan(
        usage.aggregate_billable_usage(awkward, JANUARY).select("link_id", "cost")
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(stat_time.*LessThan\(stat_time", plan
    )
    assert (
        "stored_at" not in plan and "vm_id" not in plan and "settings_json" not in plan
    )
    assert re.search(RECORD_SHUFFLE_PATTERN, plan)


def test_imported_usage_prunes_date_partitions_and_skips_deduplication(awkward, store):
    import_usage(awkward, store)
    raw_df, imported_df = (
        usage.aggregate_billable_usage(tables, JANUARY)
        .where("cost <> 0")
        .select("link_id", "cost")
        for tables in (awkward, awkward.updated_from(store))
    )
    plan = get_executed_plan(imported_df)
    assert re.search(r"PartitionFilters: .*stat_date", plan) and not re.search(
        RECORD_SHUFFLE_PATTERN, plan
    )
    assert collect_sorted_rows(imported_df) == collect_sorted_rows(raw_df)


def test_reply_filters_are_pushed_down_and_bodies_are_not_shuffled(awkward):
    plan = get_executed_plan(
        replies.get_latest_user_statistics(awkward.api_replies, JANUARY)
    )
    assert (
        "EqualTo(endpoint,user_statistics)" in plan and "EqualTo(period_start" in plan
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("body" in columns for columns in shuffle_inputs)


def test_fetch_planning_skips_replies_before_earliest_checkpoint(books):
    books.account(1, "prepaid", link={"last_check": "2024-01-30 06:10"})
    books.reply(
        1,
        {"user_stat": {}},
        period_start="2024-01-30 06:10",
        period_end="2024-01-30 07:10",
    )
    plan = get_executed_plan(hours_to_fetch(books.tables(), CLOSING_TIME))
    pushed_filters = re.findall(r"PushedFilters: (.*)\nReadSchema: .*body", plan)
    assert pushed_filters and all(
        "GreaterThanOrEqual(period_start,2024-01-30" in filters
        for filters in pushed_filters
    )


def test_payment_batch_filters_all_tables_before_shuffle(spark, books):
    for account_id in (1, 2):
        books.account(account_id, client_id=account_id)
        books.invoice(account_id, "Unpaid", client_id=account_id)
        paid_invoice_id = books.invoice(account_id, "Paid", client_id=account_id)
    batch_tables = receivables.tables_for_invoices(
        books.tables(), spark.sql(f"SELECT {paid_invoice_id}L AS invoice_id")
    )
    filtered_dfs = (
        batch_tables.services,
        batch_tables.account_links,
        batch_tables.invoices,
        batch_tables.invoice_items,
    )
    assert [df.count() for df in filtered_dfs] == [1, 1, 2, 2]
    assert not any("hashpartitioning" in get_executed_plan(df) for df in filtered_dfs)


def test_single_payment_reads_one_bucket_per_table_even_in_new_session(
    spark, books, store, settings
):
    # Spark prunes buckets either way, but the plan only reports it when the scan stays bucketed.
    settings({"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"})
    for account_id in range(1, 41):
        books.account(account_id, client_id=account_id)
        paid_invoice_id = books.invoice(account_id, "Paid", client_id=account_id)
    tables = books.tables()
    store.append(PAYMENT_POSTINGS, tables.invoices.select("invoice_id"))
    look_up_invoices(tables, store, [paid_invoice_id])
    index_paths = sorted(Path(store.root, "_indexes").iterdir())
    for index_path in index_paths:
        spark.sql(f"DROP TABLE {index_path.name}")

    batch_tables, history = look_up_invoices(
        tables.reloaded(), store, [paid_invoice_id]
    )
    for df in (
        batch_tables.invoice_items,
        batch_tables.invoices,
        batch_tables.services,
        batch_tables.account_links,
        history[PAYMENT_POSTINGS.name],
    ):
        assert (
            "SelectedBucketsCount: 1 out of 8" in get_executed_plan(df)
            and df.count() == 1
        )
    assert sorted(Path(store.root, "_indexes").iterdir()) == index_paths

    books.put("invoices", invoice_id=paid_invoice_id, status="Refunded")
    assert collect_sorted_rows(
        lookup_input_rows(
            books.tables(), store, "invoices", "invoice_id", [paid_invoice_id]
        ),
        "status",
    ) == [("Refunded",)]


def test_usage_batch_filters_tables_to_paying_accounts(books):
    for account_id in (1, 2, 3, 4):
        books.account(account_id, **{"product_id": MULTI} if account_id > 2 else {})
    books.organization(5, users=[3], pools=[50, 51])
    books.organization(6, users=[4], pools=[60])
    books.record("2024-01-10", 1, cloud_user_id=1, vdc_id=50)
    tables = books.tables()
    batch_tables = usage.narrow_tables_to_payers(tables, tables.usage_records)
    assert collect_sorted_rows(batch_tables.services, "service_id") == [(1,), (3,)]
    assert collect_sorted_rows(batch_tables.cloud_objects, "kind", "object_id") == [
        ("organization", 5),
        ("user", 3),
        ("vdc", 50),
    ]


def test_invoicing_avoids_broadcast_cross_join_python_udf_and_single_partition(awkward):
    plan = get_executed_plan(build_monthly_invoices(awkward, CLOSING_TIME))
    assert not re.search("Broadcast|Cartesian|EvalPython|SinglePartition", plan)


@pytest.mark.parametrize(
    "report",
    [lambda tables: spending.costliest_resources(tables, JANUARY), debts.review_sample],
)
def test_rankings_apply_window_group_limit_before_shuffle(awkward, report):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*Partial",
        get_executed_plan(report(awkward)),
    )
