"""Tests for how much data a usage batch shuffles and reprocesses. All records are synthetic."""

import re
from datetime import date

from pyspark.sql.functions import count, count_distinct, lit, spark_partition_id

from meterbook.operators.keyed import bloom_prefilter
from meterbook.operators.usage import hourly_usage
from meterbook.plans.prepaid import prepaid_accounts
from meterbook.sources.dealing import repartition_by_date
from meterbook.sources.scratch import materialize
from meterbook.streaming.enforcement import _get_rows_to_replay
from meterbook.streaming.metering import meter_hourly_costs
from tests.books import MULTI
from tests.support import get_executed_plan, parse_test_time, collect_sorted_rows


def count_shuffles(df) -> int:
    return len(
        re.findall(
            r"[-+:] Exchange \(",
            get_executed_plan(df).partition("== Initial Plan ==")[0],
        )
    )


def test_partition_count_scales_with_rows_and_limits_dates_per_partition(spark):
    for total_rows in (4_000, 16_000):
        day_expr = "CASE WHEN id % 4 > 1 THEN DATE '2024-01-01' WHEN id % 4 = 1 THEN DATE '2024-01-02' END AS day"
        repartitioned_df = repartition_by_date(
            spark.range(total_rows).selectExpr("id", day_expr),
            "day",
            ["id"],
            max_task_rows=1_000,
        )
        partition_stats = collect_sorted_rows(
            repartitioned_df.groupBy(spark_partition_id()).agg(
                count("*"), count_distinct("day")
            )
        )
        assert (
            len(partition_stats) == total_rows // 1_000
            and sum(num_rows for _, num_rows, _ in partition_stats) == total_rows
        )
        assert all(
            num_rows < 1_200 and num_dates <= 1
            for _, num_rows, num_dates in partition_stats
        )


def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(spark):
    df = spark.range(10_000)
    keys_df = df.where("id % 10 = 0")
    assert (
        bloom_prefilter(df, keys_df, ["id"]).count() < 1_010
        and bloom_prefilter(df, keys_df.limit(0), ["id"]).isEmpty()
    )
    for num_words in (1, 64, 4096):
        assert (
            bloom_prefilter(df.union(df), keys_df, ["id"], num_words)
            .where("id % 10 = 0")
            .count()
            == 2_000
        )


def test_hourly_usage_aggregates_bloom_filtered_records_once(books):
    books.account(1, "prepaid")
    books.account(2, "prepaid", product_id=MULTI)
    books.account(3, "postpaid")
    books.organization(7, users=[2], pools=[1, 8])
    for owner_column, owner_id, amount in (
        ("cloud_user_id", 1, 1),
        ("vdc_id", 1, 2),
        ("vdc_id", 8, 4),
        ("cloud_user_id", 3, 8),
    ):
        books.record(parse_test_time("01-02 03:30"), amount, **{owner_column: owner_id})
        books.again("usage_records")
    tables = books.tables()
    hourly_df = hourly_usage(
        materialize(prepaid_accounts(tables)),
        tables.usage_records,
        tables.cloud_objects,
    )
    assert collect_sorted_rows(hourly_df, "link_id", "records", "cost") == [
        (1, 1, 1),
        (2, 2, 6),
    ]
    plan = get_executed_plan(hourly_df)
    assert "sieve_bits" in plan and not re.search(r"Keys \[4\]: \[owner_id", plan)


def test_replay_rows_are_materialized_and_empty_for_in_order_batch(spark):
    df = spark.range(6).selectExpr(
        "id", "id % 2 AS client_id", "timestamp_seconds(id) AS time"
    )
    df = materialize(df.withColumn("day", lit(date(1970, 1, 1))))
    for batch_filter, expected in (("id >= 4", []), ("id = 1", [(1,), (3,)])):
        replay_df = _get_rows_to_replay(
            df.where("id < 4"), df.where(batch_filter), "client_id"
        )
        assert collect_sorted_rows(replay_df, "id") == expected and not set(
            replay_df.inputFiles()
        ) & set(df.inputFiles())
