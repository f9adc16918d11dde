"""Compare skew-handling operators with brute-force results, with Spark configured to treat tables as large."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from meterbook.operators import keyed, usage
from meterbook.operators.accounts import build_accounts
from meterbook.operators.graph import find_connected_components, build_star_edges
from meterbook.operators.ordered import add_row_number, add_running_aggregates
from meterbook.sources.scratch import materialize
from tests.support import (
    reference_connected_components,
    get_executed_plan,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 in a third of the rows and null in a tenth. Values use all 17 decimal places."""
    return spark.range(6000, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 100 + 1 END AS key",
        "CAST(if(id % 11 = 0, NULL, hash(id) * 0.00000000000000001BD) AS DECIMAL(37,17)) AS value",
    )


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_window_functions(skewed, include_current):
    window = Window.partitionBy("key").orderBy(desc("id"))
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    aggregates = {
        "sum": (F.sum, col("value")),
        "min": (F.min, col("value")),
        "max": (F.max, col("value")),
    }
    expected_df = skewed.withColumns(
        {
            name: agg_fn(column).over(window)
            for name, (agg_fn, column) in aggregates.items()
        }
    )
    assert collect_sorted_rows(
        add_running_aggregates(
            skewed, ["key"], [desc("id")], aggregates, include_current
        )
    ) == collect_sorted_rows(expected_df)


def test_add_row_number_splits_hot_key_across_partitions(skewed):
    hot_key_df = (
        add_row_number(skewed, ["key"], ["id"], "n")
        .withColumn("task", spark_partition_id())
        .where("key = 0")
    )
    row_numbers, partition_ids = zip(*collect_sorted_rows(hot_key_df, "n", "task"))
    assert row_numbers == tuple(range(1, 2001)) and len(set(partition_ids)) > 1


def test_skew_join_enables_aqe_skew_handling_unlike_plain_join(skewed):
    counts_df = skewed.groupBy("key").agg(count("*").alias("rows"))
    assert "skew=true" in get_executed_plan(keyed.skew_join(skewed, counts_df, ["key"]))
    assert "skew=true" not in get_executed_plan(skewed.join(counts_df, "key", "left"))


@pytest.mark.parametrize("max_keys, rows", [(5, 5), (4, 6000)])
def test_keys_are_broadcast_only_within_max_keys(spark, skewed, max_keys, rows):
    filtered_df = keyed.narrowed_to(skewed, spark.range(5), ["id"], max_keys)
    assert filtered_df.count() == rows and (
        "Broadcast" in get_executed_plan(filtered_df)
    ) == (rows == 5)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_matches_plain_join_and_splits_hot_key(spark, how):
    left_df = spark.range(90).selectExpr(
        "id AS row", "CASE WHEN id < 60 THEN 0 WHEN id < 85 THEN id END AS key"
    )
    members_df = spark.range(70).selectExpr(
        "id AS member", "CASE WHEN id < 50 THEN 0 WHEN id < 68 THEN id END AS key"
    )
    joined_df = keyed.fan_out_join(
        left_df, members_df, ["key"], keep_unmatched=how == "left", tile=2
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(members_df, "key", how)
    )
    assert max(
        collect_sorted_rows(joined_df.groupBy(spark_partition_id()).count(), "count")
    ) < (3000 / 4,)


def test_salting_preserves_hourly_usage_of_widely_shared_organization(awkward):
    objects_df = awkward.cloud_objects
    accounts_df = materialize(
        usage.add_holder(build_accounts(awkward), objects_df).select(
            "link_id", *usage.HOLDER_KEY
        )
    )
    unsalted_df, salted_df = (
        usage.hourly_usage(accounts_df, awkward.usage_records, objects_df, threshold)
        for threshold in (999, 3)
    )
    assert "salt" in get_executed_plan(salted_df) and collect_sorted_rows(
        salted_df
    ) == collect_sorted_rows(unsalted_df)


def test_collect_sorted_returns_one_ordered_array_per_key(skewed):
    collected_df = keyed.collect_sorted(
        skewed.where("key = 0"), ["key"], col("id"), "ids"
    )
    assert collect_sorted_rows(collected_df) == [(0, list(range(0, 6000, 3)))]


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = random.Random(1)
    chain = [(node + step, f"link {node}") for node in range(300) for step in (0, 1)]
    star = [(node, "star") for node in range(1000, 1400)]
    random_memberships = [
        (rng.randrange(-500, 0), f"tie {rng.randrange(300)}") for _ in range(500)
    ]
    memberships = chain + star + random_memberships

    labels_df = find_connected_components(
        build_star_edges(spark.createDataFrame(memberships, "node BIGINT, tie STRING"))
    )
    assert reference_connected_components(collect_sorted_rows(labels_df)) == {
        nodes for nodes in reference_connected_components(memberships) if len(nodes) > 1
    }
