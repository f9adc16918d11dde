"""Cluster accounts by their weekly usage pattern, as a basis for designing plans."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    unix_seconds,
    weekday,
)

from meterbook.functions.money import signed_amount
from meterbook.functions.times import DAY_SECONDS, utc_date
from meterbook.operators.accounts import billable_accounts
from meterbook.operators.usage import aggregate_account_usage
from meterbook.session import run_concurrently
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables

SEGMENTS = Output("usage_segments")
ACCOUNT_SEGMENTS = Output("account_segments")

BLOCKS_PER_DAY = 6
BLOCKS = 2 * BLOCKS_PER_DAY
SATURDAY = 5


def build_usage_profiles(tables: Tables, min_records: int = 10) -> DataFrame:
    """Build a usage ``profile`` for each account with at least ``min_records`` charge records.

    A profile holds the share of records in each four-hour UTC block, for weekdays and then weekends.
    """
    block_of_day = floor(
        pmod(unix_seconds("stat_time"), lit(DAY_SECONDS)) * BLOCKS_PER_DAY / DAY_SECONDS
    )
    is_weekend = weekday(utc_date("stat_time")) >= SATURDAY
    group_by = {"block": block_of_day + is_weekend.cast("int") * BLOCKS_PER_DAY}
    charges = tables.usage_records.where(isnotnull("stat_time") & (signed_amount() > 0))
    block_usage = aggregate_account_usage(
        billable_accounts(tables), charges, tables.cloud_objects, group_by
    )
    shares = [
        expr(f"sum(if(block = {block}, records, 0)) / sum(records)")
        for block in range(BLOCKS)
    ]
    profiles = block_usage.groupBy("link_id").agg(
        F.sum("records").alias("records"), array(*shares).alias("profile")
    )
    return profiles.where(col("records") >= min_records)


def segment_accounts(
    profiles: DataFrame, store: Store, num_segments: int = 4, restarts: int = 3
) -> DataFrame:
    """Assign each profile a ``segment`` using k-means, and write each segment's centroid and size.

    K-means can converge to a poor local optimum, so the best of several seeded runs is kept.
    """
    points = materialize(profiles).withColumn("features", array_to_vector("profile"))
    if points.select("profile").distinct().limit(2).count() < 2:
        assigned = points.withColumn("segment", lit(0))
    else:
        estimators = [
            KMeans(k=num_segments, seed=seed, maxIter=100, predictionCol="segment")
            for seed in range(restarts)
        ]
        models = run_concurrently(
            store.spark, *[partial(estimator.fit, points) for estimator in estimators]
        )
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )

    centroid = array(*[avg(col("profile")[block]) for block in range(BLOCKS)])
    with store.transaction():
        assigned = store.replace(ACCOUNT_SEGMENTS, assigned.drop("features"))
        store.replace(
            SEGMENTS,
            assigned.groupBy("segment").agg(
                centroid.alias("centre"), count("*").alias("accounts")
            ),
        )
    return store.last_written(ACCOUNT_SEGMENTS)
