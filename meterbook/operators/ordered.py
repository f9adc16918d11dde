"""Running totals over groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from meterbook.sources.scratch import materialize

AggregateSpec = tuple[Callable[[str], Column], Column]

# Conservative row size estimate, used to convert the session's advisory partition size to a row count.
ROW_BYTES = 512


def add_running_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, AggregateSpec],
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates per group, like a cumulative window, without sorting a large group in one task.

    ``aggregates`` maps each new column to ``F.sum``, ``F.min`` or ``F.max`` and its input expression, whose type
    is preserved. Groups that fit in a partition use a regular window. Larger ones are range-partitioned into blocks.
    """
    inputs_df = df.withColumns({name: value for name, (_, value) in aggregates.items()})
    frame = (Window.unboundedPreceding, 0 if include_current else -1)

    def build_window_exprs(window: WindowSpec) -> dict[str, Column]:
        return {
            n: agg_fn(n).over(window).cast(inputs_df.schema[n].dataType)
            for n, (agg_fn, _) in aggregates.items()
        }

    def aggregate_by_group(groups: DataFrame) -> DataFrame:
        return groups.withColumns(
            build_window_exprs(
                Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(*frame)
            )
        )

    def aggregate_by_block(groups: DataFrame) -> DataFrame:
        """Aggregate in evenly sized sorted blocks, seeding each with a carry row that summarizes any earlier blocks."""
        # Range boundaries are sampled, so materialize the blocks to give both branches the same boundaries.
        blocks = materialize(
            groups.repartitionByRange(*partition_by, *order_by).withColumn(
                "block", spark_partition_id()
            )
        )
        cross_block_window = Window.partitionBy(*partition_by).orderBy("block")
        carry_exprs = build_window_exprs(
            cross_block_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_rows = (
            blocks.groupBy(*partition_by, "block")
            .agg(
                *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()]
            )
            .withColumns(
                carry_exprs | {"is_carry": row_number().over(cross_block_window) > 1}
            )
            .where("is_carry")
        )
        block_window = Window.partitionBy(*partition_by, "block").orderBy(
            desc_nulls_last("is_carry"), *order_by
        )
        return (
            blocks.unionByName(carry_rows, allowMissingColumns=True)
            .withColumns(build_window_exprs(block_window.rowsBetween(*frame)))
            .where("is_carry IS NULL")
            .drop("block", "is_carry")
        )

    group_hash = xxhash64(lit(0), *partition_by)
    large_groups = (
        df.groupBy(group_hash.alias("large_group"))
        .count()
        .where(col("count") > _get_rows_per_partition(df))
        .drop("count")
    )
    if large_groups.isEmpty():
        return aggregate_by_group(inputs_df)
    large_groups = materialize(large_groups)
    is_large = group_hash == col("large_group")
    return aggregate_by_group(
        inputs_df.join(large_groups, is_large, "left_anti")
    ).union(aggregate_by_block(inputs_df.join(large_groups, is_large, "left_semi")))


def _get_rows_per_partition(df: DataFrame) -> int:
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
        // ROW_BYTES
    )


def add_row_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based BIGINT row number within each group."""
    return add_running_aggregates(
        df, partition_by, order_by, {output_col: (F.sum, lit(1).cast("bigint"))}
    )
