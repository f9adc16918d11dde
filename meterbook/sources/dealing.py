"""Repartitioning that lets a single shuffle serve both merging by key and writing by date."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, floor, pmod, xxhash64

# Holds each row's assigned partition id. The store writes DataFrames with this column without repartitioning them.
TASK_COLUMN = "dealt_to_task"
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 250_000
NULL_DAY_NUMBER = 2**32


def day_number(date: str) -> str:
    """Return a SQL expression for the date's days since the epoch, or ``NULL_DAY_NUMBER`` if it is null."""
    return f"nvl(bigint(unix_date({date})), {NULL_DAY_NUMBER})"


def count_rows_per_date(df: DataFrame, *date_cols: str) -> list[Counter[int]]:
    """Count rows per ``day_number`` for each date column, in a single scan."""
    day_numbers = df.selectExpr(
        f"posexplode(array({', '.join(map(day_number, date_cols))})) AS (which, day)"
    )
    counts = [Counter() for _ in date_cols]
    for col_index, day, count in day_numbers.groupBy("which", "day").count().collect():
        counts[col_index][day] = count
    return counts


def repartition_by_date(
    df: DataFrame,
    date: str,
    key: Sequence[str],
    max_task_rows: int = MAX_TASK_ROWS,
    counts: Counter[int] | None = None,
) -> DataFrame:
    """Repartition by date, splitting large dates across partitions by a hash of the key.

    Each partition holds few dates, and rows with the same date and key land in the same partition.

    The rows are counted first, so ``df`` should be cheap to scan. Larger inputs then produce more partitions
    rather than larger ones. Grouping by ``TASK_COLUMN`` and other columns needs no additional shuffle and avoids
    partial hash aggregation before this one, which would only spill for nearly unique keys.

    Pass ``counts`` to skip the counting pass. It must come from ``count_rows_per_date`` on ``df`` or a superset of it.
    """
    day_expr = day_number(date)
    day_counts = (
        df.groupBy(expr(day_expr)).count().collect()
        if counts is None
        else counts.items()
    )
    counts = dict(sorted(day_counts)) or {0: 1}
    *offsets, total_rows = accumulate(counts.values(), initial=0)
    partition_size = min(
        max(
            total_rows // df.sparkSession.sparkContext.defaultParallelism + 1,
            MIN_TASK_ROWS,
        ),
        max_task_rows,
    )
    map_entries = ", ".join(
        f"{day}L, array({offset}L, {count}L)"
        for (day, count), offset in zip(counts.items(), offsets)
    )
    offset_and_count = expr(f"map({map_entries})[{day_expr}]")
    partition_id = floor(
        (offset_and_count[0] + pmod(xxhash64(*key), offset_and_count[1]))
        / partition_size
    ).cast("int")
    return df.withColumn(TASK_COLUMN, partition_id).repartitionById(
        (total_rows - 1) // partition_size + 1, TASK_COLUMN
    )
