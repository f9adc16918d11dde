"""Skew-tolerant aggregations and joins, for data in which one hot key holds a large share of the rows.

The billing jobs' only broadcast hints are in ``narrowed_to``, guarded by a count, and in ``bloom_prefilter``, where
the size is bounded. Elsewhere Spark broadcasts a side if it is below the session's threshold, and otherwise shuffles
and splits the skewed partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from meterbook.sources.scratch import materialize

MAX_BROADCAST_KEYS = 500_000
FAN_OUT_TILE_SIZE = 512
BLOOM_FILTER_WORDS = 2**18


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key. Unlike a ranking window, this pre-aggregates hot keys before the shuffle."""
    return _pick_per_key(rows, keys, order_by, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key."""
    return _pick_per_key(rows, keys, order_by, max_by)


def _pick_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    sort_key = order_by[0] if len(order_by) == 1 else struct(*order_by)
    aggregates = [
        agg_func(name, sort_key).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*aggregates)


def skew_join(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with a possibly skewed key to a summary that was just aggregated or joined on the same key.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle. A plain
    join would reuse the summary's partitioning and process the entire hot key in one task.
    """
    return rows.join(summary.hint("rebalance"), list(on), how)


def semi_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``. Tolerates skew on both sides."""
    return skew_join(rows, other.select(*on).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``. Tolerates skew on both sides."""
    return skew_join(rows, other.select(*on).distinct(), on, "left_anti")


def add_match_flag(
    rows: DataFrame, other: DataFrame, on: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``other``."""
    flagged_keys = other.select(*on).distinct().withColumn(flag_col, lit(True))
    return skew_join(rows, flagged_keys, on).fillna(False, [flag_col])


def narrowed_to(
    rows: DataFrame,
    wanted: DataFrame,
    on: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
    time: str | None = None,
) -> DataFrame:
    """Prefilter rows to the ``wanted`` keys with a broadcast semi join; a no-op if there are more than ``max_keys``.

    With ``time``, that column must also lie in the key's [``range_start``, ``range_end``); a null end is unbounded.
    This is only an optimization ahead of a shuffle. A downstream join on the same keys must do the exact filtering.
    """
    columns = [*on, "range_start", "range_end"] if time else on
    keys = wanted.select(*[col(name).alias(f"wanted_{name}") for name in columns])
    conditions = [f"{name} = wanted_{name}" for name in on]
    if time:
        conditions.append(
            f"{time} >= wanted_range_start AND nvl({time} < wanted_range_end, true)"
        )
    if keys.count() > max_keys:
        return rows
    return rows.join(broadcast(keys), expr(" AND ".join(conditions)), "left_semi")


def bloom_prefilter(
    rows: DataFrame,
    wanted: DataFrame,
    on: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Prefilter rows at the scan with a Bloom filter of any number of ``wanted`` keys. The key types must match.

    Each wanted key sets one bit in a bitmap of ``num_words`` 64-bit words. There are no false negatives; by default,
    two million keys give a false positive rate of about 1/9. A downstream join must do the exact filtering.
    """
    bit_index = pmod(xxhash64(*on), lit(64 * num_words))
    word_index = shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_offset)
    bloom_filter = wanted.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(mask).alias("sieve_bits")
    )
    is_bit_set = (word_index == col("sieve_word")) & (
        bit_get("sieve_bits", bit_offset) == 1
    )
    return rows.join(broadcast(bloom_filter), is_bit_set, "left_semi")


def filter_by_keys(rows: DataFrame, wanted: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in the materialized table ``wanted``, avoiding a shuffle if it is small."""
    prefiltered = narrowed_to(rows, wanted, on)
    return (
        semi_join(rows, wanted, on).select(rows.columns)
        if prefiltered is rows
        else prefiltered
    )


def fan_out_join(
    rows: DataFrame,
    members: DataFrame,
    on: Sequence[str],
    keep_unmatched: bool = False,
    tile: int = FAN_OUT_TILE_SIZE,
) -> DataFrame:
    """Join each row to every member of its group, salting the keys with a large many-to-many output.

    Spark detects skew by input size and would miss a join whose output explodes. So the rows per key are
    counted first, and any key that would produce more than ``tile`` squared rows is salted on both sides
    into tiles of about that size, which are distributed across all tasks.
    """
    how = "left" if keep_unmatched else "inner"
    keys = (
        rows.selectExpr(*on, "true AS is_row")
        .union(members.selectExpr(*on, "false"))
        .dropna()
    )
    counts = keys.groupBy(*on).agg(
        expr("count_if(is_row) AS n"), expr("count_if(NOT is_row) AS m")
    )
    hot_keys = counts.where(f"double(n) * m > {tile * tile}")
    if hot_keys.isEmpty():
        return rows.join(members, list(on), how)
    hot_keys = materialize(
        hot_keys.selectExpr(
            *on, f"ceil(n / {tile}) AS row_salts", f"ceil(m / {tile}) AS member_salts"
        )
    )

    def add_salts(
        df: DataFrame, hashed_salt_col: str, exploded_salt_col: str
    ) -> DataFrame:
        return (
            df.join(hot_keys, list(on), "left")
            .withColumn(
                hashed_salt_col,
                pmod(xxhash64(*df.columns), expr(f"coalesce({hashed_salt_col}s, 1)")),
            )
            .withColumn(
                exploded_salt_col,
                expr(f"explode(sequence(0, coalesce({exploded_salt_col}s, 1) - 1))"),
            )
        )

    salted_key = [*on, "row_salt", "member_salt"]
    # An explicit partition count stops AQE from coalescing the tiles because their input is small.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = add_salts(rows, "row_salt", "member_salt").repartition(
        num_partitions, *salted_key
    )
    right = add_salts(members, "member_salt", "row_salt").drop(
        "row_salts", "member_salts"
    )
    joined = left.join(
        right.withColumn("matched", lit(True)).hint("merge"), salted_key, how
    )
    # A tile of a salted key may have no members, which does not mean that its rows are unmatched.
    return joined.where("matched OR row_salts IS NULL").drop(
        "matched", "row_salts", "member_salts", *salted_key[-2:]
    )


def collect_sorted(
    rows: DataFrame, keys: Sequence[str], item: Column, output_col: str
) -> DataFrame:
    """Collect each key's items into a sorted array named ``output_col``, for writing one document per key."""
    return rows.groupBy(*keys).agg(sort_array(collect_list(item)).alias(output_col))
