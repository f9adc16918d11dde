"""DataFrame utilities shared by the corpus operators."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lag, xxhash64

from meterbook.operators.keyed import MAX_BROADCAST_KEYS
from meterbook.sources.scratch import create_scratch_folder, scratch_scope

# Word delimiters, written as the body of a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_lock = Lock()
_open_blocks = Counter()
_settings_before = {}


def text_column() -> Column:
    """Return ``text`` cast to string, which also handles columns that hold only untyped nulls."""
    return col("text").cast("string").alias("text")


def document_key() -> Column:
    """Return the key that joins results back to their rows: the id and a text hash. Handles null and duplicate ids."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_column()).alias("text_hash"),
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. The setting is restored when the last active context exits."""
    with _lock:
        if not _open_blocks[spark]:
            _settings_before[spark] = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _open_blocks[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _open_blocks[spark] -= 1
            if not _open_blocks[spark]:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, _settings_before.pop(spark))
                del _open_blocks[spark]


def _written(df: DataFrame, folder: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared scratch storage so it survives executor loss, and clean up its shuffle files."""
    return _written(df, create_scratch_folder(df.sparkSession))


def settled(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete the intermediate tables it wrote."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession)
        with scratch_scope():
            return _written(operator(df, *args, **kwargs), folder)

    return wrapper


def broadcast_if_small(df: DataFrame, source_df: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if a row count shows ``df`` is small, to avoid shuffling the other side of a join.

    ``df`` must have fixed-width rows, or be aggregated from the fixed-width rows of ``source_df``, which is then
    counted instead.
    """
    row_count = (df if source_df is None else source_df).count()
    return broadcast(df) if row_count <= MAX_BROADCAST_KEYS else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add or replace columns with the named fields of a struct, which is computed once."""
    temp_col = unique_column_name(df, "fields")
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the rows whose ``document_key`` appears in the ``doc`` column of ``excluded_df``, keeping all columns."""
    key_col = unique_column_name(docs, "unwanted")
    excluded_keys = broadcast_if_small(excluded_df.select(col("doc").alias(key_col)))
    return docs.join(excluded_keys, document_key() == col(key_col), "left_anti")


def with_bands(
    hits: DataFrame, partition_cols: Sequence[str], max_drift: int
) -> DataFrame:
    """Add a ``band`` id for each run of a group's ``diagonal`` values whose gaps are at most ``max_drift``.

    A diagonal is a position in a text minus the matching position in a pattern. An inserted or deleted word
    shifts the rest of a match to an adjacent diagonal, so a band is one occurrence of the pattern.
    """
    window = Window.partitionBy(*partition_cols).orderBy("diagonal")
    flagged_df = hits.withColumn(
        "band", col("diagonal") - lag("diagonal").over(window) > max_drift
    )
    return flagged_df.withColumn("band", count_if("band").over(window))
