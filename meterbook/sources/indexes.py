"""Indexes for key lookups: bucketed, sorted copies of tables that avoid a full scan.

Filtering on the bucket column enables bucket pruning, and the sort order lets Parquet skip most of each remaining file.
An index is built on first use and rebuilt when its source table changes. It is persisted in the store, so it outlives
the session, and a new session only has to register it in the catalog.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables

# Above this many keys a lookup reads nearly every bucket, so it is no faster than a full scan.
MAX_LOOKUP_KEYS = 1000
# Maximum number of unindexed writes to a store table that are read alongside its index before it is rebuilt.
MAX_UNINDEXED_WRITES = 48


def collect_lookup_keys(df: DataFrame, key_column: str) -> list[int] | None:
    """Collect a column's distinct non-null values, or return None if there are more than ``MAX_LOOKUP_KEYS``."""
    key_rows = df.select(key_column).dropna().distinct().take(MAX_LOOKUP_KEYS + 1)
    return (
        [value for (value,) in key_rows] if len(key_rows) <= MAX_LOOKUP_KEYS else None
    )


def lookup_input_rows(
    tables: Tables, store: Store, table_name: str, key_column: str, keys: list[int]
) -> DataFrame:
    """Return the input table rows matching ``keys``. Tables supplied as DataFrames are filtered without an index."""
    df = getattr(tables, table_name)
    version = tables.version(table_name)
    if version is not None:
        index = store.note(_index_metadata_key(table_name, key_column))
        if index is None or index["version"] != version:
            index = _build_index(store, table_name, key_column, df, version)
        df = _register_index_table(store, key_column, index, df)
    return df.where(col(key_column).isin(keys))


def lookup_stored_rows(
    store: Store, table: Output, key_column: str, keys: list[int]
) -> DataFrame | None:
    """Return the rows of an append-only store table matching ``keys``, or None if the table does not exist."""
    if not store.has(table):
        return None
    writes = store.writes(table)
    index = store.note(_index_metadata_key(table.name, key_column))
    last_indexed_write = (
        index["version"] if index and index["version"] in writes else writes.start - 1
    )
    if (
        writes[-1] - last_indexed_write > MAX_UNINDEXED_WRITES
        or last_indexed_write < writes.start
    ):
        last_indexed_write = writes[-1]
        index = _build_index(
            store, table.name, key_column, store.read(table), writes[-1]
        )
    unindexed_df = store.read(table, from_write=last_indexed_write + 1)
    return (
        _register_index_table(store, key_column, index, unindexed_df)
        .unionByName(unindexed_df)
        .where(col(key_column).isin(keys))
    )


def _index_metadata_key(table_name: str, key_column: str) -> str:
    return f"index of {table_name} by {key_column}"


def _build_index(
    store: Store, table_name: str, key_column: str, df: DataFrame, version: str | int
) -> dict:
    """Write a new index with one bucket per shuffle partition, and drop the previous index from the catalog."""
    conf = store.spark.conf
    index_name = f"{table_name}_by_{key_column}_{uuid.uuid4().hex}"
    num_buckets = min(
        int(conf.get(f"spark.sql.{setting}"))
        for setting in ("shuffle.partitions", "sources.bucketing.maxBuckets")
    )
    writer = (
        df.hint("rebalance", key_column)
        .write.bucketBy(num_buckets, key_column)
        .sortBy(key_column)
    )
    writer.saveAsTable(
        index_name, "parquet", path=f"{store.root}/_indexes/{index_name}"
    )
    if previous_index := store.note(_index_metadata_key(table_name, key_column)):
        # The index is an external table, so dropping it does not delete its files.
        store.spark.sql(f"DROP TABLE IF EXISTS {previous_index['label']}")
    index = {"label": index_name, "buckets": num_buckets, "version": version}
    store.set_note(_index_metadata_key(table_name, key_column), index)
    return index


def _register_index_table(
    store: Store, key_column: str, index: dict, source_df: DataFrame
) -> DataFrame:
    spark, index_name = store.spark, index["label"]
    if not spark.catalog.tableExists(index_name):
        bucket_spec = f"CLUSTERED BY ({key_column}) SORTED BY ({key_column}) INTO {index['buckets']} BUCKETS"
        statement = f"CREATE TABLE IF NOT EXISTS {index_name} ({source_df.schema.toNullable().toDDL()}) USING parquet {bucket_spec}"
        spark.sql(
            statement + " LOCATION {path}", path=f"{store.root}/_indexes/{index_name}"
        )
    return spark.table(index_name)
