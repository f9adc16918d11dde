import re
from itertools import product
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from meterbook import Store
from meterbook.plans.ingestion import compact_store
from meterbook.sources.store import ConcurrentRunError, Output
from tests.support import get_executed_plan, collect_sorted_rows, stopping_at

PLAIN_TABLE = Output("plain", key=["id"])
DATED_TABLE = Output("dated", key=["id"], split_by="day")
PERMANENT_TABLE = Output("permanent", key=["id"], split_by="day", permanent=True)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from ``{id: value}``; ids 10-19 are dated January 1, 20-29 January 2, etc."""

    def create_df(values_by_id):
        values_sql = ", ".join(
            f"({key}, {value}L, make_date(2024, 1, {key // 10}))"
            for key, value in values_by_id.items()
        )
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS rows(id, value, day)")

    return create_df


def read_values_by_id(store, table):
    return dict(collect_sorted_rows(store.read(table), "id", "value"))


@pytest.mark.parametrize(
    "table", [PLAIN_TABLE, DATED_TABLE, PERMANENT_TABLE], ids=lambda table: table.name
)
def test_insert_upsert_and_accumulate(store, frame, table):
    store.insert(table, frame({11: 1, 21: 1}))
    assert collect_sorted_rows(store.insert(table, frame({11: 9, 12: 2})), "id") == [
        (12,)
    ]
    store.upsert(table, frame({12: 3, 31: 3}), drop=frame({21: 0}))
    store.accumulate(table, frame({11: 10}), [F.sum("value").alias("value")])
    assert read_values_by_id(Store(store.spark, store.root), table) == {
        11: 11,
        12: 3,
        31: 3,
    }


@pytest.mark.parametrize(
    "table", [PLAIN_TABLE, DATED_TABLE], ids=lambda table: table.name
)
def test_upsert_writes_only_updated_rows(spark, store, frame, table):
    initial_values = dict.fromkeys(range(10, 40), 1)
    files_before = set(store.replace(table, frame(initial_values)).inputFiles())
    store.upsert(table, frame({11: 2}))
    files_after = set(store.read(table).inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before).count() == 1
    )
    assert read_values_by_id(store, table) == initial_values | {11: 2}


def test_key_lookups_and_date_filters_prune_partitions(store, frame):
    for _ in range(2):
        store.upsert(DATED_TABLE, frame({11: 1, 21: 1, 31: 1}))
    for df in (
        store.matching(DATED_TABLE, frame({21: 0})),
        store.read(DATED_TABLE).where("day = DATE '2024-01-02'"),
    ):
        assert (
            re.search(
                r"PartitionFilters: .*day#\d+ = 2024-01-02", get_executed_plan(df)
            )
            and df.count() == 1
        )


def test_key_matching_is_null_safe(store, frame):
    null_key_df = frame({11: 1}).withColumn("id", lit(None).cast("int"))
    for _ in range(2):
        store.insert(PLAIN_TABLE, null_key_df)
        store.accumulate(
            PLAIN_TABLE,
            null_key_df,
            [F.sum("value").alias("value"), F.max("day").alias("day")],
        )
    assert read_values_by_id(store, PLAIN_TABLE) == {None: 3}


def test_compacts_only_non_permanent_tables_exceeding_max_writes(store, frame):
    single_write_files = store.append(PLAIN_TABLE, frame({11: 1})).inputFiles()
    for key, table in product((11, 12), (DATED_TABLE, PERMANENT_TABLE)):
        store.append(table, frame({key: 1}))
    compact_store(store, max_writes=1)
    assert [
        len(store.read(table).inputFiles()) for table in (DATED_TABLE, PERMANENT_TABLE)
    ] == [1, 2]
    assert store.read(
        PLAIN_TABLE
    ).inputFiles() == single_write_files and read_values_by_id(store, DATED_TABLE) == {
        11: 1,
        12: 1,
    }
    with pytest.raises(ValueError, match="permanent"):
        store.replace(PERMANENT_TABLE, frame({11: 1}))


def test_raw_reads_exclude_failed_writes_and_crash_after_commit_marker_is_recovered(
    spark, store, frame
):
    def read_raw_parquet_ids():
        return collect_sorted_rows(
            spark.read.parquet(f"{store.root}/{PERMANENT_TABLE.name}"), "id"
        )

    store.append(PERMANENT_TABLE, frame({11: 1}))
    with stopping_at(store, PLAIN_TABLE), store.transaction():
        store.append(PERMANENT_TABLE, frame({12: 1}))
        store.append(PLAIN_TABLE, frame({12: 1}))
    with mock.patch.object(store._folder, "rename", side_effect=OSError), pytest.raises(
        OSError
    ):
        store.append(PERMANENT_TABLE, frame({13: 1}))
    assert read_raw_parquet_ids() == [(11,)]
    assert read_values_by_id(Store(spark, store.root), PERMANENT_TABLE) == {
        11: 1,
        13: 1,
    } and read_raw_parquet_ids() == [(11,), (13,)]
    assert len(store.unused_folders(PERMANENT_TABLE)) == 1


def test_transaction_is_isolated_until_commit_and_existing_readers_keep_snapshot(
    store, frame
):
    snapshot_df = store.replace(PLAIN_TABLE, frame({11: 1}))
    other_store = Store(store.spark, store.root)
    with store.transaction():
        store.replace(PLAIN_TABLE, frame({11: 2}))
        store.replace(DATED_TABLE, frame({11: 2}))
        assert read_values_by_id(store, PLAIN_TABLE) == {11: 2}
        assert read_values_by_id(other_store, PLAIN_TABLE) == {
            11: 1
        } and not other_store.has(DATED_TABLE)
    assert (
        read_values_by_id(other_store, PLAIN_TABLE)
        == read_values_by_id(other_store, DATED_TABLE)
        == {11: 2}
    )
    assert collect_sorted_rows(snapshot_df, "value") == [(1,)]


def test_failed_transaction_rolls_back(store, frame):
    with stopping_at(store, DATED_TABLE), store.transaction():
        store.replace(PLAIN_TABLE, frame({11: 1}))
        store.replace(DATED_TABLE, frame({11: 1}))
    with pytest.raises(KeyError, match="plain"):
        store.read(PLAIN_TABLE)
    assert store.read(PLAIN_TABLE, if_missing="id INT").isEmpty()


def test_concurrent_transactions_commit_unless_they_conflict(store):
    other_store = Store(store.spark, store.root)
    with store.transaction():
        store.set_note("mine", 1)
        other_store.set_note("theirs", 1)
    assert (other_store.note("mine"), store.note("theirs")) == (1, 1)

    with pytest.raises(ConcurrentRunError, match="theirs"), store.transaction():
        store.set_note("mine", store.note("theirs") + 1)
        other_store.set_note("theirs", 5)
    assert store.note("mine") == 1


def test_new_store_instance_reads_latest_commit(store):
    for commit_number in range(1, 20):
        store.set_note("number", commit_number)
        assert Store(store.spark, store.root).note("number") == commit_number


@pytest.mark.parametrize(
    "table",
    [PLAIN_TABLE, DATED_TABLE, Output("laid_out", partition_by=["value"])],
    ids=lambda table: table.name,
)
def test_empty_table_preserves_schema(store, frame, table):
    df = frame({11: 1})
    store.replace(table, df.limit(0))
    assert store.read(table).dtypes == df.dtypes and store.read(table).isEmpty()
    store.append(table, df)
    assert read_values_by_id(store, table) == {11: 1}


def test_compaction_preserves_rows_and_leaves_old_folders_for_cleanup(store, frame):
    assert store.unused_folders(DATED_TABLE) == []
    for key in (11, 12, 21):
        store.append(DATED_TABLE, frame({key: 1}))
    assert store.unused_folders(DATED_TABLE) == []
    compact_store(store, max_writes=1)
    assert (
        read_values_by_id(store, DATED_TABLE) == {11: 1, 12: 1, 21: 1}
        and len(store.read(DATED_TABLE).inputFiles()) == 2
    )
    assert [Path(folder).is_dir() for folder in store.unused_folders(DATED_TABLE)] == [
        True
    ] * 3


def test_read_shuffles_only_partitions_with_multiple_writes(store, frame):
    table = Output("unique", key=["id"], split_by="day", unique_writes=True)
    store.upsert(table, frame({11: 1, 21: 1, 22: 1, 23: 1}))
    store.upsert(table, frame({21: 2, 31: 2}), drop=frame({22: 0, 41: 0}))
    assert (
        read_values_by_id(store, table) == {11: 1, 21: 2, 23: 1, 31: 2}
        and store.read(table).count() == 4
    )
    plan = get_executed_plan(store.read(table))
    assert (
        re.search(r"PartitionFilters: .*NOT .*2024-01-01,2024-01-03,2024-01-04", plan)
        and "Sort" not in plan
    )
