"""Transactional output store: plain append-only Spark tables, plus one small commit marker per run.

Each table is stored under ``<root>/<table>``, with one ``write=<n>`` partition per write. A run writes to hidden
staging folders, publishes its commit marker and only then renames the folders into place, so commits are atomic.
Nothing is overwritten or deleted. Updates append the changed rows, and reads return the latest row for each key.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import StructType

from meterbook.sources.dealing import TASK_COLUMN, repartition_by_date
from meterbook.sources.files import Folder
from meterbook.sources.scratch import materialize, create_scratch_folder


@dataclass(frozen=True)
class Output:
    """The key and storage layout of an output table. Key comparisons are null-safe.

    ``split_by`` names a non-null date column determined by the key. The table is partitioned by it, so key lookups can
    prune partitions. ``partition_by`` affects layout only. A ``permanent`` table is never replaced, so external
    consumers can read or stream its folder directly. ``unique_writes`` declares that no single write to a ``split_by``
    table contains duplicate keys, so dates touched by only one write can be read without a shuffle.
    """

    name: str
    key: Sequence[str] = ()
    split_by: str | None = None
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    permanent: bool = False
    unique_writes: bool = False

    @property
    def locator(self) -> list[str]:
        """The key columns plus the date partition column, if any."""
        return list(
            dict.fromkeys([*self.key, self.split_by] if self.split_by else self.key)
        )


class ConcurrentRunError(RuntimeError):
    """A concurrent run modified a table that this run used. Nothing was committed; rerun the job."""


class Store:
    """A handle to an output folder. Concurrent jobs must each use their own instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        if self._folder.has("_manifests"):
            raise ValueError(
                f"{self.root} has the layout of version 0.1, and would be mistaken for an empty store"
            )
        self._runs = 0
        self._notes: dict[str, Any] = {}
        self._changes: dict[str, Any] | None = None
        self._used: set[str] = set()
        self._staged: dict[str, str] = {}
        self._written: dict[str, dict[str, Any]] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared checkpoint folder, deleted by the time the application exits."""
        return cls(spark, create_scratch_folder(spark))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically. A nested block joins the outer transaction.

        Staged files are moved on commit, so data written inside the block must be re-read to be used after it.
        """
        if self._changes is not None:
            yield
            return
        self._refresh()
        self._changes, self._used = {}, set()
        try:
            yield
            if self._changes:
                self._commit()
        finally:
            self._changes, self._staged = None, {}

    def note(self, name: str) -> Any:
        """Return a metadata value persisted across runs, or None if it is not set."""
        if self._changes is None:
            self._refresh()
            return self._notes.get(name)
        self._used.add(name)
        return self._changes.get(name, self._notes.get(name))

    def set_note(self, name: str, value: Any) -> None:
        """Persist a small JSON-serializable metadata value in the run's commit marker."""
        with self.transaction():
            self._changes[name] = value

    def has(self, table: Output | str) -> bool:
        """Return whether the table exists."""
        return self.note(_get_table_name(table)) is not None

    def writes(self, table: Output) -> range:
        """Return the range of write numbers that make up the current table. Its ``stop`` is the next write number."""
        metadata = self.note(table.name)
        return (
            range(metadata["first"], metadata["last"] + 1) if metadata else range(1, 1)
        )

    def outputs(self) -> list[Output]:
        """List all tables in the store."""
        self._refresh()
        return [
            Output(**metadata["table"])
            for metadata in self._notes.values()
            if isinstance(metadata, dict) and "table" in metadata
        ]

    def is_source_of(self, df: DataFrame) -> bool:
        """Return whether ``df`` reads from this store, based on its first input file."""
        return any(self._folder.contains(path) for path in df.inputFiles()[:1])

    def read(
        self, table: Output | str, if_missing: str | None = None, from_write: int = 1
    ) -> DataFrame:
        """Read the table's current rows. If it does not exist, return an empty DataFrame with schema ``if_missing``."""
        metadata = self.note(_get_table_name(table))
        if metadata is not None:
            df = self._load(metadata, from_write)
            stored_table = Output(**metadata["table"])
            if not (metadata["revised"] and stored_table.unique_writes):
                return _get_latest_rows(metadata, df)
            is_single_write_date = _build_date_filter(
                stored_table,
                [
                    day
                    for day, count in self._writes_by_date(stored_table).items()
                    if count == 1
                ],
            )
            deduplicated_df = _get_latest_rows(
                metadata, df.where(~is_single_write_date)
            )
            return deduplicated_df.union(
                df.where(is_single_write_date & isnull("removed")).select(
                    deduplicated_df.columns
                )
            )
        if if_missing is None:
            raise KeyError(
                f"No table '{_get_table_name(table)}' has been written to {self.root}"
            )
        return self._no_rows(StructType.fromDDL(if_missing))

    def last_written(self, table: Output) -> DataFrame:
        """Return the rows from this instance's most recent write to the table."""
        metadata = self._written[table.name]
        df = self._load(metadata, metadata["last"])
        return (df.where("removed IS NULL") if metadata["revised"] else df).drop(
            "write", "removed"
        )

    def on_stored_date(self, table: Output) -> Column:
        """Return a predicate for rows whose date partition exists in the table. Other rows need no key lookup."""
        return _build_date_filter(table, self._writes_by_date(table))

    def matching(self, table: Output, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose key is in ``keys_df``, which is read repeatedly and should be materialized."""
        metadata = self.note(table.name)
        stored_df = self._load(metadata)
        if table.split_by:
            keys_df = keys_df.where(self.on_stored_date(table))
            # Collects only one value per calendar day, regardless of key count, and enables partition pruning.
            dates = [
                day for (day,) in keys_df.select(table.split_by).distinct().collect()
            ]
            stored_df = stored_df.where(col(table.split_by).isin(dates))
        return _get_latest_rows(
            metadata, _null_safe_join(stored_df, keys_df, table.key, "left_semi")
        )

    def absent(
        self, table: Output, df: DataFrame, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table. If given, only the subset ``among`` is checked."""
        if not self.has(table):
            return df
        # Semi-joining on the new keys first lets Spark broadcast a small batch instead of shuffling the history.
        return _null_safe_join(
            df,
            self.matching(table, df) if among is None else among,
            table.key,
            "left_anti",
        )

    def replace(self, table: Output, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the rows as written."""
        if table.permanent:
            raise ValueError(
                f"Table '{table.name}' is permanent, and can only be added to"
            )
        return self._write(table, df, anew=True)

    def replace_where(self, table: Output, df: DataFrame, condition: Column) -> None:
        """Replace the stored rows matching ``condition`` with ``df``."""
        with self.transaction():
            if self.has(table):
                df = df.unionByName(self.read(table).where(~condition.eqNullSafe(True)))
            self.replace(table, df)

    def replace_keys(self, table: Output, df: DataFrame) -> None:
        """Upsert ``df`` by rewriting the whole table. Intended for runs that change most rows."""
        with self.transaction():
            if self.has(table):
                df = df.unionByName(
                    _null_safe_join(self.read(table), df, table.key, "left_anti")
                )
            self.replace(table, df)

    def append(self, table: Output, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the rows as written."""
        return self._write(table, df)

    def insert(
        self, table: Output, df: DataFrame, among: DataFrame | None = None
    ) -> DataFrame:
        """Append and return the rows of ``df`` whose key is not yet in the table. See ``absent``."""
        with self.transaction():
            self.append(
                table,
                self.absent(table, materialize(df), among) if self.has(table) else df,
            )
        return self.last_written(table)

    def upsert(
        self, table: Output, df: DataFrame, drop: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df`` by key and return the rows as written. Rows in ``drop`` are appended as tombstones."""
        if drop is not None and self.has(table):
            df = df.unionByName(drop.withColumn("removed", lit(True)), True).select(
                *df.columns, "removed"
            )
        return self._write(table, df, revises=True)

    def accumulate(
        self, table: Output, df: DataFrame, aggregations: Sequence[Column]
    ) -> DataFrame:
        """Merge ``df``, which has one row per key, into the stored rows using ``aggregations``."""
        with self.transaction():
            if self.has(table):
                df = materialize(df)
                stored_df = self.matching(table, df)
                if table.split_by:
                    combined_df = repartition_by_date(
                        df.unionByName(materialize(stored_df)),
                        table.split_by,
                        table.key,
                    )
                    df = combined_df.groupBy(TASK_COLUMN, *table.locator).agg(
                        *aggregations
                    )
                else:
                    df = (
                        df.unionByName(stored_df)
                        .groupBy(table.locator)
                        .agg(*aggregations)
                    )
            self.upsert(table, df)
        return self.last_written(table)

    def unused_folders(self, table: Output) -> list[str]:
        """List the folders left by replaced versions and failed runs, which the table no longer references.

        Nothing is deleted. Remove them only when no job is running, since a running job may read or write them.
        """
        staging_folder = f"{table.name}/_staged"
        orphaned_folders = (
            [
                f"{staging_folder}/{name}"
                for name in self._folder.names_in(staging_folder)
            ]
            if self._folder.has(staging_folder)
            else []
        )
        replaced_folders = [
            f"{table.name}/write={write_number}"
            for write_number in range(1, self.writes(table).start)
        ]
        return [
            f"{self.root}/{name}"
            for name in replaced_folders + orphaned_folders
            if self._folder.has(name)
        ]

    def new_path(self, name: str) -> str:
        """Return a unique staging path under ``<root>/<name>`` that is hidden from readers of that folder."""
        return f"{self.root}/{name}/_staged/{uuid.uuid4().hex}"

    def _write(
        self, table: Output, df: DataFrame, anew: bool = False, revises: bool = False
    ) -> DataFrame:
        path = self.new_path(table.name)
        partition_columns = (
            [table.split_by] if table.split_by else list(table.partition_by)
        )
        with self.transaction():
            previous_metadata = None if anew else self.note(table.name)
            write_number = self.writes(table).stop
            is_repartitioned, df = TASK_COLUMN in df.columns, df.drop(TASK_COLUMN)
            # Rebalancing produces few files per partition while still splitting skewed partitions across tasks.
            output_df = (
                df.hint("rebalance", *partition_columns)
                if partition_columns and not is_repartitioned
                else df
            )
            output_df.write.format(table.file_format).partitionBy(
                partition_columns
            ).save(path)
            self._staged[f"{table.name}/write={write_number}"] = path.removeprefix(
                f"{self.root}/"
            )
            self._changes[table.name] = self._written[table.name] = {
                "table": asdict(table),
                "schema": StructType(
                    [field for field in df.schema if field.name != "removed"]
                ).jsonValue(),
                "first": (
                    previous_metadata["first"] if previous_metadata else write_number
                ),
                "last": write_number,
                "revised": bool(previous_metadata)
                and (revises or previous_metadata["revised"]),
            }
        return self.last_written(table)

    def _load(self, metadata: dict[str, Any], from_write: int = 1) -> DataFrame:
        """Load all row versions from ``from_write`` onward, with their write number in the ``write`` column."""
        table, schema = Output(**metadata["table"]), StructType.fromJson(
            metadata["schema"]
        )
        schema = (
            schema.add("removed", "boolean") if metadata["revised"] else schema
        ).add("write", "integer")
        write_folders = {
            n: f"{table.name}/write={n}"
            for n in range(max(metadata["first"], from_write), metadata["last"] + 1)
        }

        def read_folders(base_folder: str, folder_names: list[str]) -> DataFrame:
            paths = [f"{self.root}/{name}" for name in folder_names]
            return self.spark.read.load(
                paths, table.file_format, schema, basePath=f"{self.root}/{base_folder}"
            )

        staged_folders = {
            n: self._staged[folder]
            for n, folder in write_folders.items()
            if folder in self._staged
        }
        part_dfs = [
            read_folders(folder, [folder]).withColumn("write", lit(n))
            for n, folder in staged_folders.items()
        ]
        if committed_folders := [
            folder for n, folder in write_folders.items() if n not in staged_folders
        ]:
            part_dfs.append(read_folders(table.name, committed_folders))
        df = part_dfs.pop() if part_dfs else self._no_rows(schema)
        for part_df in part_dfs:
            df = df.unionByName(part_df)
        return df.select(schema.names)

    def _writes_by_date(self, table: Output) -> Counter[str]:
        """Count the writes that contain each date partition of a ``split_by`` table."""
        write_folders = [
            f"{table.name}/write={write_number}" for write_number in self.writes(table)
        ]
        names = [
            name
            for folder in write_folders
            for name in self._folder.names_in(self._staged.get(folder, folder))
        ]
        return Counter(
            unquote(name.partition("=")[2])
            for name in names
            if name.startswith(f"{table.split_by}=")
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        """Return a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
        return self.spark.createDataFrame([], schema).limit(0)

    def _refresh(self) -> None:
        """Load the latest commit marker and complete any pending renames, in case its run was interrupted."""
        latest_run, step = self._runs, 1
        while step:
            latest_run, step = (
                (latest_run + step, step * 2)
                if self._folder.has(_commit_marker_path(latest_run + step))
                else (latest_run, step // 2)
            )
        if latest_run != self._runs:
            marker = json.loads(self._folder.read_text(_commit_marker_path(latest_run)))
            for target_folder, staged_folder in marker["staged"].items():
                self._folder.finish_rename(staged_folder, target_folder)
            self._runs, self._notes = latest_run, marker["notes"]

    def _commit(self) -> None:
        """Publish the next commit marker, failing if a concurrent run changed anything this run read or wrote."""
        snapshot = self._notes
        while True:
            self._refresh()
            if conflicts := [
                name
                for name in self._used | set(self._changes)
                if self._notes.get(name) != snapshot.get(name)
            ]:
                raise ConcurrentRunError(
                    f"Changed by another run: {', '.join(sorted(conflicts))}"
                )
            marker_path = _commit_marker_path(self._runs + 1)
            marker = {"notes": self._notes | self._changes, "staged": self._staged}
            if self._folder.publish_text(marker_path, json.dumps(marker)):
                return self._refresh()
            if not self._folder.has(marker_path):
                raise OSError(f"Could not publish {self.root}/{marker_path}")


def _get_latest_rows(metadata: dict[str, Any], df: DataFrame) -> DataFrame:
    """Return the latest row for each key, unless it is a tombstone. Key and date filters are still pushed down."""
    columns = [name for name in df.columns if name not in ("write", "removed")]
    if not metadata["revised"]:
        return df.select(columns)
    key_columns = Output(**metadata["table"]).locator
    ordering_expr = "2L * write + int(removed IS NULL)"
    latest_values = [
        expr(f"max_by({name}, {ordering_expr}) AS {name}")
        for name in [*columns, "removed"]
        if name not in key_columns
    ]
    # Most keys have a single row, so partial aggregation before the shuffle would save nothing and cause spills.
    return (
        df.repartition(*key_columns)
        .groupBy(key_columns)
        .agg(*latest_values)
        .where("removed IS NULL")
        .select(columns)
    )


def _build_date_filter(table: Output, partition_dates: Iterable[str]) -> Column:
    dates_sql = ", ".join(
        f"try_cast('{day}' AS DATE)" for day in sorted(partition_dates)
    )
    return (
        expr(f"({table.split_by} IN ({dates_sql})) IS TRUE")
        if dates_sql
        else lit(False)
    )


def _null_safe_join(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    aliased_keys_df = keys_df.selectExpr(
        *[f"{name} AS other_{name}" for name in join_keys]
    )
    return df.join(
        aliased_keys_df,
        expr(" AND ".join(f"{name} <=> other_{name}" for name in join_keys)),
        how,
    )


def _get_table_name(table: Output | str) -> str:
    return table if isinstance(table, str) else table.name


def _commit_marker_path(run_number: int) -> str:
    return f"_runs/{run_number:010d}.json"
