"""Batch and streaming readers for the input tables, using their declared schemas."""

import hashlib
from datetime import datetime
from functools import cache, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from meterbook.functions.periods import utc
from meterbook.sources.feeds import CSV_OPTIONS, read_feed
from meterbook.sources.files import Folder
from meterbook.sources.schemas import SCHEMAS
from meterbook.sources.store import Store

# Text formats use FAILFAST so that no account is silently dropped. Feeds quarantine corrupt lines instead.
READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST", **CSV_OPTIONS},
}
SELF_DESCRIBING_FORMATS = ("parquet", "orc")

# Optional usage table columns, added by the usage import. Partitioning by the UTC date of stat_time lets
# time filters prune partitions. The deduplicated flag lets aggregations skip a shuffle.
USAGE_PARTITION = "stat_date"
DEDUPLICATED = "deduplicated"
# Table in which the import quarantines records that are missing a time, owner, metric or amount.
QUARANTINED_RECORDS = "quarantined_records"


class SchemaError(ValueError):
    """An input table is missing a declared column."""


def mark_deduplicated(records: DataFrame) -> DataFrame:
    """Flag records as already deduplicated, so that aggregations over them skip a shuffle."""
    return records.withColumn(DEDUPLICATED, lit(True)).withMetadata(
        DEDUPLICATED, {DEDUPLICATED: True}
    )


def is_free_of_copies(records: DataFrame) -> bool:
    """Return whether ``mark_deduplicated`` flagged the records. Requires the column metadata, not just the name."""
    return (
        DEDUPLICATED in records.columns
        and DEDUPLICATED in records.schema[DEDUPLICATED].metadata
    )


@cache
def declared_schema(name: str) -> StructType:
    """Return the required schema of the named input table."""
    return StructType.fromDDL(SCHEMAS[name])


def read_table(
    spark: SparkSession, name: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read one input table from a file or folder.

    Spark fills declared columns that are missing from the files with nulls, which would silently bill nothing, so
    the file schema of self-describing formats is validated first.
    """
    if file_format in SELF_DESCRIBING_FORMATS:
        parent, _, basename = str(path).rstrip("/").rpartition("/")
        folder = Folder(spark, parent or ".")
        if not folder.has(basename):
            raise FileNotFoundError(f"Table '{name}' is not at {path}")
        _require_columns(
            name,
            _read_column_names(
                spark, str(path), file_format, folder.modified_at(basename)
            ),
        )
    reader = (
        spark.read.format(file_format)
        .schema(SCHEMAS[name])
        .options(**READ_OPTIONS[file_format])
    )
    return reader.load(str(path))


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Cast a DataFrame from another source, such as a JDBC read, to the table's declared schema."""
    _require_columns(name, df.columns)
    declared_columns = [
        col(field.name).cast(field.dataType) for field in declared_schema(name)
    ]
    return df.select(
        *declared_columns,
        *[column for column in (USAGE_PARTITION, DEDUPLICATED) if column in df.columns],
    )


@lru_cache(maxsize=256)
def _read_column_names(
    spark: SparkSession, path: str, file_format: str, _modified_at: int
) -> list[str]:
    return spark.read.format(file_format).load(path).columns


def _require_columns(name: str, columns: list[str]) -> None:
    missing_columns = [
        column for column in declared_schema(name).names if column not in columns
    ]
    if missing_columns:
        raise SchemaError(
            f"Table '{name}' lacks the column(s) {', '.join(missing_columns)}"
        )


class Tables:
    """The input tables as attributes, each loaded lazily from ``<folder>/<name>.<file_format>``.

    Keyword arguments override individual tables: ``Tables(spark, folder, services=spark.read.jdbc(...))``.
    ``exported_at`` is the time the billing system's services and invoices were exported, if known.
    """

    servers: DataFrame
    products: DataFrame
    tax_rules: DataFrame
    billing_clients: DataFrame
    services: DataFrame
    account_links: DataFrame
    invoices: DataFrame
    invoice_items: DataFrame
    cloud_objects: DataFrame
    usage_records: DataFrame
    api_replies: DataFrame
    module_events: DataFrame

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        file_format: str = "parquet",
        exported_at: datetime | None = None,
        **overrides: DataFrame,
    ):
        self.spark = spark
        self.folder = folder
        self.file_format = file_format
        self.exported_at = exported_at and utc(exported_at)
        self._given = overrides
        for name, df in overrides.items():
            setattr(self, name, conform_to_schema(name, df))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"There is no input table '{name}'")
        if self.folder is None:
            raise AttributeError(
                f"Table '{name}' was not given, and there is no folder to read it from"
            )
        df = read_table(
            self.spark,
            name,
            f"{self.folder}/{name}.{self.file_format}",
            self.file_format,
        )
        setattr(self, name, df)
        return df

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the specified tables overridden."""
        return Tables(
            self.spark,
            self.folder,
            self.file_format,
            self.exported_at,
            **{**self._given, **overrides},
        )

    def reloaded(self) -> "Tables":
        """Return a copy that reloads file-backed tables from the folder's current contents."""
        return self.replace()

    def updated_from(self, store: Store) -> "Tables":
        """Return a copy that uses the version of each table that earlier jobs wrote to ``store``, if any.

        Imported usage includes quarantined records, so that audits still count the records that cannot be billed.
        """
        stored_tables = {name: store.read(name) for name in SCHEMAS if store.has(name)}
        if "usage_records" in stored_tables and store.has(QUARANTINED_RECORDS):
            all_usage_df = stored_tables["usage_records"].unionByName(
                store.read(QUARANTINED_RECORDS), allowMissingColumns=True
            )
            stored_tables["usage_records"] = mark_deduplicated(all_usage_df)
        return self.replace(**stored_tables)

    def version(self, name: str) -> str | None:
        """Return a hash that changes when the table's files change, or None for a table supplied as a DataFrame."""
        if name in self._given:
            return None
        modified_at = Folder(self.spark, self.folder).modified_at(
            f"{name}.{self.file_format}"
        )
        return hashlib.sha256(
            repr((modified_at, sorted(getattr(self, name).inputFiles()))).encode()
        ).hexdigest()

    def feed(self, name: str) -> DataFrame:
        """Read a table, keeping corrupt lines in text formats as flagged rows. See ``sources.feeds``."""
        if name in self._given or self.file_format in SELF_DESCRIBING_FORMATS:
            return getattr(self, name)
        path = f"{self.folder}/{name}.{self.file_format}"
        return read_feed(
            self.spark.read, name, declared_schema(name), path, self.file_format
        )

    def stream(self, name: str, max_files_per_batch: int = 1000) -> DataFrame:
        """Read the ``feed`` as a stream: existing files first, then new files as they arrive."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
        # The streaming file source accepts a single file only if the path is a glob pattern.
        path = f"{self.folder}/{{{name}}}.{self.file_format}"
        if self.file_format in SELF_DESCRIBING_FORMATS:
            return reader.load(path, self.file_format, SCHEMAS[name])
        return read_feed(reader, name, declared_schema(name), path, self.file_format)
