"""Fault-tolerant readers for text feeds, so that a corrupt line does not fail the job.

A feed has its table's columns plus a corrupt record column, ``damage``, which is null for valid rows. For invalid rows
it holds the feed name, the raw line and the rejection reason, and all other columns are null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    to_csv,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from meterbook.functions.documents import parse_json_strict
from meterbook.functions.text import first_matching_case
from meterbook.sources.schemas import REQUIRED_COLUMNS

CORRUPT_RECORD_COLUMN = "damage"
CSV_OPTIONS = {"header": True, "enforceSchema": False, "multiLine": True, "escape": '"'}


def read_feed(
    reader: DataFrameReader | DataStreamReader,
    table_name: str,
    schema: StructType,
    path: str,
    file_format: str,
) -> DataFrame:
    """Read a table from JSON Lines or CSV, as a batch or streaming DataFrame.

    A line is flagged 'unreadable' unless it parses in full as a single record matching the schema, and 'incomplete' if
    a required column is null. Blank lines are skipped.
    """
    if file_format == "json":
        lines_df = reader.text(path).where(col("value").rlike(r"\S"))
        return _parse_and_validate(
            lines_df,
            table_name,
            schema,
            col("value"),
            parse_json_strict("value", schema.simpleString()),
        )
    options = CSV_OPTIONS | {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    raw_df = (
        reader.schema(StructType(schema.fields[:]).add(CORRUPT_RECORD_COLUMN, "string"))
        .options(**options)
        .csv(path)
    )
    record = struct(*schema.names)
    return _parse_and_validate(
        raw_df,
        table_name,
        schema,
        coalesce(CORRUPT_RECORD_COLUMN, to_csv(record)),
        when(isnull(CORRUPT_RECORD_COLUMN), record),
    )


def _parse_and_validate(
    df: DataFrame, table_name: str, schema: StructType, raw_line: Column, record: Column
) -> DataFrame:
    # explode() blocks predicate pushdown, which would otherwise re-evaluate the parsing in downstream filters.
    parsed_df = df.select(
        raw_line.alias("line"), explode(array(record)).alias("record")
    )
    null_checks = [
        col("record")[column].isNull()
        for column in REQUIRED_COLUMNS.get(table_name, schema.names[:1])
    ]
    is_incomplete = array_contains(array(*null_checks), True)
    reason = first_matching_case(
        {"unreadable": isnull("record"), "incomplete": is_incomplete}
    )
    corrupt_record = struct(
        lit(table_name).alias("feed"), "line", reason.alias("reason")
    )
    data_columns = [
        when(reason.isNull(), col("record")[column]).alias(column)
        for column in schema.names
    ]
    return parsed_df.select(
        *data_columns,
        when(reason.isNotNull(), corrupt_record).alias(CORRUPT_RECORD_COLUMN),
    )


def filter_valid_rows(feed_df: DataFrame) -> DataFrame:
    """Return the valid rows. A DataFrame without the corrupt record column is returned unchanged."""
    return (
        feed_df.where(isnull(CORRUPT_RECORD_COLUMN)).drop(CORRUPT_RECORD_COLUMN)
        if CORRUPT_RECORD_COLUMN in feed_df.columns
        else feed_df
    )


def get_corrupt_lines(feed_df: DataFrame) -> DataFrame:
    """Return the distinct corrupt lines with their feed name, rejection reason and ``line_sha256``."""
    corrupt_df = (
        feed_df.where(isnotnull(CORRUPT_RECORD_COLUMN))
        .select(f"{CORRUPT_RECORD_COLUMN}.*")
        .distinct()
    )
    return corrupt_df.withColumn("line_sha256", sha2("line", 256))


def transform_valid_rows(
    feed_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the valid rows, passing corrupt rows through so they can be quarantined later."""
    if CORRUPT_RECORD_COLUMN not in feed_df.columns:
        return transform(feed_df)
    return transform(filter_valid_rows(feed_df)).unionByName(
        feed_df.select(CORRUPT_RECORD_COLUMN).dropna(), allowMissingColumns=True
    )
