"""Helpers for building small tables and comparing results."""

import io
import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from meterbook import Tables
from meterbook.functions.periods import utc
from meterbook.sources.schemas import SCHEMAS
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import declared_schema


def data_folder(name: str) -> str:
    """Return the path to a shared test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_test_time(text: str) -> datetime:
    """Parse a string such as '01-31 23:10' as a naive 2024 datetime, matching ``collect_sorted_rows`` output."""
    return datetime.fromisoformat(f"2024-{text}")


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema.

    Omitted columns are null. Timestamps, dates and decimals may be given as strings.
    """
    schema = to_arrow_schema(declared_schema(name))

    def cast_value(column: str, value):
        data_type = schema.field(column).type
        if value is None:
            return None
        if pa.types.is_timestamp(data_type):
            return utc(value)
        if pa.types.is_date(data_type):
            return date.fromisoformat(str(value))
        return Decimal(str(value)) if pa.types.is_decimal(data_type) else value

    return pa.Table.from_pylist(
        [{k: cast_value(k, v) for k, v in row.items()} for row in rows], schema
    )


def write_tables(
    spark: SparkSession, folder: Path, **rows_by_table: list[dict]
) -> Tables:
    """Write all input tables to the folder as Parquet. Tables are empty unless rows are given."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS.keys() | rows_by_table.keys():
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return Tables(spark, str(folder))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(
            *[
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            ]
        )
    )


def _row_sort_key(row: tuple) -> list:
    return [
        (value is not None, value)
        for value in row
        if not isinstance(value, (float, list, dict))
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame, or the given SQL expressions over it, as sorted tuples with naive UTC timestamps."""
    return sorted(
        _to_tuples((df.selectExpr(*columns) if columns else df).toArrow()),
        key=_row_sort_key,
    )


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in the folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def collect_sql_rows(folder: str, query: str) -> list[tuple]:
    """Return the result of ``run_sql`` as sorted tuples."""
    return sorted(_to_tuples(run_sql(folder, query)), key=_row_sort_key)


def assert_matches_sql(df: DataFrame, folder: str, query: str) -> int:
    """Assert that the DataFrame has the same columns and rows as the query result, and return the row count.

    Floats are compared with a tolerance. All other values must match exactly.
    """
    expected_table = run_sql(folder, query)
    assert df.columns == expected_table.column_names
    actual = collect_sorted_rows(df)
    expected = sorted(_to_tuples(expected_table), key=_row_sort_key)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    if len(actual) != len(expected) or not all(
        a == e or all(map(values_match, a, e)) for a, e in zip(actual, expected)
    ):
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        raise AssertionError(
            f"{len(actual)} rows, expected {len(expected)}\n"
            f"surplus ({len(unexpected)}): {list(unexpected)[:3]}\nmissing ({len(missing)}): {list(missing)[:3]}"
        )
    return len(actual)


@contextmanager
def stopping_at(store: Store, table: Output) -> Iterator[None]:
    """Simulate a crash when a job is about to write the table, and assert that the block fails with it."""
    original_new_path = store.new_path

    def failing_new_path(name: str) -> str:
        if name == table.name:
            raise OSError("stopped by the test")
        return original_new_path(name)

    with mock.patch.object(store, "new_path", failing_new_path), pytest.raises(
        OSError, match="stopped by the test"
    ):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def reference_connected_components(memberships: list[tuple]) -> set[frozenset]:
    """Return the connected components of nodes linked by (node, key) pairs, merging sets one pair at a time."""
    component_by_vertex = {}
    for node, key in memberships:
        endpoints = [("node", node), ("tie", key)]
        merged = frozenset(endpoints).union(
            *[component_by_vertex.get(vertex, ()) for vertex in endpoints]
        )
        component_by_vertex.update(dict.fromkeys(merged, merged))
    return {
        frozenset(value for kind, value in component if kind == "node")
        for component in set(component_by_vertex.values())
    }
