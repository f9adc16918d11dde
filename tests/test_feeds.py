"""Tests for text feeds with synthetic corrupt lines and the aggregates maintained from those feeds."""

import json
import re

import pyarrow as pa
import pytest

from meterbook import Tables
from meterbook.plans.ingestion import USAGE_RECORDS, import_usage
from meterbook.plans.outputs import CORRUPT_LINES
from meterbook.sources.tables import declared_schema
from meterbook.streaming.events import SERVICE_STATUS, track_service_status
from tests.support import collect_sorted_rows


def make_json_line(
    record_id: int, stat_time: str | None, amount: object = 1, **overrides
) -> str:
    defaults = {
        "server_id": 1,
        "cloud_user_id": 1,
        "stored_at": "2024-01-20T00:00:00Z",
        "metric": "vm_cost",
    }
    fields = {
        "record_id": record_id,
        "stat_time": stat_time and f"2024-{stat_time}:00Z",
        "amount": amount,
    }
    return json.dumps(fields | defaults | overrides)


def write_feed_file(base_dir, feed_name: str, *lines: str) -> None:
    (base_dir / feed_name).mkdir(exist_ok=True)
    (
        base_dir / feed_name / f"{len(list((base_dir / feed_name).iterdir()))}.txt"
    ).write_text("\n".join(lines))


def test_filtered_stream_still_quarantines_corrupt_lines(spark, store, tmp_path):
    event = json.dumps(
        {
            "event_id": 1,
            "event_time": "2024-01-10T00:00:00Z",
            "kind": "suspend",
            "service_id": 4,
        }
    )
    write_feed_file(tmp_path, "module_events.json", "<html>", event)
    track_service_status(
        Tables(spark, str(tmp_path), "json").stream("module_events"), store
    ).awaitTermination()
    assert collect_sorted_rows(store.read(SERVICE_STATUS), "service_id", "status") == [
        (4, "Suspended")
    ]
    assert collect_sorted_rows(store.read(CORRUPT_LINES), "feed", "line") == [
        ("module_events", "<html>")
    ]


def test_usage_import_continues_after_corrupt_csv_lines(spark, store, tmp_path):
    valid_line = "1,1,1,,,2024-01-10T05:00:00Z,2024-01-10T05:00:00Z,vm_cost,2.5"
    corrupt_lines = ["2,1,1", valid_line.replace("2.5", "much")]
    write_feed_file(
        tmp_path,
        "usage_records.csv",
        ",".join(declared_schema("usage_records").names),
        *corrupt_lines,
        valid_line,
    )
    import_usage(Tables(spark, str(tmp_path), "csv"), store)
    assert collect_sorted_rows(store.read(USAGE_RECORDS), "record_id", "amount") == [
        (1, 2.5)
    ]
    assert collect_sorted_rows(store.read(CORRUPT_LINES), "line") == sorted(
        (line,) for line in corrupt_lines
    )


def make_ranges_df(spark, *bounds: tuple):
    owner = {"cloud_user_id": 1, "server_id": 1}
    rows = [
        dict(owner, event_id=n, range_start=start, range_end=end)
        for n, (start, end) in enumerate(bounds)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
