"""Jobs that validate, deduplicate and store exports and landed data as typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, map_keys, zeroifnull

from meterbook.operators import inventory, replies, usage
from meterbook.operators.products import parse_product_terms, parse_settings_by_server
from meterbook.operators.services import parse_services
from meterbook.plans.outputs import CORRUPT_LINES
from meterbook.session import run_concurrently
from meterbook.sources.feeds import (
    CORRUPT_RECORD_COLUMN,
    get_corrupt_lines,
    filter_valid_rows,
)
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import (
    QUARANTINED_RECORDS,
    USAGE_PARTITION,
    Tables,
    mark_deduplicated,
    is_free_of_copies,
)

TYPED_SERVICES = Output("typed_services")
FLAGGED_SERVICES = Output("flagged_services")
TYPED_PRODUCTS = Output("typed_products")
USAGE_RECORDS = Output(
    "usage_records", key=usage.RECORD_KEY, split_by=USAGE_PARTITION, permanent=True
)
QUARANTINE = Output(QUARANTINED_RECORDS, key=usage.RECORD_KEY)
INVENTORY = Output("cloud_objects", partition_by=["kind"])
CLASSIFIED_REQUESTS = Output("sorted_requests", key=["request_id"])
USABLE_REPLIES = Output("usable_replies", key=["request_id"], partition_by=["endpoint"])
FAILED_REQUESTS = Output("failed_requests", key=["request_id"])


def import_services(tables: Tables, store: Store) -> DataFrame:
    """Write the service export as a typed table and report rows that fail validation. No rows are dropped."""
    with store.transaction():
        services = store.replace(TYPED_SERVICES, parse_services(tables))
        store.replace(
            FLAGGED_SERVICES,
            services.where("problems <> ''").select("service_id", "problems"),
        )
    return store.last_written(TYPED_SERVICES)


def import_products(tables: Tables, store: Store) -> DataFrame:
    """Write the products' typed billing terms, with ``settings`` as a map keyed by server."""
    products = (
        parse_product_terms(tables.products)
        .withColumn("settings", parse_settings_by_server())
        .drop("settings_json")
    )
    entry_count = zeroifnull(array_size(map_keys("settings")))
    return store.replace(TYPED_PRODUCTS, products.withColumn("entries", entry_count))


def import_usage(tables: Tables, store: Store) -> DataFrame:
    """Deduplicate and store valid records by date, and quarantine the rest. Returns counts of all parseable rows."""
    if is_free_of_copies(tables.usage_records):
        raise ValueError(
            "These usage records are already imported. Import from the raw feed, not from a store."
        )

    def append_new_records(table: Output, df: DataFrame) -> None:
        store.append(table, store.absent(table, mark_deduplicated(df)).distinct())

    with store.transaction():
        validated = usage.validate_records(
            quarantine_corrupt_lines(tables.feed("usage_records"), store)
        )
        run_concurrently(
            store.spark,
            lambda: append_new_records(
                USAGE_RECORDS, validated.where("verdict = 'accepted'").drop("verdict")
            ),
            lambda: append_new_records(
                QUARANTINE, validated.where("verdict <> 'accepted'")
            ),
        )
    return usage.build_intake_report(validated)


def import_inventory(pages: DataFrame, store: Store) -> DataFrame:
    """Store the objects from ``read_listing_pages`` partitioned by kind, with their list position and parent state."""
    objects = inventory.add_parent_state(
        materialize(inventory.flatten_pages(materialize(pages)))
    )
    return store.replace(INVENTORY, objects.withColumn("seq", col("list_pos")))


def sort_replies(tables: Tables, store: Store) -> DataFrame:
    """Write one usable reply per request, partitioned by endpoint, and write failed requests to a separate table.

    Response bodies are read only for requests with attempts that no earlier run has processed. Returns all requests
    with their deciding attempt and outcome, without bodies.
    """
    deciding_attempts = replies.select_deciding_attempts(tables.api_replies)
    with store.transaction():
        existing = store.read(
            CLASSIFIED_REQUESTS,
            "request_id BIGINT, attempt INT, attempts BIGINT, outcome STRING",
        )
        changed = materialize(
            deciding_attempts.join(existing, deciding_attempts.columns, "left_anti")
        )
        requests = materialize(replies.classify_replies(tables.api_replies, changed))

        def write_requests(table: Output, condition: str) -> None:
            superseded = (
                existing.where(condition)
                .join(changed, "request_id", "left_semi")
                .select("request_id")
            )
            if superseded.isEmpty():
                store.append(table, requests.where(condition))
            else:
                store.upsert(table, requests.where(condition), drop=superseded)

        run_concurrently(
            store.spark,
            lambda: write_requests(USABLE_REPLIES, "outcome = 'ok'"),
            lambda: write_requests(FAILED_REQUESTS, "outcome <> 'ok'"),
            lambda: store.upsert(CLASSIFIED_REQUESTS, requests.drop("body")),
        )
    return store.read(CLASSIFIED_REQUESTS)


def quarantine_corrupt_lines(feed: DataFrame, store: Store) -> DataFrame:
    """Quarantine the corrupt lines of a text feed, skipping duplicates, and return the valid rows."""
    if CORRUPT_RECORD_COLUMN in feed.columns:
        feed = materialize(feed)
        store.insert(CORRUPT_LINES, get_corrupt_lines(feed))
    return filter_valid_rows(feed)


def compact_store(store: Store, max_writes: int = 24) -> None:
    """Compact each non-permanent table that has more than ``max_writes`` writes, to keep reads fast."""
    for table in store.outputs():
        with store.transaction():
            if len(store.writes(table)) > max_writes and not table.permanent:
                store.replace(table, store.read(table))
