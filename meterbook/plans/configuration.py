"""Jobs that keep product settings, order forms and server catalogs up to date."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterbook.functions.periods import utc
from meterbook.operators import products, servers
from meterbook.operators.events import filter_by_kind
from meterbook.plans.outputs import PRODUCTS
from meterbook.session import run_concurrently
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables

SKIPPED_EDITS = Output("skipped_edits", key=["event_id"])
CATALOG_SNAPSHOTS = Output("catalog_snapshots", key=["server_id"])
APPLIED_RESETS = Output("applied_catalog_resets", key=["event_id"])


def apply_product_edits(tables: Tables, store: Store) -> DataFrame:
    """Merge submitted product forms into the product table and return every cloud product's settings."""
    edits = materialize(products.validate_edits(tables.module_events, tables.products))
    merged = products.merge_product_settings(tables.products, edits)
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.replace(PRODUCTS, merged.drop("edited_servers")),
            lambda: store.insert(SKIPPED_EDITS, edits.where("reason IS NOT NULL")),
        )
    return products.build_settings_overview(merged)


def complete_order_forms(tables: Tables, store: Store) -> DataFrame:
    """Add the organization name field to the products that need it and return all order form fields."""
    updated_products = products.ensure_org_fields(tables.products)
    store.replace(PRODUCTS, updated_products.drop("field_added"))
    return products.explode_order_form_fields(updated_products)


def refresh_catalogs(
    tables: Tables, store: Store, run_at: datetime | None = None
) -> DataFrame:
    """Rebuild missing, malformed or newly reset catalogs and return all entries with their origin.

    Each reset is applied exactly once, even if it arrives late. Resets dated after ``run_at`` are deferred
    to a later run.
    """
    resets = filter_by_kind(tables.module_events, "catalog_reset")
    if run_at is not None:
        resets = resets.where(col("event_time") <= lit(utc(run_at)))
    with store.transaction():
        resets = store.absent(APPLIED_RESETS, resets.select("event_id", "server_id"))
        stored_snapshots = store.read(
            CATALOG_SNAPSHOTS,
            if_missing="server_id BIGINT, catalog STRING, built_at TIMESTAMP",
        )
        states = materialize(
            servers.resolve_catalog_states(tables.servers, stored_snapshots, resets)
        )
        valid_snapshots = states.where("is_kept").drop("is_kept")
        fresh_entries = materialize(
            servers.build_catalog_entries(
                states.where("NOT is_kept"), tables.cloud_objects
            )
        )
        rebuilt_snapshots = servers.build_catalog_snapshots(fresh_entries).withColumn(
            "built_at", lit(utc(run_at or datetime.now(UTC)))
        )
        run_concurrently(
            store.spark,
            lambda: store.upsert(
                CATALOG_SNAPSHOTS,
                rebuilt_snapshots.union(
                    store.absent(CATALOG_SNAPSHOTS, valid_snapshots)
                ),
            ),
            lambda: store.append(
                APPLIED_RESETS, resets.join(states, "server_id", "left_semi").distinct()
            ),
        )
    cached_entries = servers.explode_catalog_entries(valid_snapshots).withColumn(
        "origin", lit("cache")
    )
    return cached_entries.unionByName(fresh_entries.withColumn("origin", lit("fresh")))


def read_catalogs(store: Store) -> DataFrame:
    """Read all stored catalog entries with the time their catalog was last rebuilt, or null if it never was."""
    snapshots = store.read(CATALOG_SNAPSHOTS)
    return servers.explode_catalog_entries(snapshots).join(
        snapshots.select("server_id", "built_at"), "server_id"
    )
