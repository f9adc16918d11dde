"""Queries for product settings, order forms and servers."""

from pyspark.sql import DataFrame, SparkSession

from meterbook import Store, Tables
from meterbook.operators import servers
from meterbook.plans import configuration


def product_settings_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cloud product's per-server entries and options after merging the submitted forms."""
    return configuration.apply_product_edits(
        Tables(spark, folder), Store.temporary(spark)
    )


def ensure_organization_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order form fields after adding the name field to multi-organization products that lack it."""
    return configuration.complete_order_forms(
        Tables(spark, folder), Store.temporary(spark)
    )


def server_catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return each enabled server's catalog entries, read from its stored catalog or rebuilt from its listings."""
    return configuration.refresh_catalogs(Tables(spark, folder), Store.temporary(spark))


def eligible_servers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the servers in each server group that can accept new accounts, with their API address."""
    return servers.get_eligible_servers(Tables(spark, folder).servers)
