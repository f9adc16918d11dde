"""Cloud server endpoints and the per-server catalogs of options used in product forms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    nvl,
    struct,
    to_json,
    transform,
    when,
)

from meterbook.functions.documents import (
    JSON_OBJECT_TYPE,
    try_cast_variant,
    parse_json_strict,
)
from meterbook.functions.text import has_text, is_flag_set, null_if_empty
from meterbook.operators.keyed import add_match_flag, last_per_key, collect_sorted
from meterbook.operators.products import is_cloud

CATALOG_KINDS = ("plan", "company_plan", "hypervisor", "role", "user_group", "locale")
DEFAULT_LOCALE = "en"


def get_server_endpoints(servers: DataFrame) -> DataFrame:
    """Return cloud servers with an ``address`` built from the IP, else the hostname, or null if both are missing."""
    scheme = when(is_flag_set("secure"), "https://").otherwise("http://")
    address = concat(
        scheme, coalesce(null_if_empty("ip_address"), null_if_empty("hostname"))
    )
    return servers.where(is_cloud()).withColumns(
        {
            "address": address,
            "usable": address.isNotNull(),
            "enabled": ~is_flag_set("disabled"),
        }
    )


def get_eligible_servers(
    servers: DataFrame, server_group: int | None = None
) -> DataFrame:
    """Return the enabled cloud servers in each server group, optionally filtered to one group."""
    group = explode(array_distinct(array_compact("server_groups"))).alias(
        "server_group"
    )
    members = (
        get_server_endpoints(servers)
        .where("enabled")
        .select(group, "server_id", "address", "usable")
    )
    return (
        members
        if server_group is None
        else members.where(col("server_group") == server_group)
    )


def resolve_catalog_states(
    servers: DataFrame, snapshots: DataFrame, resets: DataFrame
) -> DataFrame:
    """Return enabled cloud servers with their ``catalog`` and an ``is_kept`` flag marking it as reusable.

    Only a reset or malformed JSON invalidates an existing catalog. A server without a stored snapshot
    falls back to the catalog cached by the billing system.
    """
    enabled = (
        get_server_endpoints(servers)
        .where("enabled")
        .join(snapshots, "server_id", "left")
    )
    flagged = add_match_flag(
        enabled.withColumn("catalog", nvl("catalog", "cached_catalog")),
        resets,
        ["server_id"],
        "reset",
    )
    is_kept = isnotnull(parse_json_strict("catalog", JSON_OBJECT_TYPE)) & ~col("reset")
    return flagged.select("server_id", "catalog", "built_at", is_kept.alias("is_kept"))


def explode_catalog_entries(snapshots: DataFrame) -> DataFrame:
    """Explode each JSON ``catalog`` into one row per kind and key."""
    kinds = snapshots.select(
        "server_id",
        explode(parse_json_strict("catalog", JSON_OBJECT_TYPE)).alias(
            "kind", "choices"
        ),
    )
    choices = explode(try_cast_variant("choices", "map<string,string>")).alias(
        "entry_key", "label"
    )
    return kinds.select("server_id", "kind", choices)


def build_catalog_entries(servers: DataFrame, objects: DataFrame) -> DataFrame:
    """Build catalog entries for the given servers from their cloud objects.

    Locales must have a label and are keyed by locale code when available. English is always included.
    """
    is_locale = col("kind") == "locale"
    entry_key = when(
        is_locale, coalesce(null_if_empty("locale_code"), "label")
    ).otherwise(expr("string(object_id)"))
    object_entries = (
        objects.where(
            col("kind").isin(*CATALOG_KINDS) & (~is_locale | has_text("label"))
        )
        .join(servers, "server_id", "left_semi")
        .select("server_id", "kind", entry_key.alias("entry_key"), "label", "seq")
    )
    default_locales = servers.selectExpr(
        "server_id",
        "'locale' AS kind",
        f"'{DEFAULT_LOCALE}' AS entry_key",
        f"'{DEFAULT_LOCALE}' AS label",
    )
    entries = object_entries.unionByName(default_locales, allowMissingColumns=True)
    return last_per_key(
        entries, ["server_id", "kind", "entry_key"], [isnotnull("seq"), "seq"]
    ).drop("seq")


def build_catalog_snapshots(entries: DataFrame) -> DataFrame:
    """Serialize each server's entries to a JSON ``catalog`` of the form ``{kind: {key: label}}``."""

    def build_label_map(kind: Column) -> Column:
        kind_entries = F.filter("entries", lambda entry: entry["kind"] == kind)
        return map_from_arrays(kind_entries["entry_key"], kind_entries["label"])

    kinds = lit(list(CATALOG_KINDS))
    catalog = to_json(map_from_arrays(kinds, transform(kinds, build_label_map)))
    entries_by_server = collect_sorted(
        entries, ["server_id"], struct("kind", "entry_key", "label"), "entries"
    )
    return entries_by_server.select("server_id", catalog.alias("catalog"))
