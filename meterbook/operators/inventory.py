"""The inventory of objects listed by the cloud servers, and their ownership hierarchy under user groups."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    isnull,
    max_by,
    posexplode,
    zeroifnull,
)

from meterbook.functions.text import first_matching_case, map_lookup
from meterbook.operators.ordered import add_running_aggregates

# The ownership hierarchy under user groups. Each level maps an object kind to its parent kind.
OWNERSHIP_LEVELS = (
    {"user": "user_group", "organization": "user_group"},
    {"vm": "user", "vdc": "organization", "catalog": "organization"},
    {"network": "vdc", "gateway": "vdc", "media": "catalog", "template": "catalog"},
)
PARENT_KINDS = {
    kind: parent for level in OWNERSHIP_LEVELS for kind, parent in level.items()
}

GROUP_KEY = ["server_id", "user_group_id"]
ORGANIZATION_KEY = ["server_id", "org_id"]
USER_KEY = ["server_id", "cloud_user_id"]
POOL_KEY = ["server_id", "vdc_id"]
_PARENT_KEY = ["server_id", "parent_kind", "parent_id"]


def _select_kind(objects: DataFrame, kind: str, *columns: str) -> DataFrame:
    return objects.where(f"kind = '{kind}'").selectExpr("server_id", *columns)


def users(objects: DataFrame) -> DataFrame:
    """Return the cloud users in the inventory, with their group and login."""
    return _select_kind(
        objects,
        "user",
        "object_id AS cloud_user_id",
        "parent_id AS user_group_id",
        "label AS login",
    )


def get_user_groups(objects: DataFrame) -> DataFrame:
    """Return the user groups in the inventory, with their label."""
    return _select_kind(
        objects, "user_group", "object_id AS user_group_id", "label AS group_label"
    )


def pools(objects: DataFrame) -> DataFrame:
    """Return the resource pools in the inventory, with their organization and label."""
    return _select_kind(
        objects, "vdc", "object_id AS vdc_id", "parent_id AS org_id", "label"
    )


def summarize_group_organizations(objects: DataFrame) -> DataFrame:
    """For each group with organizations, return their count and the billed ``org_id``, which is the last one listed."""
    return (
        _select_kind(
            objects, "organization", "parent_id AS user_group_id", "object_id", "seq"
        )
        .groupBy(GROUP_KEY)
        .agg(
            count("*").alias("organizations"),
            max_by("object_id", "seq").alias("org_id"),
        )
    )


def add_vm_labels(df: DataFrame, objects: DataFrame) -> DataFrame:
    """Add the ``label`` of each row's VM regardless of owner; null if the VM is not in the inventory."""
    return df.join(
        _select_kind(objects, "vm", "object_id AS vm_id", "label"),
        ["server_id", "vm_id"],
        "left",
    )


def parent_kind() -> Column:
    """Return the expected kind of an object's parent, or null for root kinds."""
    return map_lookup("kind", PARENT_KINDS)


def resolve_owner_groups(objects: DataFrame, roots: DataFrame) -> DataFrame:
    """Resolve each owned object to one of the user groups in ``roots`` by traversing its ancestors.

    Returns ``user_group_id``, or the ``missing_kind`` of the first ancestor not found, and the number of
    ancestors found as ``hops``. Each level of the hierarchy inherits these from its parent level.
    """
    parent_level = roots.selectExpr(
        "server_id",
        "'user_group' AS parent_kind",
        "user_group_id AS parent_id",
        "user_group_id",
        "0 AS hops",
        "CAST(NULL AS STRING) AS missing_kind",
    )
    levels = []
    for kinds in OWNERSHIP_LEVELS:
        children = objects.where(col("kind").isin(*kinds)).withColumn(
            "parent_kind", parent_kind()
        )
        level = children.join(parent_level, _PARENT_KEY, "left").selectExpr(
            "server_id",
            "kind",
            "object_id",
            "user_group_id",
            "coalesce(hops + 1, 0) AS hops",
            "if(hops IS NULL, parent_kind, missing_kind) AS missing_kind",
        )
        levels.append(level)
        parents = level.where(col("kind").isin(*PARENT_KINDS.values()))
        parent_level = parents.withColumnsRenamed(
            {"kind": "parent_kind", "object_id": "parent_id"}
        )
    return reduce(DataFrame.unionByName, levels)


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode paginated listings into one row per object, with its position per server and kind as ``list_pos``.

    Page sizes may vary: each page's offset is the running sum of the preceding page lengths.
    """
    page_key = ["server_id", "kind", "page"]
    lengths = pages.select(
        *page_key, array_size("objects").cast("bigint").alias("length")
    )
    offsets = add_running_aggregates(
        lengths,
        page_key[:2],
        ["page"],
        {"offset": (F.sum, col("length"))},
        include_current=False,
    )
    return (
        pages.join(offsets, page_key)
        .select(
            "server_id",
            "kind",
            "offset",
            posexplode("objects").alias("index", "object"),
        )
        .selectExpr(
            "server_id",
            "kind",
            "object.*",
            "coalesce(offset, 0) + index + 1 AS list_pos",
        )
    )


def add_parent_state(objects: DataFrame) -> DataFrame:
    """Add ``parent_state``: 'root' if no parent is needed, 'unset' if none is referenced, else 'found' or 'missing'."""
    parents = objects.selectExpr(
        "server_id", "kind AS parent_kind", "object_id AS parent_id", "true AS found"
    )
    state = first_matching_case(
        {
            "root": isnull("parent_kind"),
            "unset": zeroifnull("parent_id") <= 0,
            "found": col("found"),
        },
        otherwise="missing",
    )
    joined = objects.withColumn("parent_kind", parent_kind()).join(
        parents, _PARENT_KEY, "left"
    )
    return joined.select(*objects.columns, state.alias("parent_state"))
