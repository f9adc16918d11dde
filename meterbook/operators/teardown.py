"""Teardown of terminated accounts: validate requests, list the resources to delete and summarize the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from meterbook.functions.text import (
    first_matching_case,
    has_text,
    map_lookup,
    trim_name,
)
from meterbook.operators import inventory
from meterbook.operators.accounts import get_primary_accounts, add_user_group
from meterbook.operators.events import EVENT_ORDER, deduplicate_events, filter_by_kind
from meterbook.operators.inventory import GROUP_KEY, USER_KEY
from meterbook.operators.keyed import fan_out_join, skew_join
from meterbook.sources.scratch import materialize

# Deletion stage for each resource kind. Child resources are deleted before their parents.
STAGES = {
    "network": 1,
    "gateway": 1,
    "media": 2,
    "template": 2,
    "catalog": 3,
    "user": 4,
    "vdc": 5,
    "link": 6,
    "organization": 7,
    "user_group": 8,
}

# Up to and including this API version, an organization is deleted with its group and cannot be deleted separately.
LAST_IMPLICIT_ORGANIZATION_VERSION = 5.99


def validate_teardown_requests(
    events: DataFrame, accounts: DataFrame, objects: DataFrame
) -> DataFrame:
    """Return each service with a termination request, along with its account and a validation ``verdict``.

    Tearing down a multi account deletes an entire organization, so it is allowed only if the group's name
    still matches the name on the order and the group owns exactly one organization.
    """
    requests = (
        filter_by_kind(events, "terminate")
        .where("service_id IS NOT NULL")
        .select("service_id")
        .distinct()
    )
    stored_name = trim_name(get("field_values", 0)).alias("stored_name")
    accounts = get_primary_accounts(
        accounts.select("service_id", "link_id", *USER_KEY, "is_single", stored_name)
    )
    verdict = first_matching_case(
        {
            "name_empty": ~has_text("stored_name"),
            "name_mismatch": expr("NOT group_label <=> stored_name"),
            "organization_missing": isnull("organizations"),
            "organization_ambiguous": col("organizations") > 1,
        },
        otherwise="allowed",
    )
    verdict = (
        when(isnull("link_id"), "user_not_found")
        .when(col("is_single"), "allowed")
        .otherwise(verdict)
    )

    groups = inventory.get_user_groups(objects).join(
        inventory.summarize_group_organizations(objects), GROUP_KEY, "left"
    )
    enriched = skew_join(
        add_user_group(requests.join(accounts, "service_id", "left"), objects),
        groups,
        GROUP_KEY,
    )
    return enriched.select(
        "service_id",
        "link_id",
        *USER_KEY,
        "user_group_id",
        "is_single",
        verdict.alias("verdict")
    )


def collect_teardown_targets(
    validated_requests: DataFrame, objects: DataFrame, servers: DataFrame
) -> DataFrame:
    """List the resources to delete, with their ``stage``, for requests allowed by ``validate_teardown_requests``."""
    allowed = validated_requests.where("verdict = 'allowed'")
    account_targets = allowed.selectExpr(
        "service_id",
        "server_id",
        "stack(2, 'link', link_id,"
        " if(is_single, 'user', 'user_group'), if(is_single, cloud_user_id, user_group_id)) AS (kind, object_id)",
    )

    multi_accounts = allowed.where("NOT is_single").select("service_id", *GROUP_KEY)
    can_delete_organization = col("api_version") > LAST_IMPLICIT_ORGANIZATION_VERSION
    group_resources = (
        inventory.resolve_owner_groups(
            objects, materialize(multi_accounts.select(GROUP_KEY).distinct())
        )
        .where(isnotnull("user_group_id") & col("kind").isin(*STAGES))
        .join(servers.select("server_id", "api_version"), "server_id", "left")
        .where((col("kind") != "organization") | can_delete_organization)
        .select(*GROUP_KEY, "kind", "object_id")
    )
    targets = account_targets.unionByName(
        fan_out_join(multi_accounts, materialize(group_resources), GROUP_KEY).drop(
            "user_group_id"
        )
    )
    return targets.select(
        "service_id",
        "kind",
        "object_id",
        "server_id",
        map_lookup("kind", STAGES).alias("stage"),
    )


def summarize_teardown_errors(events: DataFrame) -> DataFrame:
    """Count deletions and failures per service, and concatenate the errors into one ``message`` in stage order.

    Only failed deletions are collected, since the output needs their error text. An empty message means success.
    """
    results = deduplicate_events(
        events.where("service_id IS NOT NULL"),
        ["delete_result"],
        "service_id",
        "stage",
        "error_text",
    )
    is_failed = has_text("error_text")
    failure = struct(
        isnull("stage"),
        "stage",
        *EVENT_ORDER,
        concat("error_text", lit("; ")).alias("text")
    )
    return results.groupBy("service_id").agg(
        count("*").alias("deletions"),
        count_if(is_failed).alias("failures"),
        F.min(when(is_failed, col("stage"))).alias("first_failed_stage"),
        array_join(
            sort_array(collect_list(when(is_failed, failure)))["text"], ""
        ).alias("message"),
    )
