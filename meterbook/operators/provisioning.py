"""Derive the attributes used to provision cloud users and groups for new orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, expr, get, isnull, struct, when

from meterbook.functions.text import first_matching_case, is_true
from meterbook.operators.events import EVENT_ORDER, get_latest_events
from meterbook.operators.links import LINK_COLUMNS, add_claim_flags
from meterbook.operators.products import (
    SINGLE_CODE,
    link_billing_type,
    add_server_settings,
)
from meterbook.sources.tables import Tables

# Last API version that requires a new group's users to be on one of the group's own plans.
LAST_GROUP_PLAN_VERSION = 6.1
# Last API version in which a server creates a plain user group instead of an organization.
LAST_PLAIN_GROUP_VERSION = 5.99

USER_COLUMNS = ["login", "user_group", "plan_id", "role_ids", "time_zone", "locale"]
NAME_COLUMNS = ["first_name", "last_name"]


def evaluate_pending_orders(tables: Tables) -> DataFrame:
    """Return each pending cloud order with its ``outcome``, link and user attributes. No password is generated.

    Single-organization users join the configured group. All others get a new group with the name the
    customer entered on the order form.
    """
    orders = (
        add_server_settings(
            tables.services.where("status = 'Pending'"), tables.products
        )
        .join(
            get_latest_events(
                tables.module_events, ["create"], "service_id", "cloud_user_id"
            ),
            "service_id",
        )
        .select(
            *EVENT_ORDER,
            "service_id",
            "client_id",
            "server_id",
            "cloud_user_id",
            "field_values",
            "entry"
        )
    )
    is_claim = expr("entry IS NOT NULL AND cloud_user_id IS NOT NULL")
    outcome = first_matching_case(
        {
            "no_settings": isnull("entry"),
            "refused": isnull("cloud_user_id"),
            "user_taken": expr("is_held OR NOT is_first"),
        },
        otherwise="created",
    )

    entry = col("entry")
    is_single_org = entry["OrganizationType"] == SINGLE_CODE
    uses_default_plan = is_single_org | (col("api_version") > LAST_GROUP_PLAN_VERSION)
    first_group_plan = get(entry["GroupBillingPlans"], 0)
    derived_columns = {
        "outcome": outcome,
        "login": col("email"),
        "user_group": when(is_single_org, entry["UserGroups"]).otherwise(
            get("field_values", 0)
        ),
        "plan_id": when(uses_default_plan, entry["BillingPlanDefault"]).otherwise(
            first_group_plan
        ),
        "role_ids": array_join(entry["Roles"], ","),
        "time_zone": entry["TimeZone"],
        "locale": entry["Locale"],
        "hypervisor_id": entry["HyperVisor"],
        "billing_type": link_billing_type(entry["BillingType"]),
        "new_group": when(
            entry.isNotNull() & ~is_true(is_single_org), _group_values(entry)
        ),
    }
    return (
        add_claim_flags(orders, tables.account_links, is_claim, ["service_id"])
        .join(
            tables.billing_clients.select("client_id", "email", *NAME_COLUMNS),
            "client_id",
            "left",
        )
        .join(tables.servers.select("server_id", "api_version"), "server_id", "left")
        .withColumns(derived_columns)
        .select(
            *EVENT_ORDER,
            "outcome",
            *LINK_COLUMNS,
            *USER_COLUMNS,
            *NAME_COLUMNS,
            "hypervisor_id",
            "new_group"
        )
    )


def _group_values(entry: Column) -> Column:
    group_type = when(
        col("api_version") > LAST_PLAIN_GROUP_VERSION, "organization"
    ).otherwise("user_group")
    return struct(
        group_type.alias("creates"),
        get("field_values", 0).alias("label"),
        entry["HyperVisor"].alias("hypervisor_id"),
        entry["BillingPlanDefault"].alias("company_plan_id"),
        array_join(entry["GroupBillingPlans"], ",").alias("group_plan_ids"),
    )


def build_new_groups(orders: DataFrame) -> DataFrame:
    """Return the organization or user group to create per multi-organization order in ``evaluate_pending_orders``.

    A group is created before its first user, so it is flagged ``left_empty`` if that user is refused or already taken.
    """
    return orders.where("new_group IS NOT NULL").selectExpr(
        "service_id",
        "server_id",
        "new_group.*",
        *NAME_COLUMNS,
        "outcome <> 'created' AS left_empty"
    )
