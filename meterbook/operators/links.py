"""Changes to the link table, in which a cloud user on a server may belong to only one link."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from meterbook.functions.text import first_matching_case
from meterbook.operators import inventory
from meterbook.operators.events import (
    EVENT_ORDER,
    deduplicate_events,
    get_latest_events,
    filter_by_kind,
)
from meterbook.operators.inventory import USER_KEY
from meterbook.operators.keyed import anti_join, skew_join
from meterbook.operators.ordered import add_row_number
from meterbook.operators.products import link_billing_type
from meterbook.sources.scratch import materialize
from meterbook.sources.tables import Tables

LINK_COLUMNS = ["service_id", "client_id", "server_id", "cloud_user_id", "billing_type"]


def add_claim_flags(
    requests: DataFrame, links: DataFrame, is_claim: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add the flags used to resolve conflicts between requests that claim the same cloud user.

    ``is_held`` is true if one of ``links`` already has the user. ``is_first`` is true for the first
    request, by ``order_by``, among those that claim the user.
    """
    sort_key = struct(*order_by)
    claims = requests.where(is_claim).select(*USER_KEY, sort_key.alias("rank"))
    claim_summary = (
        claims.unionByName(
            links.select(*USER_KEY, lit(True).alias("is_held")),
            allowMissingColumns=True,
        )
        .groupBy(USER_KEY)
        .agg(bool_or("is_held").alias("is_held"), F.min("rank").alias("first_rank"))
    )
    flagged = skew_join(requests, claim_summary, USER_KEY).withColumn(
        "is_first", sort_key.eqNullSafe(col("first_rank"))
    )
    return flagged.fillna(False, ["is_held"]).drop("first_rank")


def mask_unless_outcome(outcome: str, *columns: str) -> list[Column]:
    """Return the columns, set to null on rows with any other outcome."""
    return [when(col("outcome") == outcome, col(name)).alias(name) for name in columns]


def evaluate_link_requests(tables: Tables) -> DataFrame:
    """Return each request to link an existing cloud user, with the link it would create and its ``outcome``.

    Server and client are taken from the service, since the values entered with the request may be stale.
    """
    services = tables.services.selectExpr(
        "service_id", "client_id", "server_id", "product_id", "true AS is_known"
    )
    users = inventory.users(tables.cloud_objects).selectExpr(
        *USER_KEY, "login", "true AS is_listed"
    )
    requests = (
        deduplicate_events(
            tables.module_events, ["link"], "service_id", "cloud_user_id"
        )
        .join(services, "service_id", "left")
        .join(
            tables.products.select("product_id", "billing_code"), "product_id", "left"
        )
        .join(users, USER_KEY, "left")
        .withColumn("billing_type", link_billing_type("billing_code"))
    )
    outcome = first_matching_case(
        {
            "unknown_service": isnull("is_known"),
            "unknown_user": isnull("is_listed"),
            "already_linked": col("is_held"),
            "duplicate": ~col("is_first"),
        },
        otherwise="linked",
    )
    flagged = add_claim_flags(
        materialize(requests), tables.account_links, col("is_listed"), EVENT_ORDER
    )
    return flagged.select(
        *EVENT_ORDER, outcome.alias("outcome"), *LINK_COLUMNS, "login"
    )


def assign_link_ids(accepted_requests: DataFrame, max_link_id: int) -> DataFrame:
    """Convert accepted requests into links, with sequential ids after ``max_link_id`` in ``event_id`` order."""
    numbered = add_row_number(
        accepted_requests.selectExpr("event_id", *LINK_COLUMNS, "0 AS series"),
        ["series"],
        ["event_id"],
        "n",
    )
    return numbered.selectExpr(
        "event_id",
        f"n + {max_link_id} AS link_id",
        *LINK_COLUMNS,
        "false AS is_trial",
        "timestamp(NULL) AS last_check",
    )


def apply_relinks(links: DataFrame, events: DataFrame) -> DataFrame:
    """Apply each link's latest relink request, returning all links with the ``outcome`` and the requested values.

    Requests are validated against the table before any changes, so a user released in the same batch is not
    yet available. If several links request the same available user, the oldest link gets it.
    """
    latest_requests = get_latest_events(events, ["relink"], "link_id", *USER_KEY)
    stored_names = {name: f"stored_{name}" for name in USER_KEY}
    proposed = (
        links.withColumnsRenamed(stored_names)
        .join(latest_requests, "link_id", "left")
        .withColumns(
            {
                name: coalesce(name, stored_name)
                for name, stored_name in stored_names.items()
            }
        )
    )
    is_move = expr(
        "server_id <> stored_server_id OR cloud_user_id <> stored_cloud_user_id"
    )
    outcome = first_matching_case(
        {"unchanged": ~is_move, "rejected": expr("is_held OR NOT is_first")},
        otherwise="changed",
    )
    evaluated = add_claim_flags(proposed, links, is_move, ["link_id"]).withColumns(
        {"outcome": outcome, **{f"wanted_{name}": col(name) for name in USER_KEY}}
    )
    final_values = {
        name: expr(f"if(outcome = 'changed', {name}, {stored_name})")
        for name, stored_name in stored_names.items()
    }
    return evaluated.withColumns(final_values).select(
        *links.columns,
        "outcome",
        "event_id",
        "wanted_server_id",
        "wanted_cloud_user_id",
    )


def remove_links(links: DataFrame, events: DataFrame) -> DataFrame:
    """Remove the links whose service was deleted (matched by client) or terminated (matched by server)."""
    remaining = anti_join(
        links, filter_by_kind(events, "service_deleted"), ["service_id", "client_id"]
    )
    return anti_join(
        remaining, filter_by_kind(events, "terminate"), ["service_id", "server_id"]
    ).select(links.columns)
