"""Validate the service table and track service statuses from the action log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, isnull, struct, when

from meterbook.functions.text import (
    all_matching_cases,
    date_text,
    is_flag_set,
    is_true,
    map_lookup,
)
from meterbook.operators.decisions import to_decisions
from meterbook.operators.events import (
    EVENT_ORDER,
    deduplicate_events,
    get_latest_events,
)
from meterbook.operators.keyed import first_per_key, skew_join
from meterbook.operators.ordered import add_row_number, add_running_aggregates
from meterbook.sources.tables import Tables

STATUSES = ("Active", "Suspended", "Pending", "Terminated", "Cancelled", "Fraud")
STATUS_AFTER_ACTION = {
    "suspend": "Suspended",
    "unsuspend": "Active",
    "terminate": "Terminated",
}

# Sentinel values the billing system uses for a null date.
NULL_DATE_STRINGS = ("", "0000-00-00")


def status_after(kind: Column | str = "kind") -> Column:
    """Map an action kind to the service status after the action succeeds."""
    return map_lookup(kind, STATUS_AFTER_ACTION)


def parse_services(tables: Tables) -> DataFrame:
    """Parse service flags and dates, and list validation errors in a comma-separated ``problems`` column."""
    services = tables.services
    date_columns = ("next_due_date", "override_until")
    invalid_due_date, invalid_override_date = (
        isnull(date_text(n)) & ~col(n).isin(*NULL_DATE_STRINGS) for n in date_columns
    )
    problems = {
        "bad_date": invalid_due_date | invalid_override_date,
        "bad_status": ~is_true(col("status").isin(*STATUSES)),
    }

    reference_tables = {
        "client": tables.billing_clients,
        "product": tables.products,
        "server": tables.servers,
    }
    for name, table in reference_tables.items():
        services = services.join(
            table.selectExpr(f"{name}_id", f"true AS has_{name}"), f"{name}_id", "left"
        )
        problems[f"no_{name}"] = isnull(f"has_{name}")

    parsed_columns = {name: date_text(name) for name in date_columns} | {
        "override_suspend": is_flag_set("override_suspend")
    }
    validated = services.withColumns(
        {"problems": array_join(all_matching_cases(problems), ","), **parsed_columns}
    )
    return validated.select(*tables.services.columns, "problems")


def update_services(services: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite service columns with the non-null values in ``changes``, which must have one row per service."""
    columns = [name for name in changes.columns if name != "service_id"]
    joined = services.join(
        changes.withColumnsRenamed({n: f"new_{n}" for n in columns}),
        "service_id",
        "left",
    )
    return joined.withColumns({n: coalesce(f"new_{n}", n) for n in columns}).select(
        services.columns
    )


def apply_actions(services: DataFrame, events: DataFrame) -> DataFrame:
    """Set each service's status from its latest action, and add ``last_action_at`` and a ``changed`` flag."""
    latest_actions = get_latest_events(
        events, STATUS_AFTER_ACTION, "service_id", "kind"
    )
    status = coalesce(status_after(), "status")
    return (
        services.join(latest_actions, "service_id", "left")
        .withColumns({"changed": ~status.eqNullSafe(col("status")), "status": status})
        .select(*services.columns, col("event_time").alias("last_action_at"), "changed")
    )


def actions_to_decisions(actions: DataFrame, kind_column: str = "kind") -> DataFrame:
    """Convert successful suspend, unsuspend and terminate events to decisions."""
    return to_decisions(
        actions,
        "request",
        decided_at="event_time",
        cause_id="event_id",
        status=status_after(kind_column),
    )


def resolve_actions(requests: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``cloud_user_id`` from the oldest link matching each request's server and service, or null if unmatched."""
    join_keys = ["server_id", "service_id"]
    oldest_links = first_per_key(
        links.select(*join_keys, "link_id", "cloud_user_id"), join_keys, ["link_id"]
    )
    return skew_join(requests, oldest_links.drop("link_id"), join_keys)


def evaluate_suspension_requests(
    events: DataFrame, links: DataFrame, services: DataFrame
) -> DataFrame:
    """Return each suspend and unsuspend request with its cloud user, ``outcome`` and resulting ``status_after``."""
    requests = deduplicate_events(
        events, ["suspend", "unsuspend"], "service_id", "server_id", "kind"
    )
    is_accepted = col("cloud_user_id") != 0
    status_change = when(
        is_accepted, struct(*EVENT_ORDER, status_after().alias("status"))
    )
    with_latest = add_running_aggregates(
        resolve_actions(requests, links),
        ["service_id"],
        EVENT_ORDER,
        {"latest": (F.max, status_change)},
    )
    return with_latest.join(
        services.select("service_id", "status"), "service_id", "left"
    ).select(
        *EVENT_ORDER,
        "service_id",
        "server_id",
        col("kind").alias("action"),
        "cloud_user_id",
        when(is_accepted, "accepted").otherwise("user_not_found").alias("outcome"),
        coalesce("latest.status", "status").alias("status_after"),
    )


def build_status_periods(events: DataFrame) -> DataFrame:
    """Build each service's status history (SCD Type 2), with the ``event_id`` that started each period.

    An action that repeats the current status does not start a new period. The latest period has a null ``valid_to``.
    """
    service_events = events.where("service_id IS NOT NULL")
    actions = deduplicate_events(
        service_events,
        STATUS_AFTER_ACTION,
        "service_id",
        status_after().alias("status"),
    )
    aggregates = {"before": (F.max, struct(*EVENT_ORDER, "status"))}
    with_previous = add_running_aggregates(
        actions, ["service_id"], EVENT_ORDER, aggregates, include_current=False
    )
    changes = with_previous.where("NOT before.status <=> status").drop("before")
    periods = add_row_number(changes, ["service_id"], EVENT_ORDER, "version_no")
    period_ends = periods.selectExpr(
        "service_id", "version_no - 1 AS version_no", "event_time AS valid_to"
    )
    return periods.join(period_ends, ["service_id", "version_no"], "left").selectExpr(
        "service_id",
        "int(version_no) AS version_no",
        "status",
        "event_time AS valid_from",
        "valid_to",
        "event_id",
    )
