"""Jobs that provision, update and terminate accounts. They record pending actions and never call external systems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.operators import links, services, teardown
from meterbook.operators.accounts import build_accounts
from meterbook.operators.decisions import to_decisions
from meterbook.operators.events import deduplicate_events
from meterbook.operators.notices import TEMPLATES, Template, build_notices
from meterbook.operators.provisioning import build_new_groups, evaluate_pending_orders
from meterbook.plans.outputs import ACCOUNT_LINKS
from meterbook.plans.statuses import record_decisions
from meterbook.session import run_concurrently
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables

PROVISIONED_USERS = Output("provisioned_users", key=["event_id"])
NEW_GROUPS = Output("provisioned_groups", key=["service_id"])
FAILED_ORDERS = Output("failed_orders", key=["event_id"])
ISSUED_LINKS = Output("issued_links")
REJECTED_LINKS = Output("rejected_links", key=["event_id"])
REJECTED_RELINKS = Output("rejected_relinks", key=["event_id"])
ACCEPTED_ACTIONS = Output(
    "accepted_actions", key=["event_id"], partition_by=["server_id"]
)
UNRESOLVED_ACTIONS = Output("unresolved_actions", key=["event_id"])
DELETIONS = Output("deletions", partition_by=["server_id", "stage"])
REFUSED_TEARDOWNS = Output("refused_teardowns")
OUTBOX = Output("outbox", key=["event_id"])


def provision_accounts(tables: Tables, store: Store) -> DataFrame:
    """Write the groups and cloud users to create for new orders, and assign each user a link and a login."""
    orders = materialize(evaluate_pending_orders(tables))
    created = orders.where("outcome = 'created'")
    failed = orders.where("outcome <> 'created'").selectExpr(
        "event_id", "service_id", "outcome AS reason"
    )
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: _write_link_results(tables, store, created, failed, FAILED_ORDERS),
            lambda: store.insert(
                PROVISIONED_USERS, created.drop("outcome", "new_group")
            ),
            lambda: store.insert(NEW_GROUPS, build_new_groups(orders)),
            lambda: _set_usernames(tables, store, created),
        )
    return orders


def link_users(tables: Tables, store: Store) -> DataFrame:
    """Insert the links that staff entered for existing cloud users."""
    requests = materialize(links.evaluate_link_requests(tables))
    linked = requests.where("outcome = 'linked'")
    rejected = requests.where("outcome <> 'linked'").selectExpr(
        "event_id", "service_id", "outcome AS reason"
    )
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: _write_link_results(
                tables, store, linked, rejected, REJECTED_LINKS
            ),
            lambda: _set_usernames(tables, store, linked),
        )
    return requests


def _write_link_results(
    tables: Tables,
    store: Store,
    accepted: DataFrame,
    rejected: DataFrame,
    error_table: Output,
) -> None:
    """Add a link for each accepted request, and write the rejected requests to ``error_table``.

    Each request keeps the link id it was first assigned, so reruns are idempotent: they rebuild the same table and
    do not report a request as rejected for conflicting with its own link.
    """
    issued_links = store.read(
        ISSUED_LINKS, if_missing="event_id BIGINT, link_id BIGINT"
    )
    store.insert(error_table, rejected.join(issued_links, "event_id", "left_anti"))

    link_ids = tables.account_links.select("link_id").union(
        issued_links.select("link_id")
    )
    max_link_id = link_ids.agg(F.max("link_id")).first()[0] or 0
    store.append(
        ISSUED_LINKS,
        links.assign_link_ids(
            accepted.join(issued_links, "event_id", "left_anti"), max_link_id
        ),
    )
    new_links = (
        store.read(ISSUED_LINKS)
        .join(accepted, "event_id", "left_semi")
        .drop("event_id")
    )
    store.replace(ACCOUNT_LINKS, tables.account_links.unionByName(new_links))


def _set_usernames(tables: Tables, store: Store, logins: DataFrame) -> None:
    decisions = to_decisions(
        logins, "login", decided_at="event_time", cause_id="event_id", username="login"
    )
    record_decisions(tables, store, decisions)


def relink_users(tables: Tables, store: Store) -> DataFrame:
    """Merge staff changes of cloud user or server into the link table, keeping one link per user."""
    relinked = materialize(
        links.apply_relinks(tables.account_links, tables.module_events)
    )
    rejected = relinked.where("outcome = 'rejected'").select(
        "event_id", "link_id", "wanted_server_id", "wanted_cloud_user_id"
    )
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.replace(
                ACCOUNT_LINKS, relinked.select(tables.account_links.columns)
            ),
            lambda: store.insert(REJECTED_RELINKS, rejected),
        )
    return relinked


def unlink_services(tables: Tables, store: Store) -> DataFrame:
    """Remove the links of deleted and terminated services from the link table."""
    return store.replace(
        ACCOUNT_LINKS, links.remove_links(tables.account_links, tables.module_events)
    )


def resolve_suspensions(tables: Tables, store: Store) -> DataFrame:
    """Resolve suspend and unsuspend requests to cloud users, per server, and record the resulting statuses."""
    outcomes = materialize(
        services.evaluate_suspension_requests(
            tables.module_events, tables.account_links, tables.services
        )
    )
    accepted = outcomes.where("outcome = 'accepted'")
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.insert(ACCEPTED_ACTIONS, accepted.drop("outcome")),
            lambda: store.insert(
                UNRESOLVED_ACTIONS,
                outcomes.where("outcome <> 'accepted'").drop("status_after"),
            ),
            lambda: record_decisions(
                tables, store, services.actions_to_decisions(accepted, "action")
            ),
        )
    return outcomes


def merge_service_actions(tables: Tables, store: Store) -> DataFrame:
    """Log every suspend, unsuspend and terminate event as a decision, and write the service table.

    Returns the services with only these actions applied. The stored table also reflects other jobs' decisions.
    """
    actions = deduplicate_events(
        tables.module_events, services.STATUS_AFTER_ACTION, "service_id", "kind"
    )
    record_decisions(tables, store, services.actions_to_decisions(actions))
    return services.apply_actions(tables.services, tables.module_events)


def checked_teardowns(tables: Tables) -> DataFrame:
    """Return every termination request with a ``verdict`` on whether its teardown is safe."""
    return teardown.validate_teardown_requests(
        tables.module_events, build_accounts(tables), tables.cloud_objects
    )


def plan_teardowns(tables: Tables, store: Store) -> DataFrame:
    """Write the deletion plan for terminated accounts, by server and stage. Refused teardowns are only reported."""
    validated = materialize(checked_teardowns(tables))
    refused = validated.where("verdict <> 'allowed'").selectExpr(
        "service_id", "link_id", "verdict AS reason"
    )
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.replace(
                DELETIONS,
                teardown.collect_teardown_targets(
                    validated, tables.cloud_objects, tables.servers
                ),
            ),
            lambda: store.replace(REFUSED_TEARDOWNS, refused),
        )
    return store.last_written(DELETIONS)


def queue_notices(
    tables: Tables, store: Store, templates: Mapping[str, Template] = TEMPLATES
) -> DataFrame:
    """Insert new notices into the outbox and return them. A separate mailer sends them."""
    return store.insert(OUTBOX, build_notices(tables, templates))
