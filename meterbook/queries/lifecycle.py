"""Queries for the account lifecycle: provisioning, updates and teardown."""

from pyspark.sql import DataFrame, SparkSession

from meterbook import Store, Tables
from meterbook.functions.periods import utc
from meterbook.operators import teardown
from meterbook.operators.link_replay import replay_links
from meterbook.operators.links import LINK_COLUMNS, mask_unless_outcome
from meterbook.operators.provisioning import USER_COLUMNS, build_new_groups
from meterbook.operators.services import build_status_periods
from meterbook.plans import lifecycle
from meterbook.plans.day_close import decide_on_export
from meterbook.queries.calendar import CLOSING_TIME, METERING_TIME


def account_provisioning(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending order's outcome and, if a cloud user is created, that user's attributes."""
    orders = lifecycle.provision_accounts(Tables(spark, folder), Store.temporary(spark))
    user_columns = mask_unless_outcome(
        "created", "cloud_user_id", *USER_COLUMNS, "billing_type"
    )
    return orders.select("service_id", "outcome", *user_columns)


def organization_provisioning(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attributes of the new group and its first user for each multi-organization order."""
    return build_new_groups(
        lifecycle.provision_accounts(Tables(spark, folder), Store.temporary(spark))
    )


def link_existing_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome of each request to link an existing cloud user, and the new link if it succeeded."""
    requests = lifecycle.link_users(Tables(spark, folder), Store.temporary(spark))
    return requests.select(
        "event_id", "outcome", *mask_unless_outcome("linked", *LINK_COLUMNS, "login")
    )


def relink_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all links after a batch of staff edits, each marked as changed, rejected or unchanged."""
    links = lifecycle.relink_users(Tables(spark, folder), Store.temporary(spark))
    return links.select(
        "link_id", "service_id", "server_id", "cloud_user_id", "outcome"
    )


def unlink_removed_services(spark: SparkSession, folder: str) -> DataFrame:
    """Return the links that remain after unlinking deleted and terminated services."""
    return lifecycle.unlink_services(
        Tables(spark, folder), Store.temporary(spark)
    ).select("link_id", *LINK_COLUMNS)


def replay_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the link table after replaying all relinks and deletions in event order."""
    tables = Tables(spark, folder)
    return replay_links(tables.account_links, tables.module_events)


def suspension_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each suspend and unsuspend request with its cloud user and resulting status."""
    outcomes = lifecycle.resolve_suspensions(
        Tables(spark, folder), Store.temporary(spark)
    )
    return outcomes.select(
        "event_id", "service_id", "action", "cloud_user_id", "outcome", "status_after"
    )


def apply_service_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each service's status after applying the logged suspend, unsuspend and terminate actions."""
    services = lifecycle.merge_service_actions(
        Tables(spark, folder), Store.temporary(spark)
    )
    return services.select("service_id", "status", "last_action_at", "changed")


def service_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods during which each service was active, suspended or terminated."""
    return build_status_periods(Tables(spark, folder).module_events).drop("event_id")


def teardown_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether teardown is safe for each termination request, giving the reason if it is not."""
    return lifecycle.checked_teardowns(Tables(spark, folder)).select(
        "service_id", "link_id", "verdict"
    )


def account_teardown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the resources to delete for each terminated account, by stage."""
    return lifecycle.plan_teardowns(Tables(spark, folder), Store.temporary(spark))


def teardown_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the error messages of each past teardown in stage order."""
    return teardown.summarize_teardown_errors(Tables(spark, folder).module_events)


def customer_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer notification to send for each successful account action."""
    return lifecycle.queue_notices(Tables(spark, folder), Store.temporary(spark))


def service_decision_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return all request, metering, payment and collections decisions, and whether each applies to the January 25 export."""
    tables = Tables(spark, folder, exported_at=utc("2024-01-25"))
    return decide_on_export(
        tables, Store.temporary(spark), CLOSING_TIME, metered_at=METERING_TIME
    )
