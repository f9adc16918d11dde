"""Dunning rules: suspend or terminate services with unpaid invoices, and end expired trials."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from meterbook.functions.text import date_text, is_flag_set
from meterbook.operators.products import parse_product_terms
from meterbook.operators.receivables import filter_cloud_items
from meterbook.sources.tables import Tables

COLLECTION_ACTIONS = ("suspend", "terminate", "end_trial")


def compute_service_deadlines(tables: Tables) -> DataFrame:
    """Compute each service's trial end date, and its suspension and termination dates from its oldest unpaid invoice.

    ``held_until`` is the end of a manual suspension override; an override without a date never expires.
    """
    unpaid_invoices = tables.invoices.where("status = 'Unpaid'").select(
        "invoice_id", "due_date"
    )
    debts = filter_cloud_items(tables.invoice_items).join(unpaid_invoices, "invoice_id")
    debts = debts.groupBy("service_id").agg(F.min("due_date").alias("oldest_due"))
    trials = (
        tables.account_links.where("is_trial")
        .select("service_id", "is_trial")
        .distinct()
    )
    override_end = coalesce(date_text("override_until"), expr("DATE '9999-12-31'"))
    return (
        tables.services.join(parse_product_terms(tables.products), "product_id")
        .join(debts, "service_id", "left")
        .join(trials, "service_id", "left")
        .select(
            "service_id",
            "client_id",
            "status",
            "oldest_due",
            when(is_flag_set("override_suspend"), override_end).alias("held_until"),
            date_add("oldest_due", "suspend_days").alias("suspend_on"),
            date_add("oldest_due", "terminate_days").alias("terminate_on"),
            when(col("is_trial"), date_add("reg_date", "trial_days")).alias(
                "trial_ends_on"
            ),
        )
    )


def get_collection_actions(
    deadlines: DataFrame,
    cutoff_date: date,
    auto_suspend: bool = True,
    auto_terminate: bool = True,
) -> DataFrame:
    """Return the actions due on or before ``cutoff_date``, with the resulting service status.

    The termination deadline is measured from the due date and ignores overrides, so a long-overdue service is
    suspended and terminated in one run. Trials end regardless of the ``auto_*`` flags and the service's status.
    """

    def has_passed(deadline_col: str) -> Column:
        return col(deadline_col) <= lit(cutoff_date)

    status = col("status")
    no_active_override = isnull("held_until") | has_passed("held_until")
    should_suspend = (
        lit(auto_suspend)
        & (status == "Active")
        & has_passed("suspend_on")
        & no_active_override
    )
    should_terminate = (
        lit(auto_terminate)
        & ((status == "Suspended") | should_suspend)
        & has_passed("terminate_on")
    )
    action_dates = deadlines.select(
        "service_id",
        "client_id",
        when(should_suspend, col("suspend_on")).alias("suspend"),
        when(should_terminate, col("terminate_on")).alias("terminate"),
        when(has_passed("trial_ends_on"), col("trial_ends_on")).alias("end_trial"),
    ).withColumn(
        "final_status",
        expr("if(coalesce(terminate, end_trial) IS NULL, 'Suspended', 'Terminated')"),
    )
    return (
        action_dates.unpivot(
            ["service_id", "client_id", "final_status"],
            COLLECTION_ACTIONS,
            "action",
            "deadline",
        )
        .where("deadline IS NOT NULL")
        .select("service_id", "action", "client_id", "deadline", "final_status")
    )


def count_actions(actions: DataFrame) -> DataFrame:
    """Count ``services`` per collection action type, including types with a count of zero."""
    action_types = actions.sparkSession.range(1).select(
        explode(lit(list(COLLECTION_ACTIONS))).alias("action")
    )
    padded = actions.select("action", "service_id").unionByName(
        action_types, allowMissingColumns=True
    )
    return padded.groupBy("action").agg(count("service_id").alias("services"))


def get_upcoming_actions(
    deadlines: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the suspensions and terminations due in the inclusive date range, assuming no payments are made."""
    can_suspend = (col("status") == "Active") & isnotnull("suspend_on")
    suspension_date = when(can_suspend, greatest("suspend_on", "held_until"))
    can_terminate = (can_suspend | (col("status") == "Suspended")) & isnotnull(
        "terminate_on"
    )
    termination_date = when(can_terminate, greatest("terminate_on", suspension_date))
    return (
        deadlines.withColumns(
            {"suspend": suspension_date, "terminate": termination_date}
        )
        .unpivot(
            ["service_id", "client_id", "oldest_due"],
            ["suspend", "terminate"],
            "action",
            "action_date",
        )
        .where(col("action_date").between(first_day, last_day))
        .select("service_id", "action", "client_id", "oldest_due", "action_date")
    )
