"""Service decisions from all sources, and the service state they resolve to.

A service's decisions apply in time order. After a termination, only a request can reactivate the service, and other
decisions are void until then. The result depends only on the set of decisions, not on their arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from meterbook.functions.text import as_column, first_matching_case
from meterbook.operators.ordered import add_running_aggregates

# Decision sources, in tie-break order for equal timestamps. A login sets a username; all others set a status.
SOURCES = ("request", "credit", "payment", "collections", "enforcement", "login")
DECISION_TYPES = {
    "service_id": "bigint",
    "decided_at": "timestamp",
    "source": "string",
    "cause_id": "bigint",
    "revision": "bigint",
    "status": "string",
    "next_due_date": "string",
    "username": "string",
}
DECISION_KEY = ["service_id", "decided_at", "source", "cause_id", "revision", "status"]


def to_decisions(df: DataFrame, source: str, **columns: Column | str) -> DataFrame:
    """Convert each row to a decision for its ``service_id``. Unspecified ``DECISION_TYPES`` columns are null.

    ``cause_id`` is the triggering event or invoice. Sources that revise their decisions version them with ``revision``.
    """
    columns = {"service_id": "service_id", "source": lit(source), **columns}
    columns = dict.fromkeys(DECISION_TYPES, lit(None)) | columns
    return df.select(
        [
            as_column(columns[name]).cast(dtype).alias(name)
            for name, dtype in DECISION_TYPES.items()
        ]
    )


def _decision_sort_key() -> Column:
    rank = array_position(lit(list(SOURCES)), col("source"))
    return struct("decided_at", rank.alias("rank"), "cause_id", "revision", "status")


def _termination_markers() -> dict[str, Column]:
    """Return the sort keys of terminations and requests. A service stays terminated until a strictly later request."""
    return {
        "terminated": when(col("status") == "Terminated", _decision_sort_key()),
        "requested": when(col("source") == "request", _decision_sort_key()),
    }


def _is_terminated() -> Column:
    return expr(
        "terminated IS NOT NULL AND (requested IS NULL OR terminated >= requested)"
    )


def resolve_service_values(decisions: DataFrame) -> DataFrame:
    """Return each service's final status, next_due_date and username; null where no decision sets the value.

    This is a single aggregation, so services with many decisions are partially aggregated before the shuffle.
    """
    latest_values = [
        max_by(n, when(isnotnull(n), _decision_sort_key())).alias(n)
        for n in ("status", "next_due_date", "username")
    ]
    markers = [
        F.max(sort_key).alias(name) for name, sort_key in _termination_markers().items()
    ]
    status = when(_is_terminated(), "Terminated").otherwise(col("status"))
    return (
        decisions.groupBy("service_id")
        .agg(*latest_values, *markers)
        .withColumn("status", status)
        .drop(*_termination_markers())
    )


def add_decision_states(decisions: DataFrame, is_exported: Column) -> DataFrame:
    """Add each decision's ``decision_no`` within its service, and its ``state``: before_export, void or applied."""
    aggregates = {
        name: (F.max, when(~is_exported, sort_key))
        for name, sort_key in _termination_markers().items()
    }
    aggregates["earlier"] = (F.sum, lit(1))
    state = first_matching_case(
        {
            "before_export": is_exported,
            "void": (col("source") != "request") & _is_terminated(),
        },
        otherwise="applied",
    )
    with_history = add_running_aggregates(
        decisions,
        ["service_id"],
        [_decision_sort_key()],
        aggregates,
        include_current=False,
    )
    return with_history.withColumns(
        {"decision_no": zeroifnull("earlier") + 1, "state": state}
    ).drop(*aggregates)
