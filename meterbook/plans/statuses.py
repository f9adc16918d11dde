"""The service decision log shared by all jobs, and the service table derived from it.

The billing system's export reflects decisions with a delay, so the store's ``services`` table is always the export
with the *open* decisions applied: those made since ``Tables.exported_at``. As a result, jobs cannot overwrite each
other's decisions, job order does not matter, and reruns are idempotent.

An export without a timestamp is compared by value instead. A service's decisions stay open while its exported values
match those seen at decision time. Once they differ, the decisions are *superseded* and the billing system's subsequent
changes take precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, trunc, when

from meterbook.functions.times import utc_date
from meterbook.operators.decisions import (
    DECISION_KEY,
    DECISION_TYPES,
    resolve_service_values,
    add_decision_states,
)
from meterbook.operators.keyed import skew_join, filter_by_keys
from meterbook.operators.services import update_services
from meterbook.plans.outputs import SERVICES
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables

DECISIONS = Output("service_decisions", key=DECISION_KEY, split_by="decided_in")
SUPERSEDED_DECISIONS = Output("overtaken_decisions", key=DECISION_KEY)

# ``shown`` is a snapshot, taken at decision time, of the exported columns that this kind of decision sets.
_LOG_SCHEMA = ", ".join(
    [*map(" ".join, DECISION_TYPES.items()), "shown array<string>", "decided_in date"]
)
_IS_LOGIN_EXPR = "source = 'login' AS is_login"
_DECISION_GROUP_KEY = ["service_id", "is_login"]


def record_decisions(
    tables: Tables, store: Store, decisions: DataFrame | None = None
) -> None:
    """Log new decisions (see ``to_decisions``) for known services and overwrite the service table."""
    with store.transaction():
        store.replace(
            SERVICES, _log_and_apply_decisions(tables, store, decisions, None)
        )


def record_few_decisions(tables: Tables, store: Store, decisions: DataFrame) -> None:
    """Record a micro-batch of decisions like ``record_decisions``, but upsert only the affected services."""
    with store.transaction():
        if not store.has(SERVICES):
            record_decisions(tables, store, decisions)
        elif not (decisions := materialize(decisions)).isEmpty():
            affected_services = materialize(
                filter_by_keys(tables.services, decisions, ["service_id"])
            )
            store.upsert(
                SERVICES,
                _log_and_apply_decisions(tables, store, decisions, affected_services),
            )


def refresh_services(tables: Tables, store: Store) -> DataFrame:
    """Rebuild the service table from the export and the decisions it does not yet reflect."""
    record_decisions(tables, store)
    return store.read(SERVICES)


def decision_history(tables: Tables, store: Store) -> DataFrame:
    """Return all logged status decisions, numbered per service, and whether each applies to this export."""
    decision_log = store.read(DECISIONS, if_missing=_LOG_SCHEMA).where(
        "source <> 'login'"
    )
    open_keys = _get_open_decisions(tables, store, decision_log).select(
        struct(*DECISION_KEY).alias("open")
    )
    flagged_log = materialize(
        decision_log.join(open_keys, struct(*DECISION_KEY) == col("open"), "left")
    )
    return add_decision_states(flagged_log, isnull("open")).select(
        "service_id",
        "decision_no",
        "decided_at",
        "source",
        "cause_id",
        "status",
        "state",
    )


def get_pending_stops(
    tables: Tables, store: Store, decision_log: DataFrame | None = None
) -> DataFrame:
    """Return services stopped by open decisions, with the stop time. ``status`` is null if superseded by the export.

    ``decision_log`` can be the subset of the stored log that covers the services in ``tables``.
    """
    decision_log = (
        store.read(DECISIONS, if_missing=_LOG_SCHEMA)
        if decision_log is None
        else decision_log
    )
    status_decisions = _get_open_decisions(tables, store, decision_log).where(
        "source <> 'login'"
    )
    latest = status_decisions.groupBy("service_id").agg(
        F.max("decided_at").alias("stopped_at"), F.max("shown").alias("shown")
    )
    is_pending = lit(tables.exported_at is not None) | (col("shown") == col("now"))
    return (
        resolve_service_values(status_decisions)
        .where("status <> 'Active'")
        .join(latest, "service_id")
        .join(
            _select_exported_values(tables.services).where("NOT is_login"), "service_id"
        )
        .select(
            "service_id", when(is_pending, col("status")).alias("status"), "stopped_at"
        )
    )


def _log_and_apply_decisions(
    tables: Tables,
    store: Store,
    decisions: DataFrame | None,
    affected_services: DataFrame | None,
) -> DataFrame:
    """Update the log for ``affected_services`` (all services if None) and return them with open decisions applied."""
    services = tables.services if affected_services is None else affected_services

    def read_open_decisions() -> DataFrame:
        decision_log = store.read(DECISIONS, if_missing=_LOG_SCHEMA)
        return _get_open_decisions(
            tables,
            store,
            (
                decision_log
                if affected_services is None
                else filter_by_keys(decision_log, affected_services, ["service_id"])
            ),
        )

    if (
        store.has(DECISIONS)
        and tables.exported_at is None
        and not store.is_source_of(tables.services)
    ):
        comparison = (
            read_open_decisions()
            .selectExpr("*", _IS_LOGIN_EXPR)
            .join(_select_exported_values(services), _DECISION_GROUP_KEY)
        )
        store.append(
            SUPERSEDED_DECISIONS, comparison.where("shown <> now").select(DECISION_KEY)
        )
    if decisions is not None:
        store.insert(
            DECISIONS,
            _build_log_entries(
                decisions,
                read_open_decisions() if store.has(DECISIONS) else None,
                services,
            ),
        )
    return update_services(services, resolve_service_values(read_open_decisions()))


def _get_open_decisions(
    tables: Tables, store: Store, decision_log: DataFrame
) -> DataFrame:
    if (exported_at := tables.exported_at) is not None:
        decision_log = decision_log.where(
            (col("decided_in") >= _truncate_to_month(lit(exported_at)))
            & (col("decided_at") >= lit(exported_at))
        )
    return store.absent(SUPERSEDED_DECISIONS, decision_log)


def _select_exported_values(services: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, false, array(status, next_due_date), true, array(username)) AS (is_login, now)"
    return services.selectExpr("service_id", unpivot_expr)


def _build_log_entries(
    decisions: DataFrame, open_decisions: DataFrame | None, services: DataFrame
) -> DataFrame:
    """Add the export snapshot (``shown``) to each decision and ensure no revision predates one that it revises.

    ``services`` may be the store's own version, which can differ from the export. In that case the snapshot
    comes from the existing ``open_decisions``, which retain the exported values.
    """
    entries = decisions.selectExpr("*", _IS_LOGIN_EXPR).join(
        _select_exported_values(services), _DECISION_GROUP_KEY
    )
    if open_decisions is not None:
        summary = open_decisions.groupBy("service_id", expr(_IS_LOGIN_EXPR)).agg(
            F.max("shown").alias("shown"),
            expr("max(decided_at) FILTER (WHERE revision IS NOT NULL) AS revised_at"),
        )
        decided_at = expr(
            "if(revision IS NULL, decided_at, greatest(decided_at, revised_at))"
        )
        entries = skew_join(entries, summary, _DECISION_GROUP_KEY).withColumns(
            {"now": coalesce("shown", "now"), "decided_at": decided_at}
        )
    return entries.select(
        *DECISION_TYPES,
        col("now").alias("shown"),
        _truncate_to_month(col("decided_at")).alias("decided_in"),
    )


def _truncate_to_month(timestamp: Column) -> Column:
    return trunc(utc_date(timestamp), "month")
