"""Command-line interface. Each job's options are derived from its function signature, so the two stay in sync."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql.streaming import StreamingQuery

from meterbook import Store, Tables, build_session
from meterbook.functions.labels import Wording
from meterbook.functions.money import MoneyStyle
from meterbook.functions.periods import Span, utc
from meterbook.models import forecast
from meterbook.operators.notices import Template
from meterbook.plans import (
    configuration,
    cycle,
    day_close,
    exports,
    ingestion,
    invoicing,
    lifecycle,
    posting,
    predictions,
    prepaid,
    receivables,
    statements,
    statuses,
    top_ups,
)
from meterbook.plans.credit import client_balances, credit_statement
from meterbook.reports import audits, debts, feeds, reconciliation, spending
from meterbook.sources.listings import read_listing_pages
from meterbook.sources.store import Output
from meterbook.sources.tables import READ_OPTIONS
from meterbook.streaming import alerts, credit, enforcement, events, metering, summaries
from meterbook.streaming.runner import Chain

JOBS = {
    "invoice-month": invoicing.invoice_month,
    "invoice-range": invoicing.invoice_range,
    "invoice-terminated": invoicing.invoice_terminated,
    "send-invoices": posting.send_invoices,
    "record-postings": posting.record_postings,
    "post-invoices": posting.post_invoices,
    "merge-receivables": exports.merge_receivables,
    "preview-invoices": invoicing.preview_invoices,
    "export-roster": invoicing.export_roster,
    "meter-prepaid": prepaid.meter_prepaid,
    "meter-fetched-hours": prepaid.meter_fetched_hours,
    "credit-top-ups": top_ups.credit_top_ups,
    "book-top-ups": top_ups.book_top_ups,
    "catch-up-credit": top_ups.catch_up_credit,
    "backfill-ledger": prepaid.backfill_ledger,
    "advance-fetch-checkpoints": prepaid.advance_fetch_checkpoints,
    "answer-vm-statements": statements.answer_vm_statements,
    "answer-pool-statements": statements.answer_pool_statements,
    "write-usage-documents": statements.write_usage_documents,
    "handle-paid-invoices": receivables.handle_paid_invoices,
    "run-collections": receivables.run_collections,
    "tag-new-invoices": receivables.tag_new_invoices,
    "settle-payments": receivables.settle_payments,
    "close-billing-day": day_close.close_billing_day,
    "decide-on-export": day_close.decide_on_export,
    "refresh-services": statuses.refresh_services,
    "run-billing-cycle": cycle.run_billing_cycle,
    "provision-accounts": lifecycle.provision_accounts,
    "link-users": lifecycle.link_users,
    "relink-users": lifecycle.relink_users,
    "unlink-services": lifecycle.unlink_services,
    "resolve-suspensions": lifecycle.resolve_suspensions,
    "merge-service-actions": lifecycle.merge_service_actions,
    "plan-teardowns": lifecycle.plan_teardowns,
    "queue-notices": lifecycle.queue_notices,
    "apply-product-edits": configuration.apply_product_edits,
    "complete-order-forms": configuration.complete_order_forms,
    "refresh-catalogs": configuration.refresh_catalogs,
    "import-services": ingestion.import_services,
    "import-products": ingestion.import_products,
    "import-usage": ingestion.import_usage,
    "import-inventory": ingestion.import_inventory,
    "sort-replies": ingestion.sort_replies,
    "compact-store": ingestion.compact_store,
    "sketch-activity": feeds.sketch_activity,
    "forecast-week": predictions.forecast_week,
    "rate-invoices": predictions.rate_invoices,
    "segment-usage": predictions.segment_usage,
    "score-anomalies": predictions.score_anomalies,
    "meter-hourly-costs": metering.meter_hourly_costs,
    "accrue-postpaid": metering.accrue_postpaid,
    "track-vm-sessions": metering.track_vm_sessions,
    "debit-credit": credit.debit_credit,
    "debit-closed-hours": credit.debit_closed_hours,
    "keep-balances": credit.keep_balances,
    "summarize-usage": summaries.summarize_usage,
    "enforce-services": enforcement.enforce_services,
    "forward-payments": events.forward_payments,
    "confirm-payments": events.confirm_payments,
    "track-service-status": events.track_service_status,
    "alert-on-fetch-failures": alerts.alert_on_fetch_failures,
}

# Reports only return a DataFrame, which the CLI writes to the store as report_<name>.
REPORTS = {
    "posting-results": posting.posting_results,
    "client-balances": client_balances,
    "credit-statement": credit_statement,
    "decision-history": statuses.decision_history,
    "hours-to-fetch": prepaid.hours_to_fetch,
    "period-statements": statements.period_statements,
    "checked-teardowns": lifecycle.checked_teardowns,
    "link-problems": audits.link_problems,
    "unknown-settings": audits.unknown_settings,
    "audit-organizations": audits.audit_organizations,
    "object-ownership": audits.object_ownership,
    "client-clusters": audits.client_clusters,
    "bills-against-meters": reconciliation.bills_against_meters,
    "statistics-against-meters": reconciliation.statistics_against_meters,
    "uncovered-usage": reconciliation.uncovered_usage,
    "shared-organizations": reconciliation.shared_organizations,
    "repeated-invoices": debts.repeated_invoices,
    "tax-summary": debts.tax_summary,
    "aged-debts": debts.aged_debts,
    "planned-collections": debts.planned_collections,
    "exposures": debts.exposures,
    "delay-cohorts": debts.delay_cohorts,
    "review-sample": debts.review_sample,
    "revenue-by-level": spending.revenue_by_level,
    "costliest-resources": spending.costliest_resources,
    "spend-change": spending.spend_change,
    "spend-spikes": spending.spend_spikes,
    "spend-trends": forecast.spend_trends,
    "credit-runway": spending.credit_runway,
    "trial-usage": spending.trial_usage,
    "suspended-usage": spending.suspended_usage,
    "short-gaps": feeds.short_gaps,
    "fetch-outcomes": feeds.fetch_outcomes,
    "hourly-cost-quantiles": feeds.hourly_cost_quantiles,
    "arrival-lags": feeds.arrival_lags,
    "heavy-users": feeds.heavy_users,
}
COMMANDS = JOBS | REPORTS

# Maps streaming job parameters to the input tables they read.
STREAMED_TABLES = {
    "records": "usage_records",
    "events": "module_events",
    "replies": "api_replies",
}
# Job parameters that take an additional table, passed as a Parquet path.
ADDITIONAL_TABLES = ("payments", "top_ups", "answers")


def _span(text: str) -> Span:
    return Span.of(*text.split("/"))


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _templates(path: str) -> dict[str, Template]:
    return {
        action_type: Template(**fields)
        for action_type, fields in _json_file(path).items()
    }


# Maps each job parameter to (converter, help text). A converter of None marks a boolean flag.
OPTIONS = {
    "run_at": (
        utc,
        "the run's time in ISO form, UTC unless it has an offset; by default now",
    ),
    "metered_at": (utc, "the time as of which the metering stage runs"),
    "collect_at": (utc, "the time of the first collections run"),
    "collect_again_at": (utc, "the time of the collections run after the payments"),
    "invoiced_until": (utc, "the end of the last period that was invoiced"),
    "payments": (str, "a Parquet table of payments, with service_id and paid_at"),
    "top_ups": (
        str,
        "a Parquet table of top-ups, with top_up_id, client_id, paid_at and amount",
    ),
    "answers": (
        str,
        "a Parquet table with link_id, period_start, period_end, attempt, invoice_id and error",
    ),
    "metering_times": (
        lambda text: list(map(utc, text.split(","))),
        "the times of the metering runs, with commas",
    ),
    "lift_pending": (
        None,
        "also reinstate services whose suspension the export does not show yet",
    ),
    "delay": (str, "how long an hour stays open for its records, such as '90 minutes'"),
    "zone": (str, "the billing time zone, such as Europe/Oslo"),
    "since": (
        str,
        "the start as 'YYYY-MM-DD HH:MM'; local time for invoices, else UTC",
    ),
    "till": (str, "the end, in the same form"),
    "span": (_span, "START/END in ISO form"),
    "earlier": (_span, "the first period, as START/END"),
    "later": (_span, "the period that follows it"),
    "week_start": (utc, "the start of the week to forecast"),
    "as_of": (date.fromisoformat, "the day on which ages are counted"),
    "first_day": (date.fromisoformat, "the first day, as YYYY-MM-DD"),
    "last_day": (date.fromisoformat, "the last day, which is included"),
    "due_before": (date.fromisoformat, "learn from the invoices due before this day"),
    "client_id": (int, "bill only this client"),
    "billing_type": (str, "postpaid or prepaid"),
    "labels": (_json_file, "a JSON file with the printed names of metrics"),
    "wording": (
        lambda path: Wording(**_json_file(path)),
        "a JSON file with the headings and time format of items",
    ),
    "style": (
        lambda path: MoneyStyle(**_json_file(path)),
        "a JSON file with the fields of a MoneyStyle",
    ),
    "templates": (
        _templates,
        "a JSON file with a subject and a body per kind of action",
    ),
    "terminate_after_days": (
        int,
        "make a service that runs out of credit fall due so many days later",
    ),
    "use_link_checkpoints": (
        None,
        "resume from the link table's last_check where the store has nothing later",
    ),
    "auto_suspend": (None, "suspend overdue services"),
    "auto_terminate": (None, "terminate long-overdue services"),
    "suspend": (None, "suspend services that run out of credit"),
    "pages": (str, "the folder with the servers' JSON listings"),
    "min_failures": (int, "the fewest failures in an hour that raise an alert"),
    "min_percent": (int, "the lowest share of failures that raises an alert"),
    "history_weeks": (int, "how many weeks to learn from"),
    "lag_weeks": (int, "how many weeks a forecast goes by"),
    "max_writes": (
        int,
        "how many writes a table may consist of before they are merged",
    ),
    "history_days": (int, "how many days before each day to compare it with"),
    "min_active_days": (int, "the fewest days with a cost that an account needs"),
    "factor": (int, "how many times the usual cost makes a spike"),
    "places": (int, "how many resources to show per client"),
    "per_stratum": (int, "how many invoices to draw per status and currency"),
    "seed": (int, "which random sample to draw"),
    "max_missing_hours": (
        int,
        "the longest hole that does not count as being switched off",
    ),
    "min_share": (float, "the lowest share of all rows that makes a user heavy"),
    "every": (
        str,
        "keep running at this interval, such as '5 minutes', instead of ending once caught up",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = vars(_build_parser().parse_args(argv))
    job = COMMANDS[args["job"]]
    spark = build_session(f"meterbook {args['job']}")
    store = Store(spark, args["store"])
    tables = Tables(spark, args["tables"], args["format"], args["exported_at"])
    if args["follow_store"]:
        tables = tables.updated_from(store)

    parameters = inspect.signature(job).parameters
    job_args = {"run_at": datetime.now(UTC), **args, "tables": tables, "store": store}
    job_args |= {
        name: tables.stream(table)
        for name, table in STREAMED_TABLES.items()
        if name in parameters
    }
    job_args |= {
        name: spark.read.parquet(args[name])
        for name in ADDITIONAL_TABLES
        if name in args
    }
    if "pages" in args:
        job_args["pages"] = read_listing_pages(spark, args["pages"])
    result = job(**{name: job_args[name] for name in parameters if name in job_args})
    if isinstance(result, StreamingQuery | Chain):
        result.awaitTermination()
    elif args["job"] in REPORTS:
        store.replace(Output(f"report_{job.__name__}"), result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterbook", description="Usage-based cloud billing on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.partition(".")[0], description=description
            ),
            job,
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "--tables", required=True, help="the folder with the input tables"
    )
    parser.add_argument(
        "--store", required=True, help="the folder for outputs and state"
    )
    parser.add_argument(
        "--format",
        choices=READ_OPTIONS,
        default="parquet",
        help="the input tables' file format",
    )
    parser.add_argument(
        "--exported-at", type=utc, help="when the services and invoices were exported"
    )
    parser.add_argument(
        "--follow-store",
        action="store_true",
        help="read the store's version of an input table where it has one",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("tables", "store", "accounts", *STREAMED_TABLES):
            continue
        converter, help_text = OPTIONS[name]
        kwargs = (
            {"type": converter}
            if converter
            else {"action": argparse.BooleanOptionalAction}
        )
        is_required = parameter.default is parameter.empty and name != "run_at"
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag,
            required=is_required,
            default=argparse.SUPPRESS,
            help=help_text,
            **kwargs,
        )
