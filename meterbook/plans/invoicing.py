"""Jobs that issue and preview postpaid invoices and export the billing roster they are based on."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from meterbook.functions.labels import METRIC_LABELS, Wording
from meterbook.functions.periods import (
    BillingPeriod,
    parse_billing_period,
    local_date,
    utc,
)
from meterbook.operators import invoicing, usage
from meterbook.operators.accounts import (
    BILLING_ORDER,
    matches_client,
    build_billing_roster,
)
from meterbook.operators.terminations import get_ended_accounts, add_final_usage
from meterbook.session import run_concurrently
from meterbook.sources.scratch import materialize
from meterbook.sources.store import Output, Store
from meterbook.sources.tables import Tables

HEADERS = Output("issued_invoices", key=["invoice_key"], split_by="period_date")
ITEMS = Output("issued_items", key=["invoice_key"], split_by="period_date")
BASE_AMOUNTS = Output(
    "issued_base_amounts", key=["invoice_key"], split_by="period_date"
)
HELD_ACCOUNTS = Output("held_accounts")
SETTLED_ACCOUNTS = Output("settled_accounts", key=["link_id"])
UNSETTLED_ACCOUNTS = Output("unsettled_accounts")
PREVIEWS = Output("invoice_previews", file_format="json")
ACCOUNT_ROSTER = Output("roster")

Labels = Mapping[str, str]


def invoice_month(
    tables: Tables,
    store: Store,
    run_at: datetime,
    zone: str = "UTC",
    client_id: int | None = None,
    labels: Labels = METRIC_LABELS,
    wording: Wording = Wording(),
) -> DataFrame:
    """Invoice the previous month from the usage reported by the cloud API. Returns the newly issued invoices.

    Accounts without an API reply or a rate are reported as held and not billed. A later run retries them and
    skips accounts that already have an invoice for the period.
    """
    period = parse_billing_period(run_at, zone)
    drafts = invoicing.draft_invoices(
        _load_reported_usage(tables, period, client_id), period, labels, wording
    )
    return _issue_or_hold_invoices(store, drafts, period, client_id)


def invoice_range(
    tables: Tables,
    store: Store,
    run_at: datetime,
    zone: str = "UTC",
    since: str | None = None,
    till: str | None = None,
    client_id: int | None = None,
    labels: Labels = METRIC_LABELS,
    wording: Wording = Wording(),
) -> DataFrame:
    """Invoice an explicit local-time period from the metered usage records. Returns the newly issued invoices.

    See ``parse_billing_period`` for ``since`` and ``till``. Nothing is invoiced unless ``since`` precedes ``till``.
    """
    period = parse_billing_period(run_at, zone, since, till)
    drafts = invoicing.draft_invoices(
        _load_metered_usage(tables, period, client_id), period, labels, wording
    )
    return _issue_or_hold_invoices(store, drafts, period, client_id)


def invoice_terminated(
    tables: Tables,
    store: Store,
    run_at: datetime,
    invoiced_until: datetime,
    zone: str = "UTC",
    client_id: int | None = None,
    labels: Labels = METRIC_LABELS,
    wording: Wording = Wording(),
) -> DataFrame:
    """Issue one final invoice per terminated postpaid account. The other invoice runs skip these accounts.

    The invoice covers usage from ``invoiced_until`` to the termination. Returns every terminated account that has a
    rate, with an ``invoiced`` flag and the unbilled cost after termination (``cost_after``). Accounts without a rate
    are reported as unsettled.
    """
    since = utc(invoiced_until)
    accounts = add_final_usage(
        materialize(get_ended_accounts(tables, client_id)), tables, since
    )
    drafts = materialize(
        invoicing.draft_final_invoices(
            accounts, since, local_date(run_at, zone), labels, wording
        )
    )
    unrated = drafts.where("hold_reason IS NOT NULL").select(
        "link_id", "service_id", "client_id", "hold_reason"
    )
    with store.transaction():
        invoices = store.absent(SETTLED_ACCOUNTS, drafts.where("amount > 0"))
        run_concurrently(
            store.spark,
            lambda: _write_invoices(store, invoices),
            lambda: store.append(
                SETTLED_ACCOUNTS, invoices.select("link_id", "ended_at")
            ),
            lambda: store.replace_where(
                UNSETTLED_ACCOUNTS, unrated, matches_client(client_id)
            ),
        )
    return drafts.where("hold_reason IS NULL").withColumn("invoiced", col("amount") > 0)


def read_issued_invoices(store: Store) -> DataFrame:
    """Read all issued invoices with their line item, base amount and totals rounded to cents."""
    invoices = store.read(HEADERS)
    for table in (ITEMS, BASE_AMOUNTS):
        invoices = invoices.join(store.read(table).drop("service_id"), table.locator)
    return invoicing.add_rounded_totals(invoices)


def preview_invoices(
    tables: Tables,
    store: Store,
    run_at: datetime,
    zone: str = "UTC",
    since: str | None = None,
    till: str | None = None,
    client_id: int | None = None,
    labels: Labels = METRIC_LABELS,
    wording: Wording = Wording(),
) -> DataFrame:
    """Write the invoices that a run would issue as JSON for review, without posting them.

    Previews the monthly run, or the range run if either bound is given.
    """
    period = parse_billing_period(run_at, zone, since, till)
    accounts = (
        _load_reported_usage if since is None and till is None else _load_metered_usage
    )(tables, period, client_id)
    previews = invoicing.draft_invoices(accounts, period, labels, wording).where(
        "hold_reason IS NULL"
    )
    return store.replace(
        PREVIEWS,
        previews.select("link_id", "service_id", "description", "amount", "tax_rate"),
    )


def build_monthly_invoices(
    tables: Tables, run_at: datetime, zone: str = "UTC"
) -> DataFrame:
    """Return the invoices for the monthly run without writing anything."""
    period = parse_billing_period(run_at, zone)
    drafts = invoicing.draft_invoices(
        _load_reported_usage(tables, period, None), period, METRIC_LABELS, Wording()
    )
    return drafts.where("hold_reason IS NULL")


def export_roster(
    tables: Tables,
    store: Store,
    billing_type: str | None = None,
    client_id: int | None = None,
) -> DataFrame:
    """Write the billable accounts and their terms, ordered by cloud user, then server."""
    accounts = build_billing_roster(tables, billing_type, client_id).select(
        "link_id",
        "service_id",
        "client_id",
        "server_id",
        "cloud_user_id",
        "billing_type",
        "product_name",
        "is_single",
        "rate",
        "taxed",
        "tax_rate",
    )
    return store.replace(ACCOUNT_ROSTER, accounts.orderBy(*BILLING_ORDER))


def _load_reported_usage(
    tables: Tables, period: BillingPeriod, client_id: int | None
) -> DataFrame:
    accounts = build_billing_roster(tables, "postpaid", client_id)
    return invoicing.add_reported_usage(
        accounts, tables.api_replies, tables.cloud_objects, period
    )


def _load_metered_usage(
    tables: Tables, period: BillingPeriod, client_id: int | None
) -> DataFrame:
    objects = tables.cloud_objects
    records = tables.usage_records
    accounts = usage.add_holder(
        build_billing_roster(tables, "postpaid", client_id), objects
    )
    if client_id is not None:
        accounts = materialize(accounts)
        records = usage.narrow_to_holders(records, accounts, objects)
    return invoicing.add_metered_usage(accounts, records, objects, period)


def _issue_or_hold_invoices(
    store: Store, drafts: DataFrame, period: BillingPeriod, client_id: int | None
) -> DataFrame:
    """Issue the drafts that are not on hold, and overwrite the held accounts report for this period and client only."""
    drafts = materialize(drafts)
    held = drafts.where("hold_reason IS NOT NULL").select(
        "link_id",
        "service_id",
        "client_id",
        "period_start",
        "period_end",
        "hold_reason",
    )
    is_user_period, is_pool_period = (
        (col("period_start") == lit(span.start)) & (col("period_end") == lit(span.end))
        for span in (period.user_span, period.pool_span)
    )
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: _write_invoices(store, drafts.where("hold_reason IS NULL")),
            lambda: store.replace_where(
                HELD_ACCOUNTS,
                held,
                matches_client(client_id) & (is_user_period | is_pool_period),
            ),
        )
    return drafts.join(store.last_written(HEADERS), "invoice_key", "left_semi")


def _write_invoices(store: Store, invoices: DataFrame) -> None:
    run_concurrently(
        store.spark,
        lambda: store.insert(HEADERS, invoicing.get_invoice_headers(invoices)),
        lambda: store.insert(ITEMS, invoicing.invoice_items(invoices)),
        lambda: store.insert(
            BASE_AMOUNTS, invoices.select("invoice_key", "period_date", "base_amount")
        ),
    )
