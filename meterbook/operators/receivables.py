"""Tag the items of issued invoices and compute the outcomes of their payments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_diff,
    expr,
    isnotnull,
    max_by,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from meterbook.functions.text import has_text, is_true
from meterbook.functions.times import utc_date
from meterbook.operators.events import (
    EVENT_ORDER,
    deduplicate_events,
    get_latest_events,
)
from meterbook.operators.keyed import first_per_key, skew_join, narrowed_to
from meterbook.operators.products import is_cloud
from meterbook.sources.schemas import CLOUD
from meterbook.sources.scratch import materialize
from meterbook.sources.tables import Tables

# Default number of days after the due date before a service is suspended. Products can override it.
GRACE_DAYS = 7


def filter_cloud_items(items: DataFrame) -> DataFrame:
    """Return the invoice items for cloud services. For other item types, ``service_id`` may be an arbitrary number."""
    return items.where(col("item_type") == CLOUD).select(
        "item_id", "invoice_id", "service_id"
    )


def get_cloud_invoices(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per invoice that has a cloud item, with the ``service_id`` of its first cloud item."""
    return invoices.join(
        first_per_key(filter_cloud_items(items), ["invoice_id"], ["item_id"]).drop(
            "item_id"
        ),
        "invoice_id",
    )


def compute_payment_delays(tables: Tables) -> DataFrame:
    """Return paid and unpaid cloud invoices with their service's payment method and the ``delay`` in days.

    The delay is measured from the due date to the payment date. It is null if and only if the invoice is unpaid.
    """
    is_paid = expr("status = 'Paid' AND paid_at IS NOT NULL")
    invoices = tables.invoices.where(
        isnotnull("due_date") & (is_paid | (col("status") == "Unpaid"))
    )
    return (
        get_cloud_invoices(invoices, tables.invoice_items)
        .join(
            tables.services.select("service_id", "payment_method"), "service_id", "left"
        )
        .withColumn("delay", when(is_paid, date_diff(utc_date("paid_at"), "due_date")))
    )


def tag_items(items: DataFrame, events: DataFrame) -> DataFrame:
    """Tag the items of newly created invoices with their service, and return all items with a ``changed`` flag."""
    creation_events = get_latest_events(
        events.where("service_id IS NOT NULL"),
        ["invoice_created"],
        "invoice_id",
        "service_id",
    )
    tags = creation_events.selectExpr(
        "invoice_id", "service_id AS new_service", f"'{CLOUD}' AS new_type"
    )
    tagged_items = skew_join(items, tags, ["invoice_id"]).withColumns(
        {
            "changed": expr(
                "new_type IS NOT NULL AND NOT (new_service <=> service_id AND new_type <=> item_type)"
            ),
            "service_id": coalesce("new_service", "service_id"),
            "item_type": coalesce("new_type", "item_type"),
        }
    )
    return tagged_items.select(*items.columns, "changed")


def tables_for_invoices(tables: Tables, announced: DataFrame) -> Tables:
    """Prune the tables to the rows ``compute_payment_outcomes`` needs for the ``announced`` invoices, if they are few."""

    def prune_and_materialize(
        df: DataFrame, keys_df: DataFrame, join_key: str
    ) -> DataFrame:
        """Materialize the pruned rows, since items and invoices are read repeatedly. An unpruned table is not copied."""
        pruned_df = narrowed_to(df, keys_df, [join_key])
        return df if pruned_df is df else materialize(pruned_df)

    announced_items = prune_and_materialize(
        filter_cloud_items(tables.invoice_items), announced, "invoice_id"
    )
    services = materialize(
        narrowed_to(tables.services, announced_items, ["service_id"])
    )
    items = prune_and_materialize(tables.invoice_items, services, "service_id")
    return tables.replace(
        services=services,
        invoice_items=items,
        invoices=prune_and_materialize(tables.invoices, items, "invoice_id"),
        account_links=narrowed_to(
            tables.account_links, services, ["client_id", "server_id"]
        ),
    )


def get_paid_services(tables: Tables, announced: DataFrame) -> DataFrame:
    """Return the service and paying cloud user for each paid invoice whose ``invoice_id`` is in ``announced``.

    The payer comes from the service's own link, falling back to any link of its client on the same server. Links
    are deduplicated on each join key first, to avoid a many-to-many join between a reseller's services and links.
    """
    paid_invoices = tables.invoices.where("status = 'Paid'").select(
        "invoice_id", "client_id", "base_amount"
    )
    announced = paid_invoices.join(
        announced.select("invoice_id").distinct(), "invoice_id"
    )
    services = tables.services.join(
        tables.products.where(is_cloud()), "product_id", "left_semi"
    )
    invoiced_services = skew_join(
        filter_cloud_items(tables.invoice_items).drop("item_id"),
        announced,
        ["invoice_id"],
        "inner",
    ).join(
        services.select("service_id", "client_id", "server_id", "status"),
        ["service_id", "client_id"],
    )

    for prefix, join_keys in (
        ("own", ["client_id", "server_id", "service_id"]),
        ("other", ["client_id", "server_id"]),
    ):
        links = first_per_key(
            tables.account_links.select(*join_keys, "link_id", "cloud_user_id"),
            join_keys,
            ["link_id"],
        )
        invoiced_services = skew_join(
            invoiced_services,
            links.selectExpr(*join_keys, f"cloud_user_id AS {prefix}_payer"),
            join_keys,
        )

    candidates = invoiced_services.where("other_payer IS NOT NULL").selectExpr(
        "invoice_id",
        "service_id",
        "server_id",
        "status",
        "base_amount",
        "coalesce(own_payer, other_payer) AS payer_id",
        "own_payer IS NULL AS is_borrowed",
    )
    return first_per_key(
        candidates, ["invoice_id"], ["is_borrowed", "service_id"]
    ).drop("is_borrowed")


def compute_payment_outcomes(tables: Tables, announced: DataFrame) -> DataFrame:
    """For each ``get_paid_services`` row, compute the base amount to forward and whether to ``reinstate`` the service.

    Any unpaid invoice with an item of any type keeps a service suspended, even if not yet due. If there is none,
    ``settled_up_to`` is the service's most recently paid invoice, which distinguishes successive settlements.
    """
    items = tables.invoice_items.select("invoice_id", "service_id")
    payment_status = (
        items.join(
            tables.invoices.select("invoice_id", "status", "paid_at"), "invoice_id"
        )
        .groupBy("service_id")
        .agg(
            expr("any(status <=> 'Unpaid') AS owes"),
            expr(
                "max_by(invoice_id, (paid_at, invoice_id)) FILTER (WHERE status = 'Paid') AS newest"
            ),
        )
    )
    amount = nullifzero("base_amount")
    return skew_join(
        get_paid_services(tables, announced), payment_status, ["service_id"], "inner"
    ).select(
        "invoice_id",
        "service_id",
        "server_id",
        "payer_id",
        when(amount.isNull(), "amount_missing").otherwise("forward").alias("outcome"),
        amount.alias("amount"),
        is_true(expr("status = 'Suspended' AND NOT owes")).alias("reinstate"),
        expr("if(owes, NULL, newest) AS settled_up_to"),
    )


def get_unsettled_amounts(invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Return the base amounts whose payment the cloud has not yet accepted, with the failure count and last error."""
    payment_results = deduplicate_events(
        events, ["payment_result"], "invoice_id", "error_text"
    )
    payment_history = payment_results.groupBy("invoice_id").agg(
        bool_or(~has_text("error_text")).alias("accepted"),
        count("*").alias("failures"),
        max_by("error_text", struct(*EVENT_ORDER)).alias("last_error"),
    )
    return (
        invoices.where("base_amount IS NOT NULL")
        .join(payment_history, "invoice_id", "left")
        .where("accepted IS NOT TRUE")
        .select(
            "invoice_id",
            "base_amount",
            zeroifnull("failures").alias("failures"),
            "last_error",
        )
    )
