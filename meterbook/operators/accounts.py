"""Accounts, the unit of billing: a cloud user link joined to the service it belongs to.

A *single* account is billed for its cloud user. All other accounts are *multi* and are billed for every resource
pool of the organization owned by the user's group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from meterbook.functions.money import cast_or_zero
from meterbook.functions.text import is_flag_set, null_if_empty
from meterbook.operators import inventory
from meterbook.operators.inventory import GROUP_KEY, ORGANIZATION_KEY, USER_KEY
from meterbook.operators.keyed import fan_out_join, first_per_key, skew_join
from meterbook.operators.products import parse_product_terms
from meterbook.sources.tables import Tables

BILLABLE_STATUSES = ("Active", "Suspended")
BILLING_TYPES = ("postpaid", "prepaid")

# The order in which accounts are exported, and in which a client's shared credit is spent.
BILLING_ORDER = ("cloud_user_id", "server_id")


def build_accounts(tables: Tables) -> DataFrame:
    """Join account links to services on service, client and server ID, and add the product terms.

    If the product is missing or is not a cloud product, the account defaults to multi, untaxed and due immediately.
    """
    services = tables.services.select(
        "service_id",
        "client_id",
        "server_id",
        "product_id",
        "status",
        "payment_method",
        "reg_date",
        "field_values",
    )
    terms = parse_product_terms(tables.products).where("is_cloud")
    terms = terms.select(
        "product_id", "product_name", "is_single", "taxable", "due_days", "trial_days"
    )
    return (
        tables.account_links.join(services, ["service_id", "client_id", "server_id"])
        .join(terms, "product_id", "left")
        .fillna({"is_single": False, "taxable": False, "due_days": 0})
    )


def is_billable() -> Column:
    """Return a predicate for billable services. Suspended ones are included, since their resources stay allocated."""
    return col("status").isin(*BILLABLE_STATUSES)


def matches_client(client_id: int | None) -> Column:
    """Return a predicate matching the given client's rows, or all rows if ``client_id`` is None."""
    return lit(True) if client_id is None else col("client_id") == client_id


def billable_accounts(
    tables: Tables, billing_type: str | None = None, client_id: int | None = None
) -> DataFrame:
    """Return billable accounts, optionally filtered by client and billing type.

    The billing type comes from the link and is fixed at account creation, regardless of the product's current type.
    """
    accounts = build_accounts(tables).where(is_billable())
    if billing_type is not None:
        if billing_type not in BILLING_TYPES:
            raise ValueError(
                f"The billing type must be one of {BILLING_TYPES}, not {billing_type!r}"
            )
        accounts = accounts.where(col("billing_type") == billing_type)
    return accounts.where(matches_client(client_id))


def get_primary_accounts(accounts: DataFrame) -> DataFrame:
    """Return one account per service, keeping the one with the oldest link."""
    return first_per_key(accounts, ["service_id"], ["link_id"])


def add_client_details(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Add the client's currency, credit and tax details; all null for an unknown client."""
    return accounts.join(
        clients.drop("first_name", "last_name", "email"), "client_id", "left"
    )


def add_tax_rate(accounts: DataFrame, tax_rules: DataFrame) -> DataFrame:
    """Add ``taxed`` and ``tax_rate`` to accounts that already have client details.

    The rate comes from the oldest level-1 rule for the client's state, falling back to the country and then to 0.
    """
    rules = tax_rules.where("tax_level = 1").withColumn(
        "state_code", null_if_empty("state_code")
    )
    rules = first_per_key(rules, ["country_code", "state_code"], ["rule_id"])
    rate = cast_or_zero("tax_rate", "decimal(10,3)")
    state_rates = rules.select("country_code", "state_code", rate.alias("state_rate"))
    country_rates = rules.where("state_code IS NULL").select(
        "country_code", rate.alias("country_rate")
    )

    is_taxed = col("taxable") & ~is_flag_set("tax_exempt")
    tax_rate = when(
        is_taxed, cast_or_zero(coalesce("state_rate", "country_rate"), "decimal(10,3)")
    )
    return (
        accounts.join(state_rates, ["country_code", "state_code"], "left")
        .join(country_rates, "country_code", "left")
        .withColumns({"taxed": is_taxed, "tax_rate": tax_rate})
        .drop("state_rate", "country_rate")
    )


def add_user_group(accounts: DataFrame, cloud_objects: DataFrame) -> DataFrame:
    """Add the ``user_group_id`` of the account's cloud user; null if the user is not in the inventory or has no group."""
    return accounts.join(
        inventory.users(cloud_objects).where("user_group_id > 0").drop("login"),
        USER_KEY,
        "left",
    )


def add_organization(accounts: DataFrame, cloud_objects: DataFrame) -> DataFrame:
    """Add the account's user group, the group's ``organizations`` count and the billed ``org_id``."""
    return skew_join(
        add_user_group(accounts, cloud_objects),
        inventory.summarize_group_organizations(cloud_objects),
        GROUP_KEY,
    )


def build_billing_roster(
    tables: Tables, billing_type: str | None = None, client_id: int | None = None
) -> DataFrame:
    """Return billable accounts with the product, currency and tax terms needed for a billing run."""
    accounts = add_client_details(
        billable_accounts(tables, billing_type, client_id), tables.billing_clients
    )
    return add_tax_rate(accounts, tables.tax_rules)


def join_organization_pools(accounts: DataFrame, cloud_objects: DataFrame) -> DataFrame:
    """Left join multi accounts to the pools they are billed for. An account without pools keeps a single row."""
    multi_accounts = add_organization(accounts.where("NOT is_single"), cloud_objects)
    return fan_out_join(
        multi_accounts,
        inventory.pools(cloud_objects),
        ORGANIZATION_KEY,
        keep_unmatched=True,
    )
