"""Aggregations over usage records, by far the largest table.

The aggregations share one plan. Filters and column pruning are pushed down to the scan. A single shuffle on the
evenly distributed record key deduplicates redelivered records. Partial aggregation then reduces each owner's rows,
regardless of skew, so accounts are only joined to totals. Hourly and per-timestamp aggregations gain little from
partial aggregation, so they filter out other holders' records at the scan instead and aggregate once, per holder.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from meterbook.functions.money import (
    BASE_DECIMAL,
    METERED_DECIMAL,
    is_charge,
    is_discount,
    signed_amount,
    cast_or_zero,
    total,
)
from meterbook.functions.periods import Span
from meterbook.functions.text import first_matching_case, has_text
from meterbook.functions.times import (
    HOUR_SECONDS,
    add_seconds,
    utc_date,
    window_start,
    is_in_span,
)
from meterbook.operators import inventory
from meterbook.operators.accounts import billable_accounts, add_organization
from meterbook.operators.inventory import ORGANIZATION_KEY, POOL_KEY, USER_KEY
from meterbook.operators.keyed import (
    FAN_OUT_TILE_SIZE,
    fan_out_join,
    semi_join,
    skew_join,
    narrowed_to,
    collect_sorted,
    bloom_prefilter,
)
from meterbook.sources.scratch import materialize
from meterbook.sources.tables import USAGE_PARTITION, Tables, is_free_of_copies

RECORD_KEY = ["server_id", "record_id"]

# An owner is the cloud user or pool that a record references. A holder is the entity whose usage is billed to an
# account: a cloud user for a single account, otherwise an organization. The id comes first because Spark's sort is
# fast only when the first column determines the order.
OWNER_KEY = ["owner_id", "server_id", "is_single"]
HOLDER_KEY = ["holder_id", "server_id", "is_single"]

# The totals at the end of a usage document, in output order.
DOCUMENT_TOTALS = (
    "total_cost",
    "total_discount_due_to_free",
    "total_cost_with_discount",
)

Keys = Mapping[str, Column]


def filter_metered_in(records: DataFrame, span: Span) -> DataFrame:
    """Filter to records metered within the span, pruning date partitions outside it."""
    if USAGE_PARTITION in records.columns:
        records = records.where(
            col(USAGE_PARTITION).between(span.start.date(), span.end.date())
        )
    return records.where(is_in_span("stat_time", span))


def filter_metered_since(records: DataFrame, start: datetime) -> DataFrame:
    """Filter to records metered at or after ``start``, pruning earlier date partitions."""
    if USAGE_PARTITION in records.columns:
        records = records.where(col(USAGE_PARTITION) >= start.date())
    return records.where(col("stat_time") >= lit(start))


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate records, projecting to the record key and ``columns`` before the shuffle."""
    projected = records.select(*RECORD_KEY, *columns)
    if is_free_of_copies(records):
        return projected
    # Spark hashes decimals of up to 18 digits as longs, which cuts this step's runtime by a third. Amounts are
    # shuffled in that compact form, with a separate full-precision column for the rare values that overflow it.
    amount_columns = [
        name for name, data_type in projected.dtypes if data_type == METERED_DECIMAL
    ]
    compact = {name: col(name).try_cast("decimal(18,12)") for name in amount_columns}
    overflow = {
        f"large_{name}": when(compact[name].isNull(), col(name))
        for name in amount_columns
    }
    restored = {name: coalesce(name, f"large_{name}") for name in amount_columns}
    return (
        projected.withColumns(compact | overflow)
        .distinct()
        .withColumns(restored)
        .drop(*overflow)
    )


def add_holder(accounts: DataFrame, objects: DataFrame) -> DataFrame:
    """Add each account's organization and the ``holder_id`` whose usage is billed to it."""
    if "holder_id" in accounts.columns:
        return accounts
    holder_id = expr("if(is_single, cloud_user_id, org_id)")
    return add_organization(accounts, objects).withColumn("holder_id", holder_id)


def get_record_costs(records: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated records with their ``time``, net ``cost`` and the given ``columns``."""
    return deduplicate_records(
        records, *columns, col("stat_time").alias("time"), signed_amount().alias("cost")
    )


def key_by_owner(records: DataFrame) -> DataFrame:
    """Key records by the user or pool they reference. A record that references both yields one row for each."""
    if "owner_id" in records.columns:
        return records
    unpivoted = records.selectExpr(
        "*", "stack(2, true, cloud_user_id, false, vdc_id) AS (is_single, owner_id)"
    )
    return unpivoted.where("owner_id IS NOT NULL")


def narrow_to_holders(
    records: DataFrame, holders: DataFrame, objects: DataFrame
) -> DataFrame:
    """Key records by owner and, if ``holders`` is small, drop other holders' records. See ``narrowed_to``."""
    return narrowed_to(
        key_by_owner(records), _get_holder_owners(holders, objects), OWNER_KEY
    )


def bloom_prefilter_by_holders(
    records: DataFrame, holders: DataFrame, objects: DataFrame
) -> DataFrame:
    """Key records by owner and drop most records of other holders, for any size of ``holders``. See ``bloom_prefilter``."""
    key_casts = {name: col(name).cast("bigint") for name in ("owner_id", "server_id")}
    return bloom_prefilter(
        key_by_owner(records).withColumns(key_casts),
        _get_holder_owners(holders, objects).withColumns(key_casts),
        OWNER_KEY,
    )


def _get_holder_owners(holders: DataFrame, objects: DataFrame) -> DataFrame:
    organizations = holders.where("NOT is_single").selectExpr(
        "server_id", "holder_id AS org_id"
    )
    pools = semi_join(inventory.pools(objects), organizations, ORGANIZATION_KEY)
    owners = pools.selectExpr("vdc_id AS owner_id", "server_id", "false AS is_single")
    return owners.union(holders.where("is_single").select(HOLDER_KEY))


def narrow_tables_to_payers(tables: Tables, records: DataFrame) -> Tables:
    """Filter the tables to the accounts billed for the materialized ``records``, if there are few of them.

    This lets a streaming micro-batch shuffle only its own accounts instead of all accounts.
    """
    owners = materialize(key_by_owner(records).select(OWNER_KEY).distinct())

    def filter_objects(
        kind: str, column: str, lookup: DataFrame, lookup_column: str
    ) -> DataFrame:
        keys = lookup.selectExpr("server_id", f"{lookup_column} AS {column}")
        return narrowed_to(
            tables.cloud_objects.where(col("kind") == kind), keys, ["server_id", column]
        )

    pools = materialize(
        filter_objects("vdc", "object_id", owners.where("NOT is_single"), "owner_id")
    )
    groups = materialize(
        filter_objects("organization", "object_id", pools, "parent_id").select(
            "server_id", "parent_id"
        )
    )
    members = tables.cloud_objects.where(
        "kind IN ('organization', 'user') AND parent_id > 0"
    )
    objects = materialize(narrowed_to(members, groups, groups.columns).union(pools))
    users = owners.where("is_single").selectExpr(
        "server_id", "owner_id AS cloud_user_id"
    )
    users = users.union(inventory.users(objects).select(USER_KEY))
    links = materialize(narrowed_to(tables.account_links, users, USER_KEY))
    return tables.replace(
        cloud_objects=objects,
        account_links=links,
        services=narrowed_to(tables.services, links, ["service_id"]),
        billing_clients=narrowed_to(tables.billing_clients, links, ["client_id"]),
    )


def map_owners_to_holders(owner_usage: DataFrame, objects: DataFrame) -> DataFrame:
    """Add each owner's ``holder_id``: the user itself, or the organization of a pool in the inventory."""
    pools = inventory.pools(objects).selectExpr(
        "server_id", "vdc_id AS owner_id", "org_id"
    )
    joined = owner_usage.join(pools, ["owner_id", "server_id"], "left")
    return joined.withColumn("holder_id", expr("if(is_single, owner_id, org_id)"))


def aggregate_owner_time_series(
    tables: Tables, holders: DataFrame, since: datetime
) -> DataFrame:
    """Aggregate ``records`` and ``cost`` per owner and ``time`` from ``since`` on, for at least the given holders."""
    owner_records = narrow_to_holders(
        filter_metered_since(tables.usage_records, since), holders, tables.cloud_objects
    )
    grouped = get_record_costs(owner_records, "is_single", "owner_id").groupBy(
        *OWNER_KEY, "time"
    )
    totals = grouped.agg(count("*").alias("records"), total("cost").alias("cost"))
    return map_owners_to_holders(totals, tables.cloud_objects)


def aggregate_holder_usage(
    records: DataFrame, objects: DataFrame, by: Keys, track_latest: bool = False
) -> DataFrame:
    """Aggregate the ``records`` count and net ``cost`` per holder and the grouping keys in ``by``.

    ``track_latest`` adds the ``last_metered`` timestamp.
    """
    derived_columns = {**by, "cost": signed_amount()}
    aggregates = [
        F.sum("records").alias("records"),
        F.sum("cost").cast(BASE_DECIMAL).alias("cost"),
    ]
    if track_latest:
        derived_columns["last_metered"] = col("stat_time")
        aggregates.append(F.max("last_metered").alias("last_metered"))

    deduplicated = deduplicate_records(
        key_by_owner(records).withColumns(derived_columns),
        "is_single",
        "owner_id",
        *derived_columns,
    )
    per_owner = (
        deduplicated.withColumn("records", lit(1))
        .groupBy(*OWNER_KEY, *by)
        .agg(*aggregates)
    )
    return (
        map_owners_to_holders(per_owner, objects)
        .groupBy(*HOLDER_KEY, *by)
        .agg(*aggregates)
    )


def aggregate_holder_usage_by_time(
    records: DataFrame, holders: DataFrame, objects: DataFrame, by: Keys
) -> DataFrame:
    """Like ``aggregate_holder_usage``, but for fine-grained time buckets with few records per owner.

    ``holders`` must be materialized. The result covers those holders and may include others.
    """
    derived_columns = {**by, "cost": signed_amount()}
    deduplicated = deduplicate_records(
        bloom_prefilter_by_holders(records, holders, objects).withColumns(
            derived_columns
        ),
        "is_single",
        "owner_id",
        *derived_columns,
    )
    grouped = map_owners_to_holders(deduplicated, objects).groupBy(*HOLDER_KEY, *by)
    return grouped.agg(
        count("*").alias("records"), F.sum("cost").cast(BASE_DECIMAL).alias("cost")
    )


def aggregate_account_usage(
    accounts: DataFrame,
    records: DataFrame,
    objects: DataFrame,
    by: Keys | None = None,
    *,
    keep_idle: bool = False,
    track_latest: bool = False,
) -> DataFrame:
    """Join accounts to their holder's aggregated usage. Accounts sharing an organization each get its full usage.

    With ``keep_idle``, an account without records keeps one row with zero usage and null grouping keys.
    """
    accounts = add_holder(accounts, objects)
    holder_usage = aggregate_holder_usage(records, objects, by or {}, track_latest)
    join_type = "left" if keep_idle else "inner"
    joined = (
        accounts.join(holder_usage, HOLDER_KEY, join_type)
        if by
        else skew_join(accounts, holder_usage, HOLDER_KEY, join_type)
    )
    return joined.withColumns(_zero_filled_usage()) if keep_idle else joined


def hourly_usage(
    accounts: DataFrame,
    records: DataFrame,
    objects: DataFrame,
    max_sharing: int = FAN_OUT_TILE_SIZE,
) -> DataFrame:
    """Aggregate usage per account and ``window_start``. ``accounts`` must be materialized and have ``holder_id``."""
    hours = aggregate_holder_usage_by_time(
        records, accounts, objects, {"window_start": window_start()}
    )
    return join_account_hours(accounts, hours, max_sharing)


def join_account_hours(
    accounts: DataFrame, hours: DataFrame, max_sharing: int = FAN_OUT_TILE_SIZE
) -> DataFrame:
    """Join materialized accounts to their holder's hourly usage in ``hours``.

    An organization's hourly rows are replicated for each of its accounts. If more than ``max_sharing`` accounts
    share an organization, the fan-out is distributed across tasks to avoid skew.
    """
    account_counts = (
        accounts.where("holder_id IS NOT NULL AND NOT is_single")
        .groupBy(HOLDER_KEY)
        .count()
    )
    if account_counts.where(col("count") > max_sharing).isEmpty():
        return accounts.join(hours, HOLDER_KEY)
    return fan_out_join(accounts, materialize(hours), HOLDER_KEY, tile=max_sharing)


def aggregate_billable_usage(
    tables: Tables,
    span: Span,
    by: Keys | None = None,
    keep_idle: bool = False,
    billing_type: str | None = None,
) -> DataFrame:
    """Aggregate the usage of billable accounts within a span. See ``aggregate_account_usage``."""
    accounts = billable_accounts(tables, billing_type)
    records = filter_metered_in(tables.usage_records, span)
    return aggregate_account_usage(
        accounts, records, tables.cloud_objects, by, keep_idle=keep_idle
    )


def compute_hourly_costs(tables: Tables, span: Span | None = None) -> DataFrame:
    """Compute the net ``cost`` per billable account and hourly window with records, optionally within a span.

    The result is materialized. ``product`` wraps the service's product id in a struct to make it a null-safe key.
    """
    objects = tables.cloud_objects
    records = tables.usage_records
    accounts = add_holder(billable_accounts(tables), objects)
    accounts = materialize(
        accounts.select("link_id", struct("product_id").alias("product"), *HOLDER_KEY)
    )
    records = (
        filter_metered_in(records, span)
        if span
        else records.where("stat_time IS NOT NULL")
    )
    hours = hourly_usage(accounts, records, objects)
    return materialize(hours.select("link_id", "product", "window_start", "cost"))


def _zero_filled_usage() -> Keys:
    return {"records": zeroifnull("records"), "cost": cast_or_zero("cost")}


def compute_pool_costs(records: DataFrame, objects: DataFrame) -> DataFrame:
    """Return every pool in the inventory with its ``records`` count and net ``cost``, zero-filled for idle pools."""
    pool_usage = (
        deduplicate_records(
            records.where("vdc_id IS NOT NULL"), "vdc_id", signed_amount().alias("cost")
        )
        .groupBy(POOL_KEY)
        .agg(count("*").alias("records"), F.sum("cost").alias("cost"))
    )
    return (
        inventory.pools(objects)
        .drop("label")
        .join(pool_usage, POOL_KEY, "left")
        .withColumns(_zero_filled_usage())
    )


def add_organization_cost(costs: DataFrame) -> DataFrame:
    """Add ``org_cost``, the total over all of an organization's pools, to the output of ``compute_pool_costs``."""
    costs = materialize(costs)
    return skew_join(
        costs,
        costs.groupBy(ORGANIZATION_KEY).agg(total("cost").alias("org_cost")),
        ORGANIZATION_KEY,
    )


def aggregate_user_metrics(records: DataFrame, *by: str) -> DataFrame:
    """Sum the ``amount`` of each charge and discount ``metric``, grouped by cloud user and the ``by`` columns."""
    priced_records = records.where(
        isnotnull("cloud_user_id") & (is_charge() | is_discount())
    )
    deduplicated = deduplicate_records(
        priced_records, "cloud_user_id", *by, "metric", "amount"
    )
    return deduplicated.groupBy(*USER_KEY, *by, "metric").agg(
        total("amount").alias("amount")
    )


def document_total_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute ``DOCUMENT_TOTALS`` from ``metric`` and ``amount``."""
    charges = total(when(is_charge(), col("amount")))
    discounts = total(when(is_discount(), col("amount")))
    amounts = (charges, discounts, (charges - discounts).cast(BASE_DECIMAL))
    return [amount.alias(name) for name, amount in zip(DOCUMENT_TOTALS, amounts)]


def summarize_user_usage(metrics: DataFrame) -> DataFrame:
    """Roll up ``aggregate_user_metrics`` output to one row per user, with the three totals and a ``metrics`` array.

    The array holds one entry per metric, sorted by name, followed by the totals. Its size is bounded by the
    cloud's price list, not by a user's usage volume.
    """
    sorted_metrics = sort_array(collect_list(struct("metric", "amount")))
    totals = array(
        *[
            struct(lit(n).alias("metric"), col(n).alias("amount"))
            for n in DOCUMENT_TOTALS
        ]
    )
    users = metrics.groupBy(USER_KEY).agg(
        sorted_metrics.alias("metrics"), *document_total_aggregates()
    )
    return users.withColumn("metrics", concat("metrics", totals))


def build_usage_documents(vm_metrics: DataFrame) -> DataFrame:
    """Build per-user summaries with an array of per-VM totals from ``aggregate_user_metrics(records, "vm_id")``."""
    metrics = vm_metrics.groupBy(*USER_KEY, "metric").agg(
        total("amount").alias("amount")
    )
    vm_totals = (
        vm_metrics.where("vm_id IS NOT NULL")
        .groupBy(*USER_KEY, "vm_id")
        .agg(*document_total_aggregates())
    )
    vm_lists = collect_sorted(
        vm_totals, USER_KEY, struct("vm_id", *DOCUMENT_TOTALS), "vms"
    )
    documents = summarize_user_usage(metrics).join(vm_lists, USER_KEY, "left")
    return documents.withColumn("vms", coalesce("vms", array()))


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``stat_date`` and a validation ``verdict`` to every input row."""
    verdict = first_matching_case(
        {
            "no_time": isnull("stat_time"),
            "no_owner": isnull("cloud_user_id") & isnull("vdc_id"),
            "no_metric": ~has_text("metric"),
            "no_amount": isnull("amount"),
        },
        otherwise="accepted",
    )
    return records.withColumns(
        {USAGE_PARTITION: utc_date("stat_time"), "verdict": verdict}
    )


def build_intake_report(validated_records: DataFrame) -> DataFrame:
    """Count each row from ``validate_records`` as a distinct record or a duplicate, per server, date and verdict."""
    derived_columns = {
        "is_late": col("stored_at") > add_seconds("stat_time", HOUR_SECONDS),
        "net": signed_amount(),
    }
    record_counts = (
        validated_records.withColumns(derived_columns)
        .groupBy(*RECORD_KEY, USAGE_PARTITION, "verdict", *derived_columns)
        .count()
    )
    return record_counts.groupBy("server_id", USAGE_PARTITION, "verdict").agg(
        count("*").alias("records"),
        expr("sum(count - 1) AS copies"),
        count_if("is_late").alias("late_records"),
        total("net").alias("net"),
    )
