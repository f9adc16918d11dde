"""Per-client credit balances: ledger entries and the suspensions and reinstatements they trigger.

A charge that leaves a balance of zero or less suspends its service. Only a top-up that leaves a positive balance lifts
a client's suspensions. A running count of those top-ups splits the client's entries into episodes. A service is
suspended at most once per episode, so no row-by-row processing is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    zeroifnull,
)

from meterbook.functions.money import (
    BALANCE_DECIMAL,
    BASE_DECIMAL,
    CONVERTED_DECIMAL,
    cast_or_zero,
    total,
)
from meterbook.functions.times import HOUR_SECONDS, add_seconds, format_utc
from meterbook.operators.accounts import BILLING_ORDER
from meterbook.operators.keyed import first_per_key, skew_join
from meterbook.operators.ordered import add_running_aggregates
from meterbook.operators.prepaid import ACCOUNT_COLUMNS

ENTRY_TYPES = {
    **dict.fromkeys(ACCOUNT_COLUMNS, "bigint"),
    "kind": "string",
    "booked_at": "timestamp",
    "window_start": "timestamp",
    "cost": BASE_DECIMAL,
    "ledger_cost": BASE_DECIMAL,
    "rate": "decimal(10,5)",
    "top_up_id": "bigint",
    "amount": CONVERTED_DECIMAL,
}
SPENDING_SCHEMA = f"client_id BIGINT, spent {BALANCE_DECIMAL}, entries BIGINT"
SUSPENSION_SCHEMA = f"""{" BIGINT, ".join(ACCOUNT_COLUMNS)} BIGINT, window_start TIMESTAMP, balance {BALANCE_DECIMAL},
    suspended_at TIMESTAMP, entry_no BIGINT"""
HOLD_SCHEMA = f"""service_id BIGINT, client_id BIGINT, entry_no BIGINT, suspended_at TIMESTAMP, balance {BALANCE_DECIMAL},
    reinstated_at TIMESTAMP, top_up_id BIGINT, lifting_no BIGINT"""

_EPISODE_KEY = ["service_id", "client_id", "episode"]


def _cast_to_entry_schema(df: DataFrame) -> DataFrame:
    columns = {name: col(name) for name in df.columns}
    return df.select(
        [
            columns.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in ENTRY_TYPES.items()
        ]
    )


def build_charge_entries(
    changes: DataFrame, kind: str, booked_at: Column | None = None
) -> DataFrame:
    """Build one entry per ``compute_ledger_changes`` row. ``booked_at`` defaults to the end of the row's window."""
    booking_time = (
        add_seconds("window_start", HOUR_SECONDS) if booked_at is None else booked_at
    )
    return _cast_to_entry_schema(
        changes.withColumns({"kind": lit(kind), "booked_at": booking_time})
    )


def build_top_up_entries(top_ups: DataFrame) -> DataFrame:
    """Build entries from ``top_ups`` (top_up_id, client_id, paid_at, amount), dropping incomplete rows and duplicate IDs."""
    projected = top_ups.selectExpr(
        "top_up_id", "client_id", "paid_at AS booked_at", "amount", "'top_up' AS kind"
    )
    entries = _cast_to_entry_schema(projected)
    valid_entries = entries.dropna(
        subset=["top_up_id", "client_id", "booked_at", "amount"]
    )
    return first_per_key(
        valid_entries, ["top_up_id"], ["booked_at", "client_id", "amount"]
    ).select(entries.columns)


def aggregate_movements(
    entries: DataFrame, opened: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return net ``spent``, the entry count and the opening ``credit`` for each client in ``entries`` or ``opened``."""
    amounts = entries.select("client_id", "amount").unionByName(
        opened.select("client_id"), allowMissingColumns=True
    )
    spent = total(-col("amount"), BALANCE_DECIMAL)
    totals = amounts.groupBy("client_id").agg(
        spent.alias("spent"), count("amount").alias("entries")
    )
    return add_opening_credit(totals, clients)


def sum_spending(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum ``spent`` and ``entries`` per client."""
    combined, *others = (df.select("client_id", "spent", "entries") for df in dfs)
    for other in others:
        combined = combined.union(other)
    return combined.groupBy("client_id").agg(
        total("spent", BALANCE_DECIMAL).alias("spent"),
        F.sum("entries").alias("entries"),
    )


def add_opening_credit(df: DataFrame, clients: DataFrame) -> DataFrame:
    """Add each client's opening ``credit``, defaulting to 0 for unknown clients."""
    return df.join(
        clients.select("client_id", "credit"), "client_id", "left"
    ).withColumn("credit", cast_or_zero("credit"))


def compute_balances(spending: DataFrame) -> DataFrame:
    """Compute each client's ``balance`` as ``credit`` minus ``spent``, and add an ``out_of_credit`` flag."""
    balance = col("credit") - col("spent").cast(CONVERTED_DECIMAL)
    return spending.withColumns(
        {"balance": balance, "out_of_credit": balance <= 0}
    ).drop("credit")


def balance_after(net_amount: Column) -> Column:
    """Return ``credit`` minus previously ``spent`` plus ``net_amount``, cast to preserve decimal scale at each step."""
    return cast_or_zero("credit") + (
        net_amount - cast_or_zero("spent", CONVERTED_DECIMAL)
    ).cast(CONVERTED_DECIMAL)


def compute_running_balances(
    entries: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Add the ``entry_no``, description and running ``balance`` to each entry.

    ``opening_balances`` holds the prior credit, spent and entries, per client or per client and ``booking``. Entries
    are applied in time order. On ties, top-ups come first, followed by charges ordered by account and then by hour.
    """
    keys = [
        name for name in ("client_id", "booking") if name in opening_balances.columns
    ]
    order_by = [
        "booked_at",
        asc_nulls_last("top_up_id"),
        *BILLING_ORDER,
        "link_id",
        "window_start",
    ]
    running_totals = add_running_aggregates(
        entries,
        keys,
        order_by,
        {"so_far": (F.sum, col("amount")), "turn": (F.sum, lit(1).cast("bigint"))},
    )
    return skew_join(running_totals, opening_balances, keys).select(
        *ENTRY_TYPES,
        expr("nvl(entries, 0) + turn AS entry_no"),
        balance_after(col("so_far")).alias("balance"),
        _entry_description().alias("description"),
    )


def _entry_description() -> Column:
    start, end = (
        format_utc(add_seconds("window_start", seconds), "yyyy-MM-dd HH:mm:ss")
        for seconds in (0, HOUR_SECONDS)
    )
    booking_time = format_utc("booked_at", "dd/MM/yyyy HH:mm")
    charge_text = concat(
        lit("Hourly bill user #"),
        "client_id",
        lit(" | Period: "),
        start,
        lit(" - "),
        end,
    )
    top_up_text = concat(
        lit("Top-up #"),
        "top_up_id",
        lit(" user #"),
        "client_id",
        lit(" | Paid "),
        booking_time,
    )
    return coalesce(top_up_text, concat(charge_text, lit(" | Billed "), booking_time))


def find_credit_transitions(entries: DataFrame, has_top_ups: bool) -> DataFrame:
    """Filter ``compute_running_balances`` output to entries that suspend or reinstate, and add their ``episode``.

    A reinstating top-up belongs to the episode that it starts.
    """
    transitions = entries.where("(top_up_id IS NULL) = (balance <= 0)").select(
        *ACCOUNT_COLUMNS,
        "window_start",
        "balance",
        "booked_at",
        "entry_no",
        "top_up_id",
    )
    if not has_top_ups:
        return transitions.withColumn("episode", lit(0).cast("bigint"))
    return add_running_aggregates(
        transitions,
        ["client_id"],
        ["entry_no"],
        {"episode": (F.sum, isnotnull("top_up_id").cast("bigint"))},
    )


def find_credit_exhaustion(transitions: DataFrame) -> DataFrame:
    """Return the first credit-exhausting charge per service and episode from ``find_credit_transitions`` output."""
    first_charges = first_per_key(
        transitions.where("top_up_id IS NULL").drop("top_up_id"),
        _EPISODE_KEY,
        ["entry_no"],
    )
    return first_charges.withColumnRenamed("booked_at", "suspended_at")


def get_changed_holds(
    exhaustions: DataFrame, transitions: DataFrame, open_holds: DataFrame
) -> DataFrame:
    """Return suspensions that are new or newly lifted by a top-up.

    A service in ``open_holds`` gets no new suspension until its existing one is lifted.
    """
    value_cols = ["entry_no", "suspended_at", "balance"]
    existing = open_holds.selectExpr(
        "service_id", "client_id", "0 AS episode", *value_cols, "false AS is_new"
    )
    first_holds = first_per_key(
        existing.union(exhaustions.selectExpr(*_EPISODE_KEY, *value_cols, "true")),
        _EPISODE_KEY,
        ["entry_no"],
    )
    reinstatements = transitions.where("top_up_id IS NOT NULL").selectExpr(
        "client_id",
        "episode - 1 AS episode",
        "booked_at AS reinstated_at",
        "top_up_id",
        "entry_no AS lifting_no",
    )
    holds = skew_join(first_holds, reinstatements, ["client_id", "episode"]).where(
        "is_new OR lifting_no IS NOT NULL"
    )
    return holds.select(open_holds.columns)


def add_suspended_service_count(entries: DataFrame, holds: DataFrame) -> DataFrame:
    """Add the number of the client's services that are suspended for lack of credit after each entry."""
    deltas = holds.selectExpr(
        "client_id", "stack(2, entry_no, 1, lifting_no, -1) AS (entry_no, step)"
    ).dropna()
    deltas = deltas.groupBy("client_id", "entry_no").agg(F.sum("step").alias("step"))
    with_deltas = entries.join(deltas, ["client_id", "entry_no"], "left")
    aggregates = {"suspended_services": (F.sum, zeroifnull("step"))}
    return add_running_aggregates(
        with_deltas, ["client_id"], ["entry_no"], aggregates
    ).drop("step")
