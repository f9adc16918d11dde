"""Prepaid metering: hourly costs, the resulting ledger changes, and the checkpoints that a run resumes from.

Only closed windows are processed, and a reprocessed window is charged only the difference from its ledger
cost. Reprocessing any time range is therefore idempotent.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    row_number,
    struct,
    unix_seconds,
    when,
)

from meterbook.functions.money import (
    BASE_DECIMAL,
    CONVERTED_DECIMAL,
    convert_currency,
    cast_or_zero,
    total,
)
from meterbook.functions.periods import (
    HOUR,
    WINDOW_MINUTE,
    Span,
    at_minute,
    last_closed_window_end,
    from_epoch,
    month_start,
    utc,
)
from meterbook.functions.times import (
    HOUR_SECONDS,
    MINUTE_SECONDS,
    floor_timestamp,
    add_seconds,
    utc_date,
    window_start,
)
from meterbook.operators import replies, usage
from meterbook.operators.inventory import USER_KEY
from meterbook.operators.ranges import covering_span

# Hourly usage is fetched per cloud user but charged per link, regardless of the link's user at the time.
FETCH_KEY = ["cloud_user_id", "server_id", "client_id"]
ACCOUNT_WINDOW_KEY = ["link_id", "window_start"]
ACCOUNT_COLUMNS = ["link_id", "service_id", "client_id", "server_id", "cloud_user_id"]

# Maximum lag for an account to count as up to date: the reprocessed hour, the new hour, and a one-hour buffer.
UP_TO_DATE_THRESHOLD = 3 * HOUR


def apply_checkpoints(
    accounts: DataFrame, checkpoints: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Advance each account's ``last_check`` to its stored checkpoint, which is retained as ``stored_check``."""
    joined = accounts.join(
        checkpoints.withColumnRenamed("last_check", "stored_check"), join_keys, "left"
    )
    return joined.withColumn("last_check", greatest("last_check", "stored_check"))


def resume_accounts(accounts: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Apply each link's checkpoint and add the ``holder`` it pays for and the ``paying_since`` timestamp.

    Hours before ``paying_since`` are final: a reassigned link already paid for them under its previous holder. A new
    link resumes from the latest checkpoint of any link to its cloud user. Moves within an organization have no effect.
    """
    link_checkpoints = checkpoints.selectExpr(
        "link_id", "last_check", "holder AS stored_holder", "paying_since"
    )
    user_checkpoints = checkpoints.groupBy(USER_KEY).agg(
        F.max("last_check").alias("user_check")
    )
    holder = when(isnotnull("holder_id"), struct(*usage.HOLDER_KEY)).otherwise(
        col("stored_holder")
    )
    has_new_holder = isnull("stored_check") | (holder != col("stored_holder"))
    paying_since = when(
        has_new_holder, greatest("stored_check", "user_check")
    ).otherwise(col("paying_since"))
    return (
        apply_checkpoints(accounts, link_checkpoints, ["link_id"])
        .join(user_checkpoints, USER_KEY, "left")
        .select(
            *accounts.columns,
            holder.alias("holder"),
            paying_since.alias("paying_since"),
        )
    )


def first_window_start(run_at: datetime, since: datetime | None = None) -> Column:
    """Return the start of the window at which an account's metering resumes.

    Uses the clock hour of ``since`` if given, otherwise the hour before the checkpoint's, to catch
    late-arriving records. An account without a checkpoint starts at the beginning of the current UTC month.
    """
    if since is not None:
        return lit(at_minute(since, WINDOW_MINUTE))
    lookback_start = add_seconds(
        floor_timestamp("last_check", HOUR_SECONDS),
        WINDOW_MINUTE * MINUTE_SECONDS - HOUR_SECONDS,
    )
    return coalesce(
        lookback_start, lit(at_minute(month_start(utc(run_at)), WINDOW_MINUTE))
    )


def get_due_span(accounts: DataFrame) -> tuple[Span, datetime]:
    """Return the span covering all accounts' due windows, and the approximate median ``first_window``."""
    start_seconds = unix_seconds("first_window")
    bounds = accounts.agg(
        F.min(start_seconds),
        percentile_approx(start_seconds, 0.5),
        F.max(unix_seconds("read_until")),
    ).first()
    start, median_start, end = (from_epoch(bound or 0) for bound in bounds)
    return Span(start, end), median_start


def compute_metered_costs(
    accounts: DataFrame,
    records: DataFrame,
    objects: DataFrame,
    span: Span,
    median_start: datetime,
) -> DataFrame:
    """Aggregate usage records into a ``cost`` per account and ``window_start`` within the span.

    A single new account extends the span to the start of the month. If ``median_start`` shows that most accounts are
    up to date, older records are filtered to the lagging accounts to avoid shuffling a full month for every account.
    """
    recent_span = Span(span.end - UP_TO_DATE_THRESHOLD, span.end)
    if not span.start < recent_span.start <= median_start:
        return usage.hourly_usage(
            accounts, usage.filter_metered_in(records, span), objects
        )
    lagging_accounts = accounts.where(col("first_window") < lit(recent_span.start))
    backfill_records = usage.narrow_to_holders(
        usage.filter_metered_in(records, Span(span.start, recent_span.start)),
        lagging_accounts,
        objects,
    )
    required_records = backfill_records.unionByName(
        usage.key_by_owner(usage.filter_metered_in(records, recent_span))
    )
    return usage.hourly_usage(accounts, required_records, objects)


def compute_reported_costs(
    accounts: DataFrame, api_replies: DataFrame, span: Span
) -> DataFrame:
    """Return single-organization accounts' ``cost`` per ``window_start`` in the span, using the latest responses."""
    hourly_totals = replies.get_period_totals(
        api_replies, _filter_hourly_requests(api_replies, accounts, span)
    )
    return accounts.where("is_single").join(
        hourly_totals.selectExpr(*USER_KEY, "period_start AS window_start", "cost"),
        USER_KEY,
    )


def compute_ledger_changes(
    accounts: DataFrame, costs: DataFrame, ledger: DataFrame | None
) -> DataFrame:
    """Return the windows whose ``cost`` differs from the stored ``ledger_cost``, with the ``amount`` to credit.

    Covers each account's windows from ``first_window`` (inclusive) to ``read_until`` (exclusive). The amount
    is in the client's currency and is negative for a charge.
    """
    is_due = "window_start >= first_window AND window_start < read_until"
    detail_columns = [*ACCOUNT_COLUMNS, "rate", "window_start"]
    costs = costs.where(is_due).select(
        *detail_columns, "cost", lit(0).cast(BASE_DECIMAL).alias("ledger_cost")
    )
    if ledger is not None:
        paying_accounts = accounts.where("holder_id IS NOT NULL")
        ledger_costs = ledger.selectExpr(*ACCOUNT_WINDOW_KEY, "cost AS ledger_cost")
        # Most reprocessed windows are unchanged, so filter them out before joining the account details.
        costs = (
            costs.select(*ACCOUNT_WINDOW_KEY, "cost")
            .unionByName(ledger_costs, allowMissingColumns=True)
            .repartition(*ACCOUNT_WINDOW_KEY)
            .groupBy(ACCOUNT_WINDOW_KEY)
            .agg(total("cost").alias("cost"), total("ledger_cost").alias("ledger_cost"))
            .where("cost <> ledger_cost")
            .join(paying_accounts, "link_id")
            .where(is_due)
            .select(*detail_columns, "cost", "ledger_cost")
        )
    return _compute_cost_deltas(costs)


def compute_window_changes(
    accounts: DataFrame, costs: DataFrame, ledger_rows: DataFrame | None
) -> DataFrame:
    """Compute ledger changes for only the windows in ``costs`` (link_id, window_start, cost), given their ledger rows."""
    costs = costs.select(*ACCOUNT_WINDOW_KEY, "cost")
    ledger_rows = (costs.limit(0) if ledger_rows is None else ledger_rows).selectExpr(
        *ACCOUNT_WINDOW_KEY, "cost AS ledger_cost"
    )
    joined = costs.join(ledger_rows, ACCOUNT_WINDOW_KEY, "left").withColumn(
        "ledger_cost", cast_or_zero("ledger_cost")
    )
    return _compute_cost_deltas(
        joined.join(accounts.select(*ACCOUNT_COLUMNS, "rate"), "link_id")
    )


def _compute_cost_deltas(costs: DataFrame) -> DataFrame:
    return costs.where("cost <> ledger_cost").withColumn(
        "amount", convert_currency(expr("ledger_cost - cost"))
    )


def change_kind() -> Column:
    """Classify a ``compute_ledger_changes`` row as an insert, update or delete. The ledger stores no zero costs."""
    return expr(
        "CASE WHEN ledger_cost = 0 THEN 'insert' WHEN cost = 0 THEN 'delete' ELSE 'update' END"
    )


def to_ledger_rows(costs: DataFrame) -> DataFrame:
    """Project hourly costs to the ledger schema: base currency, with a ``window_date`` partition column."""
    return costs.select(
        *ACCOUNT_COLUMNS,
        "window_start",
        add_seconds("window_start", HOUR_SECONDS).alias("window_end"),
        "cost",
        utc_date("window_start").alias("window_date"),
    )


def pivot_charges_by_run(
    entries: DataFrame, ledger: DataFrame, runs: Mapping[str, datetime]
) -> DataFrame:
    """Pivot each window's base charges into one column per named run, plus ``ledger_cost`` and the total ``debited``."""
    charge = expr("cost - ledger_cost")
    run_charges = [
        total(when(col("booked_at") == lit(utc(run_at)), charge)).alias(name)
        for name, run_at in runs.items()
    ]
    return (
        entries.unionByName(
            ledger.selectExpr(*ACCOUNT_WINDOW_KEY, "cost AS booked"),
            allowMissingColumns=True,
        )
        .groupBy(ACCOUNT_WINDOW_KEY)
        .agg(
            *run_charges,
            total("booked").alias("ledger_cost"),
            total(convert_currency(charge), CONVERTED_DECIMAL).alias("debited"),
        )
    )


def _filter_hourly_requests(
    api_replies: DataFrame, accounts: DataFrame, span: Span
) -> DataFrame:
    """Return attempts covering exactly one window in the span. Older replies and other users are pruned at the scan."""
    start = col("period_start")
    end = col("period_end")
    is_window = (start == window_start(start)) & (
        end == add_seconds(start, HOUR_SECONDS)
    )
    in_span = (start >= lit(span.start)) & (end <= lit(span.end))
    return replies.filter_user_requests(api_replies, is_window & in_span, accounts)


def _filter_due_requests(
    api_replies: DataFrame, accounts: DataFrame, run_at: datetime
) -> DataFrame:
    earliest_start = covering_span(accounts, "first_window", "first_window").start
    return _filter_hourly_requests(
        api_replies, accounts, Span(earliest_start, last_closed_window_end(run_at))
    )


def find_pending_windows(
    accounts: DataFrame, api_replies: DataFrame, run_at: datetime
) -> DataFrame:
    """Return each account's closed windows from ``first_window`` on that lack a valid response, with a ``tried`` flag.

    Most windows are pending after an outage, so they are exploded last to avoid shuffling them. The join uses one
    row per account and day, with the hours encoded as a bitmask.
    """

    def to_epoch_hour(timestamp: Column | str) -> Column:
        return floor(unix_seconds(timestamp) / HOUR_SECONDS)

    requests = _filter_due_requests(api_replies, accounts, run_at)
    attempts = requests.selectExpr(
        *USER_KEY, "period_start", "false AS is_answer"
    ).union(
        replies.get_answered_periods(api_replies, requests).selectExpr(
            *USER_KEY, "period_start", "true"
        )
    )
    daily_bitmasks = (
        attempts.withColumn("hour", to_epoch_hour("period_start"))
        .selectExpr(
            "*", "floor(hour / 24) AS day", "shiftleft(1, int(pmod(hour, 24))) AS bit"
        )
        .groupBy(*USER_KEY, "day")
        .agg(
            expr("bit_or(bit) AS requested"),
            expr("bit_or(bit) FILTER (WHERE is_answer) AS answered"),
        )
    )
    return (
        accounts.withColumns(
            {
                "first": to_epoch_hour("first_window"),
                "last": to_epoch_hour(lit(last_closed_window_end(run_at) - HOUR)),
            }
        )
        .where("first <= last")
        .selectExpr(
            "link_id",
            *USER_KEY,
            "first",
            "last",
            "explode(sequence(floor(first / 24), floor(last / 24))) AS day",
        )
        .join(daily_bitmasks, [*USER_KEY, "day"], "left")
        .selectExpr(
            "*",
            "explode(sequence(greatest(first, 24 * day), least(last, 24 * day + 23))) AS hour",
        )
        .where("bit_get(nvl(answered, 0), pmod(hour, 24)) = 0")
        .selectExpr(
            "link_id",
            f"timestamp_seconds(hour * {HOUR_SECONDS} + {WINDOW_MINUTE * MINUTE_SECONDS}) AS window_start",
            *USER_KEY,
            "bit_get(nvl(requested, 0), pmod(hour, 24)) = 1 AS tried",
        )
    )


def compute_fetch_progress(
    accounts: DataFrame, api_replies: DataFrame, run_at: datetime
) -> DataFrame:
    """Count each account's contiguous fetched windows from ``first_window`` and derive its new checkpoint.

    The checkpoint stops at the first gap so that a failed hour is never permanently skipped. Windows fetched
    after the gap are counted as ``stranded``.
    """

    def window_at_offset(offset: Column) -> Column:
        return add_seconds("first_window", offset.cast("bigint") * HOUR_SECONDS)

    window_index = (
        row_number().over(Window.partitionBy("link_id").orderBy("period_start")) - 1
    )
    counts = (
        replies.get_answered_periods(
            api_replies, _filter_due_requests(api_replies, accounts, run_at)
        )
        .distinct()
        .join(accounts.select("link_id", *USER_KEY, "first_window"), USER_KEY)
        .where("period_start >= first_window")
        .withColumn(
            "is_unbroken", col("period_start") == window_at_offset(window_index)
        )
        .groupBy("link_id")
        .agg(
            expr("count_if(is_unbroken) AS windows_read"),
            expr("count_if(NOT is_unbroken) AS stranded"),
        )
    )
    windows_read = col("windows_read")
    read_until = window_at_offset(windows_read)
    progress_columns = {
        "read_until": read_until,
        "new_check": greatest("last_check", when(windows_read > 0, read_until)),
    }
    return (
        accounts.join(counts, "link_id", "left")
        .fillna(0, ["windows_read", "stranded"])
        .withColumns(progress_columns)
    )
