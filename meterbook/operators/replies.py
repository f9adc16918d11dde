"""Select and parse each request's valid response from the raw HTTP replies of the cloud API.

A request's *valid response* is its first attempt with HTTP 200, provided that the body can be parsed.
If it cannot, later attempts are not used as a fallback.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_distinct,
    get,
    isnotnull,
    isnull,
    lit,
    map_entries,
    nullifzero,
    posexplode,
    row_number,
    struct,
    transform,
    try_variant_get,
    when,
)

from meterbook.functions.documents import (
    JSON_ARRAY_TYPE,
    JSON_OBJECT_TYPE,
    try_cast_variant,
    effective_total,
    figure,
    get_json_field,
    parse_json_strict,
)
from meterbook.functions.periods import Span
from meterbook.functions.text import first_matching_case
from meterbook.functions.times import utc_date, is_in_span
from meterbook.operators.inventory import GROUP_KEY, USER_KEY, add_vm_labels
from meterbook.operators.keyed import first_per_key, last_per_key, narrowed_to

USER_STATISTICS = "user_statistics"
MONTHLY_BILLS = "monthly_bills"
HTTP_OK = 200

# The JSON key that wraps each bill, and the user statistics keys that are not billed metrics.
BILL_KEY = "billing_company_statistics_monthly_stat"
NON_METRIC_KEYS = (
    "vm_stats",
    "stat_time",
    "user_resources_cost",
    "currency_code",
    "user_id",
)


def _parse_user_stat() -> Column:
    return parse_json_strict("body", f"struct<user_stat: {JSON_OBJECT_TYPE}>")[
        "user_stat"
    ]


def _parse_bill_list() -> Column:
    return parse_json_strict("body", JSON_ARRAY_TYPE)


def _is_endpoint(endpoint: str) -> Column:
    return col("endpoint") == endpoint


def is_successful() -> Column:
    """Return whether an attempt received HTTP 200. A timeout has a null status code and counts as a failure."""
    return col("http_code").eqNullSafe(HTTP_OK)


def has_valid_body() -> Column:
    """Return whether the body is valid JSON that matches its endpoint's expected schema."""
    return (
        when(_is_endpoint(USER_STATISTICS), isnotnull(_parse_user_stat()))
        .when(_is_endpoint(MONTHLY_BILLS), isnotnull(_parse_bill_list()))
        .otherwise(False)
    )


def select_deciding_attempts(replies: DataFrame) -> DataFrame:
    """Return each request's number of ``attempts`` and its deciding ``attempt``: the first success, or else the last failure.

    Response bodies are not read.
    """
    deciding_attempt = coalesce(
        F.min(when(is_successful(), col("attempt"))), F.max("attempt")
    )
    return replies.groupBy("request_id").agg(
        deciding_attempt.alias("attempt"), count_distinct("attempt").alias("attempts")
    )


def classify_replies(replies: DataFrame, deciding_attempts: DataFrame) -> DataFrame:
    """Return the deduplicated replies matching stored ``select_deciding_attempts`` output, with each request's ``outcome``.

    Other requests are pruned at the scan by ID range and, if there are few deciding attempts, by key.
    """
    join_keys = ["request_id", "attempt"]
    in_range = col("request_id").between(
        *deciding_attempts.agg(F.min("request_id"), F.max("request_id")).first()
    )
    matched_replies = (
        narrowed_to(replies.where(in_range), deciding_attempts, join_keys)
        .join(deciding_attempts, join_keys)
        .dropDuplicates(join_keys)
    )
    outcome = first_matching_case(
        {"failed": ~is_successful(), "ok": has_valid_body()}, otherwise="unreadable"
    )
    return matched_replies.withColumn("outcome", outcome)


def _parse_responses(
    replies: DataFrame, wanted: DataFrame, document: Column, **fields: Column
) -> DataFrame:
    """Return the valid responses among the ``wanted`` replies, with ``fields`` extracted from the parsed ``document``.

    Bodies are parsed and projected in the scan stage, so only the extracted fields are shuffled. Other successful
    attempts of the same requests contribute only their keys, which are needed to determine the first success. IDs
    outside the ``wanted`` range, which is nearly all of the history, are filtered out before that join.
    """
    wanted = wanted.where(is_successful())
    response = when(
        isnotnull("document"),
        struct("server_id", *[field.alias(name) for name, field in fields.items()]),
    )
    candidates = wanted.withColumn("document", document).select(
        "request_id", "attempt", response.alias("answer")
    )
    request_ids = wanted.select("request_id")
    in_range = col("request_id").between(
        *request_ids.agg(F.min("request_id"), F.max("request_id")).first()
    )
    successful_attempt_keys = (
        replies.where(is_successful() & in_range)
        .select("request_id", "attempt")
        .join(request_ids, "request_id", "left_semi")
    )
    attempts = candidates.unionByName(successful_attempt_keys, allowMissingColumns=True)
    first_successes = first_per_key(
        attempts, ["request_id"], ["attempt", isnull("answer")]
    )
    return first_successes.where("answer IS NOT NULL").select("request_id", "answer.*")


def filter_user_requests(
    replies: DataFrame,
    period_filter: Column | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return user statistics attempts, optionally filtered by period and pruned to ``users`` with ``narrowed_to``."""
    attempts = replies.where(_is_endpoint(USER_STATISTICS)).withColumnRenamed(
        "subject_id", "cloud_user_id"
    )
    attempts = attempts if period_filter is None else attempts.where(period_filter)
    return attempts if users is None else narrowed_to(attempts, users, USER_KEY)


def _parse_user_responses(
    replies: DataFrame, wanted: DataFrame, **fields: Column
) -> DataFrame:
    return _parse_responses(
        replies,
        wanted,
        _parse_user_stat(),
        cloud_user_id=col("cloud_user_id"),
        **fields,
    )


def _matches_period(span: Span) -> Column:
    return (col("period_start") == lit(span.start)) & (
        col("period_end") == lit(span.end)
    )


def _extract_metrics() -> Column:
    metric_entries = F.filter(
        map_entries("document"), lambda entry: ~entry["key"].isin(*NON_METRIC_KEYS)
    )
    return transform(
        metric_entries,
        lambda entry: struct(
            entry["key"].alias("metric"), figure(entry["value"]).alias("amount")
        ),
    )


def _extract_vms() -> Column:
    def parse_vm(vm: Column) -> Column:
        vm_id = try_cast_variant(
            get_json_field(vm, "virtual_machine_id"), "string"
        ).try_cast("bigint")
        return struct(vm_id.alias("vm_id"), effective_total(vm).alias("cost"))

    vms = transform(
        try_cast_variant(get_json_field("document", "vm_stats"), JSON_ARRAY_TYPE),
        lambda element: try_cast_variant(element, JSON_OBJECT_TYPE),
    )
    return transform(vms, parse_vm)


def user_statistics(replies: DataFrame, span: Span | None = None) -> DataFrame:
    """Return the ordered ``metrics`` and ``effective_total`` of each valid response, optionally for one exact period."""
    requests = filter_user_requests(replies, _matches_period(span) if span else None)
    return _parse_user_responses(
        replies,
        requests,
        metrics=_extract_metrics(),
        effective_total=effective_total("document"),
    )


def get_latest_user_statistics(replies: DataFrame, span: Span) -> DataFrame:
    """Return each cloud user's most recently requested ``user_statistics`` for the period."""
    return last_per_key(user_statistics(replies, span), USER_KEY, ["request_id"])


def get_latest_vm_lists(replies: DataFrame, span: Span) -> DataFrame:
    """Return ``vms`` and ``effective_total`` from each cloud user's most recently requested valid response for the period."""
    requests = filter_user_requests(replies, _matches_period(span))
    responses = _parse_user_responses(
        replies,
        requests,
        vms=_extract_vms(),
        effective_total=effective_total("document"),
    )
    return last_per_key(responses, USER_KEY, ["request_id"])


def explode_metrics(statistics: DataFrame) -> DataFrame:
    """Explode the ``metrics`` array into ``metric_pos`` (1-based), ``metric`` and ``amount``."""
    other_columns = [name for name in statistics.columns if name != "metrics"]
    entries = statistics.select(
        *other_columns, posexplode("metrics").alias("index", "entry")
    )
    return entries.selectExpr(*other_columns, "index + 1 AS metric_pos", "entry.*")


def vm_statistics(replies: DataFrame, objects: DataFrame) -> DataFrame:
    """Return one row per valid response and listed VM, with the VM's label and effective ``cost``."""
    vm_rows = (
        _parse_user_responses(
            replies, filter_user_requests(replies), vms=_extract_vms()
        )
        .select("request_id", *USER_KEY, posexplode("vms").alias("index", "vm"))
        .selectExpr("request_id", "index + 1 AS vm_pos", *USER_KEY, "vm.*")
    )
    return add_vm_labels(vm_rows, objects).select(
        "request_id", "vm_pos", *USER_KEY, "vm_id", "label", "cost"
    )


def get_answered_periods(replies: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the cloud user and ``period_start`` of each valid response in ``wanted`` (from ``filter_user_requests``)."""
    return _parse_user_responses(
        replies, wanted, period_start=col("period_start")
    ).drop("request_id")


def get_period_totals(replies: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the effective ``cost`` per cloud user and period, from the most recently requested valid response."""
    responses = _parse_user_responses(
        replies,
        wanted,
        period_start=col("period_start"),
        cost=effective_total("document"),
    )
    return last_per_key(responses, [*USER_KEY, "period_start"], ["request_id"]).drop(
        "request_id"
    )


def _parse_bill_responses(replies: DataFrame, wanted: Column) -> DataFrame:
    """Parse valid responses into a ``bills`` array. Elements that are not bills become null to preserve positions."""

    def parse_bill(bill: Column) -> Column:
        month = figure(get_json_field(bill, "month"))
        month = nullifzero(array_position(lit(list(range(1, 13))), month)).cast("int")
        fields = struct(
            month.alias("bill_month"),
            figure(get_json_field(bill, "cost")).alias("cost"),
        )
        return when(bill.isNotNull(), fields)

    bills = transform(
        "document",
        lambda element: try_variant_get(element, f"$.{BILL_KEY}", JSON_OBJECT_TYPE),
    )
    return _parse_responses(
        replies,
        replies.where(wanted),
        _parse_bill_list(),
        user_group_id=col("subject_id"),
        bill_year=F.year(utc_date("period_start")),
        bills=transform(bills, parse_bill),
    )


def monthly_bills(replies: DataFrame) -> DataFrame:
    """Return one row per valid response and bill. If a month is duplicated, ``is_first`` flags the bill to use."""
    bills = (
        _parse_bill_responses(replies, _is_endpoint(MONTHLY_BILLS))
        .select("*", posexplode("bills").alias("index", "bill"))
        .where("bill IS NOT NULL")
        .selectExpr(
            "request_id", "index + 1 AS bill_pos", *GROUP_KEY, "bill_year", "bill.*"
        )
    )
    month_window = Window.partitionBy("request_id", "bill_month").orderBy("bill_pos")
    return bills.withColumn(
        "is_first", isnotnull("bill_month") & (row_number().over(month_window) == 1)
    )


def get_group_bills(replies: DataFrame, year: int, month: int) -> DataFrame:
    """Return the month's ``billed`` amount, or null, from each group's most recently requested valid response for the year."""
    in_year = is_in_span(
        "period_start", Span.of(f"{year:04d}-01-01", f"{year + 1:04d}-01-01")
    )
    first_bill = get(F.filter("bills", lambda bill: bill["bill_month"] == month), 0)
    responses = _parse_bill_responses(replies, _is_endpoint(MONTHLY_BILLS) & in_year)
    billed_amounts = responses.select(
        "request_id", *GROUP_KEY, first_bill["cost"].alias("billed")
    )
    return last_per_key(billed_amounts, GROUP_KEY, ["request_id"]).drop("request_id")
