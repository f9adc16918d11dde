"""Streaming alerts that flag servers with failing usage fetches before billing is delayed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from meterbook.operators.replies import is_successful
from meterbook.sources.feeds import transform_valid_rows
from meterbook.sources.store import Output, Store
from meterbook.streaming.runner import first_seen, follow, journal

# Both tables hold at most 96 rows per server per day, regardless of traffic.
FETCH_WINDOWS = Output("fetch_windows", key=["server_id", "window_start"])
FETCH_ALERTS = Output("fetch_alerts")


def alert_on_fetch_failures(
    replies: DataFrame,
    store: Store,
    min_failures: int = 3,
    min_percent: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of the one-hour windows, sliding every 15 minutes, that reach both failure thresholds.

    An alert is retracted if late-arriving attempts bring its window's failure rate back below the threshold.
    """
    aggregations = [F.sum(name).alias(name) for name in ("attempts", "failures")]
    should_alert = (col("failures") >= min_failures) & (
        col("failures") * 100 >= col("attempts") * min_percent
    )

    def process_batch(batch_df: DataFrame, store: Store) -> None:
        new_attempts_df = first_seen(
            batch_df,
            store,
            journal(FETCH_ALERTS.name, ["request_id", "attempt"]),
            "fetched_at",
        )
        windows_df = new_attempts_df.groupBy(
            "server_id", window("fetched_at", "1 hour", "15 minutes")
        ).agg(
            count("*").alias("attempts"), count_if(~is_successful()).alias("failures")
        )
        counts_df = windows_df.selectExpr(
            "server_id", "window.start AS window_start", "attempts", "failures"
        )
        store.accumulate(FETCH_WINDOWS, counts_df, aggregations)
        store.replace(FETCH_ALERTS, store.read(FETCH_WINDOWS).where(should_alert))

    input_columns = "request_id", "attempt", "server_id", "fetched_at", "http_code"
    attempts_df = transform_valid_rows(
        replies, lambda valid_df: valid_df.select(*input_columns)
    )
    return follow(attempts_df, store, FETCH_ALERTS.name, process_batch, every)
