"""Tests that evaluate the models on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from meterbook import Tables
from meterbook.functions.periods import HOUR, utc
from meterbook.models import segments
from meterbook.queries import models as queries
from meterbook.queries.sql import with_definitions
from tests.support import (
    data_folder,
    collect_sorted_rows,
    collect_sql_rows,
    write_tables,
)


def test_forecast_outperforms_last_week_baseline(spark):
    folder = data_folder("sf0.1")
    rows = collect_sorted_rows(queries.account_spend_forecast(spark, folder))
    spend_sql = """SELECT link_id, coalesce(sum(net) FILTER (stat_time >= '2024-01-18' AND stat_time < '2024-01-25'), 0),
                      coalesce(sum(net) FILTER (stat_time >= '2024-01-25' AND stat_time < '2024-02-01'), 0)
               FROM billable LEFT JOIN account_records USING (link_id) GROUP BY link_id"""
    assert [row[:3] for row in rows] == collect_sql_rows(
        folder, with_definitions(spend_sql)
    )
    _, last_week, actual, forecast = np.array(rows, dtype=float).T
    assert np.isfinite(forecast).all() and forecast.min() >= 0
    assert np.abs(forecast - actual).mean() < 0.9 * np.abs(last_week - actual).mean()


def test_late_payment_risk_outperforms_client_history_baseline(spark):
    folder = data_folder("sf0.1")
    baseline_sql = """
        WITH outcomes AS (
            SELECT *, status = 'Unpaid' OR make_timestamp(epoch_us(paid_at))::DATE >= due_date + 7 AS is_late
            FROM invoices
            WHERE (status = 'Unpaid' OR status = 'Paid' AND paid_at IS NOT NULL)
              AND invoice_id IN (SELECT invoice_id FROM invoice_items WHERE item_type = 'cloud'))
        SELECT invoice_id, is_late, (SELECT coalesce(avg(p.is_late::INT), 0) FROM outcomes p
                                     WHERE p.client_id = o.client_id AND p.due_date < '2023-11-24')
        FROM outcomes o WHERE due_date BETWEEN '2023-12-01' AND '2024-01-24'"""
    scored_rows = collect_sorted_rows(queries.late_payment_risk(spark, folder))
    baseline_rows = collect_sql_rows(folder, baseline_sql)
    assert [row[:2] for row in scored_rows] == [row[:2] for row in baseline_rows]
    assert all(0 <= risk <= 1 for *_, risk in scored_rows)

    def compute_roc_auc(rows):
        late_scores, on_time_scores = (
            np.array([risk for _, is_late, risk in rows if is_late == label])
            for label in (True, False)
        )
        return (np.sign(late_scores[:, None] - on_time_scores).mean() + 1) / 2

    assert compute_roc_auc(scored_rows) > max(0.62, compute_roc_auc(baseline_rows))


def test_predictions_do_not_leak_future_data(spark, awkward, awkward_rows, tmp_path):
    def is_in_holdout(stat_time):
        return stat_time is not None and utc(stat_time) >= utc("2024-01-25")

    def mark_paid_if_recent(invoice):
        if str(invoice["due_date"]) < "2023-11-24" or invoice["status"] != "Unpaid":
            return invoice
        return invoice | {
            "status": "Paid",
            "paid_at": "2023-12-01",
            "base_amount": None,
        }

    overrides = {
        "usage_records": [
            row
            for row in awkward_rows["usage_records"]
            if not is_in_holdout(row["stat_time"])
        ],
        "invoices": [mark_paid_if_recent(row) for row in awkward_rows["invoices"]],
    }
    modified_tables = write_tables(spark, tmp_path, **awkward_rows | overrides)
    for query in (queries.account_spend_forecast, queries.late_payment_risk):
        before, after = (
            collect_sorted_rows(query(spark, tables.folder))
            for tables in (awkward, modified_tables)
        )
        assert before != after
        assert {row[0]: row[-1] for row in after} == pytest.approx(
            {row[0]: row[-1] for row in before}
        )


def test_segments_are_compact_and_stored_with_centroids(spark, store):
    folder = data_folder("sf0.01")
    assignments_df = segments.segment_accounts(
        segments.build_usage_profiles(Tables(spark, folder)), store
    )
    share_exprs = ", ".join(
        f"avg(((isodow(stat_time) > 5)::INT * 6 + hour(stat_time) // 4 = {n})::INT)"
        for n in range(12)
    )
    usage_sql = f"""SELECT link_id, count(*), [{share_exprs}] FROM billable JOIN account_records USING (link_id)
                    WHERE net > 0 AND stat_time IS NOT NULL GROUP BY link_id HAVING count(*) >= 10"""
    expected = collect_sql_rows(folder, with_definitions(usage_sql))
    rows = collect_sorted_rows(assignments_df, "link_id", "records", "segment")
    assert [row[:2] for row in rows] == [row[:2] for row in expected]

    profiles = np.array([row[2] for row in expected])
    labels = np.array([row[2] for row in rows])
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.35 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()

    _, stored_centroids, sizes = zip(
        *collect_sorted_rows(store.read(segments.SEGMENTS))
    )
    assert (
        np.allclose(stored_centroids, centroids)
        and list(sizes) == np.bincount(labels).tolist()
    )


def test_anomaly_scores_use_account_baseline_with_product_fallback(spark, books):
    for account_id in (1, 2, 3):
        books.account(account_id)
    for hour in range(48):
        books.record(
            utc("2024-01-10") + hour * HOUR, 1 + hour % 3 / 10, cloud_user_id=1
        )
    for hour in range(10):
        books.record(utc("2024-01-10") + hour * HOUR, 20, cloud_user_id=2)
    for account_id in (1, 2, 3):
        books.record("2024-01-26", "1.2", cloud_user_id=account_id)
        books.record("2024-01-27", 20, cloud_user_id=account_id)

    scores_df = queries.usage_anomaly_scores(spark, books.tables().folder)
    assert scores_df.count() == 6
    anomalies = collect_sorted_rows(
        scores_df.where("is_anomaly"), "link_id", "int(cost)", "basis"
    )
    assert anomalies == [(1, 20, "account"), (2, 1, "account"), (3, 20, "product")]


def test_refunds_and_near_zero_costs_are_scored_and_flagged(books):
    books.account(1)
    for hour in range(48):
        books.record(utc("2024-01-10") + hour * HOUR, 1, cloud_user_id=1)
    for day, cost in ((26, -100_000), (27, 0), (28, "0.000001"), (29, "0.8")):
        books.record(f"2024-01-{day}", cost, cloud_user_id=1)
    _, scores, flags = zip(
        *books.ask(queries.usage_anomaly_scores, "cost", "score", "is_anomaly")
    )
    assert flags == (True, True, True, False) and list(scores) == sorted(scores)


def test_large_correction_is_flagged_despite_frequent_past_corrections(books):
    books.account(1)
    for hour, cost in enumerate([1] * 40 + [0, -1, -100_000]):
        books.record(utc("2024-01-10") + hour * HOUR, cost, cloud_user_id=1)
    for day, cost in ((26, -100_000), (27, -1)):
        books.record(f"2024-01-{day}", cost, cloud_user_id=1)
    assert books.ask(queries.usage_anomaly_scores, "cost", "is_anomaly") == [
        (-100_000, True),
        (-1, False),
    ]


def test_anomaly_rate_is_low_on_typical_usage(spark):
    scores_df = queries.usage_anomaly_scores(spark, data_folder("sf0.01"))
    assert 0 < scores_df.agg(avg(col("is_anomaly").cast("int"))).first()[0] < 0.03


def test_models_handle_minimal_history(spark, books):
    books.account(1)
    books.account(2)
    books.invoice(1, "Unpaid")
    for _ in range(10):
        books.record("2024-01-30", 1, cloud_user_id=1)
    folder = books.tables().folder
    assert collect_sorted_rows(
        queries.account_spend_forecast(spark, folder), "forecast"
    ) == [(0.0,), (0.0,)]
    assert collect_sorted_rows(queries.late_payment_risk(spark, folder), "risk") == [
        (0.5,)
    ]
    assert collect_sorted_rows(queries.usage_profile_segments(spark, folder)) == [
        (1, 10, 0)
    ]
    assert collect_sorted_rows(
        queries.usage_anomaly_scores(spark, folder), "basis", "score"
    ) == [("none", 0.0)]
