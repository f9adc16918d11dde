"""Check that approximate and sampled reports stay within their error bounds, using brute-force results."""

from collections import Counter

import pytest

from meterbook import Tables
from meterbook.queries.sql import with_definitions
from meterbook.reports import debts, feeds
from tests.support import collect_sorted_rows, collect_sql_rows

PARAMETRIZE_DATASETS = pytest.mark.parametrize("data", ["typical", "awkward"])


def run_exact_sql(tables, statement):
    return collect_sql_rows(tables.folder, with_definitions(statement))


def assert_quantiles(estimates, probabilities, values):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (probability + 0.005) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (
            probability - 0.005
        ) * len(values)


@PARAMETRIZE_DATASETS
def test_active_resource_estimates_are_within_five_percent_with_overlapping_loads(
    spark, folders, store, data
):
    tables = Tables(spark, folders[data])
    for load_filter in ("record_id % 3 > 0", "record_id % 3 < 2"):
        sketches_df = feeds.sketch_activity(
            tables.replace(usage_records=tables.usage_records.where(load_filter)), store
        )
    exact_counts = run_exact_sql(
        tables,
        """SELECT server_id, grain, date_trunc(grain, stat_time)::DATE,
                  count(DISTINCT cloud_user_id), count(DISTINCT vm_id), count(DISTINCT vdc_id)
           FROM records, (VALUES ('day'), ('month')) grains(grain) WHERE stat_time IS NOT NULL GROUP BY ALL""",
    )
    for estimated, exact in zip(
        collect_sorted_rows(feeds.estimate_active_resources(sketches_df)),
        exact_counts,
        strict=True,
    ):
        assert estimated[:3] == exact[:3]
        for estimate, count in zip(estimated[3:], exact[3:]):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


@PARAMETRIZE_DATASETS
def test_hourly_cost_quantiles(spark, folders, data):
    tables = Tables(spark, folders[data])
    costs = run_exact_sql(
        tables,
        """SELECT product_id, list(cost) FROM (
               SELECT product_id, sum(net) AS cost FROM billable JOIN account_records USING (link_id)
               WHERE stat_time IS NOT NULL GROUP BY product_id, link_id, window_start)
           WHERE cost > 0 GROUP BY product_id""",
    )
    for row, (product_id, values) in zip(
        collect_sorted_rows(feeds.hourly_cost_quantiles(tables)), costs, strict=True
    ):
        assert row[:2] == (product_id, len(values))
        assert_quantiles(row[2:], (0.5, 0.9, 0.99), values)


def test_cost_quantile_preserves_decimal_precision(books):
    books.account(1)
    books.record("2024-01-10", "12345678.123456789012", cloud_user_id=1)
    assert collect_sorted_rows(
        feeds.hourly_cost_quantiles(books.tables()), "string(p50)"
    ) == [("12345678.123456789012",)]


@PARAMETRIZE_DATASETS
def test_arrival_lags(spark, folders, data):
    tables = Tables(spark, folders[data])
    lags = run_exact_sql(
        tables,
        """SELECT server_id, stat_time::DATE, list(floor((epoch_us(stored_at) - epoch_us(stat_time)) / 1e6)::BIGINT)
           FROM records WHERE stat_time IS NOT NULL GROUP BY ALL""",
    )
    for row, (*group_key, values) in zip(
        collect_sorted_rows(feeds.arrival_lags(tables)), lags, strict=True
    ):
        assert row[:4] == (*group_key, len(values), sum(lag > 3600 for lag in values))
        assert_quantiles(row[4:], (0.5, 0.95, 0.99), values)


@PARAMETRIZE_DATASETS
def test_heavy_users(spark, folders, data):
    tables = Tables(spark, folders[data])
    counts = Counter(
        collect_sorted_rows(
            tables.usage_records.where("cloud_user_id IS NOT NULL"),
            "server_id",
            "cloud_user_id",
        )
    )
    expected = sorted(
        (*user_key, count)
        for user_key, count in counts.items()
        if count >= 0.0015 * counts.total()
    )
    assert collect_sorted_rows(feeds.heavy_users(tables)) == expected


@PARAMETRIZE_DATASETS
def test_review_sample_has_exact_size_and_is_independent_of_row_order(
    spark, folders, data
):
    tables = Tables(spark, folders[data])
    population = run_exact_sql(
        tables,
        """SELECT invoice_id, status, currency_code, total, count(*) OVER (PARTITION BY status, currency_code)
           FROM invoices LEFT JOIN billing_clients USING (client_id)
           WHERE invoice_id IN (SELECT invoice_id FROM invoice_items WHERE item_type = 'cloud')""",
    )
    sample = collect_sorted_rows(debts.review_sample(tables))
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    assert Counter(row[1:3] for row in sample) == {
        row[1:3]: min(20, row[4]) for row in population
    }
    assert (
        collect_sorted_rows(
            debts.review_sample(tables.replace(invoices=tables.invoices.repartition(5)))
        )
        == sample
    )
    assert collect_sorted_rows(debts.review_sample(tables, seed=1)) != sample

    ranks = []
    for row in sample:
        stratum = [other for other in population if other[1:3] == row[1:3]]
        ranks.append((stratum.index(row) + 0.5) / len(stratum))
    assert sum(ranks) / len(ranks) == pytest.approx(0.5, abs=0.07)
