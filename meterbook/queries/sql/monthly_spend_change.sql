WITH metrics AS (
    SELECT link_id, metric, coalesce(sum(net) FILTER (in_january), 0) AS later,
           coalesce(sum(net) FILTER (stat_time >= '2023-12-01 00:30' AND stat_time < '2024-01-01 00:30'), 0) AS earlier,
           later - earlier AS change
    FROM billable LEFT JOIN account_records USING (link_id)
    GROUP BY link_id, metric
)
SELECT link_id, sum(earlier)::DECIMAL(26,12) AS december, sum(later)::DECIMAL(26,12) AS january,
       sum(change)::DECIMAL(26,12) AS delta,
       first(metric ORDER BY abs(change) DESC, metric) FILTER (change <> 0) AS main_metric,
       (first(change ORDER BY abs(change) DESC, metric) FILTER (change <> 0))::DECIMAL(26,12) AS main_delta
FROM metrics
GROUP BY link_id
