WITH unbroken AS (
    FROM due_windows QUALIFY bool_and(fetched) OVER (PARTITION BY link_id ORDER BY window_start)
),
latest AS (
    SELECT link_id, window_start, max(request_id) AS request_id
    FROM unbroken w
    JOIN answers r ON endpoint = 'user_statistics' AND r.server_id = w.server_id AND subject_id = cloud_user_id
        AND period_start = window_start AND period_end = window_start + INTERVAL 1 HOUR
    GROUP BY ALL
),
charges AS (
    SELECT *, (coalesce(credit, 0) - sum(effective_total * rate) OVER (
        PARTITION BY client_id ORDER BY cloud_user_id, server_id, window_start))::DECIMAL(38,17) AS balance
    FROM billable JOIN latest USING (link_id) JOIN user_totals USING (request_id)
    WHERE rate IS NOT NULL AND effective_total <> 0
)
SELECT link_id, window_start, service_id, client_id, effective_total AS cost,
       (-effective_total * rate)::DECIMAL(37,17) AS amount, balance,
       balance <= 0 AND count(*) FILTER (balance <= 0) OVER (
           PARTITION BY service_id ORDER BY cloud_user_id, server_id, window_start) = 1 AS suspends
FROM charges
