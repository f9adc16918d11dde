WITH ended AS (
    SELECT *, (SELECT min(event_time) FROM events e WHERE kind = 'terminate' AND e.service_id = a.service_id) AS ended_at
    FROM accounts a
    WHERE billing_type = 'postpaid' AND rate IS NOT NULL AND status IN ('Terminated', 'Cancelled')
),
sums AS (
    SELECT link_id,
           coalesce(sum(net) FILTER (stat_time < ended_at), 0)::DECIMAL(26,12) AS base_amount,
           coalesce(sum(net) FILTER (stat_time >= ended_at), 0)::DECIMAL(26,12) AS cost_after
    FROM ended LEFT JOIN (FROM account_records WHERE stat_time >= '2024-01-01 00:30') USING (link_id)
    GROUP BY link_id
)
SELECT link_id, service_id, client_id, ended_at, base_amount, cost_after,
       (base_amount * rate)::DECIMAL(37,17) AS amount, amount > 0 AS invoiced,
       if(invoiced, DATE '2024-02-01' + coalesce(due_days, 0), NULL) AS due_date,
       if(invoiced AND taxed, local_tax_rate, NULL) AS tax_rate
FROM ended JOIN sums USING (link_id)
WHERE ended_at IS NOT NULL
