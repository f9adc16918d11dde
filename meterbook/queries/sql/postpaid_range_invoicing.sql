SELECT link_id, service_id, client_id, period_start, period_end,
       sum(net)::DECIMAL(26,12) AS base_amount, sum(net * rate)::DECIMAL(37,17) AS amount,
       DATE '2024-02-01' + coalesce(due_days, 0) AS due_date, taxed, tax_rate
FROM (
    SELECT *, TIMESTAMP '2024-01-09 18:30' AS period_start,
           CASE WHEN is_single THEN TIMESTAMP '2024-01-31 17:30' ELSE TIMESTAMP '2024-01-30 18:30' END AS period_end
    FROM billable WHERE billing_type = 'postpaid')
JOIN account_records USING (link_id)
WHERE stat_time >= period_start AND stat_time < period_end
GROUP BY ALL
HAVING sum(net * rate) > 0
