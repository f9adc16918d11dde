SELECT link_id, window_start, sum(net)::DECIMAL(26,12) AS cost
FROM billable JOIN account_records USING (link_id)
WHERE billing_type = 'prepaid' AND rate IS NOT NULL AND window_start BETWEEN '2024-01-01 00:10' AND '2024-01-30 23:10'
GROUP BY ALL
HAVING sum(net) <> 0
