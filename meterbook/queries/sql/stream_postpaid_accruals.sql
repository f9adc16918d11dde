SELECT link_id, date_trunc('month', stat_time - INTERVAL 30 MINUTE)::DATE AS billing_month, count(*) AS records,
       sum(net)::DECIMAL(26,12) AS base_amount, sum(net * rate)::DECIMAL(37,17) AS amount,
       max(stat_time) AS last_metered
FROM billable JOIN account_records USING (link_id)
WHERE billing_type = 'postpaid' AND stat_time IS NOT NULL
GROUP BY ALL
