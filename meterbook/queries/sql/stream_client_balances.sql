SELECT client_id, coalesce(sum(net * rate) FILTER (stat_time >= '2024-01-01 00:10'), 0)::DECIMAL(38,17) AS spent,
       (coalesce(credit, 0) - spent)::DECIMAL(38,17) AS balance, balance <= 0 AS out_of_credit
FROM billable LEFT JOIN account_records USING (link_id)
WHERE billing_type = 'prepaid' AND rate IS NOT NULL
GROUP BY client_id, credit
