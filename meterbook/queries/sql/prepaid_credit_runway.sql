SELECT *, CASE WHEN balance <= 0 THEN 0 WHEN week_spend > 0 THEN 7 * balance::DOUBLE / week_spend::DOUBLE END
              AS days_left
FROM (
    SELECT client_id, count(DISTINCT a.link_id) AS accounts,
           (coalesce(max(credit), 0) - coalesce(sum(net * rate), 0))::DECIMAL(38,17) AS balance,
           coalesce(sum(net * rate) FILTER (stat_time >= '2024-01-24 00:10'), 0)::DECIMAL(38,17) AS week_spend
    FROM billable a
    LEFT JOIN account_records r
        ON r.link_id = a.link_id AND stat_time >= '2024-01-01 00:10' AND stat_time < '2024-01-31 00:10'
    WHERE billing_type = 'prepaid' AND rate IS NOT NULL
    GROUP BY client_id)
