SELECT link_id, service_id, trial_end,
       coalesce(sum(net) FILTER (stat_time <= trial_end), 0)::DECIMAL(26,12) AS cost_in_trial,
       coalesce(sum(net) FILTER (stat_time > trial_end), 0)::DECIMAL(26,12) AS cost_after, max(stat_time) AS last_used
FROM (SELECT *, reg_date + trial_days AS trial_end FROM accounts) LEFT JOIN account_records USING (link_id)
WHERE is_trial AND reg_date IS NOT NULL AND trial_days > 0
GROUP BY ALL
