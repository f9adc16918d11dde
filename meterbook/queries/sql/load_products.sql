SELECT product_id, coalesce(server_type = 'cloud', false) AS is_cloud, taxable,
       CASE billing_code WHEN '1' THEN 'postpaid' WHEN '2' THEN 'prepaid' END AS billing_type,
       coalesce(is_cloud AND org_type = '1', false) AS is_single,
       coalesce(due_days, 0) AS due_days, suspend_days, terminate_days, nullif(trial_days, 0) AS trial_days,
       coalesce(len(json_keys(settings)), 0)::INT AS entries
FROM terms
