SELECT server_id, stat_time::DATE AS stat_date,
       CASE WHEN stat_time IS NULL THEN 'no_time' WHEN coalesce(cloud_user_id, vdc_id) IS NULL THEN 'no_owner'
            WHEN coalesce(metric, '') = '' THEN 'no_metric' WHEN amount IS NULL THEN 'no_amount'
            ELSE 'accepted' END AS verdict,
       count(*) AS records, sum(deliveries - 1)::BIGINT AS copies,
       count(*) FILTER (stored_at > stat_time + INTERVAL 1 HOUR) AS late_records, sum(net)::DECIMAL(26,12) AS net
FROM records
JOIN (SELECT server_id, record_id, count(*) AS deliveries FROM usage_records GROUP BY ALL) USING (server_id, record_id)
GROUP BY ALL
