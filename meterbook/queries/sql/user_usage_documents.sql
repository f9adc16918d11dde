WITH metrics AS (
    SELECT server_id, cloud_user_id, 0 AS section, metric, coalesce(sum(amount), 0) AS amount, sum(net) AS net
    FROM records
    WHERE cloud_user_id IS NOT NULL AND in_january
      AND (ends_with(metric, '_cost') OR ends_with(metric, '_discount_due_to_free'))
    GROUP BY server_id, cloud_user_id, metric
),
lines AS (
    SELECT * EXCLUDE (net) FROM metrics
    UNION ALL
    SELECT server_id, cloud_user_id, 1, 'total_cost', sum(if(ends_with(metric, '_cost'), amount, 0))
    FROM metrics GROUP BY server_id, cloud_user_id
    UNION ALL
    SELECT server_id, cloud_user_id, 2, 'total_discount_due_to_free', sum(if(ends_with(metric, '_cost'), 0, amount))
    FROM metrics GROUP BY server_id, cloud_user_id
    UNION ALL
    SELECT server_id, cloud_user_id, 3, 'total_cost_with_discount', sum(net)
    FROM metrics GROUP BY server_id, cloud_user_id
)
SELECT server_id, cloud_user_id,
       (row_number() OVER (PARTITION BY server_id, cloud_user_id ORDER BY section, metric))::INT AS metric_pos,
       metric, amount::DECIMAL(26,12) AS amount
FROM lines
