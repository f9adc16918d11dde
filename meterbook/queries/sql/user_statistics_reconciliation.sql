WITH reported AS (FROM january_statistics JOIN user_figures USING (request_id)),
metered AS (
    SELECT server_id, cloud_user_id, metric, sum(amount) AS amount
    FROM january_statistics JOIN records USING (server_id, cloud_user_id) WHERE in_january GROUP BY ALL
)
SELECT server_id, cloud_user_id, metric, coalesce(figure, 0)::DECIMAL(26,12) AS reported,
       coalesce(amount, 0)::DECIMAL(26,12) AS metered,
       (coalesce(figure, 0) - coalesce(amount, 0))::DECIMAL(26,12) AS difference
FROM reported FULL JOIN metered USING (server_id, cloud_user_id, metric)
WHERE (ends_with(metric, '_cost') OR ends_with(metric, '_discount_due_to_free'))
  AND NOT starts_with(metric, 'total_') AND NOT starts_with(metric, 'user_resources_')
  AND abs(difference) > 0.01 * abs(coalesce(amount, 0))
