WITH suspensions AS (
    SELECT service_id, event_id, event_time AS suspended_from,
           min(event_time) FILTER (kind <> 'suspend') OVER (life ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
               AS suspended_to
    FROM actions
    WINDOW life AS (PARTITION BY service_id ORDER BY event_time, event_id)
    QUALIFY kind = 'suspend' AND lag(kind) OVER life IS DISTINCT FROM 'suspend'
)
SELECT link_id, event_id, suspended_from, suspended_to, count(*) AS records, sum(net)::DECIMAL(26,12) AS cost
FROM suspensions JOIN accounts USING (service_id) JOIN account_records USING (link_id)
WHERE stat_time >= suspended_from AND coalesce(stat_time < suspended_to, true)
GROUP BY ALL
