WITH marked AS (
    SELECT *, stat_time >= lag(stat_time) OVER (PARTITION BY server_id, vm_id ORDER BY stat_time) + INTERVAL 2 HOUR
                  AS after_pause
    FROM records WHERE vm_id IS NOT NULL AND stat_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY server_id, vm_id ORDER BY stat_time) AS pauses
    FROM marked
)
SELECT server_id, vm_id, min(stat_time) AS session_start, max(stat_time) AS session_end, count(*) AS records,
       sum(net)::DECIMAL(26,12) AS cost
FROM numbered
GROUP BY server_id, vm_id, pauses
