WITH hours AS (
    SELECT server_id, 'vm' AS kind, vm_id AS resource_id, date_trunc('hour', stat_time) AS metered FROM records
    UNION
    SELECT server_id, 'vdc', vdc_id, date_trunc('hour', stat_time) FROM records
)
SELECT server_id, kind, resource_id, metered + INTERVAL 1 HOUR AS gap_start,
       date_diff('hour', metered, lead(metered) OVER (PARTITION BY server_id, kind, resource_id ORDER BY metered))::INT
           - 1 AS missing_hours
FROM hours
WHERE resource_id IS NOT NULL AND metered IS NOT NULL
QUALIFY missing_hours BETWEEN 1 AND 3
