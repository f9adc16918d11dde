WITH used AS (
    SELECT event_id, server_id, money_prefix, vm_id, coalesce(sum(net * rate), 0) AS cost
    FROM statement_requests q
    LEFT JOIN account_records r ON r.link_id = q.link_id AND stat_time >= start_utc AND stat_time < end_utc
    WHERE route = 'vms'
    GROUP BY ALL
),
lines AS (
    SELECT event_id, money_prefix, 'vm' AS line_kind, vm_id, label, cost
    FROM used u LEFT JOIN cloud_objects m ON kind = 'vm' AND m.server_id = u.server_id AND object_id = vm_id
    WHERE vm_id IS NOT NULL
    UNION ALL
    SELECT event_id, money_prefix, 'total', NULL, NULL, sum(cost) FROM used GROUP BY event_id, money_prefix
)
SELECT event_id, line_kind, vm_id, label, cost::DECIMAL(37,17) AS cost,
       concat(money_prefix, if(cents < 0, '-', ''), format('{:t },{:02d}', abs(cents) // 100, abs(cents) % 100))
           AS cost_text
FROM (SELECT *, (round(cost, 2) * 100)::BIGINT AS cents FROM lines)
