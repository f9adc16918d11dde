WITH pool_lines AS (
    SELECT event_id, money_prefix, 'pool' AS line_kind, p.vdc_id, label, coalesce(sum(net * rate), 0) AS cost
    FROM statement_requests q
    JOIN pools_of p ON p.link_id = q.link_id
    LEFT JOIN records r
        ON r.server_id = p.server_id AND r.vdc_id = p.vdc_id AND stat_time >= start_utc AND stat_time < end_utc
    WHERE route = 'pools'
    GROUP BY ALL
),
lines AS (
    FROM pool_lines
    UNION ALL
    SELECT event_id, money_prefix, 'total', NULL, NULL,
           (SELECT coalesce(sum(cost), 0) FROM pool_lines l WHERE l.event_id = q.event_id)
    FROM statement_requests q WHERE route = 'pools'
)
SELECT event_id, line_kind, vdc_id, label, cost::DECIMAL(37,17) AS cost,
       concat(money_prefix, if(cents < 0, '-', ''), format('{:t },{:02d}', abs(cents) // 100, abs(cents) % 100))
           AS cost_text
FROM (SELECT *, (round(cost, 2) * 100)::BIGINT AS cents FROM lines)
