WITH answered AS (
    FROM billable JOIN january_statistics USING (server_id, cloud_user_id) WHERE is_single AND rate IS NOT NULL
),
lines AS (
    SELECT link_id, money_prefix, vm_pos AS line_no, vm_id, label, cost * rate AS cost
    FROM answered JOIN machine_costs USING (request_id)
    UNION ALL
    SELECT link_id, money_prefix, 0, NULL, NULL, coalesce(effective_total, 0) * rate
    FROM answered LEFT JOIN user_totals USING (request_id)
)
SELECT link_id, line_no, vm_id, label, cost::DECIMAL(37,17) AS cost,
       concat(money_prefix, if(cents < 0, '-', ''), format('{:t },{:02d}', abs(cents) // 100, abs(cents) % 100))
           AS cost_text
FROM (SELECT *, (round(cost, 2) * 100)::BIGINT AS cents FROM lines)
