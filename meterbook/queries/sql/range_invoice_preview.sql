WITH used AS (
    SELECT link_id, is_single, metric, vdc_id, amount * rate AS gross, net * rate AS owed
    FROM billable JOIN account_records USING (link_id)
    WHERE billing_type = 'postpaid' AND stat_time >= '2024-01-10 00:30' AND stat_time < '2024-02-01 00:30'
      AND (ends_with(metric, '_cost') OR ends_with(metric, '_discount_due_to_free'))
),
lines(link_id, place, name, value) AS (
    SELECT link_id, [0], metric, sum(gross) FROM used WHERE is_single GROUP BY link_id, metric
    UNION ALL
    SELECT link_id, [1], if(ends_with(metric, '_cost'), 'total_cost', 'total_discount_due_to_free') AS name, sum(gross)
    FROM used WHERE is_single GROUP BY link_id, name
    UNION ALL
    SELECT link_id, [2], if(is_single, 'total_cost_with_discount', 'total_cost'), sum(owed)
    FROM used GROUP BY link_id, is_single
    UNION ALL
    SELECT link_id, [3, vdc_id], 'vdcs' || vdc_id, sum(owed) FROM used WHERE NOT is_single GROUP BY link_id, vdc_id
),
texts AS (
    SELECT link_id,
           string_agg(name || ': ' || rtrim(rtrim(value::VARCHAR, '0'), '.'), chr(10) ORDER BY place, name) AS body
    FROM lines WHERE value > 0 GROUP BY link_id
)
SELECT link_id, service_id,
       concat_ws(chr(10), concat('Product: ', product_name), 'Period: 2024-01-10 00:00 - 2024-02-01 00:00 UTC', body)
           AS description,
       amount, tax_rate
FROM billable
JOIN (SELECT link_id, sum(owed)::DECIMAL(37,17) AS amount FROM used GROUP BY link_id) USING (link_id)
JOIN texts USING (link_id)
WHERE amount > 0
