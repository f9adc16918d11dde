WITH lines AS (
    SELECT link_id, metric_pos, metric, figure * rate AS value
    FROM january_invoices JOIN user_figures USING (request_id) WHERE is_single
    UNION ALL SELECT link_id, 1, 'total_cost', amount FROM january_invoices WHERE NOT is_single
    UNION ALL SELECT link_id, 2, 'vdcs', amount FROM january_invoices WHERE NOT is_single
),
labels(metric, label) AS (
    VALUES ('vm_cost', 'Virtual Servers Cost'), ('backup_cost', 'Backups Cost'), ('total_cost', 'Total Cost')
),
texts AS (
    SELECT link_id, string_agg(coalesce(label, metric) || ': ' || rtrim(rtrim(value::VARCHAR, '0'), '.'), chr(10)
                               ORDER BY metric_pos) AS body
    FROM lines LEFT JOIN labels USING (metric)
    WHERE value > 0
    GROUP BY link_id
)
SELECT link_id, service_id,
       concat_ws(chr(10), concat('Product: ', product_name), 'Period: 2024-01-01 00:00 - 2024-02-01 00:00 UTC', body)
           AS description,
       amount, tax_rate
FROM january_invoices LEFT JOIN texts USING (link_id)
