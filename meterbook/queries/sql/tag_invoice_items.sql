WITH created AS (
    SELECT invoice_id, service_id FROM events WHERE kind = 'invoice_created' AND service_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT item_id, t.invoice_id, coalesce(c.service_id, t.service_id) AS service_id,
       if(c.service_id IS NULL, item_type, 'cloud') AS item_type,
       c.service_id IS NOT NULL
           AND (c.service_id IS DISTINCT FROM t.service_id OR t.item_type IS DISTINCT FROM 'cloud') AS changed
FROM invoice_items t LEFT JOIN created c ON c.invoice_id = t.invoice_id
