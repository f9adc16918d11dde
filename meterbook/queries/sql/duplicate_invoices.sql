WITH billed AS (
    SELECT invoice_id, arg_min(service_id, item_id) AS service_id
    FROM invoice_items WHERE item_type = 'cloud' AND service_id > 0 GROUP BY invoice_id
)
SELECT invoice_id,
       first_value(invoice_id) OVER (
           PARTITION BY service_id, invoice_date, subtotal ORDER BY status <> 'Paid', invoice_id) AS kept_invoice_id,
       service_id, subtotal, if(status = 'Paid', 'refund', 'cancel') AS remedy
FROM invoices JOIN billed USING (invoice_id)
WHERE status IN ('Paid', 'Unpaid') AND invoice_date IS NOT NULL AND subtotal IS NOT NULL
QUALIFY invoice_id <> kept_invoice_id
