WITH first_items AS (
    SELECT invoice_id, service_id FROM invoice_items WHERE item_type = 'cloud'
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY item_id) = 1
),
delays AS (
    SELECT date_trunc('month', invoice_date)::DATE AS invoice_month,
           coalesce(nullif(s.payment_method, ''), 'unknown') AS payment_method, i.status,
           CASE WHEN i.status = 'Paid' THEN make_timestamp(epoch_us(paid_at))::DATE - due_date END AS delay
    FROM invoices i JOIN first_items USING (invoice_id) LEFT JOIN services s USING (service_id)
    WHERE invoice_date IS NOT NULL AND due_date IS NOT NULL
      AND (i.status = 'Unpaid' OR i.status = 'Paid' AND paid_at IS NOT NULL)
)
SELECT invoice_month, payment_method, count(*) AS invoices, count(*) FILTER (status = 'Unpaid') AS unpaid,
       count(*) FILTER (delay <= 0) AS paid_on_time, count(*) FILTER (delay BETWEEN 1 AND 6) AS paid_in_grace,
       quantile_disc(delay, 0.5)::INT AS median_delay
FROM delays
GROUP BY ALL
