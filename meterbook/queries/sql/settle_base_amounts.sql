SELECT i.invoice_id, base_amount, count(event_id) AS failures,
       last(error_text ORDER BY event_time, event_id) AS last_error
FROM invoices i LEFT JOIN events e ON e.invoice_id = i.invoice_id AND kind = 'payment_result'
WHERE base_amount IS NOT NULL
GROUP BY ALL
HAVING count(event_id) FILTER (coalesce(error_text, '') = '') = 0
