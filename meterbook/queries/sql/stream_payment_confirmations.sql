SELECT p.event_id, p.invoice_id, min(r.event_time) FILTER (coalesce(r.error_text, '') = '') AS confirmed_at,
       count(*) FILTER (r.error_text <> '') AS failures,
       CASE WHEN confirmed_at IS NOT NULL THEN 'confirmed' WHEN failures > 0 THEN 'refused' ELSE 'silent' END AS outcome
FROM events p
LEFT JOIN events r ON r.kind = 'payment_result' AND r.invoice_id = p.invoice_id
    AND r.event_time BETWEEN p.event_time AND p.event_time + INTERVAL 1 HOUR
WHERE p.kind = 'invoice_paid' AND p.invoice_id IS NOT NULL
GROUP BY p.event_id, p.invoice_id
