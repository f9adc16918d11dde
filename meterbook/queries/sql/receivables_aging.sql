SELECT client_id, count(*) AS invoices,
       coalesce(sum(total) FILTER (age < 0 OR age IS NULL), 0)::DECIMAL(28,2) AS not_due,
       coalesce(sum(total) FILTER (age BETWEEN 0 AND 6), 0)::DECIMAL(28,2) AS days_0_6,
       coalesce(sum(total) FILTER (age BETWEEN 7 AND 13), 0)::DECIMAL(28,2) AS days_7_13,
       coalesce(sum(total) FILTER (age >= 14), 0)::DECIMAL(28,2) AS days_14_plus,
       min(due_date) AS oldest_due
FROM (SELECT *, DATE '2024-02-01' - due_date AS age FROM invoices)
WHERE status = 'Unpaid' AND client_id IS NOT NULL
  AND invoice_id IN (SELECT invoice_id FROM invoice_items WHERE item_type = 'cloud')
GROUP BY client_id
