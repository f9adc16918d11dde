SELECT link_id, service_id, client_id, base_amount, amount,
       DATE '2024-02-01' + coalesce(due_days, 0) AS due_date, taxed, tax_rate
FROM january_invoices
