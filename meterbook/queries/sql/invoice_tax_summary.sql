SELECT currency_code, country_code, tax_rate, count(*) AS invoices, count(DISTINCT client_id) AS payers,
       sum(round(amount, 2))::DECIMAL(28,2) AS amount, sum(base_amount)::DECIMAL(26,12) AS base_amount
FROM january_invoices
GROUP BY ALL
