SELECT client_id, currency_code, unpaid, accrued, (unpaid + accrued - coalesce(credit, 0))::DECIMAL(38,17) AS exposure
FROM (
    SELECT *,
           (SELECT coalesce(sum(total), 0) FROM invoices i
            WHERE i.client_id = c.client_id AND status = 'Unpaid')::DECIMAL(28,2) AS unpaid,
           (SELECT coalesce(sum(greatest(cost * a.rate, 0)), 0) FROM january_costs a
            WHERE a.client_id = c.client_id AND billing_type = 'postpaid')::DECIMAL(38,17) AS accrued
    FROM billing_clients c WHERE rate IS NOT NULL)
WHERE exposure > 0
