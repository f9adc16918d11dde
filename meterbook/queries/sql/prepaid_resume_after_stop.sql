WITH readings AS (
    SELECT link_id, window_start, rate,
           coalesce(sum(net) FILTER (window_start <= '2024-01-17 11:10' AND stored_at <= '2024-01-17 12:30'), 0)
               AS first_charge,
           coalesce(sum(net) FILTER (stored_at <= '2024-01-31 01:00'), 0) AS second_reading
    FROM billable JOIN account_records USING (link_id)
    WHERE billing_type = 'prepaid' AND rate IS NOT NULL
      AND window_start BETWEEN '2024-01-01 00:10' AND '2024-01-30 23:10'
    GROUP BY ALL
),
charges AS (
    SELECT *, CASE WHEN window_start >= '2024-01-17 11:10' THEN second_reading - first_charge ELSE 0 END
                  AS second_charge
    FROM readings
)
SELECT link_id, window_start, first_charge::DECIMAL(26,12) AS first_charge,
       second_charge::DECIMAL(26,12) AS second_charge,
       (first_charge + second_charge)::DECIMAL(26,12) AS ledger_cost, (ledger_cost * rate)::DECIMAL(37,17) AS debited
FROM charges
WHERE first_charge <> 0 OR second_charge <> 0
