SELECT DISTINCT server_id, user_group_id, billed, cost AS metered, (billed - cost)::DECIMAL(26,12) AS difference,
       CASE WHEN billed IS NULL THEN 'no_bill' WHEN abs(difference) <= 0.01 * abs(cost) THEN 'agrees' ELSE 'differs' END
           AS verdict
FROM january_costs LEFT JOIN january_bills USING (server_id, user_group_id)
WHERE NOT is_single AND user_group_id IS NOT NULL
