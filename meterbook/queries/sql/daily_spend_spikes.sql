WITH days AS (
    SELECT link_id, stat_time::DATE AS stat_date, sum(net)::DECIMAL(26,12) AS cost
    FROM billable JOIN account_records USING (link_id) GROUP BY ALL
)
SELECT d.link_id, d.stat_date, d.cost, count(*) AS history_days, sum(h.cost)::DECIMAL(26,12) AS history_cost
FROM days d
JOIN days h ON h.link_id = d.link_id AND h.stat_date BETWEEN d.stat_date - 14 AND d.stat_date - 1 AND h.cost > 0
WHERE d.stat_date BETWEEN '2024-01-01' AND '2024-01-31'
GROUP BY d.link_id, d.stat_date, d.cost
HAVING count(*) >= 3 AND d.cost * count(*) > 5 * sum(h.cost)
