SELECT server_id, org_id, count(*) AS accounts, count(DISTINCT client_id) AS payers, min(link_id) AS first_link_id,
       cost, (sum(cost) - cost)::DECIMAL(26,12) AS excess
FROM january_costs
WHERE NOT is_single AND org_id IS NOT NULL
GROUP BY server_id, org_id, cost
HAVING count(*) >= 2
