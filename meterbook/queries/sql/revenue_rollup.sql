SELECT (3 - grouping(server_id) - grouping(product_id) - grouping(billing_type))::INT AS depth,
       server_id, product_id, billing_type, count(*) AS accounts, count(*) FILTER (cost > 0) AS charged_accounts,
       count(DISTINCT client_id) AS payers, sum(cost)::DECIMAL(26,12) AS cost
FROM january_costs
GROUP BY ROLLUP (server_id, product_id, billing_type)
HAVING count(*) > 0
