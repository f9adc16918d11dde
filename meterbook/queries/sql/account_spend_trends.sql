WITH days AS (
    SELECT link_id, stat_time::DATE - DATE '2023-12-01' AS x, sum(net) AS y FROM account_records GROUP BY ALL
)
SELECT link_id, (count(*) FILTER (y <> 0))::INT AS active_days, regr_slope(coalesce(y, 0), x) AS slope,
       regr_intercept(coalesce(y, 0), x) AS intercept
FROM (FROM billable, range(62) calendar(x)) LEFT JOIN days USING (link_id, x)
GROUP BY link_id
HAVING active_days >= 5
