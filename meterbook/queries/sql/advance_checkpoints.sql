WITH progress AS (
    SELECT *, bool_and(fetched) OVER (PARTITION BY link_id ORDER BY window_start) AS unbroken FROM due_windows
)
SELECT link_id, count(*) FILTER (unbroken) AS windows_read, count(*) FILTER (fetched AND NOT unbroken) AS stranded,
       greatest(max(last_check), max(window_start + INTERVAL 1 HOUR) FILTER (unbroken)) AS new_check
FROM billable LEFT JOIN progress USING (link_id)
WHERE billing_type = 'prepaid' AND is_single
GROUP BY link_id
