WITH planned AS (
    SELECT *, oldest_due + terminate_days AS termination,
           CASE WHEN status <> 'Active' OR suspend_days IS NULL THEN NULL
                WHEN NOT override_suspend THEN oldest_due + suspend_days
                WHEN override_until IS NOT NULL THEN greatest(oldest_due + suspend_days, override_until)
           END AS suspension
    FROM deadlines
    WHERE status IN ('Active', 'Suspended') AND oldest_due IS NOT NULL
)
SELECT * FROM (
    SELECT service_id, 'suspend' AS action, client_id, oldest_due, suspension AS action_date FROM planned
    UNION ALL
    SELECT service_id, 'terminate', client_id, oldest_due, greatest(termination, suspension) FROM planned
    WHERE termination IS NOT NULL AND (status = 'Suspended' OR suspension IS NOT NULL))
WHERE action_date BETWEEN '2024-02-02' AND '2024-02-15'
