WITH suspended AS (
    SELECT service_id, 'suspend' AS action, client_id, oldest_due + suspend_days AS deadline
    FROM deadlines WHERE status = 'Active' AND NOT is_held AND deadline <= '2024-02-01'
),
taken AS (
    FROM suspended
    UNION ALL
    SELECT service_id, 'terminate', client_id, oldest_due + terminate_days AS deadline FROM deadlines
    WHERE (status = 'Suspended' OR service_id IN (SELECT service_id FROM suspended)) AND deadline <= '2024-02-01'
    UNION ALL
    SELECT service_id, 'end_trial', client_id, trial_end FROM deadlines WHERE trial_end <= '2024-02-01'
)
SELECT *, if(bool_and(action = 'suspend') OVER (PARTITION BY service_id), 'Suspended', 'Terminated') AS final_status
FROM taken
