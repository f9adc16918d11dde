WITH RECURSIVE collected AS (
    SELECT service_id, status = 'Active' AND NOT is_held AND oldest_due + suspend_days <= '2024-02-01' AS suspends,
           trial_end <= '2024-02-01'
               OR (status = 'Suspended' OR suspends) AND oldest_due + terminate_days <= '2024-02-01' AS ends
    FROM deadlines
),
taken AS (
    SELECT service_id, event_time AS decided_at, 1 AS rank, 'request' AS source, event_id AS cause_id, status
    FROM actions
    UNION
    SELECT service_id, TIMESTAMP '2024-01-31 01:00', 2, 'credit', NULL, 'Suspended'
    FROM hourly_charges WHERE balance <= 0
    UNION
    SELECT p.service_id, min(event_time), 3, 'payment', invoice_id, 'Active'
    FROM payments p JOIN events USING (invoice_id)
    WHERE status = 'Suspended' AND owes_nothing AND kind = 'invoice_paid' GROUP BY p.service_id, invoice_id
    UNION
    SELECT service_id, TIMESTAMP '2024-02-01 01:00', 4, 'collections', NULL, if(ends, 'Terminated', 'Suspended')
    FROM collected WHERE suspends OR ends
),
log AS MATERIALIZED (
    SELECT *, (row_number() OVER (PARTITION BY service_id ORDER BY decided_at, rank, cause_id))::INT AS decision_no
    FROM taken WHERE service_id IN (SELECT service_id FROM services)
),
walk(service_id, decision_no, state, standing) AS (
    SELECT DISTINCT service_id, 0, '', '' FROM log
    UNION ALL
    SELECT l.service_id, l.decision_no,
           CASE WHEN decided_at < '2024-01-25' THEN 'before_export'
                WHEN source <> 'request' AND standing = 'Terminated' THEN 'void' ELSE 'applied' END AS next_state,
           if(next_state = 'applied', status, standing)
    FROM walk w JOIN log l ON l.service_id = w.service_id AND l.decision_no = w.decision_no + 1
)
SELECT service_id, decision_no, decided_at, source, cause_id, status, state
FROM log JOIN walk USING (service_id, decision_no)
