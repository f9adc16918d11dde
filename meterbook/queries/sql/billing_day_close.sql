WITH metered AS (
    SELECT *, service_id IN (SELECT service_id FROM hourly_charges WHERE balance <= 0) AS out_of_credit,
           service_id IN (SELECT service_id FROM payments WHERE owes_nothing) AS has_paid_up
    FROM deadlines
),
staged AS (
    SELECT *, if(out_of_credit, 'Suspended', status) AS after_metering,
           has_paid_up AND after_metering = 'Suspended' AS reinstated,
           if(reinstated, 'Active', after_metering) AS after_payments,
           after_payments = 'Active' AND NOT is_held AND oldest_due + suspend_days <= '2024-02-01' AS suspended,
           (after_payments = 'Suspended' OR suspended) AND oldest_due + terminate_days <= '2024-02-01' AS terminated,
           trial_end <= '2024-02-01' AS trial_ended
    FROM metered
)
SELECT service_id, status AS old_status,
       CASE WHEN terminated OR trial_ended THEN 'Terminated' WHEN suspended THEN 'Suspended' ELSE after_payments END
           AS new_status,
       concat_ws(',', if(out_of_credit, 'out_of_credit', NULL), if(reinstated, 'reinstate', NULL),
                 if(suspended, 'suspend', NULL), if(terminated, 'terminate', NULL),
                 if(trial_ended, 'end_trial', NULL)) AS actions
FROM staged
WHERE actions <> ''
