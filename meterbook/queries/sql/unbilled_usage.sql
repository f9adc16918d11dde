WITH coverage AS (
    SELECT server_id, record_id, bool_or(coalesce(status IN ('Active', 'Suspended'), false)) AS is_paid
    FROM accounts JOIN account_records USING (link_id) GROUP BY ALL
)
SELECT server_id, cloud_user_id, vdc_id, if(is_paid IS NULL, 'no_account', 'not_billable') AS reason,
       count(*) AS records, sum(net)::DECIMAL(26,12) AS net
FROM records LEFT JOIN coverage USING (server_id, record_id)
WHERE in_january AND is_paid IS NOT TRUE
GROUP BY ALL
