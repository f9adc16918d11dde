WITH edits AS (
    SELECT product_id, server_id::VARCHAR AS server_key, TRY_CAST(settings_json AS JSON) AS entry,
           row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, event_id DESC) AS age
    FROM events
    WHERE kind = 'product_edit' AND server_id IS NOT NULL AND json_type(entry) = 'OBJECT'
),
entries AS (
    FROM (FROM edits UNION ALL BY NAME FROM stored_entries)
    QUALIFY row_number() OVER (PARTITION BY product_id, server_key ORDER BY age NULLS LAST) = 1
)
SELECT product_id, n.server_key, n.age IS NOT NULL AS edited,
       n.entry ->> 'BillingPlanDefault' AS plan_id, n.entry ->> 'Locale' AS locale,
       if(e.age = 1, e.entry ->> 'BillingType', billing_code) AS billing_code,
       if(e.age = 1, e.entry ->> 'OrganizationType', org_type) AS org_type,
       if(e.age = 1, e.entry ->> 'DueDays', due_days) AS due_days,
       if(e.age = 1, e.entry ->> 'SuspendDays', suspend_days) AS suspend_days,
       if(e.age = 1, e.entry ->> 'TerminateDays', terminate_days) AS terminate_days
FROM products JOIN entries n USING (product_id) LEFT JOIN (FROM edits WHERE age = 1) e USING (product_id)
WHERE server_type = 'cloud'
