WITH checked AS (
    SELECT service_id, s.product_id, server_id, entry
    FROM services s
    JOIN products p ON p.product_id = s.product_id AND server_type = 'cloud'
    LEFT JOIN stored_entries n
        ON n.product_id = s.product_id AND server_key = server_id::VARCHAR AND json_type(entry) = 'OBJECT'
    WHERE status IN ('Active', 'Suspended', 'Pending')
),
settings(setting, kind) AS (
    VALUES ('BillingPlanDefault', 'plan'), ('GroupBillingPlans', 'plan'), ('Roles', 'role'),
           ('HyperVisor', 'hypervisor'), ('UserGroups', 'user_group')
),
named AS (
    SELECT checked.*, setting, kind, e.value ->> '$' AS wanted
    FROM checked, settings, json_each(json_extract(entry, setting)) e
)
SELECT service_id, setting, wanted, product_id, server_id FROM named n
WHERE wanted <> '' AND NOT EXISTS (
    FROM cloud_objects o WHERE o.server_id = n.server_id AND o.kind = n.kind AND object_id::VARCHAR = wanted)
UNION
SELECT service_id, 'entry', '', product_id, server_id FROM checked WHERE entry IS NULL
