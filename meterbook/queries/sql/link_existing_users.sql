WITH requests AS (
    SELECT event_id, s.service_id, s.client_id, s.server_id, e.cloud_user_id,
           if(billing_code = '2', 'prepaid', 'postpaid') AS billing_type, label AS login,
           CASE WHEN s.service_id IS NULL THEN 'unknown_service' WHEN u.seq IS NULL THEN 'unknown_user'
                WHEN l.link_id IS NOT NULL THEN 'already_linked'
                WHEN row_number() OVER (PARTITION BY s.server_id, e.cloud_user_id ORDER BY event_time, event_id) > 1
                THEN 'duplicate' ELSE 'linked' END AS outcome
    FROM events e
    LEFT JOIN services s ON s.service_id = e.service_id
    LEFT JOIN products p ON p.product_id = s.product_id
    LEFT JOIN cloud_objects u ON u.kind = 'user' AND u.server_id = s.server_id AND u.object_id = e.cloud_user_id
    LEFT JOIN account_links l ON l.server_id = s.server_id AND l.cloud_user_id = e.cloud_user_id
    WHERE e.kind = 'link'
)
SELECT *
FROM (SELECT event_id, outcome FROM requests)
LEFT JOIN (FROM requests WHERE outcome = 'linked') USING (event_id, outcome)
