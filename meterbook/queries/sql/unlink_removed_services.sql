SELECT link_id, service_id, client_id, server_id, cloud_user_id, billing_type
FROM account_links l
WHERE NOT EXISTS (
    FROM events e
    WHERE e.service_id = l.service_id
      AND (kind = 'service_deleted' AND e.client_id = l.client_id OR kind = 'terminate' AND e.server_id = l.server_id))
