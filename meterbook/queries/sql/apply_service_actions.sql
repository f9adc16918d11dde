SELECT service_id, coalesce(a.status, s.status) AS status, event_time AS last_action_at,
       coalesce(a.status, s.status) IS DISTINCT FROM s.status AS changed
FROM services s LEFT JOIN actions a USING (service_id)
QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY event_time DESC, event_id DESC) = 1
