SELECT service_id, status, event_id AS last_event_id, event_time AS last_action_at,
       count(*) FILTER (kind = 'suspend') OVER (PARTITION BY service_id) AS suspensions
FROM actions
QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY event_time DESC, event_id DESC) = 1
