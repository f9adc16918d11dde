SELECT service_id, (row_number() OVER life)::INT AS version_no, status, event_time AS valid_from,
       lead(event_time) OVER life AS valid_to
FROM (
    FROM actions
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY service_id ORDER BY event_time, event_id))
WINDOW life AS (PARTITION BY service_id ORDER BY event_time, event_id)
