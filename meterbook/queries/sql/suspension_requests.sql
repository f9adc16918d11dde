WITH requests AS (
    SELECT event_id, event_time, service_id, kind, status,
           (SELECT arg_min(l.cloud_user_id, l.link_id) FROM account_links l
            WHERE l.server_id = e.server_id AND l.service_id = e.service_id) AS cloud_user_id
    FROM (SELECT *, if(kind = 'suspend', 'Suspended', 'Active') AS status FROM events) e
    WHERE kind IN ('suspend', 'unsuspend')
)
SELECT event_id, service_id, kind AS action, cloud_user_id,
       if(cloud_user_id <> 0, 'accepted', 'user_not_found') AS outcome,
       coalesce(last_value(if(cloud_user_id <> 0, r.status, NULL) IGNORE NULLS)
                    OVER (PARTITION BY service_id ORDER BY event_time, event_id), s.status) AS status_after
FROM requests r LEFT JOIN services s USING (service_id)
