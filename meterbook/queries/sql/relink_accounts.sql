WITH wishes AS (
    SELECT l.link_id, l.service_id, [l.server_id, l.cloud_user_id] AS held,
           [coalesce(e.server_id, l.server_id), coalesce(e.cloud_user_id, l.cloud_user_id)] AS wanted
    FROM account_links l LEFT JOIN events e ON e.link_id = l.link_id AND kind = 'relink'
    QUALIFY row_number() OVER (PARTITION BY l.link_id ORDER BY event_time DESC, event_id DESC) = 1
),
decided AS (
    SELECT *, CASE WHEN wanted = held THEN 'unchanged'
                   WHEN wanted IN (SELECT held FROM wishes) OR link_id > min(link_id) OVER (PARTITION BY wanted)
                   THEN 'rejected' ELSE 'changed' END AS outcome
    FROM wishes
)
SELECT link_id, service_id, if(outcome = 'changed', wanted[1], held[1]) AS server_id,
       if(outcome = 'changed', wanted[2], held[2]) AS cloud_user_id, outcome
FROM decided
