WITH allowed AS (FROM teardown_requests WHERE verdict = 'allowed'),
containers AS (
    SELECT service_id, kind, object_id, a.server_id, if(kind = 'vdc', 5, 3) AS stage
    FROM allowed a JOIN cloud_objects o ON o.server_id = a.server_id AND parent_id = org_id
    WHERE NOT is_single AND kind IN ('vdc', 'catalog')
)
FROM containers
UNION ALL
SELECT service_id, o.kind, o.object_id, c.server_id, if(c.kind = 'vdc', 1, 2)
FROM containers c
JOIN parent_kinds k ON k.parent_kind = c.kind
JOIN cloud_objects o ON o.server_id = c.server_id AND o.kind = k.kind AND o.parent_id = c.object_id
UNION ALL
SELECT service_id, kind, object_id, a.server_id, 4
FROM allowed a JOIN cloud_objects o ON o.server_id = a.server_id AND parent_id = user_group_id
WHERE NOT is_single AND kind = 'user'
UNION ALL SELECT service_id, 'user', cloud_user_id, server_id, 4 FROM allowed WHERE is_single
UNION ALL SELECT service_id, 'link', link_id, server_id, 6 FROM allowed
UNION ALL
SELECT service_id, 'organization', org_id, server_id, 7 FROM allowed JOIN servers USING (server_id)
WHERE NOT is_single AND api_version > 5.99
UNION ALL SELECT service_id, 'user_group', user_group_id, server_id, 8 FROM allowed WHERE NOT is_single
