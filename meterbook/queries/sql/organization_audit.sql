SELECT g.server_id, g.object_id AS user_group_id, count(*) FILTER (c.kind = 'organization') AS organizations,
       CASE organizations WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS verdict,
       arg_max(c.object_id, c.seq) FILTER (c.kind = 'organization') AS billed_org_id,
       count(*) FILTER (c.kind = 'user') AS users
FROM cloud_objects g LEFT JOIN cloud_objects c ON c.server_id = g.server_id AND c.parent_id = g.object_id
WHERE g.kind = 'user_group'
GROUP BY g.server_id, g.object_id
