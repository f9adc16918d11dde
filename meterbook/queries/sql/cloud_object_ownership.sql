WITH RECURSIVE climb AS (
    SELECT seq AS origin, server_id, kind, object_id, parent_id, 0 AS hops
    FROM cloud_objects WHERE kind IN (SELECT kind FROM parent_kinds)
    UNION ALL
    SELECT origin, p.server_id, p.kind, p.object_id, p.parent_id, hops + 1
    FROM climb c
    JOIN parent_kinds k ON k.kind = c.kind
    JOIN cloud_objects p ON p.server_id = c.server_id AND p.kind = k.parent_kind AND p.object_id = c.parent_id
),
tops AS (FROM climb QUALIFY hops = max(hops) OVER (PARTITION BY origin))
SELECT o.server_id, o.kind, o.object_id, if(t.kind = 'user_group', t.object_id, NULL) AS user_group_id, hops,
       k.parent_kind AS missing_kind,
       CASE WHEN t.kind <> 'user_group' THEN 'orphaned'
            WHEN EXISTS (FROM cloud_objects u JOIN account_links l
                             ON l.server_id = u.server_id AND l.cloud_user_id = u.object_id
                         WHERE u.kind = 'user' AND u.server_id = t.server_id AND u.parent_id = t.object_id)
            THEN 'linked' ELSE 'unlinked' END AS ownership
FROM cloud_objects o JOIN tops t ON t.origin = o.seq LEFT JOIN parent_kinds k ON k.kind = t.kind
