WITH enabled AS (
    SELECT server_id, TRY_CAST(cached_catalog AS JSON) AS doc,
           EXISTS (FROM events e WHERE kind = 'catalog_reset' AND e.server_id = s.server_id) AS is_reset
    FROM servers s
    WHERE server_type = 'cloud' AND NOT coalesce(disabled IN ('on', '1'), false)
),
kept AS (FROM enabled WHERE json_type(doc) = 'OBJECT' AND NOT is_reset),
rebuilt AS (SELECT server_id FROM enabled EXCEPT SELECT server_id FROM kept),
locales AS (
    SELECT server_id, coalesce(nullif(locale_code, ''), label) AS entry_key, arg_max(label, seq) AS name
    FROM cloud_objects JOIN rebuilt USING (server_id) WHERE kind = 'locale' AND label <> '' GROUP BY ALL
)
SELECT server_id, k.key AS kind, e.key AS entry_key, e.value ->> '$' AS label, 'cache' AS origin
FROM kept, json_each(doc) k, json_each(k.value) e
WHERE k.type = 'OBJECT'
UNION ALL
SELECT server_id, kind, object_id::VARCHAR, label, 'fresh' FROM cloud_objects JOIN rebuilt USING (server_id)
WHERE kind IN ('plan', 'company_plan', 'hypervisor', 'role', 'user_group')
UNION ALL
SELECT server_id, 'locale', entry_key, name, 'fresh' FROM locales
UNION ALL
SELECT server_id, 'locale', 'en', 'en', 'fresh' FROM rebuilt
WHERE server_id NOT IN (SELECT server_id FROM locales WHERE entry_key = 'en')
