SELECT DISTINCT server_group, server_id,
       if(secure IN ('on', '1'), 'https://', 'http://') || coalesce(nullif(ip_address, ''), nullif(hostname, ''))
           AS address,
       address IS NOT NULL AS usable
FROM (SELECT *, unnest(server_groups) AS server_group FROM servers)
WHERE server_type = 'cloud' AND NOT coalesce(disabled IN ('on', '1'), false) AND server_group IS NOT NULL
