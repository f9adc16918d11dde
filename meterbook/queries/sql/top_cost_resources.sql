WITH used AS (
    SELECT DISTINCT client_id, server_id, if(is_single, 'vm', 'vdc') AS kind,
           if(is_single, vm_id, vdc_id) AS resource_id, record_id, net
    FROM billable JOIN account_records USING (link_id)
    WHERE in_january AND resource_id IS NOT NULL
)
SELECT client_id,
       (row_number() OVER (PARTITION BY client_id ORDER BY sum(net) DESC, server_id, kind, resource_id))::INT AS place,
       server_id, kind, resource_id, sum(net)::DECIMAL(26,12) AS cost
FROM used
GROUP BY client_id, server_id, kind, resource_id
HAVING sum(net) > 0
QUALIFY place <= 3
