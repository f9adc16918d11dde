SELECT *, CASE WHEN org_id IS NOT NULL THEN sum(cost) OVER (PARTITION BY server_id, org_id) END::DECIMAL(26,12)
              AS org_cost
FROM (
    SELECT v.server_id, v.object_id AS vdc_id, v.parent_id AS org_id, count(record_id) AS records,
           coalesce(sum(net), 0)::DECIMAL(26,12) AS cost
    FROM cloud_objects v
    LEFT JOIN records r ON r.server_id = v.server_id AND r.vdc_id = v.object_id AND in_january
    WHERE kind = 'vdc'
    GROUP BY ALL)
