SELECT link_id, vdc_id, server_id, user_group_id, org_id, label
FROM billable LEFT JOIN pools_of USING (link_id, server_id)
WHERE NOT is_single
