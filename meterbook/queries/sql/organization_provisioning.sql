SELECT service_id, server_id, if(api_version > 5.99, 'organization', 'user_group') AS creates, field_values[1] AS label,
       entry ->> 'HyperVisor' AS hypervisor_id, entry ->> 'BillingPlanDefault' AS company_plan_id,
       array_to_string((entry -> 'GroupBillingPlans')::VARCHAR[], ',') AS group_plan_ids,
       first_name, last_name, outcome <> 'created' AS left_empty
FROM new_orders JOIN order_outcomes USING (service_id)
WHERE outcome <> 'no_settings' AND (entry ->> 'OrganizationType') IS DISTINCT FROM '1'
