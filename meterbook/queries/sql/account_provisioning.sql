WITH created AS (
    SELECT service_id, 'created' AS outcome, cloud_user_id, email AS login,
           if((entry ->> 'OrganizationType') = '1', entry ->> 'UserGroups', field_values[1]) AS user_group,
           if((entry ->> 'OrganizationType') = '1' OR api_version > 6.1,
              entry ->> 'BillingPlanDefault', entry ->> '$.GroupBillingPlans[0]') AS plan_id,
           array_to_string((entry -> 'Roles')::VARCHAR[], ',') AS role_ids,
           entry ->> 'TimeZone' AS time_zone, entry ->> 'Locale' AS locale,
           if((entry ->> 'BillingType') = '2', 'prepaid', 'postpaid') AS billing_type
    FROM new_orders
)
SELECT * FROM order_outcomes LEFT JOIN created USING (service_id, outcome)
