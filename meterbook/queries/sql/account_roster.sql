SELECT link_id, service_id, client_id, server_id, cloud_user_id, billing_type, product_name, is_single,
       rate, taxed, tax_rate
FROM billable
