SELECT service_id, t.status, t.override_suspend, t.next_due_date, t.override_until,
       concat_ws(',',
           if(t.next_due_date IS NULL AND s.next_due_date NOT IN ('', '0000-00-00')
              OR t.override_until IS NULL AND s.override_until NOT IN ('', '0000-00-00'), 'bad_date', NULL),
           if(s.status IN ('Active', 'Suspended', 'Pending', 'Terminated', 'Cancelled', 'Fraud'), NULL, 'bad_status'),
           if(s.client_id IN (SELECT client_id FROM billing_clients), NULL, 'no_client'),
           if(s.product_id IN (SELECT product_id FROM products), NULL, 'no_product'),
           if(s.server_id IN (SELECT server_id FROM servers), NULL, 'no_server')) AS problems
FROM services s JOIN typed_services t USING (service_id)
