SELECT event_id, e.service_id, email AS recipient,
       'Your cloud account has been ' || rtrim(kind, 'e') || 'ed' AS subject,
       concat('Dear ', trim(concat(first_name, ' ', last_name), ' '), ',', chr(10), subject, '.',
              if(kind = 'create', chr(10) || 'login: ' || email, '')) AS body
FROM events e
JOIN services s ON s.service_id = e.service_id
JOIN billing_clients c ON c.client_id = s.client_id AND email <> ''
WHERE kind = 'create' AND cloud_user_id IS NOT NULL
   OR kind IN ('suspend', 'unsuspend', 'terminate')
      AND EXISTS (FROM account_links l WHERE l.server_id = e.server_id AND l.service_id = e.service_id)
