SELECT invoice_id, service_id, server_id, payer_id, outcome, amount,
       coalesce(status = 'Suspended', false) AND owes_nothing AS reinstate
FROM payments
