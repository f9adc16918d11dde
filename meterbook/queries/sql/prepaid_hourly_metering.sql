SELECT link_id, window_start, service_id, client_id, cost, amount, balance,
       balance <= 0 AND count(*) FILTER (balance <= 0) OVER (
           PARTITION BY service_id ORDER BY cloud_user_id, server_id, window_start) = 1 AS suspends
FROM hourly_charges
