SELECT request_id, bill_pos, server_id, subject_id AS user_group_id, year(period_start)::INT AS bill_year, bill_month,
       cost, bill_month IS NOT NULL AND bill_pos = min(bill_pos) OVER (PARTITION BY request_id, bill_month) AS is_first
FROM answers JOIN bills USING (request_id)
