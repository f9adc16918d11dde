SELECT request_id, metric_pos, server_id, subject_id AS cloud_user_id, metric, figure, effective_total
FROM answers JOIN user_figures USING (request_id) JOIN user_totals USING (request_id)
