SELECT request_id, vm_pos, server_id, subject_id AS cloud_user_id, vm_id, label, cost
FROM answers JOIN machine_costs USING (request_id)
