SELECT link_id, window_start, server_id, cloud_user_id,
       EXISTS (FROM attempts r WHERE endpoint = 'user_statistics' AND r.server_id = w.server_id
               AND subject_id = cloud_user_id AND period_start = window_start
               AND period_end = window_start + INTERVAL 1 HOUR) AS tried
FROM due_windows w
WHERE NOT fetched
