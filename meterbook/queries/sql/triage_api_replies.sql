SELECT request_id, count(*) OVER (PARTITION BY request_id) AS attempts, attempt, server_id, endpoint, subject_id,
       http_code,
       CASE WHEN http_code IS DISTINCT FROM 200 THEN 'failed' WHEN readable THEN 'ok' ELSE 'unreadable' END AS outcome
FROM attempts
QUALIFY attempt = coalesce(min(attempt) FILTER (http_code = 200) OVER (PARTITION BY request_id),
                           max(attempt) OVER (PARTITION BY request_id))
