SELECT service_id, count(*) AS deletions, count(*) FILTER (error_text <> '') AS failures,
       min(stage) FILTER (error_text <> '') AS first_failed_stage,
       coalesce(string_agg(nullif(error_text, '') || '; ', '' ORDER BY stage NULLS LAST, event_time, event_id), '')
           AS message
FROM events
WHERE kind = 'delete_result' AND service_id IS NOT NULL
GROUP BY service_id
