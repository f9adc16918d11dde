SELECT server_id, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(15 * back) AS window_start,
       count(*) AS attempts, count(*) FILTER (http_code IS DISTINCT FROM 200) AS failures
FROM attempts, range(4) quarters(back)
GROUP BY ALL
HAVING failures >= 3 AND 10 * failures >= count(*)
