WITH requests AS (
    SELECT request_id, arg_min(server_id, attempt) AS server_id, arg_min(endpoint, attempt) AS endpoint,
           arg_min(fetched_at, attempt)::DATE AS fetch_date, count(*) AS tries, min(attempt) AS lowest,
           count(*) FILTER (http_code = 200) AS successes
    FROM attempts GROUP BY request_id
)
SELECT r.server_id, r.endpoint, fetch_date, count(*) AS requests, sum(tries)::BIGINT AS attempts,
       max(tries) AS max_attempts, count(*) FILTER (attempt = lowest) AS first_try,
       count(*) FILTER (attempt > lowest) AS recovered,
       count(*) FILTER (attempt IS NULL AND successes > 0) AS unreadable, count(*) FILTER (successes = 0) AS failed
FROM requests r LEFT JOIN answers USING (request_id)
GROUP BY ALL
