SELECT event_id, start_utc, end_utc, link_id, route FROM statement_requests
